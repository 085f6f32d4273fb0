-- Each template as its fixed texts and the names of the slots between them.
SELECT template_name,
       regexp_split_to_array(template_text, '(?s)<%=.*?%>') AS texts,
       regexp_extract_all(template_text, '(?s)<%=(.*?)%>', 1) AS slots
FROM report_templates
