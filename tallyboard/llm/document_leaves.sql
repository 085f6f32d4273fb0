SELECT doc_id, source,
       sha256(array_to_string(list_transform(
           [doc_id::TEXT, source, lang, n_chars::TEXT, text],
           lambda value: coalesce(strlen(value) || ':' || value, '-')), '')) AS leaf
FROM documents
