SELECT line_id, agent_id, target_year,
       month(target_year)::INT AS month_no, day(target_year)::INT AS day_no
FROM target_feed
WHERE dayofyear(target_year) <> 1
