WITH cutoff AS (SELECT DATE '2024-01-01'), archived_before AS (FROM ${dated_rows} WHERE false)
FROM ${rows_by_side}
