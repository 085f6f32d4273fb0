-- In any run, at least five words in a row equal those one period later.
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS list FROM documents
), words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) - 1 AS place,
           len(list) AS n_words
    FROM split
), phrases AS (
    SELECT doc_id, place, n_words, string_agg(word, ' ') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS phrase
    FROM words
), matches AS (
    SELECT doc_id, a.place, b.place - a.place AS shift,
           a.place - row_number() OVER (PARTITION BY doc_id, shift ORDER BY a.place) AS stretch
    FROM phrases a JOIN phrases b USING (doc_id, phrase)
    WHERE b.place - a.place BETWEEN 1 AND a.n_words // 4
), runs AS (
    SELECT doc_id, start, length, min(shift) AS period
    FROM (SELECT doc_id, shift, min(place) AS start, count(*) + 4 + shift AS length
          FROM matches GROUP BY doc_id, shift, stretch)
    WHERE length >= 4 * shift
    GROUP BY ALL
), listed AS (
    SELECT doc_id, count(*) AS n_runs,
           first({start: start, length: length, period: period} ORDER BY length DESC, start, period)
               AS longest,
           string_agg(concat_ws(',', start, length, period) || chr(10), '' ORDER BY start, period)
               AS lines
    FROM runs GROUP BY ALL
), collapsed AS (
    SELECT doc_id, string_agg(word, ' ' ORDER BY place) AS kept
    FROM words ANTI JOIN (SELECT doc_id, unnest(range(start + period, start + length)) AS place FROM runs)
        USING (doc_id, place)
    GROUP BY ALL
)
SELECT doc_id, coalesce(n_runs, 0) AS n_runs, longest['start'] AS start, longest['length'] AS length,
       longest['period'] AS period, 1000 * length // period AS exponent_milli,
       sha256(coalesce(lines, '')) AS runs_sha256, sha256(coalesce(kept, '')) AS collapsed_sha256
FROM documents LEFT JOIN listed USING (doc_id) LEFT JOIN collapsed USING (doc_id)
