-- The manifest of the documents, with each proof folded from the leaf in the table "found_leaves".
WITH RECURSIVE leaves AS (
    SELECT *, row_number() OVER (PARTITION BY source ORDER BY doc_id) - 1 AS place,
           count(*) OVER (PARTITION BY source) AS width
    FROM ${document_leaves}
), lower_nodes(source, height, place, width, digest) AS (
    SELECT source, 0, place, width, leaf FROM leaves
    UNION ALL
    SELECT source, height + 1, place // 16, (width + 15) // 16,
           sha256(string_agg(digest, '' ORDER BY place))
    FROM lower_nodes WHERE width > 1 GROUP BY ALL
), subroots AS (
    SELECT source, digest AS subroot, count(*) OVER () AS width,
           row_number() OVER (ORDER BY encode(source) NULLS FIRST) - 1 AS place
    FROM lower_nodes n WHERE n.width = 1
), upper_nodes(height, place, width, digest) AS (
    SELECT 0, place, width, subroot FROM subroots
    UNION ALL
    SELECT height + 1, place // 16, (width + 15) // 16, sha256(string_agg(digest, '' ORDER BY place))
    FROM upper_nodes WHERE width > 1 GROUP BY ALL
), placed AS (
    SELECT l.*, subroot, s.place AS source_place
    FROM leaves l JOIN subroots s ON l.source IS NOT DISTINCT FROM s.source
), neighbours AS (
    SELECT doc_id, [0, height] AS level, p.place >> (4 * height) AS own, n.place, digest
    FROM placed p JOIN lower_nodes n
        ON p.source IS NOT DISTINCT FROM n.source AND n.width > 1
            AND n.place // 16 = p.place >> (4 * height + 4)
    UNION ALL
    SELECT doc_id, [1, height], source_place >> (4 * height), n.place, digest
    FROM placed JOIN upper_nodes n ON n.width > 1 AND n.place // 16 = source_place >> (4 * height + 4)
), steps AS (
    -- A dot stands for the node itself among its siblings.
    SELECT doc_id, level, string_agg(if(place = own, '.', digest), '' ORDER BY place) AS step
    FROM neighbours GROUP BY ALL
), proofs AS (
    SELECT doc_id, list(step ORDER BY level) AS proof FROM steps GROUP BY ALL
)
SELECT doc_id, p.leaf, subroot, (SELECT digest FROM upper_nodes u WHERE u.width = 1) AS root,
       sha256(replace(coalesce(array_to_string(proof, ''), ''), '.', '')) AS proof_sha256,
       list_reduce(list_prepend(f.leaf, coalesce(proof, [])),
                   lambda node, step: sha256(replace(step, '.', node))) AS folded_root,
       folded_root IS NOT DISTINCT FROM (SELECT digest FROM upper_nodes u WHERE u.width = 1) AS verified
FROM placed p LEFT JOIN proofs USING (doc_id) LEFT JOIN found_leaves f USING (doc_id)
