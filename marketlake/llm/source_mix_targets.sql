WITH RECURSIVE sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size, (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sizes GROUP BY source
), resharing(step, level) AS (
    SELECT 0, sum(source_size) / sum(weight) FROM sources
    UNION ALL
    SELECT step + 1,
           (sum(source_size) - sum(if(3 * source_size < level * weight, 3 * source_size, 0)))
               / sum(if(3 * source_size < level * weight, 0, weight))
    FROM resharing, sources GROUP BY step HAVING step < count(*)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM resharing)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
