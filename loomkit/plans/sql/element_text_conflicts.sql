WITH tx AS (
    SELECT page_id, tag,
           CASE WHEN regexp_full_match(regexp_replace(offset_x, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(regexp_replace(offset_x, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE) END AS offset_x,
           CASE WHEN regexp_full_match(regexp_replace(offset_y, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(regexp_replace(offset_y, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE) END AS offset_y,
           text
    FROM element_texts
)
SELECT page_id, tag, offset_x, offset_y, count(*) AS records, count(DISTINCT text) AS texts
FROM tx WHERE offset_x IS NOT NULL AND offset_y IS NOT NULL
GROUP BY page_id, tag, offset_x, offset_y
HAVING count(DISTINCT text) > 1
