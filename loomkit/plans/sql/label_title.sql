WITH el AS (SELECT DISTINCT * FROM page_elements)
SELECT page_id, position, kind,
       CAST(CASE WHEN kind = 'title' THEN 1 ELSE 0 END AS DOUBLE) AS label
FROM el
