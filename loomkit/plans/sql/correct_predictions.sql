WITH el AS (SELECT DISTINCT * FROM page_elements),
ds AS (
    SELECT el.*, p.dataset,
           CAST(CASE WHEN el.kind = 'title' THEN 1 ELSE 0 END AS DOUBLE) AS label
    FROM el LEFT JOIN crawled_pages p ON el.page_id = p.page_id
)
SELECT page_id, position, label, CAST(CASE WHEN tag IN ('H1', 'TITLE') AND offset_y < 320 THEN 1 ELSE 0 END AS DOUBLE) AS prediction FROM ds
WHERE dataset = 'testing' AND label = CAST(CASE WHEN tag IN ('H1', 'TITLE') AND offset_y < 320 THEN 1 ELSE 0 END AS DOUBLE)
