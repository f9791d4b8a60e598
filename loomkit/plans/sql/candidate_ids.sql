WITH el AS (SELECT DISTINCT * FROM page_elements),
ds AS (
    SELECT el.*, p.dataset,
           CAST(CASE WHEN el.kind = 'title' THEN 1 ELSE 0 END AS DOUBLE) AS label
    FROM el LEFT JOIN crawled_pages p ON el.page_id = p.page_id
)
SELECT page_id, position,
       CAST(row_number() OVER (PARTITION BY page_id ORDER BY position) - 1 AS INTEGER) AS candidate_id
FROM ds WHERE dataset = 'testing' AND (offset_x > 0 OR offset_y > 0) AND coalesce(text_length > 0, false)
