WITH el AS (SELECT DISTINCT * FROM page_elements),
ds AS (
    SELECT el.*, p.dataset,
           CAST(CASE WHEN el.kind = 'title' THEN 1 ELSE 0 END AS DOUBLE) AS label
    FROM el LEFT JOIN crawled_pages p ON el.page_id = p.page_id
)
SELECT page_id, position, tag, tag_code, x, y, offset_x, offset_y, width, height, text_length, kind,
       captured_at, dataset, label
FROM ds
