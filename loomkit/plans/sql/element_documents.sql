WITH el AS (SELECT DISTINCT * FROM page_elements),
ds AS (
    SELECT el.*, p.dataset,
           CAST(CASE WHEN el.kind = 'title' THEN 1 ELSE 0 END AS DOUBLE) AS label
    FROM el LEFT JOIN crawled_pages p ON el.page_id = p.page_id
)
SELECT page_id, position, dataset, tag,
       CAST(tag_code AS VARCHAR) || ' ' || CAST(offset_x AS VARCHAR) || ' ' || CAST(offset_y AS VARCHAR) AS document,
       label
FROM ds WHERE dataset IN ('training', 'testing')
