WITH el AS (SELECT DISTINCT * FROM page_elements),
ds AS (
    SELECT el.*, p.dataset,
           CAST(CASE WHEN el.kind = 'title' THEN 1 ELSE 0 END AS DOUBLE) AS label
    FROM el LEFT JOIN crawled_pages p ON el.page_id = p.page_id
),
h AS (
    SELECT to_timestamp(floor(epoch(captured_at) / 3600) * 3600) AS hour_start,
           (dataset = 'testing' AND (offset_x > 0 OR offset_y > 0) AND coalesce(text_length > 0, false)) AS is_candidate
    FROM ds
)
SELECT hour_start, count(*) AS elements, count(*) FILTER (WHERE is_candidate) AS candidates
FROM h GROUP BY hour_start
