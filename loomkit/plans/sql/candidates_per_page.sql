WITH el AS (SELECT DISTINCT * FROM page_elements),
per_page AS (
    SELECT page_id, count(*) AS elements,
           count(*) FILTER (WHERE (offset_x > 0 OR offset_y > 0) AND coalesce(text_length > 0, false)) AS candidates
    FROM el GROUP BY page_id
)
SELECT p.page_id, p.host, coalesce(pp.elements, 0) AS elements, coalesce(pp.candidates, 0) AS candidates
FROM crawled_pages p LEFT JOIN per_page pp ON p.page_id = pp.page_id
WHERE p.dataset = 'testing'
