WITH per_element AS (
    SELECT page_id, position, count(*) AS copies FROM page_elements GROUP BY page_id, position
)
SELECT p.dataset, CAST(sum(e.copies) AS BIGINT) AS rows, count(*) AS elements
FROM per_element e LEFT JOIN crawled_pages p ON e.page_id = p.page_id
GROUP BY p.dataset
