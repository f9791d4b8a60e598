WITH el AS (SELECT DISTINCT * FROM page_elements),
per_page AS (
    SELECT page_id, count(*) AS elements, count(*) FILTER (WHERE kind = 'title') AS titles
    FROM el GROUP BY page_id
)
SELECT p.host, count(*) AS pages,
       CAST(coalesce(sum(pp.elements), 0) AS BIGINT) AS elements,
       CAST(coalesce(sum(pp.titles), 0) AS BIGINT) AS titles
FROM crawled_pages p LEFT JOIN per_page pp ON p.page_id = pp.page_id
GROUP BY p.host
