WITH el AS (SELECT DISTINCT * FROM page_elements),
per_page AS (
    SELECT page_id, count(*) AS elements, count(*) FILTER (WHERE kind = 'title') AS titles
    FROM el GROUP BY page_id
),
j AS (
    SELECT p.dataset, coalesce(pp.elements, 0) AS elements, coalesce(pp.titles, 0) AS titles
    FROM crawled_pages p LEFT JOIN per_page pp ON p.page_id = pp.page_id
    WHERE p.dataset IN ('training', 'testing')
),
g AS (
    SELECT dataset, CAST(sum(elements) AS BIGINT) AS elements, CAST(sum(titles) AS BIGINT) AS titles,
           count(*) AS pages,
           count(*) FILTER (WHERE titles = 0) AS pages_without_title,
           count(*) FILTER (WHERE titles > 1) AS pages_with_several_titles
    FROM j GROUP BY dataset
)
SELECT dataset, elements, titles,
       CASE WHEN elements > 0 THEN CAST(titles AS DOUBLE) / elements END AS title_share,
       pages, pages_without_title, pages_with_several_titles
FROM g
