WITH el AS (SELECT DISTINCT * FROM page_elements),
ds AS (
    SELECT el.*, p.dataset,
           CAST(CASE WHEN el.kind = 'title' THEN 1 ELSE 0 END AS DOUBLE) AS label
    FROM el LEFT JOIN crawled_pages p ON el.page_id = p.page_id
),
t AS (SELECT label, CAST(CASE WHEN tag IN ('H1', 'TITLE') AND offset_y < 320 THEN 1 ELSE 0 END AS DOUBLE) AS prediction FROM ds WHERE dataset = 'testing'),
a AS (SELECT count(*) AS rows, count(*) FILTER (WHERE label = prediction) AS correct FROM t)
SELECT rows, correct,
       CASE WHEN rows > 0 THEN round(CAST(correct AS DOUBLE) / rows, 4) END AS accuracy,
       CASE WHEN rows > 0 THEN 100.0 * CAST(correct AS DOUBLE) / rows END AS accuracy_pct
FROM a
