WITH el AS (SELECT DISTINCT * FROM page_elements),
ds AS (
    SELECT el.*, p.dataset,
           CAST(CASE WHEN el.kind = 'title' THEN 1 ELSE 0 END AS DOUBLE) AS label
    FROM el LEFT JOIN crawled_pages p ON el.page_id = p.page_id
),
tr AS (SELECT * FROM ds WHERE dataset = 'training'),
vals AS (
    SELECT DISTINCT 'tag' AS column_name, tag AS value FROM tr WHERE tag IS NOT NULL
    UNION ALL SELECT DISTINCT 'tag_code', CAST(tag_code AS VARCHAR) FROM tr WHERE tag_code IS NOT NULL
    UNION ALL SELECT DISTINCT 'x', CAST(x AS VARCHAR) FROM tr WHERE x IS NOT NULL
    UNION ALL SELECT DISTINCT 'y', CAST(y AS VARCHAR) FROM tr WHERE y IS NOT NULL
),
vocab AS (
    SELECT column_name, value,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS category_index
    FROM vals
),
sizes AS (SELECT column_name, count(*) AS size FROM vocab GROUP BY column_name),
indexed AS (
    SELECT ds.*,
           CAST(coalesce((SELECT v.category_index FROM vocab v WHERE v.column_name = 'tag' AND v.value = ds.tag), (SELECT s.size FROM sizes s WHERE s.column_name = 'tag')) AS DOUBLE) AS tag_index,
           CAST(coalesce((SELECT v.category_index FROM vocab v WHERE v.column_name = 'tag_code' AND v.value = CAST(ds.tag_code AS VARCHAR)), (SELECT s.size FROM sizes s WHERE s.column_name = 'tag_code')) AS DOUBLE) AS tag_code_index,
           CAST(coalesce((SELECT v.category_index FROM vocab v WHERE v.column_name = 'x' AND v.value = CAST(ds.x AS VARCHAR)), (SELECT s.size FROM sizes s WHERE s.column_name = 'x')) AS DOUBLE) AS x_index,
           CAST(coalesce((SELECT v.category_index FROM vocab v WHERE v.column_name = 'y' AND v.value = CAST(ds.y AS VARCHAR)), (SELECT s.size FROM sizes s WHERE s.column_name = 'y')) AS DOUBLE) AS y_index
    FROM ds WHERE dataset IN ('training', 'testing')
)
SELECT page_id, position, tag_index, tag_code_index, x_index, y_index FROM indexed WHERE dataset = 'testing'
