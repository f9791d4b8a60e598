WITH el AS (SELECT DISTINCT * FROM page_elements),
c AS (
    SELECT page_id, position, tag, tag_code,
           CAST(coalesce(list_sum(list_transform(string_split(tag, ''), lambda ch: unicode(ch))), 0) AS INTEGER) AS expected_code
    FROM el
)
SELECT * FROM c WHERE tag_code IS DISTINCT FROM expected_code
