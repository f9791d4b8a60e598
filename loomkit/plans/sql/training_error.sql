WITH f AS (
    SELECT point_id, line,
           regexp_split_to_array(regexp_replace(line, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), ' +') AS t
    FROM labeled_lines
),
p AS (
    SELECT point_id, list_transform(t, lambda x: CAST(x AS DOUBLE)) AS v
    FROM f
    WHERE len(t) = 17
      AND list_bool_and(list_transform(t, lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
),
lp AS (SELECT point_id, v[1] AS label, v[2:17] AS features FROM p),
s AS (SELECT label, CAST(CASE WHEN features[1] > 0 THEN 1 ELSE 0 END AS DOUBLE) AS prediction FROM lp)
SELECT count(*) AS rows, count(*) FILTER (WHERE label <> prediction) AS errors,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE label <> prediction) AS DOUBLE) / count(*) END AS training_error
FROM s
