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
v AS (SELECT CAST(i - 1 AS INTEGER) AS feature_index, features[i] AS v FROM lp, range(1, 17) t(i))
SELECT feature_index, count(*) AS points, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min, max(v) AS max, count(*) FILTER (WHERE v <> 0) AS nonzero
FROM v GROUP BY feature_index
