WITH f AS (
    SELECT point_id, line,
           regexp_split_to_array(regexp_replace(line, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), ' +') AS t
    FROM vector_lines
),
p AS (
    SELECT point_id, list_transform(t, lambda x: CAST(x AS DOUBLE)) AS v
    FROM f
    WHERE len(t) = 3
      AND list_bool_and(list_transform(t, lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
),
vp AS (SELECT point_id, v AS features FROM p),
d AS (
    SELECT point_id,
           sqrt(list_sum(list_transform(features, lambda v: v * v))) AS d0,
           sqrt(list_sum(list_transform(features, lambda v: (v - 10) * (v - 10)))) AS d1
    FROM vp
),
n AS (
    SELECT point_id, CASE WHEN d1 < d0 THEN 1 ELSE 0 END AS cluster,
           CASE WHEN d1 < d0 THEN d1 ELSE d0 END AS distance
    FROM d
)
SELECT count(*) AS points, sum(distance) AS sum_distance, sum(distance * distance) AS sum_squared_distance FROM n
