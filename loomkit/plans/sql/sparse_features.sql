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
lp AS (SELECT point_id, v[1] AS label, v[2:17] AS features FROM p)
SELECT point_id, label, CAST(len(features) AS INTEGER) AS size,
       CAST(list_filter(range(0, len(features)), lambda i: features[i + 1] <> 0) AS INTEGER[]) AS indices,
       list_filter(features, lambda v: v <> 0) AS "values"
FROM lp
