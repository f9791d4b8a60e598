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
vp AS (SELECT point_id, v AS features FROM p)
SELECT point_id, features FROM vp
