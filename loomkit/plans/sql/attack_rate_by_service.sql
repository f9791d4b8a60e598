WITH f AS (
    SELECT file_name, line_no,
           string_split(regexp_replace(line, '[ \t\n\r\f\x0B]+$', ''), ',') AS t
    FROM connection_lines
),
c AS (
    SELECT file_name, line_no,
           regexp_extract(file_name, '(?:^|/)connections/([^/]+)/', 1) AS part,
           CAST(t[1] AS DOUBLE) AS duration, t[2] AS protocol, t[3] AS service, t[4] AS flag,
           list_transform(t[5:41], lambda x: CAST(x AS DOUBLE)) AS numbers,
           CASE WHEN len(t) = 42 THEN t[42] END AS outcome
    FROM f
    WHERE len(t) IN (41, 42)
      AND t[2] <> '' AND t[3] <> '' AND t[4] <> ''
      AND regexp_full_match(t[1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND list_bool_and(list_transform(t[5:41], lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
)
SELECT service, count(*) AS connections,
       count(*) FILTER (WHERE outcome <> 'normal.') AS attacks,
       CAST(count(*) FILTER (WHERE outcome <> 'normal.') AS DOUBLE) / count(*) AS attack_rate
FROM c WHERE outcome IS NOT NULL GROUP BY service
