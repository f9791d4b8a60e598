WITH f AS (
    SELECT file_name, line_no, line,
           list_transform(string_split(line, ','), lambda x: trim(x, ' ' || chr(9))) AS t
    FROM element_lines
),
e AS (
    SELECT file_name, line_no,
           nullif(regexp_extract(file_name, '(?:^|/)layout/([^/]+)/', 1), '') AS dataset,
           t[1] AS tag,
           CAST(t[2] AS INTEGER) AS tag_code, CAST(t[3] AS INTEGER) AS x, CAST(t[4] AS INTEGER) AS y,
           CAST(t[5] AS INTEGER) AS offset_x, CAST(t[6] AS INTEGER) AS offset_y,
           CAST(t[7] AS INTEGER) AS width, CAST(t[8] AS INTEGER) AS height,
           CAST(t[9] AS INTEGER) AS text_length, t[10] AS kind
    FROM f
    WHERE len(t) = 10 AND t[1] <> '' AND t[10] <> ''
      AND list_bool_and(list_transform(t[2:9], lambda x:
            regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL))
)
SELECT * FROM e
