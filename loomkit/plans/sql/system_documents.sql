WITH f AS (
    SELECT file_name, line_no, line,
           list_transform(string_split(line, ','), lambda x: trim(x, ' ')) AS t
    FROM hvac_lines
    WHERE NOT contains(line, 'Date')
),
r AS (
    SELECT file_name, line_no,
           t[1] AS reading_date, t[2] AS reading_time,
           CAST(t[3] AS INTEGER) AS target_temp, CAST(t[4] AS INTEGER) AS actual_temp,
           CAST(t[5] AS INTEGER) AS system, CAST(t[6] AS INTEGER) AS system_age,
           t[7] AS building_id
    FROM f
    WHERE len(t) = 7 AND t[1] <> '' AND t[2] <> ''
      AND list_bool_and(list_transform(t[3:7], lambda x:
            regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL))
)
SELECT file_name, line_no, building_id,
       CAST(system AS VARCHAR) || ' ' || CAST(system_age AS VARCHAR) AS document,
       CAST(CASE WHEN actual_temp > target_temp THEN 1 ELSE 0 END AS DOUBLE) AS label
FROM r
