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
), chances AS (
    SELECT building_id, CAST(actual_temp > target_temp AS INTEGER) AS hot,
           avg(CAST(actual_temp > target_temp AS INTEGER)) OVER (PARTITION BY system, system_age) AS chance
    FROM r
)
SELECT building_id, count(*) AS readings, CAST(sum(hot) AS BIGINT) AS hot, sum(chance) AS expected_hot,
       CASE WHEN sum(chance * (1 - chance)) > 0
            THEN round((sum(hot) - sum(chance)) / sqrt(sum(chance * (1 - chance))), 4) END AS z_score
FROM chances GROUP BY building_id
