WITH readings AS (
    SELECT str_split(line, ',') AS f FROM hvac_lines WHERE NOT contains(line, 'Date')
), fields AS (
    SELECT trim(f[1], ' ') AS d, trim(f[2], ' ') AS t, trim(f[3], ' ') AS target, trim(f[4], ' ') AS actual,
           trim(f[5], ' ') AS system, trim(f[6], ' ') AS age, trim(f[7], ' ') AS building
    FROM readings WHERE len(f) = 7
), typed AS (
    SELECT building AS building_id, TRY_CAST(system AS INTEGER) AS system,
           TRY_CAST(actual AS BIGINT) - TRY_CAST(target AS BIGINT) AS excess,
           try_strptime(d || ' ' || t, '%m/%d/%Y %H:%M:%S') AS moment
    FROM fields
    WHERE regexp_full_match(target, '[+-]?[0-9]+') AND regexp_full_match(actual, '[+-]?[0-9]+')
      AND regexp_full_match(system, '[+-]?[0-9]+') AND regexp_full_match(age, '[+-]?[0-9]+')
      AND regexp_full_match(building, '[+-]?[0-9]+')
      AND TRY_CAST(age AS INTEGER) IS NOT NULL AND TRY_CAST(building AS INTEGER) IS NOT NULL
), moments AS (
    SELECT building_id, system, moment, max(excess) AS excess FROM typed
    WHERE moment IS NOT NULL GROUP BY ALL
), counted AS (
    SELECT *, count(*) FILTER (WHERE excess <= 0)
        OVER (PARTITION BY building_id, system ORDER BY moment) AS colds_before
    FROM moments
)
SELECT building_id, system, min(moment) AT TIME ZONE 'UTC' AS started_at,
       max(moment) AT TIME ZONE 'UTC' AS last_hot_at, count(*) AS moments, max(excess) AS max_excess
FROM counted WHERE excess > 0
GROUP BY building_id, system, colds_before
