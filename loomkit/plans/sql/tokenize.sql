WITH s AS (
    SELECT probe_id, system_info,
           regexp_split_to_array(lower(system_info), '[ \t\n\r\f\x0B]') AS parts
    FROM system_probes
),
k AS (
    SELECT probe_id, system_info, parts,
           list_position(list_reverse(list_transform(parts, lambda x: x <> '')), true) AS from_end
    FROM s
)
SELECT probe_id,
       CASE WHEN system_info IS NULL THEN NULL
            WHEN system_info = '' THEN ['']
            WHEN from_end IS NULL THEN CAST([] AS VARCHAR[])
            ELSE parts[1:len(parts) - from_end + 1] END AS tokens
FROM k
