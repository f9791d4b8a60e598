SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE line = '') AS empty_lines,
       count(*) FILTER (WHERE contains(line, 'Date')) AS header_lines,
       max(line_no) AS max_line_no
FROM hvac_lines GROUP BY file_name
