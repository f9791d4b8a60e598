SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM connection_lines
