SELECT file_name, line_no, line FROM hvac_lines WHERE NOT contains(line, 'Date')
