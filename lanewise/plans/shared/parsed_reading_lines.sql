SELECT file_name, line_no, line, {{reading_columns}}
FROM (SELECT *, {{fields}} FROM reading_lines)
