SELECT * EXCLUDE (line_no, line, n_fields) FROM ({{parsed_segment_lines}}) WHERE n_fields >= 9
