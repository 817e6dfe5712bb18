SELECT
    file_name, line_no,
    row_number() OVER (ORDER BY file_name, line_no) AS send_no,
    send_no - 1 + 10 * (dense_rank() OVER (ORDER BY file_name) - 1) AS due_second
FROM reading_lines
WHERE file_name LIKE '%.csv'
