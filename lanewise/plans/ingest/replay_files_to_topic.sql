WITH escaped AS (
    SELECT
        file_name, line_no,
        [
            CASE
                WHEN code IN (34, 92) THEN '\' || chr(code)
                WHEN code BETWEEN 32 AND 126 THEN chr(code)
                WHEN code IN (8, 9, 10, 12, 13) THEN '\' || 'btn.fr'[code - 7]
                WHEN code < 65536 THEN printf('\u%04x', code)
                ELSE printf('\u%04x\u%04x', 55296 + (code - 65536) // 1024, 56320 + code % 1024)
            END
            FOR code IN [unicode(x) FOR x IN regexp_extract_all(line || chr(10), '(?s).')]
        ] AS characters
    FROM reading_lines
    WHERE file_name LIKE '%.csv'
)
SELECT file_name, line_no, '"' || array_to_string(characters, '') || '"' AS payload FROM escaped
