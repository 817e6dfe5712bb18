WITH filed AS (
    SELECT DISTINCT report_id, reading_id, true AS in_file
    FROM ({{parsed_reading_lines}})
    WHERE file_name LIKE '%.csv' AND n_fields >= 9 AND reading_id IS NOT NULL
),
published AS (
    SELECT report_id, reading_id, count(*) AS sent
    FROM ({{parsed_messages}})
    WHERE n_fields >= 9 AND reading_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    report_id,
    count(*) FILTER (in_file AND sent > 0) AS n_both,
    count(*) FILTER (sent IS NULL) AS n_file_only,
    count(*) FILTER (in_file IS NULL) AS n_topic_only,
    count(*) FILTER (sent > 1) AS n_resent
FROM filed FULL JOIN published USING (report_id, reading_id)
GROUP BY 1
