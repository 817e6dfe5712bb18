WITH known AS (SELECT report_id FROM ({{file_segments}})),
readings_by_key AS (
    SELECT report_id, left(string_split(payload, ',')[9], 6) AS legacy_key, count(*) AS n
    FROM ({{parsed_messages}})
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN legacy_key IN (FROM known) THEN 'misassigned'
        WHEN report_id IN (FROM known) THEN 'lost'
        ELSE 'none'
    END AS effect
FROM readings_by_key
WHERE report_id <> legacy_key
