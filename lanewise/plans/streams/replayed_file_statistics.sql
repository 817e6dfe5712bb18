WITH kept AS (
    SELECT *, file_name AS batch
    FROM ({{parsed_reading_lines}})
    WHERE file_name LIKE '%.csv' AND {{well_formed}} AND vehicle_count > 0
)
SELECT batch AS file_name, * EXCLUDE (batch, scope, name)
FROM ({{batch_statistics}})
WHERE scope = 'all'
