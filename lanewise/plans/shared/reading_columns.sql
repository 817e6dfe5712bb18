len(texts) AS n_fields,
texts[1] AS status,
numbers[2] AS avg_measured_time,
numbers[3] AS avg_speed,
integers[4] AS device_id,
numbers[5] AS median_measured_time,
CASE WHEN regexp_full_match(texts[6], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    THEN TRY_CAST(texts[6] AS TIMESTAMP) END AS measured_at,
numbers[7] AS count_as_number,
integers[7] AS vehicle_count,
integers[8] AS reading_id,
texts[9] AS report_id
