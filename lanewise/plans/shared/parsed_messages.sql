WITH decoded AS (
    SELECT
        *,
        CASE WHEN payload LIKE '"%"' AND json_valid(payload)
            THEN regexp_replace(payload ->> '$', '\n\z', '') END AS line
    FROM reading_messages
)
SELECT topic_partition, msg_offset, arrived_at, payload, line, {{reading_columns}}
FROM (SELECT *, {{fields}} FROM decoded)
