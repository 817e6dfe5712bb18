WITH fates AS (
    SELECT
        *,
        CASE
            WHEN line IS NULL THEN 'undecodable'
            WHEN NOT ({{well_formed}}) THEN 'malformed'
            WHEN vehicle_count <= 0 THEN 'no_vehicles'
            WHEN report_id NOT IN (SELECT report_id FROM ({{file_segments}})) THEN 'unmatched'
            ELSE 'used'
        END AS fate
    FROM ({{parsed_messages}})
)
SELECT
    topic_partition, time_bucket(INTERVAL 5 MINUTE, arrived_at) AS window_start, count(*) AS n,
    count(*) FILTER (fate = 'undecodable') AS n_undecodable,
    count(*) FILTER (fate = 'malformed') AS n_malformed,
    count(*) FILTER (fate = 'no_vehicles') AS n_no_vehicles,
    count(*) FILTER (fate = 'unmatched') AS n_unmatched,
    count(*) FILTER (fate = 'used') AS n_used,
    max(epoch_us(arrived_at) - epoch_us(measured_at)) FILTER (fate = 'used') / 1e6
        AS lag_max_seconds
FROM fates
GROUP BY 1, 2
