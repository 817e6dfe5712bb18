SELECT
    report_id, arrived_at AS last_heard_at,
    lead(arrived_at) OVER (PARTITION BY report_id ORDER BY arrived_at) AS heard_again_at
FROM (SELECT DISTINCT report_id, arrived_at FROM ({{parsed_messages}}) WHERE n_fields >= 9)
QUALIFY coalesce(heard_again_at, (SELECT max(m.arrived_at) FROM reading_messages m))
    > last_heard_at + INTERVAL 15 MINUTE
