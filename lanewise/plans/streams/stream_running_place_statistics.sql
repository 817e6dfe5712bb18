WITH pairs AS (SELECT * FROM ({{counted_messages}}) JOIN segments USING (report_id))
SELECT scope, name, count(*) AS n, max(arrived_at) AS last_arrived_at, {{capped_statistics}}
FROM ({{pairs_by_place}})
GROUP BY scope, name
