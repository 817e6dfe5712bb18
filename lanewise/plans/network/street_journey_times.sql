WITH RECURSIVE ways AS (
    FROM ({{roads}}) WHERE street1 = street2
),
feeds AS (
    SELECT DISTINCT a.report_id AS src, b.report_id AS dst
    FROM ways a JOIN ways b ON a.street1 = b.street1 AND a.lat2 = b.lat1 AND a.lng2 = b.lng1
    WHERE a.report_id <> b.report_id AND NOT (b.lat2 = a.lat1 AND b.lng2 = a.lng1)
),
links AS (
    FROM feeds
    QUALIFY count(*) OVER (PARTITION BY src) = 1 AND count(*) OVER (PARTITION BY dst) = 1
),
walks(first_report_id, report_id, place) AS (
    SELECT src, src, 0 FROM links
    UNION ALL
    SELECT first_report_id, dst, place + 1
    FROM walks JOIN links ON src = report_id
    WHERE dst <> first_report_id
),
corridors AS (
    SELECT first_report_id, last_report_id, n_segments
    FROM (
        SELECT
            first_report_id, arg_max(report_id, place) AS last_report_id,
            count(*) AS n_segments, min(report_id) AS least_id
        FROM walks
        GROUP BY first_report_id
    )
    LEFT JOIN links ON dst = first_report_id
    WHERE src IS NULL OR (src = last_report_id AND first_report_id = least_id)
),
times AS (
    SELECT report_id, floor(epoch(measured_at) / 300) AS slot, ceil(avg(avg_measured_time)) AS takes
    FROM ({{timed_readings}})
    WHERE measured_at IS NOT NULL
    GROUP BY ALL
),
journeys(first_report_id, first_slot, place, seconds) AS (
    SELECT first_report_id, slot, 1, takes FROM corridors JOIN times ON report_id = first_report_id
    UNION ALL
    SELECT first_report_id, first_slot, place + 1, seconds + takes
    FROM journeys JOIN walks USING (first_report_id, place) JOIN times USING (report_id)
    WHERE slot = first_slot + floor(seconds / 300)
)
SELECT
    first_report_id, last_report_id, n_segments,
    make_timestamp(first_slot::BIGINT * 300_000_000) AS departed_at, seconds
FROM journeys JOIN corridors USING (first_report_id)
WHERE place = n_segments
