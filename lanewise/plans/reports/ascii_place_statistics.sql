WITH pairs AS (SELECT * FROM readings JOIN segments USING (report_id))
SELECT
    scope, regexp_replace(place.name, '[^\x00-\x7F]', 'X', 'g') AS name,
    count(DISTINCT place.name) AS n_spellings, count(*) AS n, {{capped_statistics}}
FROM ({{pairs_by_place}}) place
GROUP BY 1, 2
