SELECT
    CASE grouping(city1, street1) WHEN 0 THEN 'street' WHEN 1 THEN 'city' ELSE 'all' END AS level,
    city1 AS city, street1 AS street,
    count(*) AS n, count(DISTINCT report_id) AS n_segments, {{finite_statistics}}
FROM readings JOIN segments USING (report_id)
WHERE street1 = street2 AND city1 = city2
GROUP BY ROLLUP (city1, street1)
