SELECT *, row_number() OVER (ORDER BY count_max DESC, city) AS rank
FROM (
    SELECT city1 AS city, count(*) AS n, {{capped_statistics}}
    FROM readings JOIN segments USING (report_id)
    WHERE city1 = city2
    GROUP BY city1
)
