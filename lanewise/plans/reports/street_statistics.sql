SELECT *, row_number() OVER (ORDER BY count_max DESC, street) AS rank
FROM (
    SELECT street1 AS street, count(*) AS n, {{capped_statistics}}
    FROM readings JOIN segments USING (report_id)
    WHERE street1 = street2
    GROUP BY street1
)
