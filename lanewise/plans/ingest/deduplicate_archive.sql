SELECT
    *,
    CASE WHEN reading_id IS NOT NULL THEN count(*) OVER (PARTITION BY reading_id) END AS n_versions
FROM (SELECT *, count(*) AS n_copies FROM readings GROUP BY ALL)
