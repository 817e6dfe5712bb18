WITH kept AS (SELECT *, batch_start AS batch FROM ({{counted_messages}})),
wide AS (
    SELECT * EXCLUDE (n), CASE WHEN scope = 'all' THEN n::DOUBLE END AS pairs_n
    FROM ({{batch_statistics}})
)
SELECT
    batch AS batch_start, scope, name,
    split_part(statistic, '_', 1) AS measure, split_part(statistic, '_', 2) AS stat, value
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (batch, scope, name)) INTO NAME statistic VALUE value)
