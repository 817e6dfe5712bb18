WITH undecoded AS (
    SELECT arrived_at, {{reading_columns}}
    FROM (SELECT arrived_at, payload AS line, {{fields}} FROM reading_messages)
),
kept AS (
    SELECT
        * REPLACE (left(report_id, 6) AS report_id),
        epoch(time_bucket(INTERVAL 10 SECOND, arrived_at))::BIGINT AS batch
    FROM undecoded
    WHERE {{well_formed}} AND vehicle_count > 0
),
wide AS ({{batch_statistics}}),
overall AS (SELECT *, batch::VARCHAR AS label FROM wide WHERE scope = 'all'),
places AS (SELECT * EXCLUDE (n) FROM wide WHERE scope <> 'all'),
labelled AS (
    SELECT 'count' AS sink, label, n::DOUBLE AS val1 FROM overall
    UNION ALL BY NAME
    SELECT 'aggregated' AS sink, label, time_avg AS val1, speed_avg AS val2, count_avg AS val3
    FROM overall
    UNION ALL BY NAME
    SELECT
        'folded' AS sink, label, time_min AS val1, speed_min AS val2, count_min AS val3,
        time_max AS val4, speed_max AS val5, count_max AS val6
    FROM overall
    UNION ALL BY NAME
    SELECT
        'combined' AS sink,
        concat_ws('/', batch, scope, replace(statistic, '_', '/'), name) AS label,
        name, value AS val2
    FROM (UNPIVOT places ON COLUMNS(* EXCLUDE (batch, scope, name)) INTO NAME statistic VALUE value)
)
SELECT
    sink,
    regexp_replace(
        md5(sink || '/' || label), '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5'
    ) AS id,
    name, COLUMNS('^val\d$')::FLOAT
FROM labelled
