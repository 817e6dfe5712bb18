WITH counted AS (
    SELECT
        *,
        CASE WHEN NOT removed
            THEN struct_pack(street1, lat1, lng1, city1, street2, lat2, lng2, city2) END AS state
    FROM segment_edits
    QUALIFY row_number() OVER (PARTITION BY report_id, edited_at ORDER BY edit_id DESC) = 1
),
changes AS (
    SELECT * FROM counted
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY report_id ORDER BY edited_at)
)
SELECT
    report_id, edited_at AS valid_from,
    lead(edited_at) OVER (PARTITION BY report_id ORDER BY edited_at) AS valid_to,
    street1, lat1, lng1, city1, street2, lat2, lng2, city2
FROM changes
QUALIFY NOT removed
