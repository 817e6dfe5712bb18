WITH mentions AS (
    SELECT 'street' AS scope, unnest([street1, street2]) AS name FROM segments
    UNION ALL
    SELECT 'city', unnest([city1, city2]) FROM segments
),
spellings AS (
    SELECT
        scope, name,
        trim(regexp_replace(lower(nfc_normalize(name)), '[ \t]+', ' ', 'g'), ' ') AS folded,
        count(*) AS n
    FROM mentions
    GROUP BY ALL
)
SELECT *, first(name) OVER (PARTITION BY scope, folded ORDER BY n DESC, name) AS preferred
FROM spellings
WHERE folded <> ''
QUALIFY count(*) OVER (PARTITION BY scope, folded) > 1
