-- Each row of `pairs` under its street, and again under its city.
SELECT 'street' AS scope, street1 AS name, * FROM pairs WHERE street1 = street2
UNION ALL
SELECT 'city', city1, * FROM pairs WHERE city1 = city2
