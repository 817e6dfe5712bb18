SELECT
    line_no, line, len(texts) AS n_fields, texts[1] AS report_id,
    texts[2] AS street1, numbers[3] AS lat1, numbers[4] AS lng1, texts[5] AS city1,
    texts[6] AS street2, numbers[7] AS lat2, numbers[8] AS lng2, texts[9] AS city2
FROM (SELECT *, {{fields}} FROM segment_lines)
