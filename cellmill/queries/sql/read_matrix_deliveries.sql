WITH lines AS (
    SELECT *, string_split(content, chr(9)) AS fields FROM delivered_lines
    WHERE delivery IN (SELECT delivery FROM validate_matrix_deliveries WHERE status = 'ok')
), symbols AS (
    SELECT delivery AS scope, position, fields[2] AS symbol FROM lines WHERE kind = 'features'
    QUALIFY fields[3] = 'Gene Expression'
         OR count(*) FILTER (fields[3] = 'Gene Expression') OVER (PARTITION BY delivery) = 0
)
SELECT e.delivery, c.position AS cell_idx, c.fields[1] AS barcode, gene, sum(e.numbers[3])::BIGINT AS umi_count
FROM lines e
JOIN lines c ON c.delivery = e.delivery AND c.kind = 'barcodes' AND c.position = e.numbers[2]
JOIN ({unique_names}) g ON g.scope = e.delivery AND g.position = e.numbers[1]
WHERE e.kind = 'matrix' AND e.position > 1
GROUP BY ALL HAVING umi_count > 0
