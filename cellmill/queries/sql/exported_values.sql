-- Every value of every cell column in the accepted export lines, zeros included.
WITH lines AS (
    SELECT DISTINCT [dataset, path] AS scope, line_no, string_split(replace(content, '"', ''), ',') AS fields
    FROM expression_lines WHERE content <> ''
), headers AS (
    SELECT scope, min(line_no) AS header_line, arg_min(fields, line_no) AS header FROM lines GROUP BY scope
), symbols AS (
    SELECT scope, line_no AS position, fields, header, list_position(header, 'gene_id') AS gene_column,
        fields[gene_column] AS symbol
    FROM lines JOIN headers USING (scope)
    WHERE line_no > header_line AND len(fields) = len(header) AND list_contains(header, 'gene_id')
), spread AS (
    SELECT scope, gene, gene_column, unnest(header) AS barcode, unnest(fields) AS field,
        generate_subscripts(fields, 1) AS place
    FROM ({unique_names})
)
SELECT scope[1] AS dataset, barcode, gene, coalesce(TRY_CAST(field AS DOUBLE), 0) AS amount
FROM spread WHERE place <> gene_column
QUALIFY bool_and(regexp_full_match(field, '|NA|[0-9]+(\.[0-9]+)?')) OVER (PARTITION BY scope, place)
