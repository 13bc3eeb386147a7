WITH sizes AS (
    SELECT delivery, numbers AS stated FROM delivered_lines WHERE kind = 'matrix' AND position = 1
), facts AS (
    SELECT delivery, stated, count(DISTINCT file) AS n_files,
        count(*) FILTER (kind = 'features') AS n_features,
        count(*) FILTER (kind = 'barcodes') AS n_cells,
        count(*) FILTER (kind = 'matrix' AND position > 1) AS n_entries,
        bool_or(kind = 'matrix' AND numbers IS NULL OR kind = 'features' AND NOT contains(content, chr(9))) AS is_bad,
        bool_or(kind = 'matrix' AND position > 1
                AND NOT (numbers[1] BETWEEN 1 AND stated[1] AND numbers[2] BETWEEN 1 AND stated[2])) AS strays
    FROM (SELECT DISTINCT delivery FROM matrix_file_lines)
    LEFT JOIN delivered_lines USING (delivery) LEFT JOIN sizes USING (delivery)
    GROUP BY ALL
)
SELECT delivery, CASE
        WHEN n_files < 3 THEN 'missing_file'
        WHEN is_bad OR stated IS NULL THEN 'malformed'
        WHEN stated <> [n_features, n_cells, n_entries] THEN 'size_mismatch'
        WHEN strays THEN 'out_of_range'
        ELSE 'ok' END AS status,
    n_features, n_cells, n_entries
FROM facts
