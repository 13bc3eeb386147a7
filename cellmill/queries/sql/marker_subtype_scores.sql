WITH weighed AS (
    SELECT *, len(list_filter(markers, lambda marker: marker = gene)) AS n_matches
    FROM top_marker_genes, marker_sets WHERE marker_rank <= 10
)
SELECT dataset, cell_type, subtype, main_type, sum(n_matches * (12 - marker_rank)) / 10 AS score,
    coalesce(list(gene ORDER BY marker_rank) FILTER (n_matches > 0), []) AS matched_genes
FROM weighed GROUP BY ALL
