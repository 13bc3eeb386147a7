WITH stored_values AS (
    SELECT dataset, 'full' AS variant, log_value AS amount FROM log_normalize
    UNION ALL SELECT dataset, 'hvg', z FROM scale_expression
), stored_genes AS (
    SELECT dataset, 'full' AS variant FROM filter_genes UNION ALL SELECT dataset, 'hvg' FROM variable_genes_top
), variants AS (
    SELECT dataset, unnest(['full', 'hvg']) AS variant, count(*) AS n_cells, count(DISTINCT cell_type) AS n_cell_types
    FROM kept_cells GROUP BY dataset
)
SELECT dataset, variant, n_cells, coalesce(n_genes, 0) AS n_genes, n_cell_types,
    coalesce(n_detected, 0) AS n_detected, coalesce(value_sum, 0) AS value_sum
FROM variants
LEFT JOIN (SELECT dataset, variant, count(*) AS n_genes FROM stored_genes GROUP BY ALL) USING (dataset, variant)
LEFT JOIN (
    SELECT dataset, variant, count(*) AS n_detected, sum(amount) AS value_sum FROM stored_values GROUP BY ALL
) USING (dataset, variant)
