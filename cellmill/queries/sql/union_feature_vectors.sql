WITH scaled AS (
    SELECT dataset, cell_id, cell_type, gene_index, (log_value - avg(log_value) OVER g)
        / IF(min(log_value) OVER g < max(log_value) OVER g, stddev_samp(log_value) OVER g, 1) AS z
    FROM dense_matrix JOIN union_variable_genes USING (gene)
    WHERE cell_type <> 'Unknown' AND dataset IN (SELECT dataset FROM variable_genes_top)
    WINDOW g AS (PARTITION BY dataset, gene)
)
SELECT dataset, cell_id, cell_type, list(least(10, greatest(-10, z)) ORDER BY gene_index) AS feature_vector
FROM scaled GROUP BY ALL
