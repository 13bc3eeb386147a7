WITH scaling AS (
    SELECT dataset, gene, avg(log_value) AS mean, IF(min(log_value) < max(log_value), stddev_samp(log_value), 1) AS std
    FROM dense_matrix JOIN variable_genes_top USING (dataset, gene) GROUP BY ALL
)
SELECT dataset, cell_id, gene, least(10, greatest(-10, (log_value - mean) / std)) AS z, greatest(-10, -mean / std) AS zero_z
FROM log_normalize JOIN scaling USING (dataset, gene)
