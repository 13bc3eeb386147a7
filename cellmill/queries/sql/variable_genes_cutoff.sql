WITH matrix AS (
    SELECT dataset, gene, coalesce(ln(1 + 10000 * umi_count / sum(umi_count) OVER (PARTITION BY cell_id)), 0) AS log_value
    FROM cell_qc_metrics JOIN filter_genes USING (dataset) LEFT JOIN count_matrix USING (dataset, cell_id, gene)
    WHERE n_genes >= 200
)
SELECT dataset, gene, log_mean, dispersion_norm FROM ({binned_dispersion})
WHERE log_mean > 0.0125 AND log_mean < 3 AND dispersion_norm > 0.5
