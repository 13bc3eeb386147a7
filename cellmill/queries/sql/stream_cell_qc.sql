SELECT dataset, cell_id, n_genes, total_counts, pct_counts_mt, n_genes >= 200 AND pct_counts_mt < 20 AS passes_qc
FROM cell_qc_metrics WHERE n_genes > 0
