SELECT dataset, gene, count(*) AS n_cells
FROM count_matrix JOIN cell_qc_metrics USING (dataset, cell_id)
WHERE n_genes >= 200 GROUP BY ALL HAVING n_cells >= 3
