SELECT dataset, cell_id, cell_type, CASE
    WHEN n_genes < 200 THEN 'few_genes'
    WHEN 5 * total_counts_mt >= total_counts THEN 'high_mito'
    WHEN cell_type IS NULL OR cell_type = 'filtered' THEN 'no_label'
    ELSE 'kept' END AS verdict
FROM cell_qc_metrics LEFT JOIN expert_cell_labels USING (dataset, cell_id)
