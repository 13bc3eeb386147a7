SELECT dataset, cell_id, gene, umi_count, ln(1 + 10000 * umi_count / sum(umi_count) OVER (PARTITION BY cell_id)) AS log_value
FROM count_matrix JOIN kept_cells USING (dataset, cell_id) JOIN filter_genes USING (dataset, gene)
