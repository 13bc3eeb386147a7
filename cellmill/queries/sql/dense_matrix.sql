-- Every pair of kept cell and kept gene.
SELECT dataset, cell_id, cell_type, common_label, gene, coalesce(umi_count, 0) AS umi_count, coalesce(log_value, 0) AS log_value
FROM kept_cells JOIN filter_genes USING (dataset) LEFT JOIN log_normalize USING (dataset, cell_id, gene)
