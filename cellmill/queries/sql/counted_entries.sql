SELECT dataset, cell_id, gene, umi_count, delivered_at
FROM matrix_entries
JOIN barcodes USING (library_id, cell_idx)
JOIN gene_catalog USING (dataset, feature_idx)
WHERE umi_count > 0
