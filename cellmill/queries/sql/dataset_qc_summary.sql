WITH staged_cells AS (
    SELECT 'raw' AS stage, * FROM cell_qc_metrics
    UNION ALL SELECT 'kept', * FROM cell_qc_metrics WHERE cell_id IN (SELECT cell_id FROM kept_cells)
), staged_genes AS (
    SELECT 'raw' AS stage, dataset, gene FROM gene_catalog UNION ALL SELECT 'kept', dataset, gene FROM filter_genes
), detected AS (
    SELECT dataset, stage, count(*) AS n_pairs
    FROM count_matrix JOIN staged_cells USING (dataset, cell_id) JOIN staged_genes USING (dataset, stage, gene)
    GROUP BY ALL
), gene_counts AS (
    SELECT dataset, stage, count(*) AS n, count(*) FILTER (starts_with(gene, 'MT-')) AS n_mito FROM staged_genes GROUP BY ALL
)
SELECT dataset, stage, count(*) AS n_cells, coalesce(n, 0) AS n_genes, coalesce(n_mito, 0) AS n_mito_genes,
    coalesce(n_pairs, 0) / (count(*) * n) AS density, median(c.n_genes)::DOUBLE AS median_genes,
    median(total_counts)::DOUBLE AS median_counts, median(pct_counts_mt) AS median_pct_mt, avg(pct_counts_mt) AS mean_pct_mt
FROM staged_cells c LEFT JOIN gene_counts USING (dataset, stage) LEFT JOIN detected USING (dataset, stage)
GROUP BY dataset, stage, n, n_mito, n_pairs
