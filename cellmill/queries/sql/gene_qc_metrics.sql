SELECT dataset, gene, count(cell_id) AS n_cells, coalesce(sum(umi_count), 0)::BIGINT AS total_counts,
    total_counts / n AS mean_counts, n_cells / n AS detection_rate, 100 * (n - n_cells) / n AS pct_dropout
FROM gene_catalog
JOIN (SELECT dataset, count(*) AS n FROM barcodes GROUP BY dataset) USING (dataset)
LEFT JOIN count_matrix USING (dataset, gene)
GROUP BY dataset, gene, n
