SELECT b.dataset, cell_id, count(gene) AS n_genes,
    coalesce(sum(umi_count), 0)::BIGINT AS total_counts,
    coalesce(sum(umi_count) FILTER (starts_with(gene, 'MT-')), 0)::BIGINT AS total_counts_mt,
    100 * total_counts_mt / nullif(total_counts, 0) AS pct_counts_mt
FROM barcodes b LEFT JOIN count_matrix USING (cell_id)
GROUP BY b.dataset, cell_id
