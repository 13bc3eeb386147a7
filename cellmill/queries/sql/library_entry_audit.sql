WITH fates AS (
    SELECT library_id, cell_id, gene, umi_count, CASE
        WHEN cell_id IS NULL THEN 'no_cell' WHEN symbol IS NULL THEN 'no_feature' WHEN gene IS NULL THEN 'not_gene'
        WHEN umi_count > 0 THEN 'used' ELSE 'no_count' END AS fate
    FROM matrix_entries
    LEFT JOIN barcodes USING (library_id, cell_idx)
    LEFT JOIN features USING (dataset, feature_idx)
    LEFT JOIN gene_catalog USING (dataset, feature_idx)
)
SELECT library_id, count(*) AS n_entries, count(*) FILTER (fate = 'no_cell') AS n_no_cell,
    count(*) FILTER (fate = 'no_feature') AS n_no_feature, count(*) FILTER (fate = 'not_gene') AS n_not_gene,
    count(*) FILTER (fate = 'no_count') AS n_no_count, count(*) FILTER (fate = 'used') AS n_used,
    count(DISTINCT (cell_id, gene)) FILTER (fate = 'used') AS n_pairs,
    coalesce(sum(umi_count) FILTER (fate = 'used'), 0)::BIGINT AS total_counts
FROM fates GROUP BY library_id
