SELECT dataset, cell_id, count(*) AS n_genes, sum(total)::BIGINT AS total_counts,
    count(*) FILTER (n_months > 1) AS n_genes_updated, max(latest) AS last_delivered_at
FROM (
    SELECT dataset, cell_id, gene, sum(umi_count) AS total, max(delivered_at) AS latest,
        count(DISTINCT date_trunc('month', delivered_at)) AS n_months
    FROM counted_entries GROUP BY ALL
) GROUP BY ALL
