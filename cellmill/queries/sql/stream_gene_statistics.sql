SELECT dataset, gene, count(umi_count) AS n_cells, sum(umi_count)::BIGINT AS total_counts,
    avg(coalesce(umi_count, 0)) AS mean_count, stddev_pop(coalesce(umi_count, 0)) AS std_count
FROM (SELECT DISTINCT dataset, cell_id FROM count_matrix)
JOIN (SELECT DISTINCT dataset, gene FROM count_matrix) USING (dataset)
LEFT JOIN count_matrix USING (dataset, cell_id, gene)
GROUP BY ALL
