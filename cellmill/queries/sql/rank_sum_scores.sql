WITH ranked AS (
    SELECT dataset, cell_type, gene, count(*) OVER (PARTITION BY dataset, gene) AS n,
        rank() OVER (PARTITION BY dataset, gene ORDER BY umi_count)
            + (count(*) OVER (PARTITION BY dataset, gene, umi_count) - 1) / 2 AS mean_rank
    FROM dense_matrix
)
SELECT dataset, cell_type, gene, count(*) AS n_cells, sum(mean_rank) AS rank_sum,
    IF(n_cells = n, 0, (rank_sum - n_cells * (n + 1) / 2) / sqrt(n_cells * (n - n_cells) * (n + 1) / 12)) AS z
FROM ranked GROUP BY dataset, cell_type, gene, n
