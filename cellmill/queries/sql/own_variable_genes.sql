WITH deep AS (
    SELECT * FROM dense_matrix QUALIFY count(*) FILTER (umi_count > 0) OVER (PARTITION BY cell_id) >= 200
), matrix AS (
    SELECT * FROM deep
    QUALIFY count(*) FILTER (umi_count > 0) OVER (PARTITION BY dataset, gene) >= 3 AND cell_type <> 'Unknown'
), dispersions AS ({binned_dispersion})
SELECT dataset, gene, count(*) AS n_cells, dispersion_norm, avg(log_value) AS mean_log,
    IF(min(log_value) < max(log_value), stddev_samp(log_value), 1) AS std_log
FROM matrix JOIN ({most_dispersed}) USING (dataset, gene)
GROUP BY ALL
