WITH measured AS (
    SELECT dataset, 'n_genes' AS metric, n_genes::DOUBLE AS x FROM cell_qc_metrics
    UNION ALL SELECT dataset, 'total_counts', total_counts FROM cell_qc_metrics
    UNION ALL SELECT dataset, 'detection_rate', detection_rate FROM gene_qc_metrics
    UNION ALL SELECT dataset, 'pct_counts_mt', pct_counts_mt FROM cell_qc_metrics JOIN kept_cells USING (dataset, cell_id)
), bins AS (
    SELECT dataset, metric, unnest(range(50))::INT AS bin,
        min(x) - IF(min(x) = max(x), 0.5, 0) AS lo, max(x) + IF(min(x) = max(x), 0.5, 0) AS hi
    FROM measured GROUP BY dataset, metric
)
SELECT dataset, metric, bin, lo + bin * (hi - lo) / 50 AS bin_low, lo + (bin + 1) * (hi - lo) / 50 AS bin_high,
    count(*) FILTER (bin = least(49, floor(50 * (x - lo) / (hi - lo) + 1e-9))) AS n_values
FROM bins JOIN measured USING (dataset, metric)
GROUP BY ALL
