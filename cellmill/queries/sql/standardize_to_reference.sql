WITH scaling AS (
    SELECT gene, avg(umi_count) AS mean, IF(min(umi_count) < max(umi_count), stddev_pop(umi_count), 1) AS std
    FROM dense_matrix WHERE dataset = 'blood_core' GROUP BY gene
)
SELECT dataset, cell_id, gene, (umi_count - mean) / std AS z, -mean / std AS zero_z
FROM log_normalize JOIN scaling USING (gene) WHERE dataset <> 'blood_core'
