SELECT dataset, stage, cell_type, count(*) AS n_cells,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY dataset, stage) AS pct_cells
FROM (
    SELECT dataset, 'raw' AS stage, cell_type FROM expert_cell_labels WHERE cell_type IS NOT NULL
    UNION ALL SELECT dataset, 'kept', cell_type FROM kept_cells
) GROUP BY dataset, stage, cell_type
