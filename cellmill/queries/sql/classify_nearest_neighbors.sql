WITH shares AS (
    SELECT study, cell_id, cell_type, avg((label = cell_type)::INT) AS share
    FROM nearest_training_cells, (SELECT DISTINCT cell_type FROM training_cells)
    WHERE place <= 5 GROUP BY ALL
)
SELECT study, cell_id, first(cell_type ORDER BY share DESC, cell_type) AS predicted_label, max(share) AS confidence,
    list(share ORDER BY cell_type) AS probabilities
FROM shares GROUP BY ALL
