WITH voters AS (SELECT * FROM nearest_training_cells WHERE place <= 15)
SELECT study, cell_id, predicted_label, confidence
FROM atlas_cells LEFT JOIN ({weighted_vote}) USING (cell_id) WHERE study <> 'anchor'
