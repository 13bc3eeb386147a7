SELECT study, predicted_label, count(*) AS n_cells, 100 * count(*) / sum(count(*)) OVER (PARTITION BY study) AS pct_cells,
    avg(confidence) AS mean_confidence, count(*) FILTER (cell_type IN (SELECT cell_type FROM training_cells)) AS n_judged,
    count(*) FILTER (cell_type = predicted_label) AS n_correct
FROM classify_naive_bayes JOIN atlas_cells USING (study, cell_id) GROUP BY study, predicted_label
