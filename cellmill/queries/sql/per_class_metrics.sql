WITH outcomes AS (
    SELECT run_name, model, cell_type,
        count(*) FILTER (true_label = cell_type AND predicted_label = cell_type) AS tp,
        count(*) FILTER (true_label <> cell_type AND predicted_label = cell_type) AS fp,
        count(*) FILTER (true_label = cell_type AND predicted_label <> cell_type) AS fn,
        count(*) FILTER (true_label <> cell_type AND predicted_label <> cell_type) AS tn
    FROM valid_scores JOIN run_classes USING (run_name) WHERE stage = 'test' GROUP BY ALL
)
SELECT run_name, model, cell_type, tp + fn AS support, tp / greatest(1, tp + fp) AS "precision",
    tp / greatest(1, tp + fn) AS recall, 2 * tp / greatest(1, 2 * tp + fp + fn) AS f1_score,
    IF(tp + fp + fn = 0, 0, tn / greatest(1, tn + fp)) AS specificity
FROM outcomes
