WITH contests AS (
    SELECT run_name, model, cell_type, avg((1 + sign(p.score - n.score)) / 2) AS roc_auc
    FROM class_scores p JOIN class_scores n USING (run_name, model, cell_type)
    WHERE p.is_positive AND NOT n.is_positive GROUP BY ALL
), gains AS (
    SELECT *, tpr - lag(tpr, 1, 0) OVER (PARTITION BY run_name, model, cell_type ORDER BY point_no) AS gain FROM threshold_curves
)
SELECT run_name, model, cell_type, max(true_positives) AS n_positive, max(false_positives) AS n_negative, roc_auc,
    sum(gain * "precision") AS pr_auc
FROM gains JOIN contests USING (run_name, model, cell_type) GROUP BY ALL
