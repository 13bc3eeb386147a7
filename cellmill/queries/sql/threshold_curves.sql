WITH points AS (
    SELECT DISTINCT run_name, model, cell_type, dense_rank() OVER down AS point_no, score AS threshold,
        count(*) FILTER (is_positive) OVER down AS true_positives, count(*) FILTER (NOT is_positive) OVER down AS false_positives
    FROM class_scores WINDOW down AS (PARTITION BY run_name, model, cell_type ORDER BY score DESC)
)
SELECT *, true_positives / max(true_positives) OVER c AS tpr, false_positives / max(false_positives) OVER c AS fpr,
    true_positives / (true_positives + false_positives) AS "precision"
FROM points WINDOW c AS (PARTITION BY run_name, model, cell_type)
