WITH stages AS (
    SELECT run_name, model, avg((true_label = predicted_label)::INT) FILTER (stage = 'train') AS train_accuracy,
        avg((true_label = predicted_label)::INT) FILTER (stage = 'test') AS test_accuracy
    FROM valid_scores GROUP BY ALL
), folds AS (
    SELECT run_name, model, fold, avg((true_label = predicted_label)::INT) AS accuracy
    FROM valid_scores WHERE stage = 'cv' AND fold IS NOT NULL GROUP BY ALL
)
SELECT run_name, model, count(fold)::INT AS n_folds, avg(accuracy) AS cv_mean, stddev_pop(accuracy) AS cv_std,
    train_accuracy, test_accuracy, train_accuracy - test_accuracy AS overfit_gap,
    (row_number() OVER (PARTITION BY run_name ORDER BY test_accuracy DESC, model))::INT AS accuracy_rank
FROM stages LEFT JOIN folds USING (run_name, model)
WHERE test_accuracy IS NOT NULL GROUP BY run_name, model, train_accuracy, test_accuracy
