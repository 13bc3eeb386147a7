WITH measures AS (
    SELECT run_name, model, weighted_avg("precision", support) AS "precision", weighted_avg(recall, support) AS recall,
        weighted_avg(f1_score, support) AS f1_score, weighted_avg(specificity, support) AS specificity
    FROM per_class_metrics GROUP BY run_name, model
), areas AS (
    SELECT run_name, model, weighted_avg(roc_auc, n_positive) AS roc_auc, weighted_avg(pr_auc, n_positive) AS pr_auc
    FROM per_class_auc GROUP BY run_name, model
)
SELECT run_name, model, (row_number() OVER (PARTITION BY run_name ORDER BY round(f1_score, 9) DESC, model))::INT AS f1_rank,
    cv_mean, cv_std, train_accuracy, test_accuracy, "precision", recall, f1_score, specificity,
    coalesce(roc_auc, 0) AS roc_auc, coalesce(pr_auc, 0) AS pr_auc
FROM overfit_report JOIN measures USING (run_name, model) LEFT JOIN areas USING (run_name, model)
