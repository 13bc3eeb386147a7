SELECT run_name, model, scored_at::DATE AS scored_on, count(*) AS n_scored,
    count(*) FILTER (true_label IS NOT NULL AND predicted_label IS NOT NULL) AS n_labeled,
    count(*) FILTER (true_label = predicted_label) AS n_correct, n_correct / nullif(n_labeled, 0) AS accuracy
FROM (SELECT DISTINCT * FROM model_scores WHERE stage = 'test') GROUP BY run_name, model, scored_on
