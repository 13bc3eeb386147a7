SELECT run_name, f1_rank, model, list(cell_type ORDER BY cell_type) AS cell_types,
    list(c.f1_score ORDER BY cell_type) AS f1_scores, list(c.specificity ORDER BY cell_type) AS specificities
FROM model_leaderboard JOIN per_class_metrics c USING (run_name, model) WHERE f1_rank <= 5 GROUP BY ALL
