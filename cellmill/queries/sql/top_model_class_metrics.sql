SELECT c.*, f1_rank FROM per_class_metrics c JOIN model_leaderboard USING (run_name, model) WHERE f1_rank <= 3
