SELECT DISTINCT run_name, true_label AS cell_type FROM model_scores WHERE stage = 'train' AND true_label IS NOT NULL
