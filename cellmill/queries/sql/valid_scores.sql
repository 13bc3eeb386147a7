SELECT DISTINCT s.* FROM model_scores s
JOIN run_classes t ON t.run_name = s.run_name AND t.cell_type = true_label
JOIN run_classes p ON p.run_name = s.run_name AND p.cell_type = predicted_label
