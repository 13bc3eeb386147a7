SELECT run_name, model, accuracy_rank, true_label, predicted_label, n_cells,
    n_cells / nullif(sum(n_cells) OVER (PARTITION BY run_name, model, true_label), 0) AS row_share
FROM confusion_matrices JOIN overfit_report USING (run_name, model)
JOIN per_class_metrics t USING (run_name, model) JOIN per_class_metrics p USING (run_name, model)
WHERE accuracy_rank <= 3 AND t.cell_type = true_label AND t.support > 0 AND p.cell_type = predicted_label AND p.support > 0
