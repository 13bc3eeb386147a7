SELECT run_name, model, t.cell_type AS true_label, p.cell_type AS predicted_label,
    count(*) FILTER (s.true_label = t.cell_type AND s.predicted_label = p.cell_type) AS n_cells,
    n_cells / nullif(count(*) FILTER (s.true_label = t.cell_type), 0) AS row_share
FROM valid_scores s JOIN run_classes t USING (run_name) JOIN run_classes p USING (run_name)
WHERE stage = 'test' GROUP BY run_name, model, t.cell_type, p.cell_type
