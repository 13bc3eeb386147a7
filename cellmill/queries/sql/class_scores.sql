SELECT run_name, model, cell_type, true_label = cell_type AS is_positive, coalesce(list_max(
    [s.probability FOR s IN scores IF s.cell_type = c.cell_type AND isfinite(s.probability)]), 0) AS score
FROM valid_scores JOIN run_classes c USING (run_name)
WHERE stage = 'test' AND scores IS NOT NULL
QUALIFY count(DISTINCT is_positive) OVER (PARTITION BY run_name, model, cell_type) = 2
