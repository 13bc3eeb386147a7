SELECT dataset, cell_id, cell_type, coalesce(common_label, 'Other') AS common_label
FROM filter_cells LEFT JOIN label_map ON source_label = cell_type
WHERE verdict = 'kept'
