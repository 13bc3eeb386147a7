SELECT dataset, cell_id, cell_type, coalesce(common_label, 'Other') AS common_label, source_label IS NOT NULL AS is_mapped
FROM expert_cell_labels LEFT JOIN label_map ON source_label = cell_type
WHERE cell_type <> 'filtered'
