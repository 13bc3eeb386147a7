WITH readings AS (
    SELECT o.dataset, c.dataset = 'blood_core' AS is_reference, cell_id,
        IF(needs_harmonizing, common_label, cell_type) AS class_label
    FROM label_overlap o JOIN kept_cells c ON c.dataset IN (o.dataset, 'blood_core')
    WHERE cell_type <> 'Unknown'
), numbered AS (
    SELECT DISTINCT dataset, class_label, (dense_rank() OVER (PARTITION BY dataset ORDER BY class_label) - 1)::INT AS class_index
    FROM readings WHERE is_reference
)
SELECT dataset, cell_id, class_label, class_index FROM readings JOIN numbered USING (dataset, class_label) WHERE NOT is_reference
