WITH known AS (SELECT * FROM kept_cells WHERE cell_type <> 'Unknown'),
own AS (SELECT * FROM known WHERE dataset = 'blood_core'),
counted AS (
    SELECT dataset, (SELECT count(DISTINCT cell_type) FROM own) AS n_reference_labels, count(DISTINCT cell_type) AS n_labels,
        count(DISTINCT cell_type) FILTER (cell_type IN (SELECT cell_type FROM own)) AS n_shared,
        count(DISTINCT common_label) FILTER (common_label IN (SELECT common_label FROM own)) AS n_shared_harmonized
    FROM known WHERE dataset <> 'blood_core' GROUP BY dataset
)
SELECT dataset, n_reference_labels, n_labels, n_shared,
    n_shared < least(n_reference_labels, n_labels) / 2 AS needs_harmonizing, n_shared_harmonized
FROM counted
