WITH distances AS (
    SELECT q.study, q.cell_id, r.cell_id AS voter, r.cell_type AS label, list_distance(q.vector, r.vector) AS distance
    FROM usable_cells q JOIN training_cells r ON q.study <> r.study
)
SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY distance, voter) AS place FROM distances QUALIFY place <= 50
