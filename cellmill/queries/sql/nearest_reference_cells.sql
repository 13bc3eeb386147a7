WITH distances AS (
    SELECT q.study, q.cell_id, r.cell_id AS neighbor_id, r.cell_type, list_distance(q.vector, r.vector) AS distance
    FROM usable_cells q JOIN usable_cells r ON q.study <> 'anchor' AND r.study = 'anchor'
)
SELECT study, cell_id, (row_number() OVER (PARTITION BY cell_id ORDER BY distance, neighbor_id))::INT AS neighbor_rank,
    neighbor_id, cell_type AS neighbor_type, distance
FROM distances QUALIFY neighbor_rank <= 15
