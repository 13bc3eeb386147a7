WITH points AS (
    SELECT study, cell_id, vector[:40] AS vector FROM usable_cells
), distances AS (
    SELECT a.study, a.cell_id, b.cell_id AS neighbor_id, list_distance(a.vector, b.vector) AS distance
    FROM points a JOIN points b ON a.study = b.study AND a.cell_id <> b.cell_id
), links AS (
    SELECT *, (row_number() OVER (PARTITION BY cell_id ORDER BY distance, neighbor_id))::INT AS neighbor_rank
    FROM distances QUALIFY neighbor_rank <= 9
)
SELECT study, cell_id, neighbor_rank, neighbor_id, distance,
    EXISTS (SELECT 1 FROM links back WHERE back.cell_id = l.neighbor_id AND back.neighbor_id = l.cell_id) AS is_mutual
FROM links l
