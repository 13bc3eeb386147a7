-- Rule on sides(query, dataset, cell_id, label, gene, amount).
WITH scaling AS (
    SELECT query, gene, avg(amount) AS mean, IF(min(amount) < max(amount), stddev_pop(amount), 1) AS std
    FROM sides WHERE dataset <> query GROUP BY ALL
), points AS (
    SELECT query, dataset, cell_id, label, list((amount - mean) / std ORDER BY gene) AS vector
    FROM sides JOIN scaling USING (query, gene) GROUP BY ALL
), distances AS (
    SELECT q.cell_id, r.cell_id AS voter, r.label, list_distance(q.vector, r.vector) AS distance
    FROM points q JOIN points r ON q.query = r.query AND q.dataset = q.query AND r.dataset <> r.query
), voters AS (
    SELECT * FROM distances QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY distance, voter) <= 15
)
SELECT dataset, cell_id, label AS true_label, predicted_label, confidence FROM points JOIN ({weighted_vote}) USING (cell_id)
