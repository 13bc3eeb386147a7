-- Rule on voters(cell_id, label, distance).
WITH ballots AS (
    SELECT *, IF(min(distance) OVER (PARTITION BY cell_id) = 0, (distance = 0)::INT, 1 / distance) AS weight FROM voters
)
SELECT cell_id, first(label ORDER BY weight DESC, label) AS predicted_label, max(weight) / sum(weight) AS confidence
FROM (SELECT cell_id, label, sum(weight) AS weight FROM ballots GROUP BY ALL) GROUP BY cell_id
