WITH votes AS (
    SELECT study, cell_id, label, count(*) AS n_votes, count(*) FILTER (place <= 10) AS n_close
    FROM nearest_training_cells GROUP BY ALL
), winners AS (
    SELECT study, cell_id, label AS predicted_label, n_close / sum(n_close) OVER (PARTITION BY cell_id) AS confidence
    FROM votes QUALIFY row_number() OVER (PARTITION BY cell_id ORDER BY n_votes DESC, label) = 1
)
SELECT *, count(*) OVER (PARTITION BY study, predicted_label) / count(*) OVER (PARTITION BY study) AS label_share FROM winners
