WITH segments AS (
    SELECT run_name, model, cell_type, lag(fpr, 1, 0) OVER c AS x0, lag(tpr, 1, 0) OVER c AS y0, fpr AS x1, tpr AS y1
    FROM threshold_curves JOIN model_leaderboard USING (run_name, model) WHERE f1_rank <= 3
    WINDOW c AS (PARTITION BY run_name, model, cell_type ORDER BY point_no)
), heights AS (
    SELECT run_name, model, cell_type, fpr, max(IF(x0 = x1, y1, y0 + (y1 - y0) * (fpr - x0) / (x1 - x0))) AS height
    FROM (SELECT DISTINCT run_name, model, unnest([x0, x1]) AS fpr FROM segments) JOIN segments USING (run_name, model)
    WHERE fpr BETWEEN x0 AND x1 GROUP BY ALL
)
SELECT run_name, model, row_number() OVER (PARTITION BY run_name, model ORDER BY fpr) AS point_no, fpr, avg(height) AS mean_tpr
FROM heights GROUP BY run_name, model, fpr
