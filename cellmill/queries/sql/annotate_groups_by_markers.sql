WITH best AS (
    SELECT *, score / sum(score) OVER (PARTITION BY dataset, cell_type) AS confidence
    FROM marker_subtype_scores JOIN marker_sets USING (subtype, main_type) WHERE score > 0
    QUALIFY row_number() OVER (PARTITION BY dataset, cell_type ORDER BY score DESC, subtype_ord) = 1
)
SELECT dataset, cell_type, count(*) AS n_cells, coalesce(subtype, 'Unknown') AS subtype, main_type,
    coalesce(score, 0) AS score, coalesce(confidence, 0) AS confidence
FROM kept_cells LEFT JOIN best USING (dataset, cell_type) GROUP BY ALL
