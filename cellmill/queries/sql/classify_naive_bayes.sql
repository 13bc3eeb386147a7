WITH trained AS (
    SELECT cell_type, unnest(vector) AS x, generate_subscripts(vector, 1) AS component FROM training_cells
), smoothing AS (
    SELECT 1e-9 * coalesce(nullif(max(spread), 0), 1) AS extra FROM (SELECT var_pop(x) AS spread FROM trained GROUP BY component)
), densities AS (
    SELECT cell_type, component, count(*) AS n, avg(x) AS mean, var_pop(x) + (SELECT extra FROM smoothing) AS spread
    FROM trained GROUP BY cell_type, component
), likelihoods AS (
    SELECT study, cell_id, cell_type, ln(n) - sum(ln(spread) + (x - mean) ^ 2 / spread) / 2 AS score
    FROM (SELECT study, cell_id, unnest(vector) AS x, generate_subscripts(vector, 1) AS component FROM usable_cells)
    JOIN densities USING (component)
    WHERE study <> 'anchor' GROUP BY study, cell_id, cell_type, n
)
SELECT study, cell_id, first(cell_type ORDER BY score DESC, cell_type) AS predicted_label, 1 / sum(exp(score - best)) AS confidence
FROM (SELECT *, max(score) OVER (PARTITION BY cell_id) AS best FROM likelihoods) GROUP BY ALL
