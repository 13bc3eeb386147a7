WITH tested AS (
    SELECT DISTINCT *, list_max([s.probability FOR s IN scores IF isfinite(s.probability)]) AS confidence
    FROM model_scores WHERE stage = 'test'
), seen AS (
    SELECT DISTINCT run_name, model, unnest([true_label, predicted_label]) AS cell_type FROM tested
)
SELECT run_name, model, cell_type, count(*) FILTER (true_label = cell_type) AS n_true,
    count(*) FILTER (predicted_label = cell_type) AS n_predicted,
    n_predicted / nullif(count(predicted_label), 0) AS predicted_share,
    avg(confidence) FILTER (predicted_label = cell_type) AS mean_confidence
FROM tested JOIN seen USING (run_name, model) WHERE cell_type IS NOT NULL GROUP BY run_name, model, cell_type
