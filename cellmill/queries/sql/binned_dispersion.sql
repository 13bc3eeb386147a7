-- Rule on matrix(dataset, gene, log_value), zeros included.
WITH moments AS (
    SELECT dataset, gene, ln(1 + avg(exp(log_value) - 1)) AS log_mean,
        CASE WHEN min(log_value) < max(log_value)
             THEN ln(var_samp(exp(log_value) - 1) / avg(exp(log_value) - 1)) END AS log_dispersion
    FROM matrix GROUP BY dataset, gene HAVING count(*) >= 2
), binned AS (
    SELECT *, greatest(1, ceil(20 * ((log_mean - min(log_mean) OVER d)
                                     / nullif(max(log_mean) OVER d - min(log_mean) OVER d, 0))))::INT AS mean_bin
    FROM moments WINDOW d AS (PARTITION BY dataset)
)
SELECT *, CASE
    WHEN log_dispersion IS NULL THEN NULL
    WHEN count(log_dispersion) OVER b = 1 THEN 1
    WHEN stddev_samp(log_dispersion) OVER b >= 1e-9
        THEN (log_dispersion - avg(log_dispersion) OVER b) / stddev_samp(log_dispersion) OVER b END AS dispersion_norm
FROM binned WINDOW b AS (PARTITION BY dataset, mean_bin)
