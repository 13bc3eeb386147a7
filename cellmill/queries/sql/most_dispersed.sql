-- Rule on dispersions(dataset, gene, dispersion_norm).
SELECT * FROM dispersions JOIN (
    SELECT dataset, list_min(max(dispersion_norm, 2000)) AS threshold FROM dispersions GROUP BY dataset
) USING (dataset)
WHERE round(coalesce(dispersion_norm, 0), 9) >= round(threshold, 9)
