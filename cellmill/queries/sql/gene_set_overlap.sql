SELECT dataset, count(*) AS n_genes, count(v.gene) AS n_variable,
    (SELECT count(DISTINCT gene) FROM variable_genes_top) AS n_any_variable,
    count(*) FILTER (k.gene IN (SELECT gene FROM variable_genes_top)) AS n_covered,
    count(*) FILTER (k.gene IN (SELECT gene FROM filter_genes WHERE dataset = 'blood_core')) AS n_shared,
    count(*) FILTER (v.gene IN (SELECT gene FROM variable_genes_top WHERE dataset = 'blood_core')) AS n_shared_variable,
    CASE WHEN n_shared < 100 THEN 'too_few' WHEN n_shared < 1000 THEN 'warn' ELSE 'ok' END AS transfer_check,
    CASE WHEN n_shared_variable < 50 THEN 'too_few' WHEN n_shared_variable < 100 THEN 'warn' ELSE 'ok' END AS fallback_check
FROM filter_genes k LEFT JOIN variable_genes_top v USING (dataset, gene)
GROUP BY dataset HAVING n_variable > 0
