WITH everywhere AS (
    SELECT gene FROM filter_genes WHERE dataset IN (SELECT dataset FROM variable_genes_top)
    GROUP BY gene HAVING count(*) >= 2 AND count(*) = (SELECT count(DISTINCT dataset) FROM variable_genes_top)
)
SELECT gene, (row_number() OVER (ORDER BY gene) - 1)::INT AS gene_index, count(*)::INT AS n_datasets_variable,
    list(dataset ORDER BY dataset) AS variable_in
FROM variable_genes_top JOIN everywhere USING (gene) GROUP BY gene
