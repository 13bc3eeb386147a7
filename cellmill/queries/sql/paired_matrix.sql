-- For each other dataset, the query: its cells and the reference's over the genes that both keep.
WITH shared AS (
    SELECT dataset AS query, gene, count(*) OVER (PARTITION BY dataset) AS n_shared FROM filter_genes
    WHERE dataset <> 'blood_core' AND gene IN (SELECT gene FROM filter_genes WHERE dataset = 'blood_core')
)
SELECT * FROM dense_matrix JOIN shared USING (gene) WHERE dataset IN (query, 'blood_core')
