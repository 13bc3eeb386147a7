SELECT dataset, (row_number() OVER (PARTITION BY dataset ORDER BY total_counts DESC, gene))::INT AS gene_rank,
    gene, total_counts, 100 * total_counts / sum(total_counts) OVER (PARTITION BY dataset) AS pct_of_counts
FROM gene_qc_metrics WHERE total_counts > 0
QUALIFY gene_rank <= 20
