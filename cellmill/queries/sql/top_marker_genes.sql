SELECT dataset, cell_type, (row_number() OVER (PARTITION BY dataset, cell_type ORDER BY z DESC, gene))::INT AS marker_rank, gene, z
FROM rank_sum_scores QUALIFY marker_rank <= 20
