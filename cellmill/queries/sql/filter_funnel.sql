WITH steps AS (
    SELECT *, unnest(range(6))::INT AS step_no FROM filter_cells
), remaining AS (
    SELECT dataset, step_no, count(*) FILTER (step_no < CASE
        WHEN verdict = 'few_genes' THEN 1 WHEN verdict = 'high_mito' THEN 3 WHEN verdict = 'no_label' THEN 4
        WHEN cell_type = 'Unknown' THEN 5 ELSE 6 END) AS n_cells
    FROM steps GROUP BY ALL
)
SELECT dataset, step_no, ['loaded', 'min_genes', 'min_cells', 'mito', 'labeled', 'known'][step_no + 1] AS step, n_cells,
    IF(step_no < 2, (SELECT count(*) FROM gene_catalog g WHERE g.dataset = r.dataset),
                    (SELECT count(*) FROM filter_genes g WHERE g.dataset = r.dataset)) AS n_genes,
    coalesce(100 - 100 * n_cells / nullif(lag(n_cells) OVER (PARTITION BY dataset ORDER BY step_no), 0), 0) AS pct_cells_removed
FROM remaining r
