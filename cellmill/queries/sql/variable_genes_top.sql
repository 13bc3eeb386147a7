WITH dispersions AS (SELECT * FROM gene_dispersion)
SELECT dataset, gene, log_mean, dispersion_norm FROM ({most_dispersed})
