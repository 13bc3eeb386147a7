WITH matrix AS (SELECT * FROM dense_matrix)
SELECT * FROM ({binned_dispersion})
