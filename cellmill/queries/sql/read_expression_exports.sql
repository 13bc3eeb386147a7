SELECT dataset, barcode, gene, sum(amount) AS umi_count FROM exported_values GROUP BY ALL HAVING umi_count > 0
