SELECT dataset, cell_id, gene, sum(umi_count)::BIGINT AS umi_count FROM counted_entries GROUP BY ALL
