WITH symbols AS (
    SELECT dataset AS scope, feature_idx AS position, symbol, feature_id
    FROM features
    WHERE feature_type = 'Gene Expression'
       OR dataset NOT IN (SELECT dataset FROM features WHERE feature_type = 'Gene Expression')
)
SELECT scope AS dataset, gene, position AS feature_idx, feature_id, starts_with(gene, 'MT-') AS is_mito
FROM ({unique_names})
