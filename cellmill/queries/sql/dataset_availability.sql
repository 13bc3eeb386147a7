SELECT dataset, approach, CASE approach
    WHEN 'not_annotated' THEN dataset IN (SELECT dataset FROM barcodes)
    WHEN 'annotated' THEN dataset IN (SELECT dataset FROM expression_lines)
    ELSE false END AS is_available
FROM datasets
