SELECT * FROM cell_annotations
QUALIFY row_number() OVER (PARTITION BY dataset, barcode ORDER BY annotated_at DESC, annotation_id DESC) = 1
