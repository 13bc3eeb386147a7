SELECT dataset, barcode, annotation_id, annotation, annotated_at FROM current_annotations
