SELECT dataset, cell_id, barcode, annotation AS cell_type FROM barcodes JOIN current_annotations USING (dataset, barcode)
