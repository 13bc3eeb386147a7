SELECT study, cell_id, cell_type, list_transform(components, lambda x: IF(isfinite(x), x::DOUBLE, 0)) AS vector
FROM atlas_cells WHERE len(components) = 50
