SELECT * FROM usable_cells WHERE study = 'anchor' AND cell_type NOT IN ('filtered', 'Unknown')
