"""Analysis steps, implemented as transformations of DataFrames and cell matrices."""
