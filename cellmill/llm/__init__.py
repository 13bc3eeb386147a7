"""Operators that turn a text corpus into training data for language models.

They take DataFrames with the columns `doc_id` and `text` (`url` for the URL filter; `vec_id` and `embedding`
for clustering). Unless documented otherwise, they return every input row with result columns added. Other
columns pass through, and an input column with the same name as a result column is overwritten.

Nothing else in the library depends on this package.
"""
