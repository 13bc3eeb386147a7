"""Tables updated incrementally from streams of matrix entries, annotations, cells and scores.

Late data is never dropped: additional counts or a revised label may arrive months after the original.
There are therefore no watermarks, and state grows with the number of keys; use Spark's RocksDB state
store for large state.
"""
