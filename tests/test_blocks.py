"""Tests for fitting models by aggregating per-block sums."""

import numpy as np

from cellmill.operators import blocks


def test_large_blocks_are_read_one_per_batch(spark, monkeypatch):
    original_unpacked = blocks._unpacked

    def assert_single_row_batches(batches):
        for batch in batches:
            assert len(batch) == 1
            yield batch

    def to_block(_, block_pdf):
        return block_pdf["draw"].to_numpy(), np.zeros(600_000)

    def fit():
        return (yield lambda draws, padding: (len(draws),))

    monkeypatch.setattr(
        blocks,
        "_unpacked",
        lambda batches: original_unpacked(assert_single_row_batches(batches)),
    )
    df = spark.range(200).selectExpr("'all' AS key", "id AS draw")
    fitted = blocks.fit_in_blocks(df, {"all": 20}, to_block, {"all": fit})
    assert fitted == {"all": (200,)}
