"""Train/test splits and cross-validation folds with exact sizes.

Cells are ordered by a hash of their ID, so results do not depend on input order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, struct

from cellmill.functions.scalars import uniform
from cellmill.operators.ordering import add_row_numbers
from cellmill.settings import SEED

N_FOLDS = 5
TEST_FRACTION = 0.3

# Split each label into this many equal buckets for row numbering, so a skewed label is not processed by a single task.
_N_BUCKETS = 1024


def _add_stratified_order(
    cells: DataFrame, keys: Sequence[str], strata: Sequence[str], seed: int
) -> DataFrame:
    """Add a per-group row number, `_place`, ordered by stratum and randomly within each stratum."""
    random_key = uniform("cell_id", seed=seed)
    bucket = struct(*strata, floor(random_key * _N_BUCKETS).alias("part"))
    return add_row_numbers(
        cells, keys, [*strata, random_key, "cell_id"], "_place", bucket=bucket
    )


def split_by_label(
    cells: DataFrame,
    by: str = "dataset",
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a `side` column ('train' or 'test'), stratified by label.

    Of each label's `n_label` cells, `n_label_test` (rounded half up) are assigned to the test set.
    """
    n_test = F.round(col("n_label") * lit(Decimal(str(test_share)))).cast("bigint")
    return (
        _add_stratified_order(cells, [by, "cell_type"], [], seed)
        .withColumnRenamed("_place_total", "n_label")
        .withColumn("n_label_test", n_test)
        .withColumn("side", expr("IF(_place <= n_label_test, 'test', 'train')"))
        .drop("_place")
    )


def assign_folds(
    cells: DataFrame,
    by: str = "dataset",
    n_folds: int = N_FOLDS,
    stratified: bool = True,
    name: str = "fold",
    seed: int = SEED,
) -> DataFrame:
    """Assign each group's cells to folds round-robin. Sizes differ by at most one, also per label if `stratified`."""
    numbered = _add_stratified_order(
        cells, [by], ["cell_type"] if stratified else [], seed
    )
    return numbered.withColumn(name, ((col("_place") - 1) % n_folds).cast("int")).drop(
        "_place", "_place_total"
    )
