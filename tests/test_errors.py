"""Tests for classifying failures as data errors. The invalid values and corrupt files are synthetic."""

import numpy as np
import pytest

from cellmill.errors import is_data_error


def capture_error(df):
    with pytest.raises(Exception) as exc_info:
        df.write.format("noop").mode("overwrite").save()
    return exc_info.value


def test_spark_errors_are_classified_by_error_condition(spark, tmp_path):
    df = spark.range(1, numPartitions=1)
    assert is_data_error(capture_error(df.selectExpr("int(id || 'x')")))
    assert not is_data_error(
        capture_error(
            df.selectExpr("raise_error('ValueError [DIVIDE_BY_ZERO] ' || id)")
        )
    )

    (tmp_path / "cut.parquet").write_bytes(b"no table at all")
    with pytest.raises(Exception) as exc_info:
        spark.read.parquet(str(tmp_path / "cut.parquet"))
    assert is_data_error(exc_info.value)
    # During a scan, Spark reports a corrupt file the same way as a disk failure, so it is not treated as a data error.
    assert not is_data_error(
        capture_error(
            spark.read.schema("id long").parquet(str(tmp_path / "cut.parquet"))
        )
    )
    df.write.parquet(str(tmp_path / "numbers"))
    assert is_data_error(
        capture_error(spark.read.schema("id string").parquet(str(tmp_path / "numbers")))
    )
