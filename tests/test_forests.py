"""Tests for partitioning random forest training data."""

from cellmill.models import spark_ml
from cellmill.models.training import TrainingSet, fit_and_predict
from cellmill.workspace import checkpoint


def test_concurrent_forests_train_on_all_rows_in_few_partitions(spark, monkeypatch):
    checkpoint_stats = []

    def spy_checkpoint(df):
        checkpointed_df = checkpoint(df)
        checkpoint_stats.append(
            (checkpointed_df.count(), checkpointed_df.rdd.getNumPartitions())
        )
        return checkpointed_df

    monkeypatch.setattr(spark_ml, "checkpoint", spy_checkpoint)
    cells_df = spark.range(16_000).selectExpr(
        "string(id % 2) AS problem",
        "id AS cell_id",
        "string(id % 3) AS cell_type",
        "array(double(id % 3)) AS vector",
    )
    predictions_df = fit_and_predict(
        spark_ml.RandomForest(n_trees=2), TrainingSet.of(cells_df), cells_df
    )
    assert predictions_df.where("predicted_label = cell_type").count() == 16_000
    assert checkpoint_stats == [(8000, 3)] * 2
