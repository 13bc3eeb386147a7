"""Labels and model accuracy updated incrementally from streams of annotations, cells and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from cellmill.operators.atlas import usable_cells
from cellmill.operators.evaluation import MODEL_KEY
from cellmill.operators.labels import get_latest_annotations
from cellmill.operators.neighbors import NeighborIndex
from cellmill.operators.transfer import WEIGHTED_VOTERS, weighted_transfer
from cellmill.sources.keyed_table import KeyedTable
from cellmill.streaming.live_table import LiveTable


def stream_latest_annotations(annotations: DataFrame, folder: str) -> LiveTable:
    """Maintain the latest annotation per dataset and barcode, even if revisions arrive out of order."""
    schema = "dataset string, barcode string, annotation_id bigint, annotation string, annotated_at timestamp_ntz"
    table = KeyedTable(annotations.sparkSession, folder, schema, ["barcode", "dataset"])
    return LiveTable(table, get_latest_annotations(annotations))


def stream_transferred_labels(
    cells_df: DataFrame, reference_df: DataFrame, folder: str
) -> LiveTable:
    """Label a stream of atlas cells by distance-weighted kNN vote on `reference_df` (`cell_id`, `cell_type`, `vector`).

    The reference is indexed once. Cells that cannot be labeled are stored with nulls.
    """
    global_group = lit("all")
    index = NeighborIndex.build(
        reference_df.withColumn("group", global_group), "group", WEIGHTED_VOTERS
    )

    def label_batch(batch_df: DataFrame) -> DataFrame:
        queries_df = usable_cells(batch_df).select(
            global_group.alias("group"), "cell_id", "vector"
        )
        labeled_df = weighted_transfer(index.search(queries_df))
        return batch_df.select("study", "cell_id").join(labeled_df, "cell_id", "left")

    schema = "study string, cell_id bigint, predicted_label string, confidence double"
    return LiveTable(
        KeyedTable(cells_df.sparkSession, folder, schema, ["cell_id"]),
        cells_df,
        label_batch,
    )


def stream_daily_accuracy(scores_df: DataFrame, folder: str) -> LiveTable:
    """Maintain each model's test accuracy per `scored_at` date. Rows are deduplicated by model key and cell."""
    test_df = scores_df.where("stage = 'test'").select(
        *MODEL_KEY,
        "cell_id",
        col("scored_at").cast("date").alias("scored_on"),
        (col("true_label") == col("predicted_label")).alias("is_correct"),
    )
    daily_df = (
        test_df.dropDuplicates([*MODEL_KEY, "cell_id"])
        .groupBy(*MODEL_KEY, "scored_on")
        .agg(
            count("*").alias("n_scored"),
            count("is_correct").alias("n_labeled"),
            count_if("is_correct").alias("n_correct"),
        )
    )
    schema = (
        "run_name string, model string, scored_on date, n_scored bigint, n_labeled bigint, n_correct bigint,"
        " accuracy double"
    )
    table = KeyedTable(
        scores_df.sparkSession, folder, schema, [*MODEL_KEY, "scored_on"]
    )
    return LiveTable(
        table, daily_df.withColumn("accuracy", try_divide("n_correct", "n_labeled"))
    )
