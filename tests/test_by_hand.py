"""Tests for boundary conditions and ties, using small inputs with hand-computed expected values."""

import math

import pytest

from cellmill.operators.counts import audit_entries
from cellmill.operators.curves import compute_macro_roc
from cellmill.operators.joins import create_small_table
from cellmill.operators.labels import compare_vocabularies
from cellmill.operators.matrix import CellMatrix
from cellmill.operators.variable_genes import flag_top_genes, compute_gene_dispersion
from cellmill.sources.tables import SCHEMAS


def create_cell_matrix(
    spark, values: list[list[float]], labels: str = ""
) -> CellMatrix:
    """Build a single-dataset matrix with one cell per row of `values`. The first cells get `labels` and form the reference."""
    cells = [
        (
            "d",
            cell_id,
            [(gene_id, value) for gene_id, value in enumerate(row) if value],
            len(row),
            labels[cell_id : cell_id + 1],
        )
        for cell_id, row in enumerate(values)
    ]
    entries_ddl = "entries array<struct<gene_id: int, log_value: double>>"
    schema = f"dataset string, cell_id long, {entries_ddl}, width int, cell_type string"
    genes_df = create_small_table(
        spark,
        [("d", gene_id) for gene_id in range(len(values[0]))],
        "dataset string, gene_id int",
    )
    return CellMatrix(
        create_small_table(spark, cells, schema).selectExpr(
            "*", "cell_type != '' AS is_reference"
        ),
        genes_df,
        10,
    )


def test_dispersion_is_normalized_within_mean_bins(spark):
    # Means are 0, 2, 2, 2 and 99; dispersions (variance / mean) are null, 1, 4, null and 2 / 99. Bin width is ln(100) / 20.
    counts = [[0, 1, 0, 2, 98], [0, 3, 4, 2, 100]]
    matrix = create_cell_matrix(spark, [list(map(math.log1p, row)) for row in counts])
    genes = compute_gene_dispersion(matrix).orderBy("gene_id").collect()
    assert [gene.mean_bin for gene in genes] == [1, 5, 5, 5, 20]
    assert [gene.dispersion_norm for gene in genes] == pytest.approx(
        [None, -(0.5**0.5), 0.5**0.5, None, 1]
    )


@pytest.mark.parametrize(
    ("n_top", "chosen"), [(1, [0]), (2, [0, 1, 2]), (4, [*range(5)]), (99, [*range(6)])]
)
def test_top_genes_include_ties_at_cutoff(spark, n_top, chosen):
    rows = [
        ("d", gene_id, value)
        for gene_id, value in enumerate([3.0, 1.0, 1.0 - 1e-12, None, -0.5, -2.0])
    ]
    genes_df = create_small_table(
        spark, rows, "dataset string, gene_id int, dispersion_norm double"
    )
    assert (
        sorted(
            gene.gene_id
            for gene in flag_top_genes(genes_df, n_top).where("is_variable").collect()
        )
        == chosen
    )


def test_exactly_half_label_overlap_needs_no_harmonization(spark):
    labels_by_dataset = {"reference": "abcd", "half": "abXYZ", "less": "aBZ"}
    rows = [
        (dataset, label, label.lower())
        for dataset, labels in labels_by_dataset.items()
        for label in labels
    ]
    labels_df = create_small_table(
        spark, rows, "dataset string, cell_type string, common_label string"
    )
    actual = sorted(compare_vocabularies(labels_df, "reference").collect())
    assert actual == [("half", 4, 5, 2, False, 2), ("less", 4, 3, 1, True, 2)]


def test_audit_counts_each_entry_under_its_first_failed_check(spark):
    feature_rows = [("d", 1, "i", "G", "Gene Expression"), ("d", 2, "j", "P", "Peaks")]
    features_df = create_small_table(spark, feature_rows, SCHEMAS["features"])
    barcodes_df = create_small_table(spark, [(0, "d", 7, 1, "AC")], SCHEMAS["barcodes"])
    entry_rows = [
        (9, 9, None),
        (1, 9, 0),
        (1, 9, 1),
        (1, 2, None),
        (1, 1, None),
        (1, 1, 0),
        (1, 1, 2),
        (1, 1, 3),
    ]
    entries_df = create_small_table(
        spark, [(7, *entry, None) for entry in entry_rows], SCHEMAS["matrix_entries"]
    )
    assert audit_entries(entries_df, barcodes_df, features_df).collect() == [
        (7, 8, 1, 2, 1, 2, 2, 1, 5)
    ]


def test_macro_roc_uses_max_tpr_at_steps_and_interpolates_ties(spark):
    # Class a reaches TPR 1/2 at FPR 0 and TPR 1 at FPR 1/2. All class b scores are tied, so its curve is the diagonal.
    scores = [("a", 0.9, True), ("a", 0.8, False), ("a", 0.7, True), ("a", 0.1, False)]
    scores += [("b", 0.5, True), ("b", 0.5, False)]
    schema = "run_name string, model string, cell_type string, score double, is_positive boolean"
    roc_df = compute_macro_roc(
        create_small_table(spark, [("run", "model", *row) for row in scores], schema)
    ).orderBy("point_no")
    assert roc_df.select("fpr", "mean_tpr").collect() == [
        (0.0, 0.25),
        (0.5, 0.75),
        (1.0, 1.0),
    ]
