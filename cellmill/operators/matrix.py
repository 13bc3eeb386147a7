"""Sparse cell-by-gene matrix passed between analysis steps."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    dense_rank,
    expr,
    get,
    inline_outer,
    lit,
    sort_array,
    struct,
    transform,
)

from cellmill.operators.joins import broadcast_if_small, join_group_rows
from cellmill.workspace import run_concurrently, materialize

# The id comes first because Spark sorts fastest when the leading column has high cardinality.
CELL_KEY = ["cell_id", "dataset"]
GENE_KEY = ["gene_id", "dataset"]

EntryField = Callable[[Column, Column], Column]

# Expands `genes`, which must be sorted by gene_id, into an array indexed by gene_id, filling gaps with nulls.
_GENE_LOOKUP_EXPR = """
    flatten(transform(genes, (gene, i) -> concat(
        array_repeat(IF(false, gene.fields, NULL), gene.gene_id - coalesce(get(genes, i - 1).gene_id, -1) - 1),
        array(gene.fields))))
"""


@dataclass(frozen=True)
class CellMatrix:
    """Sparse expression matrix for any number of datasets.

    Each cell is stored as one row with its detected genes, so filtering, normalizing and scaling need
    no shuffle, and per-gene statistics shuffle only partial sums. Row size is bounded by the number
    of genes, regardless of dataset or library size.
    """

    cells: DataFrame
    """`dataset`, `cell_id`, `entries: array<struct<gene_id, umi_count, ...>>`, and cell metadata columns."""
    genes: DataFrame
    """`dataset`, `gene_id`, `gene`, and gene metadata columns."""
    gene_bound: int
    """Measured upper bound on the total number of gene ids across datasets, used to decide whether to broadcast."""

    def materialized(self) -> CellMatrix:
        """Materialize the cells and genes for reuse."""
        cells, genes = run_concurrently(
            self.cells.sparkSession, materialize, [self.cells, self.genes]
        )
        return replace(self, cells=cells, genes=genes)

    def where(self, condition: Column | str) -> CellMatrix:
        """Filter cells by a condition."""
        return replace(self, cells=self.cells.where(condition))

    def select_cells(self, *columns: str) -> CellMatrix:
        """Select the given cell metadata columns, always keeping the cell key and `entries`."""
        return replace(self, cells=self.cells.select(*CELL_KEY, "entries", *columns))

    def with_cell_column(self, name: str, value: Column) -> CellMatrix:
        """Add or replace a cell metadata column."""
        return replace(self, cells=self.cells.withColumn(name, value))

    def join_cells(self, cell_metadata: DataFrame, how: str = "inner") -> CellMatrix:
        """Join a table with one row per `dataset` and `cell_id` (and `source`, if aligned) to the cells."""
        join_keys = (
            [*CELL_KEY, "source"] if "source" in cell_metadata.columns else CELL_KEY
        )
        # The matrix is far larger than its compressed files suggest, so it must never be the join's build side.
        return replace(
            self,
            cells=self.cells.join(cell_metadata.hint("shuffle_hash"), join_keys, how),
        )

    def cell_counts(self, count_col: str = "n_cells") -> DataFrame:
        """Count the cells in each dataset."""
        return self.cells.groupBy("dataset").agg(count("*").alias(count_col))

    def entries(self, *cell_columns: str) -> DataFrame:
        """Return one row per detected cell-gene pair, with `dataset`, `cell_columns` and the entry's fields."""
        # Plain `inline` would make Spark evaluate `entries` a second time to check for empty arrays.
        return self.cells.select(
            "dataset", *cell_columns, inline_outer("entries")
        ).where("gene_id IS NOT NULL")

    def named_entries(self, *gene_columns: str) -> DataFrame:
        """Return one row per detected cell-gene pair, with `cell_id`, the `gene` name and `gene_columns`."""
        genes = self.genes.select(*GENE_KEY, "gene", *gene_columns)
        return self.entries("cell_id").join(
            broadcast_if_small(genes, self.gene_bound), GENE_KEY
        )

    def with_genes(
        self, genes: DataFrame, using: Sequence[str] = (), **field_fns: EntryField
    ) -> CellMatrix:
        """Restrict the matrix to `genes`, a subset of `self.genes` that may have additional columns.

        Each keyword in `field_fns` sets that field of every entry to `field_fn(entry, gene)`, where `gene`
        is a struct of the columns listed in `using`.
        """
        lookup = _build_gene_lookup(
            genes, ["dataset"], struct(*using) if using else lit(True)
        )
        cells = join_group_rows(
            self.cells, lookup, ["dataset"], self.gene_bound, "left"
        )
        return replace(self, cells=_look_up_entries(cells, field_fns), genes=genes)

    def aligned(self, genes: DataFrame, n_spaces: int) -> CellMatrix:
        """Align datasets to shared gene spaces so that their cells can be compared.

        `genes` is a subset of `self.genes` with an added `space` column; a dataset may belong to up to
        `n_spaces` spaces. Each space becomes a dataset with contiguous gene ids assigned in name order.
        Its cells have their original dataset in `source` and the space's gene count in `width`.
        """
        genes = _with_gene_positions(genes.select("space", *GENE_KEY, "gene"), "space")
        lookup = _build_gene_lookup(
            genes, ["space", "dataset", "width"], col("position")
        )
        cells = join_group_rows(
            self.cells, lookup, ["dataset"], n_spaces * self.gene_bound
        )
        cells = _look_up_entries(cells, {"gene_id": lambda _, position: position})
        return CellMatrix(
            cells.withColumnRenamed("dataset", "source").withColumnRenamed(
                "space", "dataset"
            ),
            genes.selectExpr(
                "space AS dataset", "position AS gene_id", "gene"
            ).distinct(),
            n_spaces * self.gene_bound,
        )

    def renumbered(self) -> CellMatrix:
        """Assign contiguous gene ids by aligning each dataset to its own gene space."""
        aligned = self.aligned(
            self.genes.withColumn("space", col("dataset")), n_spaces=1
        )
        return replace(aligned, cells=aligned.cells.drop("source"))

    def vectors(self, value_fn: Callable[[Column], Column]) -> DataFrame:
        """Return an aligned matrix's cells with `entries` replaced by a sparse `vector` of `value_fn(entry)`."""
        return _with_vector(self.cells, col("entries.gene_id"), value_fn)

    def divided_vectors(
        self, field: str, genes: DataFrame, divisor_col: str
    ) -> DataFrame:
        """Return `vectors` of each entry's `field` divided by its gene's `divisor_col`, without rebuilding entries.

        `genes` must contain either all of a dataset's genes or none, in which case its cells are dropped.
        """
        lookup = _build_gene_lookup(genes, ["dataset"], col(divisor_col))
        matrix = replace(
            self,
            cells=join_group_rows(self.cells, lookup, ["dataset"], self.gene_bound),
        )
        return matrix.vectors(lambda entry: entry[field] / _look_up_gene(entry)).drop(
            "_lookup"
        )

    def own_vectors(self, value_fn: Callable[[Column], Column]) -> DataFrame:
        """Return the same result as `renumbered().vectors(value_fn)` without rebuilding the entries first."""
        lookup = _build_gene_lookup(
            _with_gene_positions(self.genes, "dataset"),
            ["dataset", "width"],
            col("position"),
        )
        cells = join_group_rows(self.cells, lookup, ["dataset"], self.gene_bound)
        return _with_vector(cells, transform("entries", _look_up_gene), value_fn).drop(
            "_lookup"
        )


def _with_gene_positions(genes: DataFrame, space_col: str) -> DataFrame:
    """Add `position`, each gene's index in name order within its space, and `width`, the space's gene count."""
    space_window = Window.partitionBy(space_col)
    indexed_genes = genes.withColumn(
        "position", dense_rank().over(space_window.orderBy("gene")) - 1
    )
    return indexed_genes.withColumn("width", F.max("position").over(space_window) + 1)


def _with_vector(
    cells: DataFrame, indices: Column, value_fn: Callable[[Column], Column]
) -> DataFrame:
    values = transform("entries", lambda entry: value_fn(entry).cast("double"))
    vector = struct(
        col("width").alias("size"), indices.alias("indices"), values.alias("values")
    )
    return cells.withColumn("vector", vector).drop("entries", "width")


def _look_up_gene(entry: Column) -> Column:
    return get("_lookup", entry["gene_id"])


def _build_gene_lookup(
    genes: DataFrame, group_cols: Sequence[str], fields: Column
) -> DataFrame:
    """Build one `_lookup` array per group, containing each gene's `fields` indexed by gene_id."""
    sorted_genes = sort_array(collect_list(struct("gene_id", fields.alias("fields"))))
    return (
        genes.groupBy(*group_cols)
        .agg(sorted_genes.alias("genes"))
        .select(*group_cols, expr(_GENE_LOOKUP_EXPR).alias("_lookup"))
    )


def _look_up_entries(cells: DataFrame, field_fns: dict[str, EntryField]) -> DataFrame:
    """Keep the entries whose gene is in `_lookup` and set their fields using `field_fns`."""

    def update_entry(entry: Column) -> Column:
        unchanged_fields = [
            name
            for name in cells.schema["entries"].dataType.elementType.names
            if name not in field_fns
        ]
        gene = _look_up_gene(entry)
        return struct(
            *(entry[name].alias(name) for name in unchanged_fields),
            *(
                field_fn(entry, gene).alias(name)
                for name, field_fn in field_fns.items()
            ),
        )

    entries = F.filter("entries", lambda entry: _look_up_gene(entry).isNotNull())
    return cells.withColumn(
        "entries", transform(entries, update_entry) if field_fns else entries
    ).drop("_lookup")
