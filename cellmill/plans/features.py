"""Feature sets and run definitions for benchmarks."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from cellmill.operators import gene_sets
from cellmill.operators.filters import refilter_for_training
from cellmill.operators.matrix import CellMatrix
from cellmill.operators.variable_genes import flag_variable_genes, scale_variable_genes
from cellmill.settings import DEFAULT_SETTINGS, PipelineSettings

log = logging.getLogger(__name__)

SAME_DATASET = "same_dataset"
TRAINING_VALIDATION = "training_validation"


@dataclass(frozen=True)
class Run:
    """One comparison of models. If the test dataset is the reference, its held-out split is used for testing."""

    name: str
    test_dataset: str
    with_transfer: bool


@dataclass(frozen=True)
class FeatureSet:
    """Datasets prepared for model training and evaluation."""

    normalized: CellMatrix
    """The unlabeled matrix of all genes that passed filtering, used for label transfer."""
    scaled: CellMatrix
    """The scaled matrix of the selected genes, for cells of known type."""
    n_genes: Mapping[str, int]
    """The number of selected genes, possibly 0, in each dataset that has cells."""
    reference: str | None
    is_union: bool

    @classmethod
    def _of(
        cls,
        normalized: CellMatrix,
        scaled: CellMatrix,
        preferred_reference: str,
        is_union: bool,
    ) -> FeatureSet:
        n_genes = dict(scaled.genes.groupBy("dataset").count().collect())
        reference = (
            preferred_reference
            if preferred_reference in n_genes
            else min(n_genes, default=None)
        )
        n_genes = {
            row.dataset: 0 for row in normalized.cell_counts().collect()
        } | n_genes
        return cls(
            normalized.select_cells(),
            scaled.select_cells("cell_type"),
            n_genes,
            reference,
            is_union,
        )

    @classmethod
    def own(
        cls,
        normalized: CellMatrix,
        reference: str,
        settings: PipelineSettings = DEFAULT_SETTINGS,
    ) -> FeatureSet:
        """Build features from each dataset's own variable genes. A missing reference falls back to the first dataset."""
        refiltered = flag_variable_genes(
            refilter_for_training(normalized, settings), settings
        )
        return cls._of(
            normalized,
            scale_variable_genes(refiltered, settings),
            reference,
            is_union=False,
        )

    @classmethod
    def union(
        cls,
        normalized: CellMatrix,
        reference: str,
        settings: PipelineSettings = DEFAULT_SETTINGS,
    ) -> FeatureSet:
        """Build features from the union of all datasets' variable genes, falling back to `own` if it is too small."""
        features = cls._of(
            normalized,
            gene_sets.scale_union_genes(normalized, settings),
            reference,
            is_union=True,
        )
        n_union_genes = max(features.n_genes.values(), default=0)
        if n_union_genes >= gene_sets.MIN_UNION_GENES:
            return features
        log.warning(
            "Only %d union genes; falling back to each dataset's own variable genes.",
            n_union_genes,
        )
        return cls.own(normalized, reference, settings)

    def same_dataset_runs(self) -> list[Run]:
        """Return the run that evaluates the classifiers on a train/test split of the reference, if there is one."""
        return (
            [Run(SAME_DATASET, self.reference, with_transfer=False)]
            if self.reference is not None
            else []
        )

    def cross_dataset_runs(self) -> list[Run]:
        """Return the runs that evaluate the classifiers and label transfer on each non-reference dataset.

        With union genes, they are also evaluated on a train/test split of the reference.
        A dataset with no selected genes still gets a run, so that it is reported as skipped.
        """
        runs = [
            Run(name, name, with_transfer=True)
            for name in sorted(self.n_genes)
            if name != self.reference
        ]
        if runs and self.is_union:
            runs.insert(0, Run(TRAINING_VALIDATION, self.reference, with_transfer=True))
        return runs
