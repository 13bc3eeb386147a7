"""Thresholds and parameters for the analysis pipeline."""

from __future__ import annotations

from dataclasses import dataclass

SEED = 42

# Reserved label values.
FILTERED = "filtered"
UNKNOWN = "Unknown"
OTHER = "Other"


@dataclass(frozen=True)
class PipelineSettings:
    """Parameters for filtering, normalization, dimensionality reduction and clustering of raw counts."""

    min_genes: int = 200
    """Minimum number of detected genes per cell."""
    min_cells: int = 3
    """Minimum number of cells in which a gene is detected, counting only cells that meet `min_genes`."""
    max_pct_mito: float = 20.0
    """Mitochondrial percentage at or above which a cell is assumed to be dying."""
    target_sum: float = 10_000.0
    """Total counts per cell after normalization."""
    n_top_genes: int = 2000
    """Number of variable genes to keep per dataset."""
    z_range: tuple[float, float] = (-10.0, 10.0)
    """Z-scores are clipped to this range."""
    n_components: int = 50
    """Number of principal components per cell."""
    graph_components: int = 40
    """Number of leading components used to build the neighbor graph."""
    neighborhood_size: int = 10
    """Number of nearest neighbors per cell, including the cell itself."""
    graph_recall: float | None = None
    """Target recall of the nearest-neighbor search for the graph; None uses exact search."""
    transfer_recall: float | None = None
    """Target recall of the nearest-neighbor search for label transfer; None uses exact search."""
    resolution: float = 0.5
    """Modularity resolution; higher values give more and smaller clusters."""


DEFAULT_SETTINGS = PipelineSettings()
