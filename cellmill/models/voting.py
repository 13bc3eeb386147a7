"""K-nearest neighbors classification."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import transform

from cellmill.functions.votes import neighbor_label_fraction
from cellmill.models.training import Scorer, TrainingSet
from cellmill.operators.neighbors import NeighborIndex


@dataclass(frozen=True)
class NearestNeighbors:
    """KNN classifier. A class's probability is the fraction of the `k` nearest training cells with that label."""

    k: int = 5
    recall: float | None = None
    """Target recall for approximate neighbor search, or None for exact search."""

    def fit(self, training: TrainingSet) -> Scorer:
        index = NeighborIndex.build(
            training.rows, "problem", self.k, recall=self.recall
        )

        def score(cells: DataFrame) -> DataFrame:
            vote_fractions = transform(
                "classes", lambda label: neighbor_label_fraction(label, self.k)
            )
            neighbors_df = training.with_classes(index.search(cells))
            return neighbors_df.withColumn("probabilities", vote_fractions).drop(
                "classes", "neighbors"
            )

        return score
