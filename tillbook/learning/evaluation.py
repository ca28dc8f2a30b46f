"""The result of a predictive job."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tillbook.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluated:
    """Predictions and their evaluation metrics on the held-out period."""

    predictions: DataFrame
    quality: dict[str, float | None]

    def __post_init__(self) -> None:
        log.info("held-out quality: %s", self.quality)

    @classmethod
    def measure(cls, predictions: DataFrame, **metrics: Column) -> "Evaluated":
        """Materialize the predictions and compute the aggregate expressions in ``metrics``.

        A ``baseline`` column is used only for evaluation and is dropped from the result.
        """
        materialized = materialize(predictions)
        metrics_row = materialized.agg(
            *[expr.alias(name) for name, expr in metrics.items()]
        ).first()
        return cls(materialized.drop("baseline"), metrics_row.asDict())
