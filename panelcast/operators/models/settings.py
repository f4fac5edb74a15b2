"""Classifier configuration: input columns, partitioning, feature transforms and hyperparameters."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numbers import finite_or_null
from panelcast.sources.schemas import FEATURES

MAX_DEPTH = 12


def compute_features(
    df: DataFrame, features: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Add or replace columns using SQL expressions.

    Every expression is evaluated against the original row, with missing features set to null.
    """
    if not expressions:
        return df
    finite_features = {name: finite_or_null(F.col(name)) for name in features}
    columns = {name: F.col("_row")[name] for name in df.columns}
    columns |= {
        name: finite_or_null(F.expr(expr)) for name, expr in expressions.items()
    }
    cleaned_df = df.withColumns({"_row": F.struct(*df.columns), **finite_features})
    return cleaned_df.select([column.alias(name) for name, column in columns.items()])


@dataclass(frozen=True)
class ModelSpec:
    """Defines a dataset's columns and how its rows are partitioned across models.

    `partition_by` is a column name, a SQL expression or a partition count. With a count, rows are
    assigned by id modulo that count.

    `transform` maps features to SQL expressions that replace them. Each expression can reference
    the whole untransformed row, with features as doubles that are null where missing. `shifts` are
    then added before scaling. Both are stored with each model, so only training requires them.
    """

    partition_by: str | int = 2
    id_column: str = "patient_id"
    features: Sequence[str] = FEATURES
    label: str = "has_diabetes"
    shifts: Mapping[str, float] = field(default_factory=lambda: {"age": 10})
    transform: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if isinstance(self.partition_by, int) and self.partition_by < 1:
            raise ValueError(f"{self.partition_by} is no number of partitions")
        if not self.features or len(set(self.features)) < len(self.features):
            raise ValueError(f"features must be given, each once: {self.features}")
        if unknown_features := set(self.transform) - set(self.features):
            raise ValueError(
                f"only features can be transformed, not {sorted(unknown_features)}"
            )

    @property
    def input_columns(self) -> list[str]:
        """The columns required for scoring."""
        return [self.id_column, *self.features]

    @property
    def labelled_columns(self) -> list[str]:
        """The columns required for training and evaluation."""
        return [*self.input_columns, self.label]

    def partition_id(self) -> Column:
        """Return the partition id as a string column. Rows with a null partition have no model."""
        if isinstance(self.partition_by, int):
            return F.pmod(self.id_column, self.partition_by).cast("string")
        return F.expr(self.partition_by).cast("string")

    def partitioned(self, df: DataFrame) -> DataFrame:
        """Add the `partition_id` column."""
        return df.withColumn("partition_id", self.partition_id())

    def is_labelled(self) -> Column:
        """Return a condition that is true where the label is 0 or 1."""
        return F.col(self.label).isin(0, 1)

    def transformed(self, df: DataFrame) -> DataFrame:
        """Apply `transform` to the feature columns."""
        return compute_features(df, self.features, self.transform)

    def shift(self, feature: str) -> float:
        """Return the offset added to a feature before scaling."""
        return float(self.shifts.get(feature, 0))

    def shifted(self, feature: str) -> Column:
        """Return the feature plus its shift, or null if it is missing (null, NaN or infinite)."""
        return finite_or_null(F.col(feature)) + self.shift(feature)


@dataclass(frozen=True)
class Hyperparameters:
    """Boosting hyperparameters: learning rate, maximum tree depth and number of trees.

    `patience` enables early stopping: boosting ends after that many rounds without improvement in
    the held-out loss, and the model is truncated to its best round.
    """

    eta: float = 0.2
    max_depth: int = 6
    n_trees: int = 100
    patience: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.eta <= 1:
            raise ValueError(f"eta {self.eta!r} is not in (0, 1]")
        if self.max_depth not in range(1, MAX_DEPTH + 1):
            raise ValueError(f"max_depth {self.max_depth!r} is not 1 to {MAX_DEPTH}")
        if self.n_trees < 1 or (self.patience is not None and self.patience < 1):
            raise ValueError("n_trees and patience must be at least 1")

    @classmethod
    def from_json(cls, config_json: str) -> Hyperparameters:
        """Read a configuration such as {"hyperParameters": {"eta": 0.2, "max_depth": 6}}."""
        try:
            return cls(**json.loads(config_json)["hyperParameters"])
        except (KeyError, TypeError) as error:
            raise ValueError(
                f"the configuration has no valid hyperParameters: {error}"
            ) from None
