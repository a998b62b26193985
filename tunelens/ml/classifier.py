"""Logistic regression on encoded features, fitted with MLlib and stored and applied as a table."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.ml.encoding import LEVEL_SCHEMA, Encoder, Vocabulary, fit_encoder
from tunelens.ml.frame import FEATURES
from tunelens.sources.literals import create_local_dataframe
from tunelens.sources.storage import Storage
from tunelens.sources.workspace import materialize

THRESHOLD = 0.5

_POSITION_SCHEMA = "slot int, feature string, level string, weight double"

# Each optimiser iteration is a Spark job; tasks smaller than this are dominated by overhead.
_MIN_ROWS_PER_TASK = 25_000

# MLlib caches a task's vectors as one block (12 bytes per entry) and reads it on every iteration.
_MAX_ENTRIES_PER_TASK = 6_000_000


@dataclass(frozen=True)
class Fanout:
    """A fan-out join that adds the numeric features at the end of the feature list.

    The join runs after the categorical lookups, and its result is never materialized.

    Attributes:
        join: Function taking the input DataFrame and the target number of joined rows per task.
        squared_copies: SQL expression on the pre-join rows that gives the sum of squared
            frequency weights after the join.
    """

    join: Callable[[DataFrame, int], DataFrame]
    squared_copies: str

    def vectors(self, rows: DataFrame, encoder: Encoder) -> DataFrame:
        """Build `features` by encoding rows once, then appending the joined numeric features."""
        base_encoder = encoder.of(
            [name for name in encoder.features if name in rows.columns]
        )
        encoded = base_encoder.transform(rows).withColumnRenamed("features", "own")
        joined = self.join(encoded, _rows_per_task(encoder))
        input_cols = ["own", *encoder.features[len(base_encoder.features) :]]
        return VectorAssembler(inputCols=input_cols, outputCol="features").transform(
            joined.withMetadata("own", {"ml_attr": {"num_attrs": base_encoder.size}})
        )


@dataclass(frozen=True)
class Classifier:
    """A fitted logistic regression model, with the category levels and weights needed to score.

    A model trained on a single class always predicts that class. A model trained on an empty
    dataset returns null scores.

    Attributes:
        encoder: Feature encoder whose levels table includes a `weight` column.
        number_weights: Weights of the numeric features.
    """

    encoder: Encoder
    number_weights: Mapping[str, float]
    intercept: float | None

    @classmethod
    def of(
        cls, encoder: Encoder, weights: np.ndarray, intercept: float | None
    ) -> Classifier:
        """Build a model from an encoder and one weight per feature vector slot."""
        levels = encoder.slots().join(
            _arrays_to_slot_rows(encoder.levels.sparkSession, weight=weights), "slot"
        )
        numeric_weights = {
            name: float(weights[slot])
            for name, slot in encoder.starts.items()
            if name not in encoder.categories
        }
        return cls(
            replace(encoder, levels=levels.drop("slot")), numeric_weights, intercept
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        metadata = json.loads(Storage(spark, path).read_text(f"{path}/model.json"))
        levels = spark.read.schema(f"{LEVEL_SCHEMA}, weight double").parquet(
            f"{path}/levels"
        )
        vocabularies = {
            name: Vocabulary(*size) for name, size in metadata["vocabularies"].items()
        }
        encoder = Encoder(tuple(metadata["features"]), vocabularies, levels)
        return cls(encoder, metadata["number_weights"], metadata["intercept"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the levels as Parquet and the rest as JSON. `path` must not already exist."""
        metadata = {
            "features": self.encoder.features,
            "vocabularies": self.encoder.vocabularies,
            "number_weights": self.number_weights,
            "intercept": self.intercept,
        }
        storage = Storage(spark, path)
        with storage.publishing(path) as staging:
            self.encoder.levels.write.parquet(f"{staging}/levels")
            storage.write_text(f"{staging}/model.json", json.dumps(metadata))

    @property
    def saw_both_labels(self) -> bool:
        return self.intercept is not None and math.isfinite(self.intercept)

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Add the `<category>_weight` columns required by `terms`."""
        return self.encoder.look_up(rows, "weight")

    def terms(self) -> dict[str, Column]:
        """Return each feature's log-odds contribution as an expression on `look_up` output."""
        numeric_terms = {
            name: f"{name} * {weight!r}D"
            for name, weight in self.number_weights.items()
        }
        return {
            name: F.expr(numeric_terms.get(name, f"nvl({name}_weight, 0D)"))
            for name in self.encoder.features
        }

    def score(self, rows: DataFrame, fanout: Fanout | None = None) -> DataFrame:
        """Add the positive-class `probability` and the thresholded `prediction`."""
        joined = self.look_up(rows)
        if fanout:
            joined = fanout.join(joined, _rows_per_task(self.encoder))
        log_odds = sum(self.terms().values(), F.lit(self.intercept).cast("double"))
        scored = joined.select(
            *rows.columns, (1 / (1 + F.exp(-log_odds))).alias("probability")
        )
        return scored.selectExpr(
            "*", f"double(probability > {THRESHOLD}D) AS prediction"
        )

    def weights(self, train_df: DataFrame) -> DataFrame:
        """Return the weight of each vector slot, with the intercept as slot -1.

        The result is empty unless the model was trained on both classes. `scaled_weight` is the
        weight times the slot's standard deviation in `train_df`, which makes features with
        different units comparable.
        """
        spark = train_df.sparkSession
        offsets = self.encoder.starts
        if not self.saw_both_labels:
            return create_local_dataframe(
                spark, [], f"{_POSITION_SCHEMA}, scaled_weight double"
            )
        stddev_df = self.encoder.transform(train_df).select(
            Summarizer.std(F.col("features"))
        )
        weight_rows = [
            (offsets[name], name, None, value)
            for name, value in self.number_weights.items()
        ]
        weight_rows.append((-1, "intercept", None, self.intercept))
        return (
            self.encoder.slots()
            .select("slot", "feature", "level", "weight")
            .union(create_local_dataframe(spark, weight_rows, _POSITION_SCHEMA))
            .join(
                _arrays_to_slot_rows(spark, deviation=stddev_df.first()[0].toArray()),
                "slot",
                "left",
            )
            .selectExpr("* EXCEPT (deviation)", "weight * deviation AS scaled_weight")
        )


class TrainingSet:
    """Training data with a 0/1 `label`, encoded once and reused across fits.

    Args:
        features: Feature column names, or an encoder already fitted on this data.
        copies: SQL expression for the frequency weight: how many identical rows a row represents.
    """

    def __init__(
        self,
        train_df: DataFrame,
        features: Sequence[str] | Encoder = FEATURES,
        copies: str = "1",
        fanout: Fanout | None = None,
    ) -> None:
        self._encoder = (
            features
            if isinstance(features, Encoder)
            else fit_encoder(train_df, features)
        )
        columns = ("label", f"double({copies}) AS copies", "features")
        if fanout:
            vectors = fanout.vectors(train_df, self._encoder).selectExpr(*columns)
            totals_df = train_df.selectExpr(
                f"sum({copies})",
                f"sum(double({copies}))",
                f"sum({fanout.squared_copies})",
            )
        else:
            vectors = materialize(
                self._encoder.transform(train_df).selectExpr(*columns)
            )
            totals_df = vectors.selectExpr(
                "count(*)", "sum(copies)", "sum(copies * copies)"
            )
        max_rows, self._total, self._squares = (
            value or 0 for value in totals_df.first()
        )
        min_partitions = max(1, math.ceil(max_rows / _rows_per_task(self._encoder)))
        # Materialized vectors compress so well that one input split can hold far too many rows.
        if not fanout and min_partitions > 2 * max(1, vectors.rdd.getNumPartitions()):
            vectors = vectors.repartition(min_partitions)
        self._vectors = vectors.coalesce(
            max(min_partitions, max_rows // _MIN_ROWS_PER_TASK)
        )

    def fit(self, penalty: float = 0.0) -> Classifier:
        """Fit an L2-regularised logistic regression model.

        The objective is mean log loss plus `penalty` / 2 times the sum of squared scaled weights.
        """
        if not self._total:
            return Classifier.of(self._encoder, np.zeros(self._encoder.size), None)
        estimator = LogisticRegression(
            family="binomial",
            weightCol="copies",
            regParam=penalty * self._variance_ratio(),
            aggregationDepth=3,
        )
        model = estimator.fit(self._vectors)
        return Classifier.of(
            self._encoder, model.coefficients.toArray(), model.intercept
        )

    def _variance_ratio(self) -> float:
        """Return the ratio of the frequency-weighted variance to the variance MLlib computes.

        MLlib assumes reliability weights rather than frequency weights, which changes only the
        denominator.
        """
        if self._total < 2:
            return 1.0
        return (self._total - self._squares / self._total) / (self._total - 1)


def _rows_per_task(encoder: Encoder) -> int:
    """Return the target row count per task, given at most one vector entry per feature."""
    return math.ceil(_MAX_ENTRIES_PER_TASK / max(1, len(encoder.features)))


def _arrays_to_slot_rows(spark: SparkSession, **columns: np.ndarray) -> DataFrame:
    """Convert arrays indexed by vector slot to a DataFrame with one row per slot."""
    table = pa.table(columns)
    slots = pa.array(np.arange(len(table), dtype=np.int32))
    return spark.createDataFrame(table.append_column("slot", slots))
