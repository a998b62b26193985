"""Turning categories and numbers into one feature vector per row.

The levels of the categories stay in a distributed table and are joined on, so there is no limit on
their number or length. Only how many there are is ever collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunelens.functions.columns import unpivot_columns, alias_expressions
from tunelens.ml.splits import IS_TEST, IS_TRAIN
from tunelens.operators.joins import estimate_key_counts, skew_aware_join
from tunelens.operators.ordered import with_running_sums
from tunelens.session import broadcast_threshold
from tunelens.sources.literals import create_local_dataframe
from tunelens.sources.workspace import materialize

LEVEL_SCHEMA = "feature string, level_index int, level string"

# What a level takes in a broadcast table besides its text.
_LEVEL_OVERHEAD_BYTES = 64

# Of a large vocabulary, only levels of at most so many bytes are broadcast.
_SHORT_LEVEL_BYTES = 192


class Vocabulary(NamedTuple):
    """How large the levels of one category are."""

    n_levels: int
    n_bytes: int


@dataclass(frozen=True)
class Encoder:
    """The layout of a vector: one position for a number, and one for each level of a category.

    Attributes:
        features: The columns in order. Those that have a vocabulary are categories.
        levels: Rows with at least `LEVEL_SCHEMA`.
    """

    features: Sequence[str]
    vocabularies: Mapping[str, Vocabulary]
    levels: DataFrame

    @property
    def categories(self) -> list[str]:
        return [name for name in self.features if name in self.vocabularies]

    @property
    def size(self) -> int:
        return sum(map(self._width, self.features))

    @property
    def starts(self) -> dict[str, int]:
        """The first position of each feature."""
        return dict(
            zip(self.features, accumulate(map(self._width, self.features), initial=0))
        )

    def of(self, features: Sequence[str]) -> Encoder:
        """The encoder for fewer categories or for other numbers, with nothing learnt anew."""
        return replace(self, features=tuple(features))

    def slots(self) -> DataFrame:
        """The levels that are in use, each with its `slot` in the vector."""
        starts = (
            F.when(F.col("feature") == name, at) for name, at in self.starts.items()
        )
        used = self.levels.filter(F.col("feature").isin(self.categories))
        return used.withColumn("slot", F.coalesce(*starts) + F.col("level_index"))

    def look_up(self, rows: DataFrame, value: str = "level_index") -> DataFrame:
        """Add `<category>_<value>` from the levels; it is null for null and unseen values.

        The smallest vocabularies share one broadcast, as far as the session's threshold allows.
        So do the most frequent levels of the others, and only rows with a rarer one are shuffled.
        """
        by_size = sorted(
            self.categories, key=lambda name: self.vocabularies[name].n_bytes
        )
        sizes = accumulate(self.vocabularies[name].n_bytes for name in by_size)
        limit = broadcast_threshold(rows.sparkSession)
        small = [name for name, size in zip(by_size, sizes) if size <= limit]
        large = by_size[len(small) :]

        room = limit // (_LEVEL_OVERHEAD_BYTES + _SHORT_LEVEL_BYTES)
        if 0 < len(large) <= room:
            short = self.levels.filter(F.octet_length("level") <= _SHORT_LEVEL_BYTES)
            frequent = short.filter(F.col("level_index") < room // len(large))
            tried = _lookup_by_broadcast(rows, frequent, large, value)
            missed = " OR ".join(
                f"{name} IS NOT NULL AND {name}_{value} IS NULL" for name in large
            )
            rare = _lookup_by_shuffle(
                tried.filter(missed).select(*rows.columns), self.levels, large, value
            )
            found = tried.filter(f"NOT ({missed})").unionByName(rare)
        else:
            found = _lookup_by_shuffle(rows, self.levels, large, value)
        return _lookup_by_broadcast(found, self.levels, small, value)

    def slot(self, name: str) -> str:
        """SQL for the position of a feature's entry in rows that were looked up, if it has one."""
        start = self.starts[name]
        return (
            f"{name}_level_index + {start}" if name in self.vocabularies else str(start)
        )

    def vector(self) -> Column:
        """The `features` of rows that were looked up, as an MLlib vector. Null numbers fail."""

        def value(name: str) -> str:
            if name in self.vocabularies:
                return f"if({name}_level_index IS NULL, NULL, '1')"
            return f"coalesce(string({name}), raise_error('{name} is null'))"

        # SQL has no constructor for sparse vectors, but its JSON parser can make them.
        slots = ", ".join(f"string({self.slot(name)})" for name in self.features)
        text = F.concat(
            F.lit(f'{{"vector": {{"type": 0, "size": {self.size}, "indices": ['),
            F.expr(f"concat_ws(',', {slots})"),
            F.lit('], "values": ['),
            F.expr(f"concat_ws(',', {', '.join(map(value, self.features))})"),
            F.lit("]}}"),
        )
        return F.from_json(text, StructType().add("vector", VectorUDT())).vector.alias(
            "features"
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add `features`."""
        return self.look_up(rows).select(*rows.columns, self.vector())

    def _width(self, name: str) -> int:
        return self.vocabularies[name].n_levels if name in self.vocabularies else 1


def fit_encoder(train: DataFrame, features: Sequence[str]) -> Encoder:
    """Number the levels of the features that are text by their falling frequency in `train`."""
    categories = [
        name for name, kind in train.dtypes if name in features and kind == "string"
    ]
    if not categories:
        return Encoder(
            tuple(features),
            {},
            create_local_dataframe(train.sparkSession, [], LEVEL_SCHEMA),
        )
    counts = (
        train.selectExpr(unpivot_columns(categories, "feature", "level"))
        .filter("level IS NOT NULL")
        .groupBy("feature", "level")
        .agg(*alias_expressions(n_train="count(*)"))
    )
    levels = materialize(
        _add_level_index(counts).select("feature", "level_index", "level")
    )
    sizes = levels.groupBy("feature").agg(
        *alias_expressions(
            n_levels="count(*)",
            n_bytes=f"sum(octet_length(level) + {_LEVEL_OVERHEAD_BYTES})",
        )
    )
    found = {feature: Vocabulary(*size) for feature, *size in sizes.collect()}
    return Encoder(
        tuple(features), dict.fromkeys(categories, Vocabulary(0, 0)) | found, levels
    )


def feature_vectors(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows with a `split` as `features` vectors, encoded by their train side.

    The vector is also spelt out in plain columns: each number's entry, and for each category
    `<name>_slot`, the position of its 1, which is null if its block is all zeros.
    """
    encoder = fit_encoder(rows.filter(IS_TRAIN), features)

    def entry(name: str) -> Column:
        if name in encoder.categories:
            return F.expr(f"{encoder.slot(name)} AS {name}_slot")
        return F.col(name).cast("double")

    size = F.lit(encoder.size).alias("vector_size")
    return encoder.look_up(rows).select(
        "receiver_id", "label", "split", size, *map(entry, features), encoder.vector()
    )


def build_category_index(rows: DataFrame, categories: Sequence[str]) -> DataFrame:
    """The index that the encoder gives each level, with its train and test rows.

    Every category also has a last index, with a null level, for null and unseen values.
    """
    counts = materialize(
        rows.selectExpr("split", unpivot_columns(categories, "feature", "level"))
        .groupBy("feature", "level")
        .agg(
            *alias_expressions(
                n_train=f"count_if({IS_TRAIN})", n_test=f"count_if({IS_TEST})"
            )
        )
        .selectExpr("*", "level IS NOT NULL AND n_train > 0 AS known")
    )
    known = _add_level_index(counts.filter("known")).select(
        "feature", "level_index", "level", "n_train", "n_test"
    )
    leftovers = counts.groupBy("feature").agg(
        *alias_expressions(
            level_index="int(count_if(known))",
            n_train="sum(n_train) FILTER (WHERE NOT known)",
            n_test="sum(n_test) FILTER (WHERE NOT known)",
        )
    )
    names = create_local_dataframe(rows.sparkSession, zip(categories), "feature string")
    unknown = names.join(leftovers, "feature", "left").fillna(0)
    return known.unionByName(unknown, allowMissingColumns=True)


def _lookup_by_broadcast(
    rows: DataFrame, levels: DataFrame, names: list[str], value: str
) -> DataFrame:
    """Look up several categories in one broadcast of their levels."""
    shared = levels.filter(F.col("feature").isin(names))
    for name in reversed(names):
        wanted = f"{value} AS {name}_{value}"
        lookup = F.broadcast(
            shared.selectExpr("feature || ':' || level AS _level", wanted)
        )
        matches = F.expr(f"_level = '{name}:' || {name}")
        rows = rows.join(lookup, matches, "left").drop("_level")
    return rows


def _lookup_by_shuffle(
    rows: DataFrame, levels: DataFrame, names: list[str], value: str
) -> DataFrame:
    """Look up each category by a shuffle, with its frequent levels salted."""
    found, salt_by = rows, ["receiver_id", "latency"]
    for name in reversed(names):
        own = levels.filter(F.col("feature") == name)
        lookup = own.selectExpr(f"level AS {name}", f"{value} AS {name}_{value}")
        load = estimate_key_counts(rows, [name])
        found = skew_aware_join(
            found, lookup, [name], "left", salt_by=salt_by, load=load
        )
    return found


def _add_level_index(counts: DataFrame) -> DataFrame:
    """Add `level_index`: by falling `n_train` within each feature, ties by level."""
    ranked = with_running_sums(
        counts, ["feature"], [F.desc("n_train"), "level"], {"levels": "1"}
    )
    return ranked.selectExpr(*counts.columns, "int(levels_so_far - 1) AS level_index")
