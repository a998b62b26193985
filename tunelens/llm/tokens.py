"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

All totals are additive. An insert adds a document's counts, a delete subtracts them, and an update
does both, so the cost of a batch scales with its own size and never requires a full corpus scan.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import chain
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.errors import InputError
from tunelens.functions.columns import alias_expressions
from tunelens.llm.frames import stored
from tunelens.sources.tables import Table

# Pre-tokenization pattern applied before byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Longer texts are pre-tokenized lazily. tiktoken would hold all their tokens in memory, and it
# overflows the stack on a run of a million spaces.
_MAX_PRETOKENIZE_CHARS = 2**18

_GROUP_COLUMNS = ("source", "lang", "tokenizer")
_COUNT_COLUMNS = ("n_docs", "n_bytes", "n_tokens")
_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_bytes long, n_tokens long"


class Tokenizer:
    """A byte-level BPE tokenizer whose vocabulary is loaded from a ranks file and broadcast.

    `version` combines the file stem and a content hash, keeping totals separate per vocabulary.
    """

    def __init__(self, spark: SparkSession, path: str | Path) -> None:
        content = Path(path).read_bytes()
        self.version = f"{Path(path).stem}@{hashlib.sha256(content).hexdigest()[:8]}"
        entries = (line.rpartition(b" ") for line in content.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
        self._ranks = spark.sparkContext.broadcast(ranks)

    def count(self, text: Column | str) -> Column:
        """Return the exact token count of the full text, or 0 if it is null."""
        ranks, version = self._ranks, self.version

        @F.arrow_udf("long")
        def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            @cache
            def get_encoding(pattern: str) -> tiktoken.Encoding:
                return tiktoken.Encoding(
                    version,
                    pat_str=pattern,
                    mergeable_ranks=ranks.value,
                    special_tokens={},
                )

            def count_tokens(value: str) -> int:
                if len(value) <= _MAX_PRETOKENIZE_CHARS:
                    return len(get_encoding(SPLIT_PATTERN).encode_ordinary(value))
                matches = regex.finditer(SPLIT_PATTERN, value)
                return sum(
                    len(get_encoding("(?s).+").encode_ordinary(match[0]))
                    for match in matches
                )

            for batch in batches:
                yield pa.array(
                    [count_tokens(value.as_py() or "") for value in batch], pa.int64()
                )

        return n_tokens(text)


def build_inserts(docs: DataFrame) -> DataFrame:
    """Build change records (sign, source, lang, text) for inserted documents."""
    return docs.selectExpr("1 AS sign", "source", "lang", "text")


def build_deletes(docs: DataFrame) -> DataFrame:
    """Build change records for deleted documents, which must match the rows originally counted."""
    return docs.selectExpr("-1 AS sign", "source", "lang", "text")


def build_updates(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Build change records for updated documents. Text, source and language may all change."""
    return build_deletes(before_df).union(build_inserts(after_df))


def compute_token_deltas(
    changes_df: DataFrame, tokenizers: Sequence[Tokenizer]
) -> DataFrame:
    """Return signed (source, lang, tokenizer, n_docs, n_bytes, n_tokens) per change and tokenizer."""
    counts = {
        f"tokens_{i}": tokenizer.count("text") for i, tokenizer in enumerate(tokenizers)
    }
    stack_args = (
        (F.lit(tokenizer.version), name) for tokenizer, name in zip(tokenizers, counts)
    )
    size = F.expr("nvl(octet_length(text), 0) AS size")
    return (
        changes_df.select(
            "sign",
            "source",
            "lang",
            size,
            *(col.alias(name) for name, col in counts.items()),
        )
        .select(
            "*",
            F.stack(F.lit(len(counts)), *chain(*stack_args)).alias(
                "tokenizer", "tokens"
            ),
        )
        .select(
            *_GROUP_COLUMNS,
            *alias_expressions(
                n_docs="bigint(sign)",
                n_bytes="bigint(sign) * size",
                n_tokens="sign * tokens",
            ),
        )
    )


class TokenRollup:
    """Persisted token totals, to which each batch of deltas is applied exactly once.

    A null source or language is a regular grouping value. Null or empty text counts as a document
    with no tokens, and duplicate rows are counted once per occurrence. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = Table(spark, path, schema=_TOTALS_SCHEMA)

    def totals(self) -> DataFrame:
        """Return one row for each (source, lang, tokenizer) group that has documents."""
        return self._table.read()

    def batches(self) -> list[str]:
        """Return the ids of the applied batches in commit order."""
        return self._table.notes().get("batches", [])

    def apply(self, batch_id: str, deltas_df: DataFrame) -> bool:
        """Apply a batch in the `compute_token_deltas` schema, unless its id was already applied.

        A row with n_docs = 0 only adjusts existing counts. The totals and batch id are committed
        atomically, so an interrupted job is safe to retry. Empty batches are also recorded.

        Raises:
            InputError: If the batch subtracts counts that were never added. Nothing is committed.
        """
        applied_ids = self.batches()
        if batch_id in applied_ids:
            return False
        updated_df = stored(
            self.totals()
            .union(deltas_df.select(*_GROUP_COLUMNS, *_COUNT_COLUMNS))
            .groupBy(*_GROUP_COLUMNS)
            .agg(
                *alias_expressions(
                    **{column: f"nvl(sum({column}), 0)" for column in _COUNT_COLUMNS}
                )
            )
        )
        is_invalid = "least(n_docs, n_bytes, n_tokens) < 0 OR n_docs = 0 AND n_bytes + n_tokens > 0"
        if invalid_row := updated_df.filter(is_invalid).first():
            raise InputError(f"batch {batch_id} would leave {invalid_row}")
        self._table.commit(
            updated_df.filter("n_docs > 0"), notes={"batches": [*applied_ids, batch_id]}
        )
        return True
