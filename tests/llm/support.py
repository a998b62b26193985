"""Helpers for building small test corpora. All text is generated from random syllables."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tunelens.sources.literals import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count size score label data offset start row node at key shard slot weight words kept "
    "threshold distance pool tokens spans payload response sign block dotted.name"
).split()

_SYLLABLES = "ka lo mi ne su ta ri vo é zu pan der lin gos".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n_words=120):
    """Generate sentences of synthetic words, different for every seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    for sentence_start in range(0, n_words, 9):
        words[sentence_start] = words[sentence_start].capitalize()
        words[sentence_start - 1] += "."
    return " ".join(words)


def documents(spark, rows, *, clashing=False):
    """Create a DataFrame from auto-numbered texts or (doc_id, text[, lang, source]) tuples."""
    with_ids = (
        row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)
    )
    with_defaults = ((*row, *("en", "web")[len(row) - 2 :]) for row in with_ids)
    with_lengths = [
        (*row, None if row[1] is None else len(row[1])) for row in with_defaults
    ]
    docs = create_local_dataframe(spark, with_lengths, DOCUMENT_SCHEMA)
    return with_conflicting_columns(docs) if clashing else docs


def with_conflicting_columns(df):
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_texts_by_id(data_dir):
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }


def assert_no_python_udfs(spark, job):
    """Run a job and assert its query plans have no Python UDFs, Cartesian or nested loop joins."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return [
            executions.apply(n)
            for n in range(max(executions.size() - 100, 0), executions.size())
        ]

    last_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    job().write.save(format="noop", mode="append")
    plans = [
        e.physicalPlanDescription()
        for e in get_recent_executions()
        if e.executionId() > last_id
    ]
    assert plans and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )
