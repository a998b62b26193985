"""Check token totals against unchunked tokenization and a full recount."""

import base64
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
import tiktoken

from tests.llm.support import documents, prose
from tests.support import assert_same_rows, rows_of
from tunelens.errors import InputError
from tunelens.llm import tokens
from tunelens.llm.corpus import Corpus
from tunelens.llm.tokens import Tokenizer, TokenRollup, compute_token_deltas
from tunelens.sources.literals import create_local_dataframe
from tunelens.sources.storage import Storage

# Two synthetic vocabularies: bytes only, and bytes plus BPE merges that a wrong chunk boundary would prevent.
MERGES = {
    "bytes": [],
    "merged": [
        "ka",
        " k",
        " ka",
        "lo",
        "  ",
        " \n",
        "\n ",
        "\xa0",
        "\xa0 ",
        "'s",
        "é",
        "a ",
        "aa",
    ],
}


@pytest.fixture(scope="module")
def vocabularies(spark, tmp_path_factory):
    encodings_by_tokenizer = {}
    for name, merges in MERGES.items():
        token_bytes = [bytes([byte]) for byte in range(256)] + [
            merge.encode() for merge in merges
        ]
        ranks = {token: rank for rank, token in enumerate(token_bytes)}
        vocab_path = tmp_path_factory.mktemp("vocabulary") / f"{name}.tiktoken"
        vocab_path.write_bytes(
            b"".join(
                b"%s %d\n" % (base64.b64encode(token), rank)
                for token, rank in ranks.items()
            )
        )
        encodings_by_tokenizer[Tokenizer(spark, vocab_path)] = tiktoken.Encoding(
            name, pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
    return encodings_by_tokenizer


def recount(rows, vocabularies):
    totals = defaultdict(lambda: np.zeros(3, int))
    for (_, text, lang, source), (tokenizer, encoding) in product(
        rows, vocabularies.items()
    ):
        counts = (
            1,
            len((text or "").encode()),
            len(encoding.encode_ordinary(text or "")),
        )
        totals[source, lang, tokenizer.version] += counts
    return [(*group, *sums.tolist()) for group, sums in totals.items()]


def test_token_counts_match_tiktoken_for_any_text_length(spark, vocabularies):
    fragments = ["ka", " ", "\n", "\xa0", " ", "'s", "é", "7."]
    texts = ["".join(combination) for combination in product(fragments, repeat=4)]
    texts += [None, "", "<|endoftext|>", "".join(texts) * 20, "a" * 300_000]
    tokenizer, encoding = list(vocabularies.items())[1]
    counts_df = documents(spark, texts, clashing=True).select(
        "doc_id", tokenizer.count("text")
    )
    expected = [
        (n, len(encoding.encode_ordinary(text or ""))) for n, text in enumerate(texts)
    ]
    assert_same_rows(counts_df, expected)


def test_text_is_tokenized_once_per_tokenizer(spark, tiny_dir, vocabularies, capsys):
    compute_token_deltas(
        tokens.build_inserts(Corpus(spark, tiny_dir).documents()), [*vocabularies]
    ).explain()
    assert capsys.readouterr().out.count("n_tokens(") == len(vocabularies)


def test_counts_tokens_in_very_long_whitespace_run(spark, vocabularies):
    counts_df = documents(spark, [" " * 2_000_001 + "ka"]).select(
        [*vocabularies][1].count("text")
    )
    assert rows_of(counts_df) == [(1_000_001,)]


def test_rollup_applies_inserts_updates_and_deletes_exactly_once(
    spark, tmp_path, vocabularies
):
    unchanged_rows = [
        (1, prose(1), "en", "a"),
        (1, prose(1), "en", "a"),
        (None, None, None, None),
    ]
    deleted_rows = [(2, "", "de", "a")]
    old_rows = [(3, prose(3), "en", "a")]
    new_rows = [(3, prose(4), "fr", "")]
    batches = [
        (
            "load",
            tokens.build_inserts(
                documents(
                    spark, unchanged_rows + deleted_rows + old_rows, clashing=True
                )
            ),
            deleted_rows + old_rows,
        ),
        (
            "edit",
            tokens.build_updates(
                documents(spark, old_rows), documents(spark, new_rows)
            ),
            deleted_rows + new_rows,
        ),
        ("idle", tokens.build_inserts(documents(spark, [])), deleted_rows + new_rows),
        ("drop", tokens.build_deletes(documents(spark, deleted_rows)), new_rows),
    ]
    assert rows_of(TokenRollup(spark, str(tmp_path)).totals()) == []
    for batch_id, changes_df, other_rows in batches:
        rollup = TokenRollup(spark, str(tmp_path))
        deltas_df = compute_token_deltas(changes_df, [*vocabularies])
        assert rollup.apply(batch_id, deltas_df) and not rollup.apply(
            batch_id, deltas_df
        )
        assert not rollup.apply("load", deltas_df)
        assert_same_rows(
            rollup.totals(), recount(unchanged_rows + other_rows, vocabularies)
        )


def test_interrupted_or_invalid_batch_leaves_rollup_unchanged(
    spark, tmp_path, monkeypatch
):
    rollup = TokenRollup(spark, str(tmp_path))

    def make_delta_df(*counts):
        return create_local_dataframe(
            spark, [("a", "en", "v1", *counts)], rollup.totals().schema
        )

    rollup.apply("load", make_delta_df(1, 40, 10))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Storage, "move", None)
        rollup.apply("recount", make_delta_df(0, 0, 2))
    for invalid_df in (make_delta_df(-2, -40, -10), make_delta_df(-1, -40, -9)):
        with pytest.raises(InputError):
            rollup.apply("drop", invalid_df)
    assert rollup.batches() == ["load"]

    assert rollup.apply("recount", make_delta_df(0, 0, 2))
    assert_same_rows(rollup.totals(), make_delta_df(1, 40, 12))
