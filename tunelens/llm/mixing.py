"""Weighted source mixing over token blocks, using only DataFrame operations.

Each source's tokens (words) are packed into fixed-length blocks. For every output shard, the number
of slots filled by each source is drawn. A source's draws are numbered across shards, mapped to
block indexes by a pseudorandom permutation, and joined to the blocks.

There is no random sampling or sorting: a slot's block is a deterministic function of its position
and the seed, so reruns and task retries produce the same result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import alias_expressions
from tunelens.llm.frames import (
    WORD_PATTERN,
    join_metadata,
    columns,
    deduplicate_by_id,
    stored,
    word_count,
)
from tunelens.operators.joins import null_safe_join, skew_aware_join
from tunelens.operators.ordered import with_running_sums

_SHUFFLE_ROUNDS = 24
# Each source's draws are generated in runs of this length, to spread them across tasks.
_DRAWS_PER_RUN = 4096


@dataclass(frozen=True)
class SourceMixture:
    """A mixture stored as references to documents; the text is only joined in on demand.

    Attributes:
        docs: The deduplicated input documents.
        sizes: doc_id, source and size, in tokens.
        sources: source, source_size, weight and target.
        pieces: One row for each document in each slot: shard, slot, source, epoch, block, doc_id,
            first_token and n_tokens (within the document) and position (within the block).
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return doc_id, size, source_size, target, `taken` (tokens, with repeats) and source."""
        token_usage = self.pieces.groupBy("doc_id").agg(
            *alias_expressions(taken="sum(n_tokens)")
        )
        targets = self.sources.selectExpr(
            "struct(source) AS key", "source_size", "target"
        )
        doc_usage = self.sizes.join(token_usage, "doc_id", "left").withColumn(
            "key", F.struct("source")
        )
        key_counts = self.sizes.groupBy(F.struct("source").alias("key")).count()
        return skew_aware_join(
            doc_usage, targets, ["key"], salt_by=["doc_id"], load=key_counts
        ).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) AS taken",
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return the training sequences: shard, slot, source and `tokens`."""
        doc_slices = self.pieces.groupBy("doc_id").agg(
            *alias_expressions(
                cuts="collect_list(struct(shard, slot, position, first_token, n_tokens))"
            )
        )
        tokens = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("tokens")
        slice_sql = "struct(position, slice(tokens, int(first_token) + 1, int(n_tokens)) AS tokens)"
        return (
            join_metadata(
                self.docs.select("doc_id", "source", "text"), stored(doc_slices)
            )
            .select("source", "cuts", tokens)
            .selectExpr("source", "tokens", "inline(cuts)")
            .selectExpr("shard", "slot", "source", f"{slice_sql} AS piece")
            .groupBy("shard", "slot", "source")
            .agg(
                *alias_expressions(
                    tokens="flatten(sort_array(collect_list(piece)).tokens)"
                )
            )
        )

    def documents(self) -> DataFrame:
        """Return whole documents, once per draw of the block containing their middle token."""
        sampled_ids = stored(
            self.pieces.join(self.sizes.select("doc_id", "size"), "doc_id")
            .filter("size div 2 BETWEEN first_token AND first_token + n_tokens - 1")
            .select("doc_id")
        )
        return join_metadata(self.docs, sampled_ids).select(columns(self.docs))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> SourceMixture:
    """Sample a fraction `share` of all tokens, split across sources by (source, weight) rows.

    Each source meets its token target exactly, and no block repeats until all of that source's
    blocks have been used. Only its last block and its last draw can be partial.

    Null is treated as a regular source, and sources without a positive weight are not sampled.
    A null or wordless text has size 0 and is never sampled; a long text spans blocks. Rows with a
    null id are dropped, and for duplicate ids the row with the greatest text is used. Empty input
    returns no rows.

    Args:
        max_epochs: Maximum passes over a source; any excess is redistributed to the other sources.
        shard_blocks: Number of slots in every shard except the last.
    """
    docs = deduplicate_by_id(docs)
    sizes = stored(docs.select("doc_id", "source", word_count().alias("size")))
    sources = _compute_token_targets(sizes, weights, share, max_epochs)
    slot_counts = draw_slot_counts(sources, block_tokens, shard_blocks, seed)
    # Slots are exploded from a few rows, so Spark would underestimate and broadcast them.
    slots = _fill_slots(slot_counts, block_tokens, seed).hint("merge")
    pieces = (
        null_safe_join(slots, _pack_blocks(sizes, block_tokens), ["source", "block"])
        .filter("position < wanted")
        .withColumn("n_tokens", F.expr("least(n_tokens, wanted - position)"))
        .drop("wanted")
    )
    return SourceMixture(docs, sizes, sources, pieces)


def permute_index(index: str, size: str, key: str) -> str:
    """Build a SQL expression for a keyed pseudorandom permutation of [0, size).

    This is the swap-or-not shuffle of Hoang, Morris and Rogaway (2012). It handles any size without
    retries, so it fits in a single expression.
    """
    partner_sql = f"pmod(pmod(xxhash64({key}, turn), {size}) - held, {size})"
    should_swap = f"xxhash64({key}, turn, greatest(held, {partner_sql})) < 0"
    round_sql = f"(held, turn) -> if({should_swap}, {partner_sql}, held)"
    return f"aggregate(sequence(1, {_SHUFFLE_ROUNDS}), bigint({index}), {round_sql})"


def draw_slot_counts(
    sources: DataFrame, block_tokens: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Draw the number of slots (`count`) that each source fills in each shard.

    These are multinomial draws, conditioned on every source reaching exactly its quota: each source
    gets one entry (`ticket`) per block of its quota, and the entries are permuted over all slots.
    Independent draws would miss small targets by a wide margin and could exceed the epoch limit.
    """
    epoch_blocks = f"((source_size + {block_tokens - 1}) div {block_tokens})"
    remainder_blocks = f"(quota % source_size + {block_tokens - 1}) div {block_tokens}"
    quotas = (
        sources.selectExpr("source", "source_size", "bigint(round(target)) AS quota")
        .filter("quota > 0")
        .selectExpr(
            "*",
            f"quota div source_size * {epoch_blocks} + {remainder_blocks} AS tickets",
        )
    )
    global_slot = permute_index(
        "tickets_so_far - 1 - ticket", "tickets_total", f"{seed}"
    )
    return (
        with_running_sums(quotas, [], ["source"], {"tickets": "tickets"})
        .selectExpr("*", f"explode(sequence(0L, tickets - 1, {_DRAWS_PER_RUN})) AS run")
        .repartition(
            sources.sparkSession.sparkContext.defaultParallelism, "source", "run"
        )
        .selectExpr(
            "*",
            f"explode(sequence(run, least(run + {_DRAWS_PER_RUN}, tickets) - 1)) AS ticket",
        )
        .selectExpr(
            "source",
            "source_size",
            "quota",
            f"{global_slot} div {shard_blocks} AS shard",
        )
        .groupBy("shard", "source", "source_size", "quota")
        .count()
    )


def _compute_token_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate the token budget across sources by weight, capping each at `max_epochs` passes.

    This is water-filling: sources reach their caps in order of size / weight. Assuming all earlier
    sources are capped never overestimates the tokens per unit of weight, so the maximum is correct.
    """
    source_weights = weights.groupBy("source").agg(
        *alias_expressions(weight="double(max(weight))")
    )
    source_sizes = sizes.groupBy("source").agg(
        *alias_expressions(source_size="sum(size)")
    )
    sources = stored(
        null_safe_join(source_sizes, source_weights, ["source"], "left").withColumn(
            "weight", F.expr("greatest(nanvl(weight, 0D), 0D)")
        )
    )
    order_by = [F.try_divide("source_size", "weight").asc_nulls_last(), "source"]
    remaining_budget = (
        f"{share}D * size_total - {max_epochs} * (size_so_far - source_size)"
    )
    (tokens_per_weight,) = (
        with_running_sums(
            sources, [], order_by, {"size": "source_size", "weight": "weight"}
        )
        .filter("weight > 0")
        .selectExpr(
            f"nvl(max(({remaining_budget}) / (greatest(weight_total - weight_so_far, 0) + weight)), 0)"
        )
        .first()
    )
    target = F.least(
        F.col("source_size") * float(max_epochs), F.col("weight") * tokens_per_weight
    )
    return sources.withColumn("target", target)


def _pack_blocks(sizes: DataFrame, block_tokens: int) -> DataFrame:
    """Concatenate each source's documents in id order and split them at block boundaries."""
    block_range = f"sequence(low div {block_tokens}, (high - 1) div {block_tokens})"
    return (
        with_running_sums(
            sizes.filter("size > 0"), ["source"], ["doc_id"], {"tokens": "size"}
        )
        .selectExpr(
            "source", "doc_id", "tokens_so_far - size AS low", "tokens_so_far AS high"
        )
        .selectExpr("*", f"explode({block_range}) AS block")
        .selectExpr("*", f"greatest(low, block * {block_tokens}) AS start")
        .selectExpr(
            "source",
            "block",
            "doc_id",
            "start - low AS first_token",
            f"least(high, (block + 1) * {block_tokens}) - start AS n_tokens",
            f"start % {block_tokens} AS position",
        )
    )


def _fill_slots(slot_counts: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Assign each slot a source, epoch and block, with the remaining token quota as `wanted`."""
    epoch_blocks = f"((source_size + {block_tokens - 1}) div {block_tokens})"
    full_blocks = f"(source_size div {block_tokens})"
    # A partial block stays last in its epoch, so that all earlier draws have a known length.
    block_sql = f"if(nth < {full_blocks}, {permute_index('nth', full_blocks, f'{seed}, source, epoch')}, nth)"
    return (
        with_running_sums(slot_counts, ["source"], ["shard"], {"draws": "count"})
        # Otherwise Spark would coalesce the few count rows and generate every slot in one task.
        .repartition(slot_counts.sparkSession.sparkContext.defaultParallelism, "shard")
        .selectExpr(
            "*",
            "draws_so_far - count AS first_draw",
            "sum(count) OVER (PARTITION BY shard ORDER BY source) - count AS first_slot",
            "sum(count) OVER (PARTITION BY shard) AS slots",
        )
        .selectExpr("*", "explode(sequence(0L, count - 1)) AS step")
        .selectExpr(
            "*",
            f"(first_draw + step) div {epoch_blocks} AS epoch",
            f"(first_draw + step) % {epoch_blocks} AS nth",
        )
        .selectExpr(
            "shard",
            f"{permute_index('first_slot + step', 'slots', f'{seed}, shard')} AS slot",
            "source",
            "epoch",
            f"{block_sql} AS block",
            f"quota - epoch * source_size - nth * {block_tokens} AS wanted",
        )
    )
