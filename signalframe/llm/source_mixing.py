"""Mix sources to target weights by Sainte-Lague apportionment of equal blocks.

Every source gets a target number of words. Its documents are dealt into shards by
the hash of their ids. Blocks of words are allotted to sources, and a source's blocks
to its shards, by the highest quotients, which gives every shard an integer quota.
Each shard then selects that many of its blocks, chosen with a seed.

A source of n documents has about the square root of n shards of as many documents,
so that neither the list of a source's shards nor one shard's documents grow with
the corpus as a whole, also when one source holds a third of it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_WORDS = 16
#: White space that separates words: space and the control characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"


def apportion(weights: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Lague: seats go one by one to the highest quotient weight / (2 * held + 1).

    Equal quotients go to the earlier party. Rounding at a fitting divisor gives
    nearly all seats at once; the quotients decide the rest.
    """
    weights = np.asarray(weights, float)
    if not len(weights) or weights.sum() <= 0:
        return np.zeros(len(weights), np.int64)
    divisor = weights.sum() / max(seats, 1)
    held = np.maximum(np.ceil(weights / divisor - 0.5).astype(np.int64) - 1, 0)
    while held.sum() > seats:
        held = np.maximum(held - 1, 0)
    while (left := seats - held.sum()) > 0:
        # The next seat of every party; only the best of them are sure to be due.
        quotient = weights / (2 * held + 1)
        after = (weights / (2 * held + 3)).max()
        due = np.flatnonzero(quotient > after)
        best = due[np.argsort(-quotient[due], kind="stable")] if len(due) else [int(quotient.argmax())]
        held[best[:left]] += 1
    return held


def share_out(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """Targets in proportion to weights, at most ``most`` times a size; the excess is shared again."""
    limits, targets, free = most * sizes, np.zeros(len(sizes)), sizes > 0
    while free.any():
        targets[free] = (total - limits[~free].sum()) * weights[free] / weights[free].sum()
        over = free & (targets > limits)
        if not over.any():
            break
        free &= ~over
        targets[~free] = limits[~free]
    return targets


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = BLOCK_WORDS,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Sources in code point order, null last, take the ``weights`` in turn and share
    ``share`` times all words. No target exceeds ``most`` times its source's words;
    what is over goes to the others by weight. Returns the id, ``source``, ``size``
    (words in the text; null: 0), ``source_size``, ``target`` and ``taken``, which
    counts repeats, one row per input row. ``taken`` is at most ``most`` times
    ``size``. Equal seeds give equal results; rows with equal ids fall into one shard.
    Sources without words have target 0.
    """
    sizes = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )

    def plan(sources: pd.DataFrame) -> pd.DataFrame:
        names = sources["source"]
        order = sorted(range(len(names)), key=lambda i: (names[i] is None, names[i] or ""))
        sources = sources.iloc[order].reset_index(drop=True)
        words = sources["source_size"].to_numpy(float)
        each = np.resize(np.array(weights, float), len(sources))
        sources["target"] = share_out(words, each, share * words.sum(), most)
        sources["blocks"] = apportion(sources["target"].to_numpy(), round(sources["target"].sum() / block_words))
        return sources[["source", "source_size", "target", "blocks", "shards"]]

    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.ceil(F.sqrt(F.count("*"))).alias("shards"))
        .groupBy(F.lit(0).alias("all"))
        .applyInPandas(plan, "source string, source_size long, target double, blocks long, shards long")
    )
    dealt = sizes.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64("id", F.lit(seed)), F.col("shards")))

    def quotas(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("shard", ignore_index=True)
        shards["quota"] = apportion(shards["words"].to_numpy(), int(shards["blocks"].iloc[0]))
        return shards[["source", "shard", "quota"]]

    allotted = (
        dealt.groupBy("source", "shard")
        .agg(F.sum("size").alias("words"), F.first("blocks").alias("blocks"))
        .groupBy("source")
        .applyInPandas(quotas, "source string, shard long, quota long")
        .select(F.col("source").alias("of"), F.col("shard").alias("part"), "quota")
    )
    ready = dealt.join(allotted, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part")))

    def select_blocks(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["id", "size"], ignore_index=True)
        shard = shard.iloc[np.random.default_rng(seed).permutation(len(shard))]
        ends = np.cumsum(shard["size"].to_numpy())
        count = -(-int(ends[-1]) // block_words)
        taken = np.zeros(len(shard), np.int64)
        if count:
            cuts = ends[-1] * np.arange(count + 1) // count
            times, extra = divmod(min(int(shard["quota"].iloc[0]), int(most * count)), count)
            chosen = np.full(count, times)
            chosen[np.random.default_rng([seed, int(shard["shard"].iloc[0])]).permutation(count)[:extra]] += 1
            # Words taken up to each cut, and from there up to each document's end.
            upto = np.concatenate([[0], np.cumsum(chosen * np.diff(cuts))])
            block = np.minimum(np.searchsorted(cuts, ends, "right") - 1, count - 1)
            at_end = upto[block] + chosen[block] * (ends - cuts[block])
            taken = np.diff(at_end, prepend=0)
        return shard.assign(taken=taken)[["id", "source", "size", "source_size", "target", "taken"]]

    id_type = sizes.schema["id"].dataType.simpleString()
    columns = f"id {id_type}, source string, size long, source_size long, target double, taken long"
    mixed = ready.groupBy("source", "shard").applyInPandas(select_blocks, columns)
    return mixed.withColumnRenamed("id", id_col)
