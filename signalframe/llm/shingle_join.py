"""Link documents by the Jaccard similarity of their word n-grams.

All n-grams have one global order, that of their hashes. It is cut into fragments:
two sets that differ in at most k n-grams agree on at least one of more than k
fragments, so only documents with an equal fragment are compared. A passage that
many unlike documents share does not fill a fragment and brings none together.

Candidates are compared fragment by fragment: partial overlaps are counted
separately and summed per pair. Equal texts count as one. A group of candidates is
first linked to its most typical document, often the original. Documents that are then
still in different components are compared only if they have one of their rarest
n-grams in common, so that groups of copies never become all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.llm.components import components
from signalframe.session import new_output_dir

PARTS = 8
#: Fragments beyond k + 1, so that empty ones do not hide a pair.
SPARE = 5
#: Largest number of small rows that is sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def saved(rows: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to the shared folder."""
    path = new_output_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def small(rows: DataFrame) -> DataFrame:
    """Saved rows, marked for a broadcast if they are few enough."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_IDS else rows


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams.

    Only A to Z are lower-cased, and words end at ASCII white space. A text with fewer
    words has them all as one n-gram; without words the set is empty.
    """
    found = np.array(text.encode().lower().split(), object)
    if not len(found):
        return np.array([], np.uint64)
    hashes = pd.util.hash_array(found, categorize=False)
    words, total = min(words, len(hashes)), np.uint64(0)
    with np.errstate(over="ignore"):
        for k in range(words):
            total = (total ^ hashes[k : len(hashes) - words + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
            total = total ^ (total >> np.uint64(29))
    return np.unique(total)


def size_classes(percent: int, largest: int) -> list[int]:
    """Upper bounds of set sizes; a set's partners lie in its own class or the next."""
    bounds = [1]
    while bounds[-1] < largest:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 100 // percent, bounds[-1] * 3 // 2))
    return bounds


def fragment_keys(hashes: np.ndarray, percent: int, bounds: list[int]) -> tuple[np.ndarray, int]:
    """A key for each fragment that is not empty, and how many a similar set surely shares.

    The largest sets of a size class differ in k n-grams, so they have k + 1 + SPARE
    fragments. Smaller sets differ in fewer, and share the others. Those that are empty
    have no key.
    """
    keys, needed, size = [], [], len(hashes)
    own = int(np.searchsorted(bounds, size))
    for tag in (own, own + 1):
        if tag > own and size * 100 // percent <= bounds[own]:
            break
        differ = (100 - percent) * 2 * bounds[tag] // (100 + percent)
        count = differ + 1 + SPARE if differ else 1
        home = (hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
        first = np.flatnonzero(np.r_[True, home[1:] != home[:-1]])
        partner = min(size * 100 // percent, bounds[tag])
        needed.append(max(1, len(first) - (100 - percent) * (size + partner) // (100 + percent)))
        with np.errstate(over="ignore"):
            mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            total = np.add.reduceat(mixed ^ (mixed >> np.uint64(27)), first)
            keys.append((total + home[first] * np.uint64(0x94D049BB133111EB) + np.uint64(tag)) * np.uint64(0x9E3779B97F4A7C15))
    return np.concatenate(keys).view(np.int64), min(needed)


def link_documents(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The component of every document under links of Jaccard similarity.

    Two documents link when their sets of ``words``-word n-grams share at least
    ``percent`` of their union. Returns the id, ``n_shingles`` (size of the set) and
    ``component_id``, the smallest id reachable by links, one row per input row. Null
    texts and texts without words have size 0 and link with nothing. Ids are longs;
    a row without id has no component, and rows with equal ids count as linked.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    bounds = size_classes(percent, 1 << 40)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_hashes(text.as_py(), words) for text in batch["text"]]
            keyed = [fragment_keys(x, percent, bounds) if len(x) else (np.array([], np.int64), 0) for x in found]
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch["id"], "digest": batch["digest"], "n_shingles": pa.array(map(len, found), pa.int64()),
                    "needed": pa.array([x[1] for x in keyed], pa.int32()),
                    "keys": pa.array([x[0] for x in keyed], pa.list_(pa.int64())),
                }
            )

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                hashes = shingle_hashes(text.as_py(), words)
                cuts = np.searchsorted(hashes, np.arange(1, PARTS, dtype=np.uint64) << np.uint64(61))
                grams = [pa.array(x.view(np.int64)) for x in np.split(hashes, cuts)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": np.full(PARTS, doc), "part": np.arange(PARTS, dtype=np.int32),
                        "size": np.full(PARTS, len(hashes)), "grams": pa.array(grams, pa.list_(pa.int64())),
                    }
                )

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array(shingle_hashes(text.as_py(), words).view(np.int64)) for text in batch["text"]]
            grams = pa.array(found, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "component": batch["component"], "grams": grams})

    # Of equal texts, only the one with the smallest id is cut into n-grams.
    digest = F.unhex(F.md5("text")).alias("digest")
    texts = saved(rows.select("id", digest, F.col("text").rlike(r"[^\x20\x09-\x0D]").alias("worded")), "texts")
    firsts = texts.groupBy("digest").agg(F.min("id").alias("first"))
    copies = saved(texts.join(firsts, "digest").where("id > first"), "copies")
    single = rows.select("*", digest).join(small(copies.select("id", "digest")), ["id", "digest"], "left_anti")
    sets = saved(single.mapInArrow(keys, "id long, digest binary, n_shingles long, needed int, keys array<long>"), "sets")

    keyed = sets.where("id is not null").select("id", "needed", F.explode("keys").alias("key"))
    repeated = keyed.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1")
    # The keys that a document shares with others. The more holders they have in all, the
    # more typical it is of its group.
    own = Window.partitionBy("id")
    shared = keyed.join(small(saved(repeated, "repeated")), "key").select(
        "*", F.sum("holders").over(own).alias("typical"),
        F.row_number().over(own.orderBy(F.desc("holders"), F.desc("key"))).alias("place"),
    )
    shared = saved(shared, "shared")
    centers = shared.groupBy("key").agg(F.max(F.struct("typical", -F.col("id"), "id"))["id"].alias("center"))

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = saved(pairs, "pairs")
        involved = saved(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "involved")
        cut = single.join(small(involved), "id", "left_semi").select("id", "text")
        cut = cut.mapInArrow(parts, "id long, part int, size long, grams array<long>")
        left = cut.select(F.col("id").alias("b"), "part", F.col("size").alias("size_b"), F.col("grams").alias("grams_b"))
        right = cut.select(F.col("id").alias("a"), "part", F.col("size").alias("size_a"), F.col("grams").alias("grams_a"))
        overlap = F.sum(F.size(F.array_intersect("grams_a", "grams_b"))).alias("overlap")
        counted = pairs.join(left, "b").join(right, ["a", "part"]).groupBy("a", "b", "size_a", "size_b").agg(overlap)
        alike = 100 * F.col("overlap") >= percent * (F.col("size_a") + F.col("size_b") - F.col("overlap"))
        return saved(counted.where(alike).select("a", "b"), "links")

    # Each document is first compared with the one that it shares most keys with.
    often = shared.join(centers, "key").where("id != center").groupBy("id", F.col("center").alias("a")).agg(F.count("*").alias("n"), F.first("needed").alias("needed"))
    first = often.where("n >= needed").groupBy("id").agg(F.max_by("a", F.struct("n", -F.col("a"))).alias("a")).select("a", F.col("id").alias("b"))
    links = verified(first)

    # A similar pair shares `needed` keys, so it still shares one if each document leaves out
    # its `needed` - 1 most frequent keys. Those are the keys that unlike documents share.
    placed = shared.where("place >= needed").join(components(links), "id", "left").select("key", "id", F.coalesce("component_id", "id").alias("component"))
    placed = saved(placed, "placed")
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_ = saved(placed.join(mixed.select("key"), "key").join(sets.select("id", "n_shingles"), "id"), "open")

    # The n-grams that each of these documents must share with a partner, given the smallest
    # set that it has a key in common with.
    least = open_.groupBy("key").agg(F.min("n_shingles").alias("least"))
    least = open_.join(least, "key").groupBy("id", "component", "n_shingles").agg(F.min("least").alias("least"))
    partner = F.greatest("least", F.ceil(F.col("n_shingles") * percent / 100))
    wanted = F.ceil(percent * (F.col("n_shingles") + partner) / (100 + percent)).alias("wanted")
    wanted = saved(least.select("id", "component", "n_shingles", wanted), "wanted")
    grams = single.join(small(wanted.select("id", "component")), "id").select("id", "component", "text")
    grams = saved(grams.mapInArrow(whole, "id long, component long, grams array<long>"), "grams")
    grams = grams.select("id", "component", F.explode("grams").alias("gram"))

    # Only n-grams that reach across components can count. In order from the rarest, a pair
    # that shares enough of them has one in common before either document's last `wanted` - 1.
    across = grams.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("holders"))
    across = small(saved(across.where("low < high").select("gram", "holders"), "across"))
    ranked = grams.join(across, "gram").select(
        "id", "gram", F.count("*").over(own).alias("usable"), F.row_number().over(own.orderBy("holders", "gram")).alias("rank"),
    )
    ranked = ranked.join(small(wanted), "id").where("rank <= usable - wanted + 1")
    ranked = saved(ranked.select("gram", "id", "component", "n_shingles", (F.col("usable") - F.col("rank") + 1).alias("left")), "ranked")
    a, b = ranked.alias("a"), ranked.alias("b")
    enough = (100 + percent) * F.least("a.left", "b.left") >= percent * (F.col("a.n_shingles") + F.col("b.n_shingles"))
    apart = (F.col("a.gram") == F.col("b.gram")) & (F.col("a.id") < F.col("b.id")) & (F.col("a.component") != F.col("b.component"))
    rest = a.join(b, apart & enough).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()

    same = copies.where("worded").select(F.col("first").alias("a"), F.col("id").alias("b"))
    found = components(links.union(verified(rest)).union(same))
    sizes = sets.groupBy("digest").agg(F.first("n_shingles").alias("n_shingles"))
    result = texts.join(sizes, "digest").join(found, "id", "left")
    return result.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
