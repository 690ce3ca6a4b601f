"""Byte-level BPE encoding and decoding of a whole corpus.

Texts are split into words with their positions. The words are shuffled so that
every distinct word meets in one task and is encoded once. Its ids return to the
documents, which are put together again by position. To keep the shuffle small,
documents travel in chunks: a chunk has each of its distinct words once, in buckets
by the words' hashes, and its positions are compressed references to them. A very
frequent word is therefore one entry per chunk, never one per occurrence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalframe.llm.tokenizer import vocabulary

CHUNK_CHARS = 32 << 20
BLOCK_WORDS = 1 << 19


def _pack(codes: np.ndarray) -> bytes:
    """Compress small integers as one plane per byte position."""
    planes = codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes, count: int) -> np.ndarray:
    planes = pa.decompress(data, 4 * int(count), "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(4, count).T.copy().view("<u4").ravel()


def _to_bytes(**columns: pa.Array) -> bytes:
    """Columns of equal length as one compressed value."""
    batch, sink = pa.RecordBatch.from_pydict(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _from_bytes(data: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(data.as_buffer()).read_next_batch()


def encode_documents(
    docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text", chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Token ids of every document, as encoding each whole text at once gives them.

    Returns ``id_col``, ``n_tokens`` (long) and ``ids`` (array of int), one row
    per input row. Null and empty texts have no tokens. Repeated ids are kept as
    separate rows; other columns are ignored, whatever their names. ``docs``
    should come from a table, so that a repeated task reads the same rows in the
    same order. A chunk ends after ``chunk_chars`` characters, or with the one
    longer text that it holds, which bounds what a task keeps in memory.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(Path(ranks).read_bytes())
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = vocabulary(shipped.value).words
        chunk, seen, chars = TaskContext.get().partitionId() << 32, {}, 0
        ids, counts, codes = [], [], []

        def chunk_rows() -> pa.RecordBatch:
            flat = np.concatenate(codes)
            by_use = np.argsort(-np.bincount(flat, minlength=len(seen)), kind="stable")
            rank = np.empty(len(seen), np.int64)
            rank[by_use] = np.arange(len(seen))
            words = np.array([*seen, ""], object)[by_use]
            home = pd.util.hash_array(words, categorize=False) % buckets if len(words) else np.array([], int)
            order = np.argsort(home, kind="stable")
            cuts = np.searchsorted(home[order], np.arange(buckets + 1))
            parts = [(k, order[a:b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
            documents = _to_bytes(id=pa.concat_arrays(ids), words=pa.array(counts, pa.int64()))
            return pa.RecordBatch.from_pydict(
                {
                    "bucket": pa.array([chunk % buckets, *(k for k, _ in parts)], pa.int32()),
                    "chunk": pa.array([chunk] * (1 + len(parts)), pa.int64()),
                    "content": [documents, *(_to_bytes(word=pa.array(words[x], pa.string())) for _, x in parts)],
                    "positions": pa.array([_pack(rank[flat]), *[None] * len(parts)], pa.binary()),
                    "homes": pa.array([_pack(home), *[None] * len(parts)], pa.binary()),
                }
            )

        for batch in batches:
            for row, text in enumerate(batch["text"]):
                text = text.as_py()
                if ids and chars + len(text) > chunk_chars:
                    yield chunk_rows()
                    seen, ids, counts, codes, chars, chunk = {}, [], [], [], 0, chunk + 1
                words = words_of(text)
                for word in words:
                    if word not in seen:
                        seen[word] = len(seen)
                codes.append(np.fromiter(map(seen.__getitem__, words), np.uint32, len(words)))
                ids.append(batch["id"].slice(row, 1))
                counts.append(len(words))
                chars += len(text)
        if ids:
            yield chunk_rows()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_word, known = vocabulary(shipped.value).encode_word, {}
        for batch in batches:
            found = []
            for content, positions in zip(batch["content"], batch["positions"], strict=True):
                if positions.is_valid:
                    found.append(content.as_py())
                    continue
                words = _from_bytes(content)["word"].to_pylist()
                for word in words:
                    if word not in known:
                        known[word] = np.array(encode_word(word), np.uint32)
                ids = [known[word] for word in words]
                found.append(_to_bytes(sizes=pa.array([[len(x) for x in ids]]), ids=pa.array([_pack(np.concatenate(ids))])))
            yield batch.set_column(2, "content", pa.array(found, pa.binary()))

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            for bucket, content, positions, homes in zip(*map(batch.column, ("bucket", "content", "positions", "homes")), strict=True):
                part = _from_bytes(content)
                if positions.is_valid:
                    docs_of, packed, packed_homes = part, positions.as_py(), homes.as_py()
                else:
                    sizes = part["sizes"].flatten().to_numpy()
                    parts.append((bucket.as_py(), sizes, _unpack(part["ids"][0].as_py(), sizes.sum())))
        parts.sort(key=lambda x: x[0])
        sizes = np.concatenate([np.array([], np.int64), *(x for _, x, _ in parts)])
        found = np.concatenate([np.array([], np.uint32), *(x for *_, x in parts)])
        code = np.argsort(_unpack(packed_homes, len(sizes)), kind="stable")
        starts, lengths = np.zeros(len(code), np.int64), np.zeros(len(code), np.int64)
        starts[code], lengths[code] = np.cumsum(sizes) - sizes, sizes
        doc_words = docs_of["words"].to_numpy()
        where, ends = _unpack(packed, int(doc_words.sum())), np.cumsum(doc_words)
        first = 0
        while first < len(doc_words):
            begin = ends[first] - doc_words[first]
            last = max(first + 1, int(np.searchsorted(ends, begin + BLOCK_WORDS, "right")))
            here = where[begin : ends[last - 1]]
            n = lengths[here]
            upto = np.concatenate([[0], np.cumsum(n)])
            tokens = found[np.repeat(starts[here] - upto[:-1], n) + np.arange(upto[-1])]
            offsets = upto[np.concatenate([[0], ends[first:last] - begin])]
            yield pa.RecordBatch.from_pydict(
                {
                    id_col: docs_of["id"].slice(first, last - first),
                    "n_tokens": pa.array(np.diff(offsets), pa.int64()),
                    "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens, pa.int32())),
                }
            )
            first = last

    wire = "bucket int, chunk long, content binary, positions binary, homes binary"
    id_field = T.StructField(id_col, rows.schema["id"].dataType)
    result = T.StructType([id_field, *T.StructType.fromDDL("n_tokens long, ids array<int>")])
    encoded = rows.mapInArrow(split, wire).repartitionById(buckets, F.col("bucket")).mapInArrow(encode, wire)
    return encoded.groupBy("chunk").applyInArrow(reassemble, result)


def _decoded(batch: pa.RecordBatch, words) -> tuple[np.ndarray, np.ndarray, memoryview]:
    """Ids of a batch, the byte offset at which each row's text starts, and all bytes."""
    ids = batch["ids"].flatten()
    data = words.decode(ids)
    rows = np.concatenate([[0], np.cumsum(batch["ids"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
    ends = np.concatenate([[0], np.cumsum(words.token_lengths[ids.to_numpy()])])
    buffer = data.buffers()[2]
    return rows, ends[rows], memoryview(buffer if buffer is not None else b"")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for (null ids: no bytes)."""
    shipped = encoded.sparkSession.sparkContext.broadcast(Path(ranks).read_bytes())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cuts, data = _decoded(batch, vocabulary(shipped.value))
            texts = [bytes(data[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    kept = encoded.drop("decoded")
    return kept.mapInArrow(decode, T.StructType([*kept.schema, T.StructField("decoded", T.BinaryType())]))


def digest_round_trip(encoded: DataFrame, ranks: str) -> DataFrame:
    """SHA-256 digests of each row's ids and of the text they decode to.

    They prove a round trip without keeping the text: ``ids_sha256`` covers the
    ids as little-endian unsigned 32-bit integers, ``decoded_sha256`` the bytes.
    """
    shipped = encoded.sparkSession.sparkContext.broadcast(Path(ranks).read_bytes())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sha(data: memoryview, cuts: np.ndarray) -> pa.Array:
            return pa.array([hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(cuts, cuts[1:], strict=False)], pa.string())

        for batch in batches:
            rows, cuts, data = _decoded(batch, vocabulary(shipped.value))
            ids = memoryview(batch["ids"].flatten().to_numpy().astype("<u4")).cast("B")
            kept = batch.drop_columns(["ids"])
            yield kept.append_column("ids_sha256", sha(ids, 4 * rows)).append_column("decoded_sha256", sha(data, cuts))

    kept = encoded.drop("ids_sha256", "decoded_sha256")
    fields = [f for f in kept.schema if f.name != "ids"]
    added = [T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())]
    return kept.mapInArrow(digest, T.StructType([*fields, *added]))
