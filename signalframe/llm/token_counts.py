"""Token counts of the sections of documents.

Whole documents are encoded once. Token spans are then joined with the sections'
character spans, both in order, by each token's first character. A token that crosses a boundary therefore counts for the
section in which it begins, and the counts of sections that cover a text add up to
the text's own.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalframe.llm.tokenizer import vocabulary


def count_tokens(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every line of every document.

    Returns the id, ``section`` (from 0), ``first`` and ``last`` (character span, end
    exclusive, line end included) and ``n_tokens``. Null and empty texts have one empty
    section. Rows with repeated or null ids are counted separately.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(Path(ranks).read_bytes())
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def attribute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(shipped.value)
        for batch in batches:
            for row, text in enumerate(batch["text"]):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                character = np.cumsum((data & 0xC0) != 0x80) - 1
                ids = np.array(words.encode(text.as_py()), np.int64)
                ends = np.cumsum(words.token_lengths[ids])
                begins = character[ends - words.token_lengths[ids]]
                cuts = np.r_[0, character[data == 10] + 1, len(text.as_py())].astype(np.int64)
                counts = np.diff(np.searchsorted(begins, cuts))
                yield pa.RecordBatch.from_pydict(
                    {
                        id_col: pa.concat_arrays([batch["id"].slice(row, 1)] * len(counts)),
                        "section": np.arange(len(counts), dtype=np.int32), "first": cuts[:-1], "last": cuts[1:], "n_tokens": counts,
                    }
                )

    key = T.StructField(id_col, rows.schema["id"].dataType)
    return rows.mapInArrow(attribute, T.StructType([key, *T.StructType.fromDDL("section int, first long, last long, n_tokens long")]))
