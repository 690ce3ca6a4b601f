"""Find secrets: fixed formats, and random strings told apart by Markov models.

Assigned passwords, access keys and long hexadecimal strings are found by their
formats. Two character models, one of random strings and one of ordinary words and
identifiers, are trained on the corpus: on known secrets, mixed with strings of evenly
drawn characters, and on all other text. Any other token of 12 characters or more whose
characters follow each other as in random strings is reported too. Case is ignored, so
that identifiers in camel case read as the words they consist of.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.llm.text_spans import find_spans, labelled, mark_known
from signalframe.session import shared_dir

KEYWORD = "(?i:password|passwd|secret|token|api_?key)"
ASSIGN = rf"""{KEYWORD}["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]++"""
VALUE = rf"""^{KEYWORD}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS = "AKIA[A-Z0-9]{14,}+"
HEX = "[0-9a-f]{16,}+"
CHARACTERS = "[A-Za-z0-9+/_=-]"
TOKEN = rf"(?:(?<!{CHARACTERS})|\G){CHARACTERS}{{12,}}+"
KINDS = ("assign", "access", "hex")
#: Every pair of neighbouring letters and digits.
PAIRS = "(?=([a-z0-9]{2}))"
SYMBOLS = "0123456789abcdefghijklmnopqrstuvwxyz"
#: Mean log-likelihood ratio per character from which a token counts as random.
RANDOM = 0.5


def known_formats(text: Column) -> Column:
    """Spans of assigned secrets, access keys and hexadecimal strings, by position, then kind."""
    every = lambda x: F.lit(True)
    return F.array_sort(
        F.concat(
            labelled("assign", 0, find_spans(text, ASSIGN, KEYWORD), lambda x: F.length(F.regexp_extract(x["value"], VALUE, 1)) >= 12),
            labelled("access", 1, find_spans(text, ACCESS, "AKIA"), every),
            labelled("hex", 2, find_spans(text, HEX, "[0-9a-f]{16}"), every),
        )
    )


def _pairs(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(PAIRS), 1)


def _counts(pairs: DataFrame) -> np.ndarray:
    """How often each character follows each other one. ``pairs``: column ``pair``, repeats included."""
    counts = np.zeros((len(SYMBOLS),) * 2)
    for pair, n in pairs.groupBy("pair").count().collect():
        counts[SYMBOLS.index(pair[0]), SYMBOLS.index(pair[1])] = n
    return counts


def gains(secret: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of random to ordinary strings for every pair of characters."""
    after = lambda n: (n + 1) / (n.sum(1, keepdims=True) + len(SYMBOLS))
    return np.log((after(secret) + 1 / len(SYMBOLS)) / 2) - np.log(after(ordinary))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of secrets in every text, one row per input row.

    Returns the id, ``base`` (spans of known formats) and ``random`` (other tokens that
    look random), arrays of structs with ``first``, ``last`` (code points, end exclusive)
    and ``kind``. Null and empty texts have none. Equal rows get equal results.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    read = rows.select(
        "id", known_formats(F.col("text")).alias("base"), find_spans(F.col("text"), TOKEN, CHARACTERS + "{12}").alias("tokens")
    ).checkpoint()
    read = read.withColumn("tokens", mark_known(F.col("tokens"), F.col("base")))
    secret = _counts(read.select(F.explode("tokens").alias("x")).where("x.known").select(F.explode(_pairs(F.col("x.value"))).alias("pair")))
    every = _counts(rows.select(F.explode(_pairs(F.col("text"))).alias("pair")))
    table = gains(secret, np.maximum(every - secret, 0))
    table = F.split(F.lit(",".join(map(str, table.ravel()))), ",").cast("array<double>")

    def code(char: Column) -> Column:
        return F.ascii(char) - F.when(char >= "a", 87).otherwise(48)

    def mean(value: Column) -> Column:
        steps = F.transform(_pairs(value), lambda x: F.get(table, code(x) * len(SYMBOLS) + code(F.right(x, F.lit(1)))))
        return F.aggregate(steps, F.lit(0.0), lambda total, x: total + x) / F.greatest(F.size(steps), F.lit(1))

    random = labelled("random", len(KINDS), F.col("tokens"), lambda x: ~x["known"] & (mean(x["value"]) >= RANDOM))
    return read.select(F.col("id").alias(id_col), "base", random.alias("random"))
