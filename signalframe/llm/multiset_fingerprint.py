"""Order-independent document fingerprints that can be added and subtracted.

Every paragraph is hashed to a wide vector, and a text's fingerprint is the sum of
its paragraphs' vectors, each component modulo a power of two. Texts with the same
paragraphs in any order have equal fingerprints, and a paragraph is inserted or
deleted by adding or subtracting its vector, without reading the text again.

A vector has three parts: the number of clauses, two wide hashes of the paragraph
(equality), and for each of 64 hash bits the number of clauses that set it
(likeness). All expressions are built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLAUSE_END = r"[.!?;:\n]+\s*"
WIDE = (1 << 61) - 1
# Two 30-bit counters share one long; the bits between them take the carry.
PAIR_BITS = (1 << 32) | 1
PAIR = ((1 << 30) - 1) * PAIR_BITS
MASKS = [(1 << 30) - 1, WIDE, WIDE, *[PAIR] * 32]


def _total(values: Column, part, mask: int) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: (total + part(x)).bitwiseAND(F.lit(mask)))


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text as an array of longs; null and empty texts give all zeros."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    hashed = lambda pattern: F.transform(
        F.filter(F.split(text, pattern), lambda x: x != ""), lambda x: F.xxhash64(x)
    )
    wide = lambda seed: lambda x: F.xxhash64(x, F.lit(seed)).bitwiseAND(F.lit(WIDE))
    pair = lambda k: lambda x: F.shiftrightunsigned(x, k).bitwiseAND(F.lit(PAIR_BITS))
    parts = F.struct(hashed(r"\n").alias("paragraphs"), hashed(CLAUSE_END).alias("clauses"))
    return F.transform(
        F.array(parts),
        lambda x: F.array(
            F.size(x["clauses"]).cast("long"),
            *[_total(x["paragraphs"], wide(seed), WIDE) for seed in (1, 2)],
            *[_total(x["clauses"], pair(k), PAIR) for k in range(32)],
        ),
    )[0]


def add(left: Column, right: Column) -> Column:
    """The fingerprint of both texts' paragraphs together."""
    return F.array(*[(left[i] + right[i]).bitwiseAND(F.lit(mask)) for i, mask in enumerate(MASKS)])


def subtract(whole: Column, part: Column) -> Column:
    """The fingerprint that is left when a part's paragraphs are deleted."""
    carry = [mask + 1 if mask != PAIR else (1 << 30) * PAIR_BITS for mask in MASKS]
    return F.array(
        *[(whole[i] - part[i] + F.lit(carry[i])).bitwiseAND(F.lit(mask)) for i, mask in enumerate(MASKS)]
    )


def to_hex(value: Column) -> Column:
    """A fingerprint as a string of hexadecimal digits."""
    return F.array_join(F.transform(value, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of clauses that two fingerprints have in common, from 0 to 1.

    Each hash bit is a vote of +1 or -1 per clause, so that the product of two
    texts' votes estimates how many clauses they share. Equal fingerprints give
    exactly 1, also those of two empty texts.
    """
    low, half = F.lit((1 << 30) - 1), F.lit(2.0)

    def votes(value: Column) -> Column:
        pairs = F.slice(value, 4, 32)
        lanes = F.concat(
            F.transform(pairs, lambda x: x.bitwiseAND(low)), F.transform(pairs, lambda x: F.shiftrightunsigned(x, 32))
        )
        return F.transform(lanes, lambda x: half * x - value[0])

    def product(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    both = F.transform(F.array(F.struct(votes(left).alias("a"), votes(right).alias("b"))), lambda x: F.struct(
        product(x["a"], x["b"]).alias("shared"), (product(x["a"], x["a"]) + product(x["b"], x["b"])).alias("all")
    ))[0]
    share = F.when(both["all"] > 0, half * both["shared"] / both["all"]).otherwise(0.0)
    return F.when(left == right, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)))
