"""Positions of regular-expression matches, with built-in Spark functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<first: int, last: int, value: string, before: string>"
#: Elements that are gathered before they are appended to the rest, so that long arrays aren't copied for each one.
BLOCK = 128


def in_blocks(items: Column) -> Column:
    """An array as an array of arrays, the last of which may be shorter or empty."""
    last = F.greatest(F.floor((F.size(items) - 1) / BLOCK), F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(items, k * BLOCK + 1, F.lit(BLOCK)))


def bound(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def scan(items: Column, carry: Column, step, out: str) -> Column:
    """What ``step(carry, item)`` puts out for each item, in order.

    It returns a struct of the next ``carry`` and ``out``, which is of the SQL type given.
    """
    empty = F.array().cast(f"array<{out}>")

    def one(state: Column, item: Column) -> Column:
        add = lambda new: F.struct(new["carry"].alias("carry"), F.concat(state["done"], F.array(new["out"])).alias("done"))
        return bound(step(state["carry"], item), add)

    def block(state: Column, part: Column) -> Column:
        start = F.struct(state["carry"].alias("carry"), empty.alias("done"))
        add = lambda new: F.struct(new["carry"].alias("carry"), F.concat(state["done"], F.array(new["done"])).alias("done"))
        return bound(F.aggregate(part, start, one), add)

    start = F.struct(carry.alias("carry"), F.array().cast(f"array<array<{out}>>").alias("done"))
    return F.flatten(F.aggregate(bound(items, in_blocks), start, block)["done"])


def _last_word(text: Column) -> Column:
    return F.reverse(F.regexp_extract(F.reverse(text), r"^\s*(\S+)", 1))


def find_spans(text: Column, pattern: str, needs: str, with_word: bool = False) -> Column:
    """All matches of ``pattern``, leftmost and without overlaps, as an array of structs.

    ``first`` and ``last`` (exclusive) count code points, ``value`` is the match and
    ``before``, if wanted, the last word before it. Only texts in which ``needs`` occurs, a
    cheaper pattern that every match contains, are searched.
    """
    found = F.struct(
        F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("values")
    )

    def place(carry: Column, pair: Column) -> Column:
        first = carry["at"] + F.length(pair["gaps"])
        last = first + F.length(pair["values"])
        word = _last_word(F.concat(carry["value"], pair["gaps"])) if with_word else F.lit(None).cast("string")
        span = F.struct(first.alias("first"), last.alias("last"), pair["values"].alias("value"), word.alias("before"))
        return F.struct(F.struct(last.alias("at"), pair["values"].alias("value")).alias("carry"), span.alias("out"))

    pairs = bound(found, lambda x: F.arrays_zip(F.slice(x["gaps"], 1, F.size(x["values"])), x["values"]))
    pairs = F.transform(pairs, lambda x: F.struct(x["0"].alias("gaps"), x["values"].alias("values")))
    spans = scan(pairs, F.struct(F.lit(0).alias("at"), F.lit("").alias("value")), place, SPAN)
    return F.when(text.rlike(needs), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def labelled(kind: str, order: int, spans: Column, keep) -> Column:
    """Spans that ``keep`` accepts, with their kind and its place in the order of kinds."""
    return F.transform(
        F.filter(spans, keep),
        lambda x: F.struct(x["first"].alias("first"), F.lit(order).alias("order"), x["last"].alias("last"), F.lit(kind).alias("kind")),
    )


def as_text(spans: Column) -> Column:
    """``kind:first:last`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["first"], x["last"])), ",")


def mark_known(tokens: Column, spans: Column) -> Column:
    """Tokens with ``known``, whether any of the spans overlaps them."""

    def summed(part: Column) -> Column:
        first, last = F.transform(part, lambda x: x["first"]), F.transform(part, lambda x: x["last"])
        return F.struct(F.array_min(first).alias("first"), F.array_max(last).alias("last"), part.alias("spans"))

    def mark(parts: Column) -> Column:
        meets = lambda x, token: (x["first"] < token["last"]) & (x["last"] > token["first"])
        known = lambda token: F.exists(parts, lambda part: meets(part, token) & F.exists(part["spans"], lambda x: meets(x, token)))
        return F.transform(tokens, lambda token: token.withField("known", F.coalesce(known(token), F.lit(False))))

    return bound(F.transform(bound(spans, in_blocks), summed), mark)


def attach(read: DataFrame, more: DataFrame, column: str) -> DataFrame:
    """Add further spans, found per ``id`` and ``content`` hash, to the rows they belong to."""
    spans = more.groupBy("id", "content").agg(F.array_sort(F.collect_set("span")).alias("spans"))
    spans = spans.select(F.col("id").alias("of"), F.col("content").alias("in"), "spans")
    joined = read.join(spans, F.col("id").eqNullSafe(F.col("of")) & (F.col("content") == F.col("in")), "left")
    empty = F.array().cast(spans.schema["spans"].dataType)
    return joined.select("id", "content", "base", F.coalesce("spans", empty).alias(column))
