"""Find personal data: fixed formats, and identifiers that appear in the same contexts.

Emails, IP addresses, card and phone numbers are found by their formats. They seed a
search for identifiers of unknown format: the words before a seed are patterns, the
tokens after a pattern are its instances. A pattern is as reliable as its instances
are, an instance as its best pattern, and a few rounds spread this over the graph.
Tokens with digits or inner signs that reliable patterns announce are reported as ``other``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalframe.llm.text_spans import attach, bound, find_spans, in_blocks, labelled, mark_known, scan
from signalframe.session import shared_dir

# A match starts where a run of its first characters does, or at the end of the match
# before; possessive repeats keep long runs linear.
LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: What a token has that plain words lack: a digit, an at sign, or a sign between letters.
MARK = r"(?:[0-9@]|\p{L}[_./:#-]\p{L})"
# A token runs on over groups of digits that single spaces, brackets or hyphens join.
TOKEN = rf"(?<!\S)(?=\S*?{MARK})\S++(?:(?<=[0-9)\]-])\x20[(\[-]?[0-9]\S*+)*+"
KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
SUPPORT = 10
RELIABLE = 0.8


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.ascii(F.substring(digits, -i, F.lit(1))) - 48
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def known_formats(text: Column) -> Column:
    """Spans of emails, IP addresses, card and phone numbers, by kind and position."""
    part = "^0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
    phone = lambda x: F.length(_digits(x["value"])).between(8, 15)
    return F.concat(
        labelled("email", 0, find_spans(text, EMAIL, "@"), lambda x: F.lit(True)),
        labelled("ip", 1, find_spans(text, IP, r"[0-9]\.[0-9]"), lambda x: F.forall(F.split(x["value"], r"\."), lambda y: y.rlike(part))),
        labelled(
            "card", 2, find_spans(text, CARD, r"[0-9](?:[\x20-]?[0-9]){15}"),
            lambda x: F.length(_digits(x["value"])).between(16, 19) & _luhn(_digits(x["value"])),
        ),
        labelled("phone", 3, find_spans(text, PHONE, r"\+[0-9]"), phone),
    )


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every text, one row per input row.

    Returns the id, ``base`` (spans of known formats) and ``other`` (identifiers found by
    context), arrays of structs with ``first``, ``last`` (code points, end exclusive) and
    ``kind``. Null and empty texts have none. Equal rows get equal results.
    """
    return _scan(docs, id_col, text_col).drop("content").withColumnRenamed("id", id_col)


def _scan(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``content`` (hash of the text), ``base`` and ``other`` of every row."""
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    read = rows.select("id", F.xxhash64("text").alias("content"), known_formats(F.col("text")).alias("base"), find_spans(F.col("text"), TOKEN, MARK, with_word=True).alias("tokens")).checkpoint()
    tokens = read.select("id", "content", F.explode(mark_known(F.col("tokens"), F.col("base"))).alias("token")).select(
        "id", "content", F.col("token.first").alias("first"), F.col("token.last").alias("last"), F.xxhash64("token.value").alias("instance"),
        F.lower("token.before").alias("pattern"),
        F.col("token.known").alias("seed"),
    )
    graph = tokens.groupBy("pattern", "instance").agg(F.max(F.col("seed").cast("double")).alias("seed")).where("pattern != ''")
    belief = graph.groupBy("instance").agg(F.max("seed").alias("belief"))
    for _ in range(ROUNDS):
        scored = graph.join(belief, "instance").groupBy("pattern").agg((F.sum("belief") / (F.count("*") + 1)).alias("score"), F.count("*").alias("n"))
        patterns = scored.where(F.col("n") >= SUPPORT).select("pattern", "score").checkpoint()
        best = F.coalesce(F.max("score"), F.lit(0.0))
        belief = graph.join(patterns, "pattern", "left").groupBy("instance").agg(F.greatest(F.max("seed"), best).alias("belief"))
    reliable = patterns.where(F.col("score") >= RELIABLE)
    span = F.struct("first", F.lit(len(KINDS)).alias("order"), "last", F.lit("other").alias("kind"))
    found = tokens.where(~F.col("seed")).join(reliable, "pattern")
    return attach(read, found.withColumn("span", span), "other")


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace personal data in ``text_col`` by its kind in angle brackets; all columns stay."""
    found = _scan(docs, id_col, text_col).select("content", F.array_sort(F.concat("base", "other")).alias("found"))
    found = found.where(F.size("found") > 0).groupBy("content").agg(F.first("found").alias("found"))
    text = F.col("doc")[text_col]

    def keep(at: Column, span: Column) -> Column:
        piece = F.struct(at.alias("first"), span["first"].alias("last"), span["kind"].alias("kind"))
        return F.struct(F.greatest(at, span["last"]).alias("carry"), F.when(span["first"] >= at, piece).alias("out"))

    def write(part: Column) -> Column:
        """The texts of a block's pieces, cut from the stretch of the text that they share."""
        start = part[0]["first"]
        stretch = F.substring(text, start + 1, F.element_at(part, -1)["last"] - start)
        texts = lambda held: F.transform(
            part, lambda x: F.concat(F.substring(held, x["first"] - start + 1, x["last"] - x["first"]), F.lit("<"), x["kind"], F.lit(">"))
        )
        return F.array_join(bound(stretch, texts), "")

    kept = F.filter(scan(F.col("found"), F.lit(0), keep, "struct<first: int, last: int, kind: string>"), lambda x: x.isNotNull())
    rest = F.substring(text, F.array_max(F.transform("found", lambda x: x["last"])) + 1, F.length(text))
    clean = F.concat(F.array_join(F.transform(bound(kept, in_blocks), write), ""), rest)
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64(text_col).alias("content")).join(found, "content", "left")
    changed = F.when(F.col("found").isNull(), text).otherwise(clean)
    return rows.select(*[(changed if name == text_col else F.col("doc")[name]).alias(name) for name in docs.columns])
