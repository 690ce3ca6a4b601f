"""Filter web pages by their urls: explicit rules first, then a trained classifier.

Names such as ``cheappills`` are split into words by the most probable segmentation
under a unigram model (Viterbi), whose word counts come from the pages' own titles,
paths and hyphened names. A multinomial naive Bayes model then scores the words of host and path.
It learns from hosts that contain a listed word, and so also recognises the other
words that such hosts and their paths use.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST_WORD = 20
#: Words in host names that mark a page as unwanted when the classifier is trained.
UNWANTED = ("ads", "adult", "bets", "casino", "gambling", "pills", "porn", "spam", "viagra", "xxx")
HOST = r"^.*?://([^/?#]*)"
PATH = r"^.*?://[^/?#]*([^?#]*)"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path of a url; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, "(?s)" + HOST, 1)), F.regexp_extract(url, "(?s)" + PATH, 1)


def matching_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """The longest of the rules (verdict, ``host/path``) that fits, as a struct; else null.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule in sorted(rules, key=lambda x: len(x[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def words_of(text: Column) -> Column:
    return F.filter(F.split(ascii_lower(text), "[^a-z]+"), lambda x: x != "")


def segment(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Split each ``name`` into its most probable words.

    ``names`` has distinct names of letters, ``word_counts`` has ``word`` and ``n``.
    Returns ``name`` and ``words``. A letter that no known word covers stands alone.
    """
    starts = F.explode(F.sequence(F.lit(1), F.length("name")))
    sizes = F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1)))
    pieces = names.where("name != ''").select("name", starts.alias("start")).select("name", "start", sizes.alias("size"))
    pieces = pieces.withColumn("word", F.substring("name", F.col("start"), F.col("size")))
    total = word_counts.agg(F.sum("n").alias("total"))
    known = pieces.join(word_counts, "word").groupBy("name").agg(F.collect_list(F.struct("start", "size", "n")).alias("known"))
    lattice = names.where("name != ''").join(known, "name", "left").join(F.broadcast(total))

    def viterbi(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = []
            for row in batch.to_pylist():
                name, total = row["name"], (row["total"] or 0) + 1
                # A single unknown letter is less probable than any known word.
                ending = {end: [(end - 1, -np.log(total) - 3.0)] for end in range(1, len(name) + 1)}
                for x in row["known"] or []:
                    start = x["start"] - 1
                    ending[start + x["size"]].append((start, np.log(x["n"] / total)))
                best = [(0.0, 0)]
                for end in range(1, len(name) + 1):
                    best.append(max((best[start][0] + score, start) for start, score in ending[end]))
                end, words = len(name), []
                while end:
                    words.append(name[best[end][1] : end])
                    end = best[end][1]
                split.append(words[::-1])
            yield pa.RecordBatch.from_pydict({"name": batch["name"], "words": pa.array(split, pa.list_(pa.string()))})

    return lattice.mapInArrow(viterbi, "name string, words array<string>")


def classify(urls: DataFrame, word_counts: DataFrame, unwanted: Iterable[str] = UNWANTED) -> DataFrame:
    """Score distinct (``host``, ``path``) pairs: log odds that a url is unwanted.

    Every url with a listed word in its segmented host is a training example of an
    unwanted page, every other url one of a wanted page.
    """
    hosts = urls.select("host").distinct()
    parts = hosts.select("host", F.explode(words_of(F.col("host"))).alias("name"))
    split = segment(parts.select("name").distinct(), word_counts)
    host_words = parts.join(split, "name").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("host_words"))
    marked = F.arrays_overlap("host_words", F.array(*map(F.lit, unwanted)))
    known = urls.join(host_words, "host", "left").withColumn("host_words", F.coalesce("host_words", F.array().cast("array<string>")))
    prior = known.agg(F.log((F.count_if(marked) + 1) / (F.count_if(~marked) + 1)).alias("prior"))
    tokens = known.select(
        "host", "path", marked.alias("bad"), F.explode(F.concat("host_words", words_of(F.col("path")))).alias("token")
    )
    counts = tokens.groupBy("token").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
    sums = counts.agg(F.sum("bad").alias("all_bad"), F.sum("good").alias("all_good"), F.count("*").alias("size"))
    weights = counts.join(F.broadcast(sums)).select(
        "token",
        (F.log((F.col("bad") + 1) / (F.col("all_bad") + F.col("size"))) - F.log((F.col("good") + 1) / (F.col("all_good") + F.col("size")))).alias("weight"),
    )
    scored = tokens.join(weights, "token").groupBy("host", "path").agg(F.sum("weight").alias("weight"))
    return scored.join(F.broadcast(prior)).select("host", "path", (F.col("weight") + F.col("prior")).alias("log_odds"))


def filter_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str]], id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Judge every page by its url.

    Returns the id, ``host``, ``path``, ``rule`` (null if none fits), ``verdict``
    (``allow`` or ``block``) and ``log_odds`` of the classifier, one row per input
    row. A fitting rule decides; else a url with positive log odds is blocked. Urls
    without a host, null ones included, have log odds 0 and are allowed.
    """
    host, path = split_url(F.col(url_col))
    judged = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    title = F.regexp_extract(F.coalesce(F.col(html_col), F.lit("")), r"(?is)<title[^>]*>([^<]*)", 1)
    # Names without hyphens are left out: they would count as words of their own.
    hyphened = F.filter(F.split(host, r"\."), lambda x: x.contains("-"))
    texts = F.concat_ws(" ", title, path, F.array_join(hyphened, " "))
    seen = pages.select(F.explode(words_of(texts)).alias("word"))
    word_counts = seen.where(F.length("word") <= LONGEST_WORD).groupBy("word").agg(F.count("*").alias("n"))
    scores = classify(judged.select("host", "path").where("host != ''").distinct(), word_counts)
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    odds = F.coalesce("log_odds", F.lit(0.0))
    return judged.join(scores, ["host", "path"], "left").select(
        id_col, "host", "path", rule["rule"].alias("rule"),
        F.coalesce(rule["verdict"], F.when(odds > 0, "block").otherwise("allow")).alias("verdict"),
        odds.alias("log_odds"),
    )
