"""Each operator applied with production settings to its whole table in a folder.

Every function takes (spark, folder) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.byte_bpe import digest_round_trip, encode_documents
from signalframe.llm.exact_topk import top_k
from signalframe.llm import personal_data, secrets
from signalframe.llm.sequence_packing import pack_documents
from signalframe.llm.shingle_join import link_documents
from signalframe.llm.source_mixing import mix_sources
from signalframe.llm.text_spans import as_text
from signalframe.llm.token_counts import count_tokens
from signalframe.llm.tokenizer import rank_file
from signalframe.llm.toxicity import fit, toxicity
from signalframe.llm.url_filter import filter_urls

URL_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again and digest both sides."""
    return digest_round_trip(encode_documents(_table(spark, folder, "documents"), rank_file()), rank_file())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url."""
    return filter_urls(_table(spark, folder, "pages"), URL_RULES)


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 3 : 1 : 2, takes from each document."""
    return mix_sources(_table(spark, folder, "documents"))


def link_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose four-word shingles overlap by 85 % or more."""
    return link_documents(_table(spark, folder, "documents"), words=4, percent=85)


def count_section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document."""
    return count_tokens(_table(spark, folder, "documents"), rank_file())


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside a held-out third."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out")
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    scored = docs.select("doc_id", toxicity(fit(docs.join(labels, "doc_id"))).alias("score"))
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def _report(found: DataFrame, kinds: tuple[str, ...], more: str, by_kind: bool = False) -> DataFrame:
    """Counts by kind, a digest of the spans of known formats and all spans as text, by position or first by kind."""
    held = F.transform("base", lambda x: x["kind"])
    counts = [
        (F.size("base") - F.size(F.array_remove(held, kind))).cast("long").alias(f"n_{kind}") for kind in kinds
    ]
    digest, every = F.sha2(as_text(F.col("base")), 256).alias("base_sha256"), F.concat("base", more)
    return found.select("doc_id", *counts, digest, as_text(every if by_kind else F.array_sort(every)).alias("spans"))


def report_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    return _report(found, personal_data.KINDS, "other", by_kind=True)


def report_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return _report(secrets.find_secrets(_table(spark, folder, "documents")), secrets.KINDS, "random")


def digest_runs(found: DataFrame) -> DataFrame:
    """The longest run of each text, and digests of all its runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda x: F.struct(x["length"].alias("length"), -x["start"], -x["period"])))
    lines = F.transform("runs", lambda x: F.concat_ws(",", x["start"], x["length"], x["period"]))
    start, period = -F.col("longest")["col2"], -F.col("longest")["col3"]
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), F.col("longest.length").alias("length"), period.alias("period"),
        F.floor(1000 * F.col("longest.length") / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, placed in sequences of 4,096 tokens."""
    packed = pack_documents(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
