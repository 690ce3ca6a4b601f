"""Turn raw documents into a clean, mixed and tokenised training corpus.

Each stage reads what the one before it kept. ``run`` writes every stage's result as
Parquet below the shared checkpoint folder, so that a stopped task repeats one stage
only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.byte_bpe import encode_documents
from signalframe.llm.personal_data import redact
from signalframe.llm.shingle_join import link_documents, saved, small
from signalframe.llm.source_mixing import mix_sources
from signalframe.llm.tokenizer import rank_file
from signalframe.llm.toxicity import fit, toxicity
from signalframe.session import new_output_dir

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the ``labels`` table, finds toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select(F.col("doc_id").alias("labelled"), "toxic")
    marked = docs.select("doc_id", "text").join(labels, F.col("doc_id") == F.col("labelled"))
    return docs.where(toxicity(fit(marked)) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows are told apart by a key of their own, written once, because ids can be missing or repeated.
    """
    keyed = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "keyed")
    linked = link_documents(keyed.select("row", "doc.text"), words=5, percent=80, id_col="row").select("row", "component_id")
    linked = saved(linked.join(keyed.select("row", "doc.doc_id"), "row"), "linked")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("first")
    groups = linked.groupBy("component_id").agg(first, F.count("*").alias("n")).where("n > 1")
    copies = linked.join(small(saved(groups, "groups")), "component_id").where("row != first").select("row")
    return keyed.join(small(saved(copies, "copies")), "row", "left_anti").select("doc.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redact(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    A document is in the result as often as the mix takes its words. A broken number is
    rounded up or down by the hash of the document, with the chance that keeps its mean.
    Equal rows share one key and the mean of what is taken from them.
    """
    key = F.xxhash64(F.col("doc_id").isNull(), "doc_id", "source", "text").alias("key")
    keyed = docs.select(key, F.struct("*").alias("doc"))
    chance = F.pmod(F.xxhash64("key", F.lit("round")), F.lit(1 << 20)) / (1 << 20)
    plan = mix_sources(keyed.select("key", "doc.source", "doc.text"), id_col="key")
    plan = plan.where("size > 0").groupBy("key").agg((F.sum("taken") / F.sum("size")).alias("ratio"))
    times = plan.select("key", F.floor(F.col("ratio") + chance).cast("int").alias("times")).where("times > 0")
    return keyed.join(times, "key").select("doc", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return encode_documents(docs, rank_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_output_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
