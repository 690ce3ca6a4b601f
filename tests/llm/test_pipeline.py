"""Stages of the corpus pipeline on rows whose ids are missing or repeated. All texts are made up."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates, drop_toxic, mix, redact_personal_data

SCHEMA = "doc_id long, source string, text string"


def test_one_row_is_kept_of_repeated_rows_and_rows_without_id(spark):
    one, two = "one text that is here more than once", "two of these have no id at all"
    rows = [(5, "a", one), (5, "a", one), (3, "a", one), (None, "a", two), (None, "a", two), (None, "a", "another text without any id")]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, rows[5][2]), (0, two), (3, one)]


def test_mixing_does_not_multiply_rows_without_id(spark):
    rows = [(None, "a", f"text {k} " + "word " * 30) for k in range(60)] + [(7, "a", "the same row " * 10)] * 20
    mixed = Counter(r.text for r in mix(spark, spark.createDataFrame(rows, SCHEMA), "").collect())
    assert max(mixed[text] for _, _, text in rows[:60]) <= 2 and mixed[rows[60][2]] <= 40
    assert 80 <= sum(mixed.values()) <= 160


def test_stages_keep_columns_whose_names_they_could_use(spark, scratch_dir):
    names = ["row", "component_id", "key", "copy", "times", "score", "terms", "features", "p", "content", "found", "doc", "size", "taken"]
    rows = [(i, "a", f"text number {i} of {i * i} with words enough to be told apart {i + 7}") for i in range(30)]
    docs = spark.createDataFrame(rows, SCHEMA).select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in names])
    spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    for stage in (drop_toxic, drop_near_duplicates, redact_personal_data, mix):
        kept = stage(spark, docs, scratch_dir)
        assert kept.columns == docs.columns
        found = kept.collect()
        assert found and all(row[name] == f"{name}{row.doc_id}" for row in found for name in names)
