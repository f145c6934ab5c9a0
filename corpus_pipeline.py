"""Prepare a corpus for language-model training: from raw documents to a weighted mix.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps; the
result is written as Parquet and read again for the next stage, so a lost
executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import contamination, language_id, line_dedup, ngram_join, source_mix, source_report
from tillwise.session import new_work_dir, share_package


#: Columns that the stages read; all others are only passed on.
_READ = ("doc_id", "text", "lang", "source")


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns that no stage reads in one struct, so that none is taken for a stage's own, whatever its name."""
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c.lower() not in _READ]
    return docs.select(*(c for c in docs.columns if c.lower() in _READ), F.struct(F.lit(True).alias("packed"), *others).alias("others"))


def _unpacked(result: DataFrame, docs: DataFrame) -> DataFrame:
    """A stage's result with the columns of ``docs``; n_chars is counted anew."""
    columns = []
    for i, field in enumerate(docs.schema):
        if field.name == "n_chars":
            columns.append(F.length("text").cast(field.dataType).alias(field.name))
        else:
            columns.append((F.col(field.name) if field.name.lower() in _READ else F.col(f"others.c{i}")).alias(field.name))
    return result.select(*columns)


def identified_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; null texts, texts without letters and doubtful ones go."""
    if docs.where("lang is not null and text is not null").isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _unpacked(language_id.identify(_packed(docs), language_id.train(docs)).where("not rejected"), docs)


def first_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that an earlier document holds are taken out; documents that consist of nothing else go."""
    kept = line_dedup.drop_repeated_lines(_packed(docs))
    return _unpacked(kept.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with a Jaccard similarity of 0.8 or more on runs of five words, the one with the smallest doc_id stays."""
    groups = ngram_join.near_duplicates(docs, length=5, percent=80)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Benchmark passages are cut out; documents that are benchmark text for more than half go."""
    marked = contamination.mark_benchmark_text(_packed(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet"), remove=True)
    return _unpacked(marked.where("2 * n_hit <= n_words"), docs)


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in training order, each source with its share, repeated up to three times."""
    return source_mix.mixture(docs, source_mix.cycled_weights(docs))


STAGES = [
    ("language identification", identified_language),
    ("line deduplication", first_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", weighted_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    share_package(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


def sources_before_and_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each source and language holds in the documents (``stage`` before) and in the mix made of them (after)."""
    mix = run(spark, data_dir)
    before = source_report.source_contents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    after = source_report.source_contents(mix)
    return before.select(F.lit("before").alias("stage"), "*").union(after.select(F.lit("after").alias("stage"), "*"))
