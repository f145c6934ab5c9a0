"""Reports over a folder of text tables (documents, embeddings, pages, benchmark), one per operator.

Each takes (spark, data_dir), applies its operator to the whole table and
returns one narrow row per input row, with digests in place of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import (
    contamination,
    language_id,
    language_model,
    lexical_search,
    line_dedup,
    ngram_join,
    passage_dedup,
    personal_data,
    source_mix,
    toxicity,
    vector_dedup,
    warc,
)
from tillwise.session import new_work_dir, share_package


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _share(divisor: int):
    """Remainder of a checksum of doc_id: the same documents are held out whatever else the table has."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def source_mix_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixed = source_mix.mix_sources(docs, source_mix.cycled_weights(docs), keep=["doc_id"])
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's predicted language; a fifth of the documents is held out of training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.where(_share(5) != 0))
    held_out = docs.select("doc_id", F.coalesce(_share(5) == 0, F.lit(False)).alias("held_out"), "text")
    return language_id.identify(held_out, model, keep=["doc_id", "held_out"])


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the lines that an earlier document has."""
    kept = line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    docs, items = _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark")
    found = contamination.mark_benchmark_text(docs, items, keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return ngram_join.near_duplicates(_table(spark, data_dir, "documents"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a reader finds in archives written of all pages."""
    folder = new_work_dir(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), folder)
    page = lambda name: F.regexp_extract(name, "^urn:page:(-?[0-9]+)$", 1).try_cast("bigint")
    return warc.read_archives(spark, folder, payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 50 words that an earlier document has."""
    kept = passage_dedup.remove_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's links to others of its label, its group, and whether it is the one to keep."""
    found = vector_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to a model of the others; a seventh of the documents is held out of training."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(_share(7) == 2, F.lit(False))
    docs = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language_model.score_texts(docs, ~F.col("held_out"), keep=["doc_id", "held_out"])


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in each document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train(docs), keep=["doc_id"])
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2(F.col("pattern_spans").cast("binary"), 256).alias("base_sha256"), "spans")


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a quarter of the documents is held out of training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", F.coalesce(_share(4) == 2, F.lit(False)).alias("held_out"))
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = toxicity.train(docs.where("not held_out").join(labels, "doc_id"))
    scored = toxicity.score_toxicity(docs, model, keep=["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item."""
    index = lexical_search.build_index(_table(spark, data_dir, "documents"))
    return lexical_search.search(index, _table(spark, data_dir, "benchmark"), k=20)
