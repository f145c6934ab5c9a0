"""Drop lines that an earlier document already holds, with Spark's built-in functions only.

Every line is reduced to a hash of its key (white space stripped at both ends,
A-Z lower-cased).  The hashes are dealt out by range and sorted by document and
position, so that one pass over each partition sees a line's first occurrence
before its repeats.  What comes back per document is a bitmap of the lines to
keep, not text; only words of the bitmap that drop something are stored.

A line that makes up more than a thousandth of all lines would crowd one
partition.  There are fewer than a thousand such lines, so their first
documents are found by a combined aggregation and broadcast instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.columns import carried
from tillwise.session import stored

BLANKS = " \t\x0b\x0c\r\n"
HOT_SHARE = 1000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other character as it is."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def _text(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"], F.lit(""))


def keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Bitmaps for the documents that lose lines: doc_id, text_hash, keep, n_dropped.

    ``docs`` needs doc_id and text.  A line whose key has at least ``min_chars``
    characters and occurs in several documents stays only in the one with the
    smallest doc_id, where all its repeats stay too.  ``keep`` maps i to 64 bits
    for lines 64*i onwards (lowest bit first, 1 = keep); where i is missing, all
    64 lines stay.  Null texts are one empty line.  Documents without a doc_id
    count as one document that comes after all others.  Rows with the same
    doc_id are one document, told apart by ``text_hash``.
    """
    key = F.btrim(F.col("_line"), F.lit(BLANKS))
    # The text is hashed before it is split, once and not for each line.
    texts = docs.select("doc_id", F.xxhash64(_text(docs)).alias("text_hash"), ascii_lower(_text(docs)).alias("_lower"))
    lines = stored(
        texts.select("doc_id", "text_hash", F.posexplode(F.split("_lower", "\n")).alias("_pos", "_line"))
        .where(F.length(key) >= min_chars)
        .select("doc_id", "text_hash", "_pos", F.xxhash64(key).alias("_h1"), F.hash(key).alias("_h2"))
    )
    total = lines.count()
    hot = (
        lines.groupBy("_h1", "_h2")
        .agg(F.count("*").alias("_n"), F.min("doc_id").alias("_first"))
        .where(F.col("_n") * HOT_SHARE > total)
        .select("_h1", "_h2", "_first", F.lit(True).alias("_hot"))
    )
    marked = lines.join(F.broadcast(hot), ["_h1", "_h2"], "left")
    in_order = Window.partitionBy("_h1", "_h2").orderBy(F.col("doc_id").asc_nulls_last(), "_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spread = marked.where("_hot is null").drop("_first").repartitionByRange("_h1", "_h2").withColumn("_first", F.first("doc_id").over(in_order))
    repeats = spread.unionByName(marked.where("_hot")).where(~F.col("doc_id").eqNullSafe(F.col("_first")))
    words = repeats.groupBy("doc_id", "text_hash", F.expr("_pos div 64").cast("int").alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, _pos % 64)")).alias("_bits")
    )
    return words.groupBy("doc_id", "text_hash").agg(
        F.map_from_entries(F.collect_list(F.struct("_word", F.bitwise_not("_bits")))).alias("keep"),
        F.sum(F.bit_count("_bits")).alias("n_dropped"),
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and the columns n_lines (before) and n_dropped.

    See ``keep_bitmaps`` for the rule.  The remaining lines are joined by line
    breaks; a text that loses nothing stays as it is, null included.  Columns
    named n_lines or n_dropped are replaced.
    """
    bitmaps = keep_bitmaps(docs, min_chars).select(
        F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), F.col("keep").alias("_keep"), F.col("n_dropped").alias("_dropped")
    )
    docs = docs.select(*carried(docs, ["n_lines", "n_dropped"]))
    found = docs.join(bitmaps, F.xxhash64(_text(docs)).eqNullSafe(F.col("_hash")) & docs["doc_id"].eqNullSafe(F.col("_doc")), "left")
    kept = F.expr("array_join(filter(split(text, '\\n'), (x, i) -> shiftright(coalesce(_keep[i div 64], -1L), i % 64) & 1L = 1L), '\\n')")
    return (
        found.withColumn("n_lines", (F.length(F.coalesce("text", F.lit(""))) - F.length(F.replace(F.coalesce("text", F.lit("")), F.lit("\n"), F.lit(""))) + 1).cast("long"))
        .withColumn("n_dropped", F.coalesce("_dropped", F.lit(0)).cast("long"))
        .withColumn("text", F.when(F.col("_keep").isNull(), F.col("text")).otherwise(kept))
        .drop("_doc", "_hash", "_keep", "_dropped")
    )
