"""Spelling variants: words that differ by one letter from a much more frequent word.

Words within one edit of each other are found by walking a trie that is kept as
a table.  For each word length there is one trie of the words and one of the
reversed words.  An edit in the later half of a word leaves its first half as it
is, and an edit in the first half leaves the later half, so a search may begin
half-way down either trie.  The frontier of all searches is a table of states
(word, position, node, edits): each round joins it with the nodes' edges, and
every state moves on by the letter that follows, or by one edit.  A state ends
where only one word is left below its node; that word is then looked at itself.
Most words are alone soon after their half, so there are few rounds.

A node has at most as many edges as there are letters, so no join multiplies
rows by more than that.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import stored

#: Letters of a word: ASCII and the Latin-1 supplement from U+00C0.
LETTERS = "A-Za-zÀ-ÿ"
#: Words of up to this many letters are in the tries; longer ones are compared by what is left without one letter.
TRIE_LETTERS = 40

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def word_counts(docs: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """How often each word stands in the texts (word, n): runs of letters, A-Z lower-cased.

    Words of fewer than ``min_letters`` letters or ``min_count`` occurrences are
    left out.  Texts that are null have no words.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_letters},}}+"), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).select(F.translate("word", _UPPER, _LOWER).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _spelling():
    """A word as it stands in its trie."""
    return F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word"))


def _nodes(words: DataFrame) -> DataFrame:
    """The tries' nodes from half of each word's length on: each with its edges (letter, rest).

    ``rest`` is what follows the edge in the only word below it, or null where
    there are several.  Below an edge with one word there are no further nodes.
    """
    spelt = words.select("back", "size", _spelling().alias("_whole"))
    depth = F.explode(F.sequence(((F.col("size") - 1) / 2).cast("int"), F.col("size") - 1))
    cut = F.col("_depth") + 1
    edges = (
        spelt.select("*", depth.alias("_depth"))
        .groupBy("back", "size", F.substring("_whole", F.lit(1), cut).alias("_path"))
        .agg(F.count("*").alias("_below"), F.min(F.substring("_whole", cut + 1, F.col("size"))).alias("_rest"))
    )
    node = F.substring("_path", F.lit(1), F.length("_path") - 1)
    edge = F.struct(F.right("_path", F.lit(1)).alias("letter"), F.when(F.col("_below") == 1, F.col("_rest")).alias("rest"))
    found = edges.groupBy("back", "size", node.alias("node")).agg(F.collect_list(edge).alias("edges"), F.sum("_below").alias("_below"))
    return found.where((F.col("_below") > 1) | (F.length("node") <= F.col("size") / 2)).drop("_below")


def _short_neighbours(words: DataFrame) -> DataFrame:
    """Pairs (word, other) of trie words that differ by one edit; each pair at least once, in either order."""
    turned = words.select("word", F.length("word").alias("size"), F.explode(F.array(F.lit(False), F.lit(True))).alias("back"))
    nodes = stored(_nodes(turned))
    # The shorter word of a pair looks for the longer one: among words as long as itself, and one letter longer.
    half = F.floor(F.col("size") / 2).cast("int")
    frontier = turned.select(
        "word",
        "back",
        F.explode(F.array("size", F.col("size") + 1)).alias("size"),
        F.substring(_spelling(), F.lit(1), half).alias("node"),
        half.alias("position"),
        F.lit(0).alias("edits"),
    )
    found = []
    while not found or not frontier.isEmpty():
        letter, following = F.col("edge.letter"), F.substring(_spelling(), F.col("position") + 1, F.lit(1))
        # Over each edge there is at most one way: the letter that follows, or else one before it or in its place.
        to = lambda position, edits: F.struct(position.alias("position"), edits.alias("edits"))
        here, unchanged = F.col("position"), F.col("edits") == 0
        move = (
            F.when(letter == following, to(here + 1, F.col("edits")))
            .when(unchanged & (F.col("size") > F.length("word")), to(here, F.lit(1)))
            .when(unchanged & (letter > following), to(here + 1, F.lit(1)))
        )
        path = F.concat("node", "edge.letter")
        only = F.concat(path, "edge.rest")
        moved = stored(
            frontier.join(nodes, ["back", "size", "node"])
            .withColumn("edge", F.explode("edges"))
            .withColumn("move", move)
            .where("move is not null")
            .withColumn("other", F.when(F.col("back"), F.reverse(only)).otherwise(only))
            .where("other is null or (other != word and levenshtein(word, other, 1) = 1)")
            .select("word", "back", "size", F.when(F.col("other").isNull(), path).alias("node"), "move.*", "other")
        )
        found.append(moved.where("other is not null").select("word", "other"))
        frontier = moved.where("other is null").drop("other")
    return reduce(DataFrame.union, found)


def _without_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of each word and of what is left of it without one of its letters."""
    for batch in batches:
        for number, word in zip(batch.column(0).to_pylist(), batch.column(1)):
            codes = np.frombuffer(word.as_py().encode("utf-32-le"), np.uint32).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
            powers = np.multiply.accumulate(np.full(len(codes), _STEP, np.uint64))
            upto = np.append(np.uint64(0), np.cumsum(codes * powers, dtype=np.uint64))
            left = np.unique(np.append(upto[:-1] + (upto[-1] - upto[1:]) * _STEP_INVERSE, upto[-1]))
            yield pa.record_batch({"number": pa.array(np.full(len(left), number)), "rest": pa.array(left.view(np.int64))})


def _long_neighbours(words: DataFrame) -> DataFrame:
    """Pairs (word, other) of long words that differ by one edit: what is left of them without one letter is the same."""
    words = stored(words.select(F.monotonically_increasing_id().alias("number"), "word"))
    rests = words.mapInArrow(_without_one, "number bigint, rest bigint")
    pairs = rests.join(rests.withColumnRenamed("number", "second"), "rest").where("number < second").select("number", "second").distinct()
    others = words.select(F.col("number").alias("second"), F.col("word").alias("other"))
    return pairs.join(words, "number").join(others, "second").where("levenshtein(word, other, 1) = 1").select("word", "other")


def neighbours(words: DataFrame) -> DataFrame:
    """All ordered pairs (word, other) of distinct ``words`` that differ by exactly one inserted, deleted or replaced letter."""
    long = F.length("word") >= TRIE_LETTERS
    pairs = _short_neighbours(words.where(F.length("word") <= TRIE_LETTERS)).union(_long_neighbours(words.where(long)))
    return pairs.union(pairs.select("other", "word")).distinct()


def spelling_variants(docs: DataFrame, times: int = 10, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """For each word of the texts the spelling it is probably a variant of.

    Columns: word; form, its neighbour with the most occurrences (equal ones: the
    first in code-point order), if those are at least ``times`` those of the
    word, else null; root, the last of the forms that follow from the word, or
    the word itself; n, its occurrences; n_near, its neighbours; form_n, the
    occurrences of the form.  See :func:`word_counts` for what a word is.
    """
    words = stored(word_counts(docs, min_letters, min_count))
    known = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = neighbours(words.select("word")).join(known, "other").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("_best"))
    related = words.join(near, "word", "left").withColumn("form_n", F.when(-F.col("_best.less") >= times * F.col("n"), -F.col("_best.less")))
    related = stored(related.select("word", F.when(F.col("form_n").isNotNull(), F.col("_best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n"))

    # Each round doubles the steps from a word to its root; every step multiplies the count, so there are few.
    roots = related.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = stored(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
    return related.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
