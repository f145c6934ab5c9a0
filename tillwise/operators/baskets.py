"""Baskets and bought-together pairs.

A pair is a pair of *lines* of one invoice, not of distinct products: an
invoice with ``m`` lines of A and ``k`` of B adds ``m*k`` to (A, B) and
``m*(m-1)/2`` to (A, A).  So pairs are made from lines per (invoice, code), which is
quadratic only in the number of *distinct* codes of an invoice, and yields exactly
the counts of the plain expansion.

Scale notes.  Counts over all invoices come from :mod:`tillwise.operators.pair_counts`,
which adds equal pairs up within each task.  Pairs per invoice come from a
sort-merge join on the invoice.  Either way, an invoice of very many codes is cut into
pieces, and each two pieces meet in a task of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise import schema as S
from tillwise.operators.pair_counts import count_pairs

PAIR_COLUMNS = ["Product1", "Product1_Description", "Product2", "Product2_Description", "Frequency"]


def invoice_baskets(clean: DataFrame) -> DataFrame:
    """Per invoice, its lines' stock codes (repeats kept) sorted in binary text order."""
    return clean.groupBy(S.INVOICE).agg(F.sort_array(F.collect_list(S.STOCK_CODE)).alias("basket"))


def line_counts(clean: DataFrame) -> DataFrame:
    """Lines per (invoice, stock_code): the weights that pair counting works from."""
    return clean.groupBy(S.INVOICE, S.STOCK_CODE).agg(F.count(F.lit(1)).alias("n"))


#: An invoice of more different codes is cut into pieces of about this many.
PIECE_CODES = 1000


def code_pairs(rows: DataFrame, piece_codes: int = PIECE_CODES) -> DataFrame:
    """All code pairs Product1 <= Product2 of each invoice, a code with itself included.

    ``rows`` has one row per (invoice, stock_code); its further columns come twice,
    with 1 and 2 added to their names.  Of an invoice cut into ``p`` pieces, each row
    is sent to ``p`` of the ``p * p`` joins of two pieces, and each pair is made in one of them.
    """
    size = F.count(F.lit(1)).over(Window.partitionBy(S.INVOICE))
    cut = rows.withColumn("_pieces", F.ceil(size / piece_codes).cast("int"))
    cut = cut.withColumn("_piece", F.pmod(F.hash(S.STOCK_CODE), F.col("_pieces")))
    others = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
    more = [c for c in rows.columns if c not in (S.INVOICE, S.STOCK_CODE)]
    side = lambda n: [F.col(S.STOCK_CODE).alias(f"Product{n}"), *(F.col(c).alias(f"{c}{n}") for c in more)]
    left = cut.select(S.INVOICE, *side(1), F.col("_piece").alias("_first"), others.alias("_second"))
    right = cut.select(S.INVOICE, *side(2), F.col("_piece").alias("_second"), others.alias("_first"))
    keys = [S.INVOICE, "_first", "_second"]
    # Without this, the join would take over the window's partitions, which hold whole invoices.
    return left.repartition(*keys).join(right.repartition(*keys), keys).where("Product1 <= Product2").drop("_first", "_second")


def weighted_pairs(clean: DataFrame) -> DataFrame:
    """Per invoice and code pair Product1 <= Product2, the number of line pairs it holds (``w``)."""
    return weighted_pairs_from_counts(line_counts(clean))


def weighted_pairs_from_counts(counts: DataFrame) -> DataFrame:
    """:func:`weighted_pairs` from precomputed lines per (invoice, stock_code) in column ``n``."""
    joined = code_pairs(counts)
    weight = F.when(F.col("Product1") == F.col("Product2"), F.col("n1") * (F.col("n1") - 1) / 2).otherwise(
        F.col("n1") * F.col("n2")
    )
    return (
        joined.select(S.INVOICE, "Product1", "Product2", weight.cast("bigint").alias("w"))
        .filter(F.col("w") > 0)
    )


def basket_pairs(clean: DataFrame, chunk: int = 1024) -> DataFrame:
    """Every pair of line positions within each invoice, as (invoice, lesser code, greater code).

    Expanded from the weighted pairs with two bounded generators, so no single
    row ever holds more than ``chunk`` copies while huge invoices are still
    expanded in full.
    """
    w = F.col("w")
    chunks = F.sequence(F.lit(0), ((w - 1) / chunk).cast("bigint"))
    return (
        weighted_pairs(clean)
        .select(S.INVOICE, "Product1", "Product2", "w", F.explode(chunks).alias("_c"))
        .select(
            S.INVOICE,
            "Product1",
            "Product2",
            F.explode(F.sequence(F.lit(1), F.least(F.lit(chunk), w - F.col("_c") * chunk))).alias("_i"),
        )
        .drop("_i")
    )


def pair_frequencies(clean: DataFrame) -> DataFrame:
    """How often each code pair (Product1 <= Product2) is bought together, counting pairs of lines."""
    return pair_frequencies_from_counts(line_counts(clean))


def pair_frequencies_from_counts(counts: DataFrame) -> DataFrame:
    """:func:`pair_frequencies` from precomputed lines per (invoice, stock_code)."""
    return count_pairs(counts).withColumnRenamed("w", "Frequency")


def product_lookup(clean: DataFrame) -> DataFrame:
    """Distinct (stock_code, description) combinations of clean lines; a null description is a value."""
    return clean.select(S.STOCK_CODE, S.DESCRIPTION).distinct()


def describe_pairs(pairs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach every description of each code to each pair, multiplying rows per description.

    Two left equi-joins; Spark (and adaptive execution, from runtime sizes)
    picks broadcast or sort-merge, so no unchecked broadcast is forced here.
    """
    codes = lookup.select(F.col(S.STOCK_CODE).alias("_code"), F.col(S.DESCRIPTION).alias("_desc"))
    first = pairs.join(codes, pairs["Product1"] == codes["_code"], "left").select(
        "Product1", F.col("_desc").alias("Product1_Description"), "Product2", "Frequency"
    )
    second = first.join(codes, first["Product2"] == codes["_code"], "left")
    return second.select(
        "Product1", "Product1_Description", "Product2", F.col("_desc").alias("Product2_Description"), "Frequency"
    )


def pair_order() -> list[Column]:
    """The full ranking of described pair rows: frequency descending, then the four texts, nulls first."""
    return [
        F.col("Frequency").desc(),
        F.col("Product1").asc_nulls_first(),
        F.col("Product2").asc_nulls_first(),
        F.col("Product1_Description").asc_nulls_first(),
        F.col("Product2_Description").asc_nulls_first(),
    ]


def top_pairs(described: DataFrame, k: int = 1000) -> DataFrame:
    """The first ``k`` described pair rows in the full ranking (a distributed top-k)."""
    return described.orderBy(*pair_order()).limit(k)


def top_described_pairs(pairs: DataFrame, lookup: DataFrame, k: int = 1000) -> DataFrame:
    """Same rows as ``top_pairs(describe_pairs(pairs, lookup), k)`` without describing every pair.

    Every pair yields at least one described row and the ranking orders by
    (Frequency, Product1, Product2) first, so the first ``k`` rows come from the
    first ``k`` pairs.  Only those pairs (a bounded set) are described: the lookup is
    first semi-joined with their codes (at most ``2k``, a proven broadcast size).
    The ``k`` head pairs are checkpointed once, so the pair count is not recomputed
    for each of their uses.
    """
    from tillwise.session import checkpoint_root

    checkpoint_root(pairs.sparkSession)
    head = pairs.orderBy(F.col("Frequency").desc(), F.col("Product1"), F.col("Product2")).limit(k).checkpoint(eager=True)
    codes = head.select(F.col("Product1").alias(S.STOCK_CODE)).union(head.select(F.col("Product2").alias(S.STOCK_CODE)))
    needed = lookup.join(F.broadcast(codes.distinct()), S.STOCK_CODE, "left_semi")
    return top_pairs(describe_pairs(head, needed), k)


def fill_missing_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """A missing text value becomes the empty string."""
    return df.na.fill("", subset=columns) if columns else df.na.fill("")


def product_pair_summary(clean: DataFrame, k: int = 1000) -> DataFrame:
    """The bought-together report: the top ``k`` described pair rows, missing descriptions as ''."""
    return pair_report(pair_frequencies(clean), product_lookup(clean), k)


def pair_report(pairs: DataFrame, lookup: DataFrame, k: int = 1000) -> DataFrame:
    """:func:`product_pair_summary` from counted pairs and the products' descriptions."""
    ranked = top_described_pairs(pairs, lookup, k)
    return fill_missing_text(ranked, ["Product1_Description", "Product2_Description"]).select(*PAIR_COLUMNS)


def pair_basket_support(clean: DataFrame) -> DataFrame:
    """For each pair of different codes, the number of invoices holding both (each invoice once)."""
    distinct_codes = clean.select(S.INVOICE, S.STOCK_CODE).distinct()
    return count_pairs(distinct_codes.withColumn("n", F.lit(1))).withColumnRenamed("w", "baskets")


def top_partners_per_product(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Each product's ``k`` most frequent partners (ties by partner text), for 'often bought with' lists."""
    distinct = pairs.filter(F.col("Product1") != F.col("Product2"))
    both = distinct.select(
        F.col("Product1").alias(S.STOCK_CODE), F.col("Product2").alias("partner"), "Frequency"
    ).unionByName(
        distinct.select(F.col("Product2").alias(S.STOCK_CODE), F.col("Product1").alias("partner"), "Frequency")
    )
    w = Window.partitionBy(S.STOCK_CODE).orderBy(F.col("Frequency").desc(), F.col("partner").asc())
    return (
        both.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(S.STOCK_CODE, F.col("rank").cast("int"), "partner", "Frequency")
    )
