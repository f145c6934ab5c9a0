"""Checks on landed files as delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def redelivered_file_dedup(files: DataFrame) -> DataFrame:
    """Mark files whose body repeats, byte for byte, the body of an earlier file (by landed_at, file_name).

    Bodies are compared by SHA-256 digest and length, so the shuffle carries
    digests rather than documents; the earliest file per digest is found with a
    partial aggregation, so even a body copied many times is never gathered in
    one task.
    """
    keyed = files.select("file_name", "landed_at", F.sha2(F.col("body"), 256).alias("_digest"), F.length("body").alias("_len"))
    first = keyed.groupBy("_digest", "_len").agg(F.min(F.struct("landed_at", "file_name")).alias("_first"))
    joined = keyed.join(first, ["_digest", "_len"])
    is_first = F.col("file_name") == F.col("_first.file_name")
    return joined.select(
        "file_name",
        "landed_at",
        is_first.alias("accepted"),
        F.when(~is_first, F.col("_first.file_name")).alias("duplicate_of"),
    )
