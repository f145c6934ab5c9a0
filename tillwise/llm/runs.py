"""Groups of rows in tasks: dealing out large groups in pieces, and streaming over a sorted partition's groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of rows with equal ``key`` (integers, not null), which lie next to each other; one is held at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for at, end in zip(cuts, cuts[1:]):
            if held and keys[at] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(at, end - at))
            last = keys[at]
    if held:
        yield pa.Table.from_batches(held)


def column(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """A column of numbers as an array."""
    found = table.column(table.schema.get_field_index(name))
    return found.to_numpy() if isinstance(found, pa.ChunkedArray) else found.to_numpy(zero_copy_only=False)


def in_pieces(members: DataFrame, group: str, member: str, limit: int) -> DataFrame:
    """Deal out groups for comparing all their members, at most about ``2 * limit`` of them to a task.

    ``members`` has a row for each membership (both columns integers).  Groups
    of one are dropped.  A group within ``limit`` is one cell with one piece; a
    larger one is cut into pieces, and every two pieces (and each by itself)
    get a cell.  Columns: ``member``,
    group_key, cell and piece.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("_n")).where("_n > 1").select(group, F.ceil(F.col("_n") / limit).cast("int").alias("_pieces"))
    cut = members.join(sizes, group).withColumn("piece", F.pmod(F.hash(member), "_pieces"))
    paired = cut.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)))
    cell = F.when(F.col("_pieces") == 1, F.col(group)).otherwise(F.xxhash64(group, F.least("piece", "_other"), F.greatest("piece", "_other")))
    return paired.select(member, F.col(group).alias("group_key"), cell.alias("cell"), "piece")
