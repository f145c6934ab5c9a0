"""Near-duplicate embeddings by hashing to points of the E8 lattice.

Vectors of length one are projected to random planes of eight dimensions and
rounded to the nearest point of the E8 lattice there; two such points together
are a cell.  Close vectors often share a cell.  Where they are on either side of
a boundary, a probe helps: each vector also enters the neighbouring cell
that it is closest to.  With six independent tables, a pair with a cosine of
0.93 meets in 98 % of cases, closer pairs practically always, and unrelated
pairs in one of 200 per table.  Pairs that meet are verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.runs import column, in_pieces, runs
from tillwise.llm.words import mix
from tillwise.operators.graph import connected_components
from tillwise.session import stored

TABLES, BLOCKS, SCALE = 6, 2, 3.0
#: Vectors that one task compares with each other.
PIECE = 2048


def _shortest() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of +-1, or eight of +-1/2 with an even number of minus signs."""
    signs = np.array([[1 - 2 * (m >> k & 1) for k in range(8)] for m in range(256)])
    pairs = [s * np.isin(np.arange(8), (i, j)) for i in range(8) for j in range(i) for s in signs]
    return np.unique(np.concatenate([np.array(pairs, float), signs[signs.prod(axis=1) == 1] / 2]), axis=0)


STEPS = _shortest()


def _even(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates of an even sum."""
    near = np.rint(x)
    off = x - near
    worst = np.abs(off).argmax(axis=1)
    row = np.flatnonzero(near.sum(axis=1) % 2)
    near[row, worst[row]] += np.where(off[row, worst[row]] > 0, 1, -1)
    return near


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest lattice point of each row: whole coordinates of an even sum, or such a point moved by one half in each."""
    whole, half = _even(x), _even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None], whole, half)


def cells(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Each row's cells: for every table, its own and the one it probes."""
    size = vectors.shape[1]
    unit = vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    out = []
    for table in range(TABLES):
        planes = np.linalg.qr(np.random.default_rng((table, size)).normal(size=(max(size, 8 * BLOCKS),) * 2))[0][:size, : 8 * BLOCKS]
        # Whatever the number of dimensions, a pair's distance in a plane shall be as in 64.
        x = unit @ planes * (SCALE * np.sqrt(size / 64))
        own, gain = [], []
        for block in range(BLOCKS):
            part = x[:, 8 * block : 8 * block + 8]
            point = nearest_e8(part)
            score = (part - point) @ STEPS.T - (STEPS**2).sum(axis=1) / 2
            own.append((point, point + STEPS[score.argmax(axis=1)]))
            gain.append(score.max(axis=1))
        moved = np.argmax(gain, axis=0)
        for probe in (False, True):
            key = mix(labels.astype(np.int64).view(np.uint64) ^ np.uint64(table * 1_000_003 + size))
            for block, (point, other) in enumerate(own):
                at = np.where((probe & (moved == block))[:, None], other, point)
                for k in range(8):
                    key = mix(key + (2 * at[:, k]).astype(np.int64).view(np.uint64))
            out.append(key)
    return np.array(out).T


def _vectors(found: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, vectors) for each length of vector in a column."""
    at, values = found.offsets.to_numpy(), found.values.to_numpy().astype(np.float64)
    for size in np.unique(np.diff(at)):
        rows = np.flatnonzero(np.diff(at) == size)
        yield rows, values[at[rows][:, None] + np.arange(size)]


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = np.zeros((batch.num_rows, 2 * TABLES), np.uint64)
        labels = column(batch, "label")
        for rows, vectors in _vectors(batch.column(2)):
            keys[rows] = cells(vectors, labels[rows])
        offsets = pa.array(np.arange(batch.num_rows + 1) * keys.shape[1], pa.int32())
        yield pa.record_batch({"vec_id": batch.column(0), "keys": pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1).view(np.int64)))})


def _compare(least: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each vector of a cell: copies that it links to first here, and the least vector it is linked with here."""
    for table in runs(batches, "cell"):
        ids, new = np.unique(column(table, "vec_id"), return_index=True)
        table = table.take(pa.array(new))
        piece, copies, here = column(table, "piece"), column(table, "copies"), column(table, "group_key")[0]
        vectors = np.concatenate([v for _, v in sorted(_vectors(table.column("embedding").combine_chunks()), key=lambda x: x[0][0])])
        keys = table.column("keys").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        unit = vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))
        linked = unit @ unit.T >= least
        np.fill_diagonal(linked, False)
        if len(np.unique(piece)) > 1:
            linked &= piece[:, None] != piece
        a, b = np.nonzero(linked)
        if not len(a):
            continue
        # Two vectors may meet in several cells. The one with the least key counts their link.
        first = np.ones(len(a), bool)
        for k in range(keys.shape[1]):
            own = keys[a, k]
            for j in range(k // 2 * 2, k // 2 * 2 + 2):  # cells of one table can't be cells of another
                first &= ~((own == keys[b, j]) & (own < here))
        links = np.bincount(a[first], weights=copies[b[first]], minlength=len(ids)).astype(np.int64)
        hub = np.arange(len(ids))
        while True:
            before = hub.copy()
            np.minimum.at(hub, a, before[b])
            hub = hub[hub]
            if (hub == before).all():
                break
        some = np.unique(a)
        yield pa.record_batch({"vec_id": pa.array(ids[some], pa.int64()), "links": pa.array(links[some]), "hub": pa.array(ids[hub[some]], pa.int64())})


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of ``vectors`` (integer vec_id and label, embedding).

    Vectors with the same label and a cosine of at least ``cosine`` are linked.
    n_links counts the other vectors linked directly, component_id is the
    smallest vec_id reachable over links.  Rows without a vec_id or label, and
    vectors that are null, empty, zero or hold nulls or anything not finite, are
    linked with nothing; vectors of different lengths aren't linked either.
    Equal vectors of a label are compared as one.
    """
    sound = F.expr("vec_id is not null and label is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)")
    same = ["label", "_h1", "_h2"]
    hashed = vectors.select("vec_id", "label", "embedding").where(sound).withColumn("_h1", F.xxhash64("embedding")).withColumn("_h2", F.hash("embedding"))
    classes = stored(hashed.groupBy(*same).agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    firsts = hashed.join(classes, same).where("vec_id = first_id").select("vec_id", "label", "embedding", "copies")
    placed = stored(firsts.select("vec_id", "label", "embedding").mapInArrow(_place, "vec_id bigint, keys array<bigint>").dropDuplicates(["vec_id"]))
    dealt = in_pieces(placed.select("vec_id", F.explode(F.array_distinct("keys")).alias("key")), "key", "vec_id", PIECE)
    gathered = dealt.join(placed, "vec_id").join(firsts.drop("label"), "vec_id").repartition("cell").sortWithinPartitions("cell")
    met = stored(gathered.mapInArrow(partial(_compare, cosine), "vec_id bigint, links bigint, hub bigint"))
    counts = met.groupBy("vec_id").agg(F.sum("links").alias("_links"))
    parts = connected_components(met.select(F.col("vec_id").alias("a"), F.col("hub").alias("b")))
    told = classes.join(counts.withColumnRenamed("vec_id", "first_id"), "first_id", "left").join(parts.withColumnRenamed("node", "first_id"), "first_id", "left")
    told = told.select(*same, (F.coalesce("_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    found = hashed.select("vec_id", *same).join(told, same).select("vec_id", "n_links", "component_id")
    return found.unionByName(
        vectors.where(~F.coalesce(sound, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    )
