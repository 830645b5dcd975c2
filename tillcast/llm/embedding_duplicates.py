"""Near-duplicate vectors by lattice hashing: random projections decoded to points of the E8 lattice."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import share_smaller_key, whole_groups
from tillcast.llm.components import connected_components
from tillcast.llm.shingles import mix
from tillcast.session import cut_lineage

#: Vectors of a lattice cell that one task compares with as many others.
CHUNK = 512
#: Steps from a point of the E8 lattice to its 240 nearest neighbours.
STEPS = np.array(
    [np.eye(8)[i] * s + np.eye(8)[j] * t for i, j in combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
    + [np.array(s) / 2 for s in product((1, -1), repeat=8) if np.prod(s) > 0]
)


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95,
    tables: int = 12, blocks: int = 3, probes: int = 4, cell: float = 2.0,
) -> DataFrame:
    """Link vectors whose cosine is at least `cosine`, and group them through their links.

    Returns one row per row of `vectors`: (id_col, n_links, component_id, kept). `n_links` counts the other rows
    linked directly, `component_id` is the smallest id reachable, and `kept` marks its row. Vectors that are null,
    empty or zero, or that hold null or non-finite values, link with nothing; so do vectors of different lengths.
    A row without an id is alone and kept, and is not counted as a link. Other columns are not read.

    In each of `tables` tables a vector is projected to `blocks` times eight dimensions, scaled by `cell`; the cell is
    the tuple of nearest E8 points. Each vector also enters the `probes` - 1 next nearest cells, and vectors that
    share a cell are compared in double precision. With the defaults, about 99 % of the pairs at a cosine of 0.95
    share a cell, and practically all at 0.98. Equal vectors are compared once, for all their copies.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    usable = F.coalesce(F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)), F.lit(False))
    rows = rows.withColumn("v", F.when(usable & F.exists("v", lambda x: x != 0), F.col("v")))
    copies = cut_lineage(
        rows.where("v is not null and id is not null").groupBy("v").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    )
    hashed = cut_lineage(copies.mapInArrow(
        lambda b: _cells(b, tables, blocks, probes, cell), "id long, copies long, unit binary, cells array<long>"
    ))
    cells = hashed.select("id", F.explode("cells").alias("key"))
    shared = cut_lineage(cells.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    members = cells.join(shared, "key")
    chunks = F.ceil(F.col("n") / CHUNK)
    dealt = (
        members.join(hashed, "id")
        .withColumn("chunk", F.pmod(F.xxhash64("id"), chunks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)))
        .select("key", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "chunk",
                "id", "copies", "unit", "cells")
    )
    keys = ["key", "low", "high"]
    linked = cut_lineage(dealt.repartition(*keys).sortWithinPartitions(*keys, "id").mapInArrow(
        lambda b: _links(b, keys, cosine), "a long, b long, links long"
    ))
    groups = connected_components(linked.select("a", "b"))
    links = linked.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    known = cut_lineage(
        copies.join(links, "first_id", "left").join(groups.withColumnRenamed("id", "first_id"), "first_id", "left")
    )
    found = rows.join(known, "v", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "first_id", "id"))
    count = F.when(F.col("id").isNotNull(), F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1)
    return found.select(
        F.col("id").alias(id_col), F.coalesce(count, F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row: E8 is the D8 lattice and its copy shifted by one half."""
    whole, half = _nearest_d8(x), _nearest_d8(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.where(closer[:, None], whole, half)


def _nearest_d8(x: np.ndarray) -> np.ndarray:
    """Round to integers with an even sum, turning the worst-rounded coordinate where the sum is odd."""
    point = np.rint(x)
    off = x - point
    odd = np.flatnonzero(point.sum(1) % 2)
    worst = np.abs(off[odd]).argmax(1)
    point[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return point


def cell_keys(units: np.ndarray, tables: int, blocks: int, probes: int, cell: float) -> np.ndarray:
    """The hashed cells that each unit vector enters: `probes` in each table."""
    n, size = units.shape
    random = np.random.Generator(np.random.PCG64([size, 8]))
    out = []
    for table in range(tables):
        codes = random.integers(0, 2**63, (blocks, 8), np.uint64)
        home, moves, costs = np.full(n, table + 1, np.uint64), [], []
        for code in codes:
            x = units @ random.normal(size=(size, 8)) / cell
            point = nearest_point(x)
            toward = (x - point) @ STEPS.T
            near = np.argsort(-toward, axis=1, kind="stable")[:, : probes - 1]
            home += _encoded(point, code)
            for k in range(near.shape[1]):
                moves.append(_encoded(STEPS[near[:, k]], code))
                costs.append(-np.take_along_axis(toward, near[:, k : k + 1], 1)[:, 0])
        out.append(home)
        if moves:
            cheapest = np.argsort(np.array(costs), axis=0, kind="stable")[: probes - 1]
            out.extend(home + m for m in np.take_along_axis(np.array(moves), cheapest, 0))
    return mix(np.array(out).T).view(np.int64)


def _encoded(points: np.ndarray, code: np.ndarray) -> np.ndarray:
    return ((2 * points).astype(np.int64).astype(np.uint64) * code).sum(1, dtype=np.uint64)


def _cells(batches, tables, blocks, probes, cell) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [np.array(v.as_py()) for v in batch["v"]]
        sizes = np.array([len(v) for v in vectors], int)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            units = np.array([vectors[i] for i in rows])
            units /= np.abs(units).max(1, keepdims=True)
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            keys = cell_keys(units, tables, blocks, probes, cell)
            yield pa.RecordBatch.from_pydict({
                "id": batch["first_id"].take(pa.array(rows)), "copies": batch["copies"].take(pa.array(rows)),
                "unit": [u.tobytes() for u in units], "cells": list(keys),
            })


def _links(batches, keys, cosine) -> Iterator[pa.RecordBatch]:
    """For each vector of a cell: how many rows it links to, and what its linked vectors are joined through.

    Two vectors that share several cells are counted in the one with the smallest key.
    """
    for table, starts in whole_groups(batches, keys):
        ids, copies, chunks, key, low, high = (table[c].to_numpy() for c in ("id", "copies", "chunk", "key", "low", "high"))
        units = [np.frombuffer(u, float) for u in table["unit"].to_pylist()]
        cells = table["cells"].combine_chunks()
        cells = cells.flatten().to_numpy().reshape(len(ids), -1)
        out = []
        for i, j in zip(starts[:-1], starts[1:], strict=True):
            if j - i < 2:
                continue
            u = np.array(units[i:j])
            near = u @ u.T >= cosine
            np.fill_diagonal(near, False)
            if low[i] != high[i]:
                near &= chunks[i:j, None] != chunks[None, i:j]
            if not near.any():
                continue
            counted = near & ~share_smaller_key(cells[i:j], key[i])
            links = counted @ copies[i:j]
            label = np.arange(j - i)
            while True:
                lower = np.minimum(label, np.where(near, label[None, :], j - i).min(1))
                if (lower == label).all():
                    break
                label = lower
            use = near.any(1)
            out.append((ids[i:j][use], ids[i:j][label[use]], links[use]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["a", "b", "links"])
