"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.session import cut_lineage

#: Nodes that one task connects in memory.
_BLOCK = 1_000_000
#: Edges of a written partition, so that a small graph doesn't take hundreds of files a round.
_EDGES = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of `edges` (a long, b long) with the smallest node it can reach.

    Returns (id, component_id), one row per node that has an edge to another node; edges with a null end and
    loops are ignored. Each round hangs every node under the smallest neighbour of its neighbours (large-star),
    then every smaller neighbour under the smallest one (small-star), until all components are stars. That takes
    a logarithmic number of rounds; a graph of up to half a million edges needs none. Minima are pre-aggregated and joined back from a written table, so that Spark
    can split the rows of a node that has very many edges.
    """
    edges = cut_lineage(edges.where("a <> b").select("a", "b").mapInArrow(_local_stars, "u long, v long").distinct())
    state = _state(edges)

    def written(rows: DataFrame) -> DataFrame:
        return cut_lineage(rows.coalesce(1 + state[0] // _EDGES))

    edges = edges.coalesce(1 + state[0] // _EDGES)
    if 2 * state[0] <= _BLOCK:  # few enough for one block, which leaves finished stars
        edges, state = cut_lineage(edges.coalesce(1).mapInArrow(_local_stars, "u long, v long")), (0,)
    while state[0]:
        both = edges.union(edges.select("v", "u"))
        low = written(both.groupBy("u").agg(F.least("u", F.min("v")).alias("low")))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        large = written(large)
        low = written(large.groupBy("u").agg(F.min("v").alias("low")))
        moved = large.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = written(moved.union(low).distinct())
        before, state = state, _state(edges)
        if before == state:
            break
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(roots)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v") % 1_000_003), F.bit_xor(F.xxhash64("u", "v"))).first())


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each block of edges by stars around the smallest node of what the block connects."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    def stars() -> pa.RecordBatch:
        pairs = [(x, find(x)) for x in parent]
        pairs = [p for p in pairs if p[0] != p[1]]
        parent.clear()
        return pa.RecordBatch.from_pydict({"u": pa.array([p[0] for p in pairs], pa.int64()), "v": pa.array([p[1] for p in pairs], pa.int64())})

    for batch in batches:
        for a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
        if len(parent) > _BLOCK:
            yield stars()
    yield stars()
