"""Near-duplicate texts by MinHash bands and odd sketches, confirmed on whole shingle sets.

MinHash finds texts that may be similar: texts that agree on all rows of a band share a bucket. A one-permutation
MinHash sample of each text, folded into a parity bitmap (an odd sketch), then tells similar from dissimilar pairs of
a bucket: the population count of the XOR of two bitmaps estimates how many samples differ, most precisely where
similarities are high. Pairs that the estimate cannot rule out are decided on their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import share_smaller_key, whole_groups
from tillcast.llm.components import connected_components
from tillcast.llm.shingles import mix, shingle_set
from tillcast.session import cut_lineage

#: Bits of a sketch, and bins of the MinHash sample that it holds.
SKETCH_BITS = 2048
#: Rows of a bucket that one task compares with as many others.
CHUNK = 512
#: Standard errors by which an estimate may miss, and collisions of hashes besides, which count most in small sets.
MARGIN, COLLISIONS = 4.5, 3


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80,
    bands: int = 32, rows: int = 6,
) -> DataFrame:
    """Group texts whose word-shingle sets overlap by `percent` of their union or more, directly or through others.

    Returns one row per row of `docs`: (id_col, n_shingles, component_id, kept). `component_id` is the smallest id of
    the group and `kept` marks its row. With the default bands, a pair exactly at 80 % is missed with a chance of
    6 in 100,000, and more similar pairs less often. Texts with fewer words than a shingle have one shingle, their
    whole word sequence. Null texts, and texts without words, have none and are alone. Rows that repeat an id are
    judged by their own texts; a row without an id has no component and is kept. Other columns
    are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = cut_lineage(docs.mapInArrow(
        lambda b: _signatures(b, shingle_words, bands, rows),
        "id long, n_shingles long, print_a long, print_b long, keys array<long>, sketch binary",
    ))
    same = ["print_a", "print_b", "n_shingles"]
    classes = cut_lineage(signed.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first_id")))
    unique = signed.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi")

    buckets = unique.select("id", F.explode("keys").alias("key"))
    shared = cut_lineage(buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    members = cut_lineage(buckets.join(shared, "key"))
    ids = cut_lineage(members.select("id").distinct())
    sketches = cut_lineage(unique.join(ids, "id", "left_semi").select("id", "n_shingles", "sketch", "keys"))
    sets = cut_lineage(docs.join(ids, "id", "left_semi").mapInArrow(lambda b: _sets(b, shingle_words), "id long, shingles binary"))

    # One likely link for each text first: it joins nearly everything that belongs together.
    own = members.withColumn("component_id", F.col("id"))
    likely = _compare(own, sketches, percent, every_pair=False).groupBy("a").agg(F.max_by("b", F.struct("n", "estimate", "b")).alias("b"))
    links = cut_lineage(_confirmed(likely, sets, percent))
    joined = cut_lineage(connected_components(links))

    # Then every pair of a bucket that is still apart, or one sure link for all pairs between two components.
    rest = cut_lineage(_links_apart(members, joined, sketches, percent))
    more = cut_lineage(_confirmed(rest.select("a", "b").distinct(), sets, percent))
    links = links.union(more)
    refuted = cut_lineage(rest.where("stands_in is not null").join(more, ["a", "b"], "left_anti").select(F.col("stands_in").alias("key")).distinct())
    if not refuted.isEmpty():  # the pairs that such a link stood for are still to be compared
        joined = cut_lineage(connected_components(links))
        rest = _links_apart(members.join(refuted, "key"), joined, sketches, percent, stand_ins=False)
        links = links.union(_confirmed(rest.select("a", "b").distinct(), sets, percent))
    found = connected_components(links)

    groups = cut_lineage(classes.join(found.withColumnRenamed("id", "first_id"), "first_id", "left"))
    out = signed.select("id", *same).join(groups, same, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "first_id", "id"))
    return out.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def _links_apart(members: DataFrame, joined: DataFrame, sketches: DataFrame, percent: int, stand_ins: bool = True) -> DataFrame:
    """Likely links (a, b, stands_in) between members of a bucket that are not in one component of `joined`.

    `stands_in` is the bucket in which a link stands for all pairs between two components; null for other links.
    """
    labelled = cut_lineage(
        members.join(joined, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    )
    mixed = cut_lineage(
        labelled.groupBy("key").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high")).where("low < high").select("key")
    )
    return _compare(labelled.join(mixed, "key"), sketches, percent, every_pair=True, stand_ins=stand_ins).select("a", "b", "stands_in")


def _signatures(batches: Iterator[pa.RecordBatch], size: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    factors = np.random.Generator(np.random.PCG64(1)).integers(0, 2**63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    steps = np.arange(1, bands + 1, dtype=np.uint64) << np.uint64(40)
    for batch in batches:
        out = {"id": batch["id"], "n_shingles": [], "print_a": [], "print_b": [], "keys": [], "sketch": []}
        for text in batch["text"]:
            found = shingle_set(text.as_py(), size)
            keys = steps[:0]
            if len(found):
                low = np.min([np.min(found[i : i + 4096, None] * factors, axis=0) for i in range(0, len(found), 4096)], axis=0)
                keys = steps
                for r in range(rows):
                    keys = mix(keys + low[r::rows])
            out["n_shingles"].append(len(found))
            out["print_a"].append(np.sum(found, dtype=np.uint64).astype(np.int64))
            out["print_b"].append(np.bitwise_xor.reduce(mix(found)).astype(np.int64))
            out["keys"].append(keys.view(np.int64))
            out["sketch"].append(odd_sketch(found))
        yield pa.RecordBatch.from_pydict(out)


def odd_sketch(found: np.ndarray) -> bytes:
    """Parity bitmap of the smallest hash in each of as many equal ranges as the bitmap has bits."""
    shift = np.uint64(64 - SKETCH_BITS.bit_length() + 1)
    ranges = found >> shift
    first = np.ones(len(found), bool)
    first[1:] = ranges[1:] != ranges[:-1]
    places = mix(found[first]) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=SKETCH_BITS).astype(np.uint8) & 1).tobytes()


def estimates(sketches: np.ndarray, sizes: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Estimated similarities of all pairs of sketches, and how far they may miss near `similarity`.

    `sketches` has a row of 64-bit words for each set; `sizes` has the sets' sizes.
    """
    differ = np.zeros((len(sizes), len(sizes)), np.float32)
    for word in sketches.T:
        differ += np.bitwise_count(word[:, None] ^ word[None, :])
    n = SKETCH_BITS
    changed = -n / 2 * np.log(np.maximum(1 - 2 * differ / n, 1e-3))
    filled = n * -np.expm1(-sizes / n)
    total = sizes[:, None] + sizes[None, :]
    both = np.maximum(0, filled[:, None] + filled[None, :] - changed) / 2
    guess = np.full_like(changed, similarity)
    for _ in range(3):
        guess = np.minimum(both / (n * -np.expm1(-total / (1 + guess) / n)), 1)
    union = total / (1 + similarity)
    sampled = n * -np.expm1(-union / n)
    away = 2 * (1 - similarity) * sampled
    noise = np.maximum(n * np.expm1(4 * away / n) / 4 - away, 0) / (4 * sampled**2)
    error = np.sqrt(similarity * (1 - similarity) * np.maximum(1 / sampled - 1 / union, 0) + noise)
    return guess, MARGIN * error + COLLISIONS / union


def _compare(members: DataFrame, sketches: DataFrame, percent: int, every_pair: bool, stand_ins: bool = False) -> DataFrame:
    """Likely links (a, b, n, estimate, stands_in) between the members (key, id, n, component_id) of each bucket.

    Large buckets are dealt out in chunks, every chunk meeting every other in a task of its own. Where one link for
    each text is enough, a chunk meets only itself and the first one, so that the work grows with the bucket.
    """
    chunks = F.ceil(F.col("n") / CHUNK)
    met = F.sequence(F.lit(0).cast("long"), chunks - 1)
    if not every_pair:
        met = F.when(F.col("chunk") == 0, met).otherwise(F.array(F.lit(0).cast("long"), "chunk"))
    columns = ["chunk", "id", "n", "component_id", "n_shingles", "sketch", *(["keys"] if every_pair else [])]
    dealt = (
        members.join(sketches, "id")
        .withColumn("chunk", F.pmod(F.xxhash64("id"), chunks))
        .withColumn("other", F.explode(met))
        .select("key", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), *columns)
    )
    keys = ["key", "low", "high"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys, "id").mapInArrow(
        lambda b: _candidates(b, keys, percent / 100, every_pair, stand_ins), "a long, b long, n long, estimate double, stands_in long"
    )


def _candidates(batches, keys, similarity, every_pair, stand_ins) -> Iterator[pa.RecordBatch]:
    for table, starts in whole_groups(batches, keys):
        names = ("id", "n_shingles", "n", "component_id", "chunk", *keys)
        ids, sizes, n, parts, chunk, key, low, high = (table[c].to_numpy() for c in names)
        words = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
        met = table["keys"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1) if every_pair else None
        out = []
        for i, j in zip(starts[:-1], starts[1:], strict=True):
            if j - i > 1 and (not every_pair or np.any(parts[i:j] != parts[i])):
                guess, margin = estimates(words[i:j], sizes[i:j].astype(np.float32), similarity)
                if low[i] != high[i]:  # pairs within a chunk are compared in its own group
                    guess[chunk[i:j, None] == chunk[None, i:j]] = -np.inf
                if every_pair:
                    a, b, sure = _pairs_apart(guess, similarity, margin, parts[i:j], share_smaller_key(met[i:j], key[i]), stand_ins)
                else:
                    (a, b), sure = _best_links(guess, similarity, margin), 0
                out.append((ids[i:j][a], ids[i:j][b], n[i:j][a], guess[a, b].astype(float), np.full(len(a), key[i]), np.arange(len(a)) >= sure))
        if out:
            *columns, stands_in, alone = (np.concatenate(c) for c in zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(stands_in, mask=alone)], ["a", "b", "n", "estimate", "stands_in"])


def _best_links(guess, similarity, margin):
    """A maximum spanning forest of the pairs that may be similar: every row but the first of a tree, and its parent."""
    guess = np.where(guess >= similarity - margin, guess, -1)
    best, parent, left = guess[0].copy(), np.zeros(len(guess), int), np.ones(len(guess), bool)
    left[0], links = False, []
    for _ in range(len(guess) - 1):
        row = int(np.argmax(np.where(left, best, -2)))
        if best[row] >= 0:
            links.append((row, parent[row]))
        left[row] = False
        closer = guess[row] > best
        best[closer], parent[closer] = guess[row][closer], row
    return tuple(np.array(links, int).reshape(-1, 2).T)


def _pairs_apart(guess, similarity, margin, parts, elsewhere, stand_ins):
    """All pairs that may be similar and lie in different components, and how many of the first ones stand for others.

    With `stand_ins`, where two components surely have a link, that link stands for all pairs between them. Pairs that
    are compared `elsewhere` are left out.
    """
    apart = np.triu(parts[:, None] != parts[None, :], 1)
    a, b = np.nonzero(apart & (guess >= similarity + margin) & stand_ins)
    root = {p: p for p in parts.tolist()}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    sure = []
    for i, j in zip(a.tolist(), b.tolist(), strict=True):
        x, y = find(parts[i]), find(parts[j])
        if x != y:
            root[max(x, y)] = min(x, y)
            sure.append((i, j))
    parts = np.array([find(p) for p in parts.tolist()])
    open_ = np.argwhere(apart & ~elsewhere & (parts[:, None] != parts[None, :]) & (guess >= similarity - margin))
    return *np.concatenate((np.array(sure, int).reshape(-1, 2), open_)).T, len(sure)


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"id": batch["id"], "shingles": [shingle_set(t.as_py(), size).tobytes() for t in batch["text"]]})


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    a, b = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    return pairs.select("a", "b").join(a, "a").join(b, "b").mapInArrow(lambda x: _overlaps(x, percent), "a long, b long")


def _overlaps(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch["set_a"], batch["set_b"], strict=True):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
            both = len(x) + len(y) - len(np.unique(np.concatenate((x, y))))
            keep.append(100 * both >= percent * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
