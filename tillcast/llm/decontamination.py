"""Finding benchmark items in training texts with a BM25 index and block-max pruning.

The test items are indexed, and every passage of every text is a query. Item scores are scaled so that an item's own
text scores 1. Items are stored in blocks with the greatest score that each word can add in the block; a block is
opened for a passage only if these maxima sum to the threshold, so no item above the threshold is missed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.session import cut_lineage

_WORDS = re.compile(r"\w+")
#: Words of an overlapping shingle.
SHINGLE = 5
#: Blocks of an index, and items that one pass over the texts takes at most.
BLOCKS = 64
ITEMS_PER_PASS = 20_000
#: Shortest distance between the starts of two passages, in words. A passage has twice as many words.
STRIDE = 64


def benchmark_matches(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
    item_text_col: str = "text", threshold: float = 0.5, overlap: float = 0.5, k1: float = 1.2, b: float = 0.75,
) -> DataFrame:
    """The test items that training texts contain: (id_col, item_id_col, score, question_overlap, answer_overlap).

    A passage matches an item if its BM25 score is at least `threshold` of the score of the item's own text, and at
    least `overlap` of the five-word shingles of both the item's question and its answer occur in it. The answer is
    what follows the last question mark, or else the last quarter of the words. Case and punctuation don't count.

    A row of `docs` gives one row for each item, with the figures of its best passage. Null and empty texts match
    nothing, and repeated rows match again. Items without words are ignored; equal items all match. Passages overlap
    by half and are longer than the longest item. `items` is read in passes of ITEMS_PER_PASS, so that the index sent
    to the executors is bounded however many there are.
    """
    items = items.select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("text")).where("item is not null and text is not null")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    kinds = [f.dataType.simpleString() for f in (rows.schema["id"], items.schema["item"])]
    words = F.expr(r"regexp_extract_all(lower(text), '(?U)\\w+', 0)")
    common = cut_lineage(
        items.select("item", F.explode(F.array_distinct(words)).alias("word")).groupBy("word").agg(F.count("*").alias("items"))
    )
    total, length = items.agg(F.count("*"), F.avg(F.size(words))).first()
    passes = -(-total // ITEMS_PER_PASS)
    out = None
    for k in range(max(passes, 1)):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(max(passes, 1))) == k)
        used = part.select(F.explode(words).alias("word")).distinct().join(common, "word")
        index = build_index(part.toPandas().itertuples(index=False), dict(used.toPandas().itertuples(index=False)), total, length or 1, k1, b)
        shared = docs.sparkSession.sparkContext.broadcast(index)
        found = rows.mapInArrow(
            lambda x, shared=shared: _matches(x, shared.value, threshold, overlap),
            f"id {kinds[0]}, item {kinds[1]}, score double, question_overlap double, answer_overlap double",
        )
        out = found if out is None else out.union(found)
    return out.select(F.col("id").alias(id_col), F.col("item").alias(item_id_col), "score", "question_overlap", "answer_overlap")


class _Vocabulary(dict):
    """Word numbers from 1; unknown words are 0."""

    def __missing__(self, word: str) -> int:
        return 0


@dataclass
class Index:
    vocabulary: _Vocabulary
    #: Greatest score that a word (row) can add in a block (column).
    maxima: np.ndarray
    #: Postings in the order of words, then items: where each word's begin, their items and scores.
    starts: np.ndarray
    items: np.ndarray
    scores: np.ndarray
    block_size: int
    ids: list
    #: Shingles of each item's question and answer.
    parts: list[tuple[frozenset, frozenset]]
    stride: int


def build_index(items, common: dict[str, int], total: int, mean_length: float, k1: float, b: float) -> Index:
    """Index (id, text) pairs. `common` says in how many of `total` items a word occurs."""
    texts = [(i, _WORDS.findall(t.lower()), t) for i, t in items]
    texts = sorted((x for x in texts if x[1]), key=lambda x: len(x[1]))  # similar lengths make tight blocks
    vocabulary = _Vocabulary()
    postings: dict[int, list[tuple[int, float]]] = defaultdict(list)
    for item, (_, words, _) in enumerate(texts):
        counts: dict[str, int] = defaultdict(int)
        for w in words:
            counts[w] += 1
        own = {}
        for w, n in counts.items():
            seen = common.get(w, 1)
            rarity = np.log1p((total - seen + 0.5) / (seen + 0.5))
            own[w] = rarity * n * (k1 + 1) / (n + k1 * (1 - b + b * len(words) / mean_length))
        whole = sum(own.values())
        for w, score in own.items():
            postings[vocabulary.setdefault(w, len(vocabulary) + 1)].append((item, score / whole))
    size = max(1, -(-len(texts) // BLOCKS))
    maxima = np.zeros((len(vocabulary) + 1, -(-len(texts) // size)), np.float32)
    for w, found in postings.items():
        for item, score in found:
            maxima[w, item // size] = max(maxima[w, item // size], score)
    starts = np.cumsum([0, 0, *(len(postings[w]) for w in range(1, len(vocabulary) + 1))])
    flat = [p for w in range(1, len(vocabulary) + 1) for p in postings[w]]
    return Index(
        vocabulary, maxima, starts, np.array([p[0] for p in flat], int), np.array([p[1] for p in flat]), size,
        [t[0] for t in texts], [_question_and_answer(t[1], t[2]) for t in texts], max([STRIDE, *(len(t[1]) for t in texts)]),
    )


def _question_and_answer(words: list[str], text: str) -> tuple[frozenset, frozenset]:
    """Shingles that end in the question, and those that end in the answer."""
    answer = len(_WORDS.findall(text.lower().rpartition("?")[2])) if "?" in text else 0
    first = len(words) - (answer or -(-len(words) // 4))
    size = min(SHINGLE, len(words))
    shingles = [tuple(words[k : k + size]) for k in range(len(words) - size + 1)]
    cut = max(0, first - size + 1)
    return frozenset(shingles[:cut]), frozenset(shingles[cut:])


def _matches(batches: Iterator[pa.RecordBatch], index: Index, threshold: float, overlap: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found = [], []
        for row, text in enumerate(batch["text"]):
            for match in text_matches(text.as_py(), index, threshold, overlap):
                rows.append(row)
                found.append(match)
        columns = [[m[k] for m in found] for k in range(4)]
        item_type = pa.array(index.ids[:1]).type if index.ids else pa.int64()
        yield pa.RecordBatch.from_arrays(
            [batch["id"].take(pa.array(rows, pa.int32())), pa.array(columns[0], item_type), *(pa.array(c, pa.float64()) for c in columns[1:])],
            ["id", "item", "score", "question_overlap", "answer_overlap"],
        )


def text_matches(text: str, index: Index, threshold: float, overlap: float) -> list[tuple]:
    """(item id, score, question overlap, answer overlap) of the best passage for each item that the text contains."""
    words = _WORDS.findall(text.lower())
    if not words or not index.ids:
        return []
    codes = np.fromiter(map(index.vocabulary.__getitem__, words), np.int64, len(words))
    # Each stretch of one stride adds the maxima of its distinct words; a passage is two stretches.
    known = np.flatnonzero(codes)
    if not len(known):
        return []
    stretch = known // index.stride
    pairs = np.unique(stretch * len(index.maxima) + codes[known])
    stretch, codes_once = np.divmod(pairs, len(index.maxima))
    first = np.flatnonzero(np.diff(stretch, prepend=-1))
    bounds = np.zeros((-(-len(words) // index.stride) + 1, index.maxima.shape[1]), np.float32)
    bounds[stretch[first]] = np.add.reduceat(index.maxima[codes_once], first, axis=0)
    bounds[:-1] += bounds[1:]
    best: dict[int, tuple] = {}
    for passage in np.flatnonzero(bounds.max(1) >= threshold - 1e-4):
        start = passage * index.stride
        span = slice(start, start + 2 * index.stride)
        blocks = np.flatnonzero(bounds[passage] >= threshold - 1e-4)
        inside = None
        for item, score in _scores(np.unique(codes[span]), blocks, index, threshold):
            if inside is None:
                run = words[span]
                inside = {n: set(zip(*(run[k:] for k in range(n)), strict=False)) for n in range(1, SHINGLE + 1)}
            question, answer = (_share(part, inside) for part in index.parts[item])
            if min(question, answer) >= overlap and (item not in best or best[item] < (score, question, answer)):
                best[item] = (score, question, answer)
    return [(index.ids[item], *found) for item, found in sorted(best.items())]


def _scores(codes: np.ndarray, blocks: np.ndarray, index: Index, threshold: float) -> list[tuple[int, float]]:
    """Items of the opened blocks whose whole score reaches the threshold."""
    codes = codes[codes > 0]
    begin, end = index.starts[codes], index.starts[codes + 1]
    places = np.repeat(begin - np.concatenate(([0], np.cumsum(end - begin)[:-1])), end - begin) + np.arange((end - begin).sum())
    scores = np.bincount(index.items[places], index.scores[places], minlength=len(index.ids))
    items = np.flatnonzero(scores >= threshold)
    return [(i, float(scores[i])) for i in items[np.isin(items // index.block_size, blocks)].tolist()]


def _share(part: frozenset, inside: dict[int, set]) -> float:
    return sum(s in inside[len(s)] for s in part) / len(part) if part else 1.0
