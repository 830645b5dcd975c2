"""Which tokens of two vocabularies stand for the same text, counted over a whole corpus.

Both vocabularies cut a document into tokens. Two tokens are linked where they share bytes. How often two ids are
linked in the corpus tells which id of the byte-level vocabulary (A) best translates an id of the piece vocabulary (B).

Counting works outside memory. Tasks turn blocks of documents into sorted runs of (B id, A id, document) records, cut
by the B id into partitions, compressed and written to shared storage. The runs' totals are merged through a heap, a
few runs at a time, until one sequence a partition is left. In it all links of a B id stand together, so the merge
sees each id's highest count as it passes. The counts then stream past the runs and go back to their documents. Only
totals and sums a document are shuffled, and the runs of a frequent id are dealt over many tasks.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.tokens import byte_encoding
from tillcast.session import cut_lineage, fresh_path

PIECES = "piece_bpe_32k.model"
#: Partitions of the B ids, and runs merged at once.
RADIXES, FAN_IN = 32, 32
#: Documents and links of a run at most (but for a single longer document).
BLOCK_DOCS, BLOCK_LINKS = 4_000, 2_000_000
#: Links decoded at once from a run.
CHUNK = 1 << 16
#: Bits of a record, low to high: document in its block, A id, B id, partition.
DOC_BITS, ID_BITS = 16, 20

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_KEPT_WORDS, _KEPT_LENGTH = 300_000, 40

RUN = (
    "run long, radix int, totals binary, records binary, id array<long>, n_a array<long>, n_b array<long>, "
    "n_groups array<long>, n_links array<long>, groups array<string>"
)
DOCUMENT = ("id", "n_a", "n_b", "n_groups", "n_links", "groups")


def align_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None) -> DataFrame:
    """How the tokens of both vocabularies match in every document, and how usual its links are in the corpus.

    Returns one row per row of `docs`: id_col, n_a and n_b (tokens), n_groups (stretches between places where tokens
    of both end), n_links, groups (SHA-256 of the groups, written as `a1,a2|b1;a3|b2`), n_best (links whose count is
    the highest of their B id, ties included) and count_sum (the counts of all links). Null and empty texts, and
    texts that a vocabulary cannot write back byte by byte, have no tokens: zeros and an empty string. Repeated ids
    and rows are counted row by row. Other columns are not read. `folder` has the vocabulary files, on every executor.
    """
    runs = link_runs(docs, id_col, text_col, folder)
    return document_links(runs, merge_totals(runs)).withColumnRenamed("id", id_col)


def token_links(docs: DataFrame, text_col: str = "text", folder: str | None = None) -> DataFrame:
    """The pairs of ids that are linked in the corpus: (b, a, n, best), `best` marking the highest counts of a B id."""
    runs = link_runs(docs.select(F.lit(None).cast("long").alias("id"), text_col), "id", text_col, folder)
    return merge_totals(runs).select("totals").mapInArrow(_pairs, "b long, a long, n long, best boolean")


def link_runs(docs: DataFrame, id_col: str, text_col: str, folder: str | None) -> DataFrame:
    """Write the documents' links as sorted runs: a row for each partition of a run, and one for its documents."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    path = fresh_path(docs.sparkSession, "corpus", "token-links")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows.mapInArrow(lambda b: _runs(b, folder), RUN).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def merge_totals(runs: DataFrame) -> DataFrame:
    """Merge the runs' totals into one sequence for each partition: (radix, totals)."""
    left = runs.where("radix < 0").count()
    totals = runs.where("radix >= 0").select("radix", "run", "totals")
    while True:
        groups = -(-left // FAN_IN) or 1
        dealt = totals.select("radix", F.pmod(F.xxhash64("run"), F.lit(groups)).alias("run"), "totals")
        totals = cut_lineage(
            dealt.repartition("radix", "run").sortWithinPartitions("radix", "run").mapInArrow(_merged_groups, "radix int, run long, totals binary")
        )
        if groups == 1:
            return totals.select("radix", "totals")
        left = groups


def document_links(runs: DataFrame, totals: DataFrame) -> DataFrame:
    """Stream the counts past the runs, and add up what each document's links are worth."""
    groups = -(-runs.where("radix < 0").count() // FAN_IN) or 1
    records = runs.where("radix >= 0").select("radix", F.pmod(F.xxhash64("run"), F.lit(groups)).alias("part"), "run", F.col("records").alias("data"))
    counts = totals.select(
        "radix", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("part"),
        F.lit(-1).cast("long").alias("run"), F.col("totals").alias("data"),
    )
    worth = (
        counts.union(records).repartition("radix", "part").sortWithinPartitions("radix", "part", "run")
        .mapInArrow(_worth, "run long, sums binary").groupBy("run").agg(F.collect_list("sums").alias("sums"))
    )
    return runs.where("radix < 0").select("run", *DOCUMENT).join(worth, "run", "left").mapInArrow(
        _documents, "id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"
    )


class _Vocabularies:
    """Links between the tokens of words; words are forgotten all at once when too many are kept.

    In both vocabularies a single space between two other characters begins a new token, so that a text's tokens are
    those of the words between such spaces.
    """

    def __init__(self, folder: str):
        self.a = byte_encoding(folder)
        self.bytes_a = [self.a.decode_single_token_bytes(i) for i in range(self.a.n_vocab)]
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        pieces = range(self.b.get_piece_size())
        self.bytes_b = [
            bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in pieces
        ]
        self.words: dict[str, tuple | None] = {}

    def links(self, text: str) -> list[tuple] | None:
        """(n_a, n_b, n_groups, groups, links) of each word; nothing if the text cannot be written back."""
        found = []
        for word in _BETWEEN_WORDS.split(text):
            known = self.words.get(word, ())
            if known == ():
                known = self._word(word)
                if len(word) < _KEPT_LENGTH:
                    if len(self.words) >= _KEPT_WORDS:
                        self.words.clear()
                    self.words[word] = known
            if known is None:
                return None
            found.append(known)
        return found

    def _word(self, word: str) -> tuple | None:
        a, b, source = self.a.encode_ordinary(" " + word), self.b.encode(word), b" " + word.encode()
        if b"".join(map(self.bytes_a.__getitem__, a)) != source or b"".join(map(self.bytes_b.__getitem__, b)) != source:
            return None
        return matched(a, b, self.bytes_a, self.bytes_b)


def matched(a: list[int], b: list[int], bytes_a: list[bytes], bytes_b: list[bytes]) -> tuple:
    """Match two ways to cut the same bytes: (n_a, n_b, n_groups, groups, links), links as records without a document."""
    groups, links = [], []
    i = j = first_a = first_b = 0
    end_a, end_b = len(bytes_a[a[0]]), len(bytes_b[b[0]])
    while True:
        links.append((b[j] % RADIXES << 2 * ID_BITS | b[j] << ID_BITS | a[i]) << DOC_BITS)
        step_a, step_b = end_a <= end_b, end_b <= end_a
        i, j = i + step_a, j + step_b
        if step_a and step_b:
            groups.append(",".join(map(str, a[first_a:i])) + "|" + ",".join(map(str, b[first_b:j])))
            if i == len(a):
                return len(a), len(b), len(groups), ";".join(groups), tuple(links)
            first_a, first_b = i, j
        if step_a:
            end_a += len(bytes_a[a[i]])
        if step_b:
            end_b += len(bytes_b[b[j]])


_vocabularies = lru_cache(maxsize=1)(_Vocabularies)


def _runs(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    vocabularies, run = _vocabularies(folder), TaskContext.get().partitionId() << 32
    rows: list[tuple] = []
    records: list[np.ndarray] = []
    held = 0
    for batch in batches:
        for id_, text in zip(*batch.columns, strict=True):
            words = vocabularies.links(text.as_py()) if text.is_valid and text.as_py() else None
            row = (id_.as_py(), 0, 0, 0, 0, "")
            if words:
                n_a, n_b, n_groups, groups, links = zip(*words, strict=True)
                found = np.fromiter(chain.from_iterable(links), np.int64) + len(rows)
                row = (row[0], sum(n_a), sum(n_b), sum(n_groups), len(found), hashlib.sha256(";".join(groups).encode()).hexdigest())
                records.append(found)
                held += len(found)
            rows.append(row)
            if len(rows) == BLOCK_DOCS or held >= BLOCK_LINKS:
                yield _run(run, rows, records)
                run, rows, records, held = run + 1, [], [], 0
    if rows:
        yield _run(run, rows, records)


def _run(run: int, rows: list[tuple], records: list[np.ndarray]) -> pa.RecordBatch:
    found, times = np.unique(np.concatenate([np.empty(0, np.int64), *records]), return_counts=True)
    radixes = found >> DOC_BITS + 2 * ID_BITS
    starts = np.flatnonzero(np.diff(radixes, prepend=-1))
    out = {"run": run, "radix": -1, "totals": None, "records": None, **dict(zip(DOCUMENT, map(list, zip(*rows, strict=True)), strict=True))}
    table = [out]
    for i, j in zip(starts, [*starts[1:], len(found)], strict=True):
        pairs = found[i:j] >> DOC_BITS
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        totals = packed([(pairs[first], np.add.reduceat(times[i:j], first))])
        table.append({"run": run, "radix": int(radixes[i]), "totals": totals, "records": packed([(found[i:j], times[i:j])])})
    kinds = [("run", pa.int64()), ("radix", pa.int32()), ("totals", pa.binary()), ("records", pa.binary())]
    kinds += [(c, pa.list_(pa.string() if c == "groups" else pa.int64())) for c in DOCUMENT]
    return pa.RecordBatch.from_pylist(table, pa.schema(kinds))


def packed(chunks: Iterable[tuple[np.ndarray, np.ndarray]]) -> bytes:
    """Compress sorted keys and their counts, in frames that can be read one by one."""
    compressor, out = zstandard.ZstdCompressor(level=1), []
    for keys, counts in chunks:
        for i in range(0, len(keys), CHUNK):
            part = np.stack((np.diff(keys[i : i + CHUNK], prepend=0), counts[i : i + CHUNK]))
            # Bytes of equal weight stand together, as most of the high ones are zero.
            frame = compressor.compress(np.ascontiguousarray(part.astype("<i8").reshape(-1, 1).view(np.uint8).T).tobytes())
            out += [len(frame).to_bytes(4, "little"), frame]
    return b"".join(out)


def unpacked(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The keys and counts of every frame."""
    decompressor, place = zstandard.ZstdDecompressor(), 0
    while place < len(data):
        end = place + 4 + int.from_bytes(data[place : place + 4], "little")
        raw = np.frombuffer(decompressor.decompress(data[place + 4 : end]), np.uint8)
        deltas, counts = np.ascontiguousarray(raw.reshape(8, -1).T).view("<i8").reshape(2, -1)
        yield np.cumsum(deltas), counts
        place = end


def merged(runs: list[Iterator[tuple[np.ndarray, np.ndarray]]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge sorted runs into one, adding the counts of equal keys; every result holds whole B ids only.

    The heap knows which run's chunk ends first. All that the chunks hold up to there is complete.
    """
    heads, heap = {}, []

    def refill(k: int) -> None:
        if (chunk := next(runs[k], None)) is not None:
            heads[k] = chunk
            heapq.heappush(heap, (chunk[0][-1], k))

    for k in range(len(runs)):
        refill(k)
    kept = np.empty((2, 0), np.int64)
    while heap:
        end = heap[0][0]
        parts = [kept]
        for k, (keys, counts) in list(heads.items()):
            cut = np.searchsorted(keys, end, "right")
            parts.append(np.stack((keys[:cut], counts[:cut])))
            heads[k] = keys[cut:], counts[cut:]
        while heap and heap[0][0] == end:
            k = heapq.heappop(heap)[1]
            del heads[k]
            refill(k)
        keys, counts = np.concatenate(parts, axis=1)
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, counts = keys[first], np.add.reduceat(counts, first)
        whole = np.searchsorted(keys, keys[-1] >> ID_BITS << ID_BITS) if heap else len(keys)
        kept = np.stack((keys[whole:], counts[whole:]))
        if whole:
            yield keys[:whole], counts[:whole]


def _merged_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row(key: tuple, runs: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "radix": pa.array([key[0]], pa.int32()), "run": pa.array([key[1]], pa.int64()),
            "totals": pa.array([packed(merged([unpacked(r) for r in runs]))], pa.binary()),
        })

    key, runs = None, []
    for batch in batches:
        for *now, totals in zip(*batch.columns, strict=True):
            now = tuple(k.as_py() for k in now)
            if now != key and runs:
                yield row(key, runs)
                runs = []
            key = now
            runs.append(totals.as_py())
    if runs:
        yield row(key, runs)


def highest(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which pairs have the highest count of their B id; all pairs of an id stand together."""
    first = np.flatnonzero(np.diff(keys >> ID_BITS, prepend=-1))
    return counts == np.repeat(np.maximum.reduceat(counts, first), np.diff(first, append=len(keys)))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids = (1 << ID_BITS) - 1
    for batch in batches:
        for totals in batch["totals"]:
            for keys, counts in _whole_ids(totals.as_py()):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys >> ID_BITS & ids, keys & ids, counts, highest(keys, counts))], ["b", "a", "n", "best"])


def _whole_ids(totals: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return merged([unpacked(totals)])


def _worth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each run, the sums (count_sum, n_best) of its documents over the links of one partition."""
    pairs = counts = best = np.empty(0, np.int64)
    for batch in batches:
        for run, data in zip(batch["run"], batch["data"], strict=True):
            if run.as_py() < 0:  # the counts of a partition come before its runs
                chunks = [(k, c, highest(k, c)) for k, c in _whole_ids(data.as_py())]
                pairs, counts, best = (np.concatenate(c) for c in zip(*chunks, strict=True))
                continue
            sums = np.zeros((2, BLOCK_DOCS), np.int64)
            for keys, times in unpacked(data.as_py()):
                place = np.searchsorted(pairs, keys >> DOC_BITS)
                docs = keys & (1 << DOC_BITS) - 1
                np.add.at(sums[0], docs, times * counts[place])
                np.add.at(sums[1], docs, times * best[place])
            yield pa.RecordBatch.from_pydict({"run": pa.array([run.as_py()], pa.int64()), "sums": pa.array([sums.tobytes()], pa.binary())})


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            columns = [batch[c].slice(k, 1).flatten() for c in DOCUMENT]
            sums = np.zeros((2, BLOCK_DOCS), np.int64)
            for part in batch["sums"][k].as_py() or ():
                sums += np.frombuffer(part, np.int64).reshape(sums.shape)
            count_sum, n_best = sums[:, : len(columns[0])]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_best), pa.array(count_sum)], [*DOCUMENT, "n_best", "count_sum"])
