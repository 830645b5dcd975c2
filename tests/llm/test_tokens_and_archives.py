"""Token alignment, whitening and web archives against plain computations, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import io
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillcast.llm import token_alignment, warc, whitening

# Made-up texts: odd white space, special strings, characters of several bytes, and one that no piece can write back.
TEXTS = [
    "the cat sat on the mat", "the cat sat on the mat", "  two  spaces \n and lines\n\n", "naïve café 東京 🙂 </s> <|endoftext|>",
    "x" * 5000, " ", "it's the cat's 12345 mats", None, "", "a ▁ b", "the the the\tthe",
]


def _cuts(lengths):
    return [0, *np.cumsum(lengths).tolist()]


def _plain_links(texts):
    """Each text's tokens and links by comparing all byte ranges, and how often the corpus links each pair."""
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{token_alignment.PIECES}")
    known, found = token_alignment._vocabularies(folder), []
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        if b"".join(known.bytes_b[i] for i in b) != (" " + (text or "")).encode():
            a = b = []
        ends_a, ends_b = _cuts([len(known.bytes_a[i]) for i in a]), _cuts([len(known.bytes_b[i]) for i in b])
        links = [
            (b[j], a[i]) for i in range(len(a)) for j in range(len(b)) if ends_a[i] < ends_b[j + 1] and ends_b[j] < ends_a[i + 1]
        ]
        places = sorted(set(ends_a) & set(ends_b))
        groups = ";".join(
            "|".join(",".join(str(x) for x, e in zip(ids, ends[1:], strict=True) if low < e <= high) for ids, ends in ((a, ends_a), (b, ends_b)))
            for low, high in zip(places, places[1:], strict=False)
        )
        found.append((len(a), len(b), len(places) - 1, links, hashlib.sha256(groups.encode()).hexdigest() if a else ""))
    return found, Counter(link for _, _, _, links, _ in found for link in links)


def test_token_alignment_equals_comparing_all_ranges(spark, monkeypatch):
    rows = [(k, t, 0) for k, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int").repartition(3)
    plain, counts = _plain_links(TEXTS)
    best = {b: max(n for (x, _), n in counts.items() if x == b) for b, _ in counts}
    want = {
        k: (a, b, groups, len(links), digest, sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links))
        for k, (a, b, groups, links, digest) in enumerate(plain)
    }
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in token_alignment.align_tokens(docs).collect()}
    assert got == want
    assert got[7] == got[8] == got[9] == (0, 0, 0, 0, "", 0, 0)
    pairs = token_alignment.token_links(docs).collect()
    assert {(r.b, r.a): r.n for r in pairs} == counts
    assert all(r.best == (r.n == best[r.b]) for r in pairs)


def test_token_alignment_of_many_runs_and_of_none(spark):
    texts = [f"word{k % 7} the cat{k % 3}" for k in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(60)
    plain, counts = _plain_links(texts)
    got = {r.doc_id: r.count_sum for r in token_alignment.align_tokens(docs).collect()}
    assert got == {k: sum(counts[x] for x in p[3]) for k, p in enumerate(plain)}
    assert token_alignment.align_tokens(docs.where("false")).isEmpty()
    assert token_alignment.token_links(docs.where("false")).isEmpty()


@settings(max_examples=50, deadline=None)
@given(st.lists(st.dictionaries(st.integers(0, 1 << 30), st.integers(1, 99), max_size=50), max_size=6))
def test_runs_merge_into_one(runs):
    arrays = [(np.array(sorted(r), np.int64), np.array([r[k] for k in sorted(r)], np.int64)) for r in runs]
    got = list(token_alignment.merged([token_alignment.unpacked(token_alignment.packed([a])) for a in arrays]))
    total = sum(map(Counter, runs), Counter())
    assert [p for keys, counts in got for p in zip(keys.tolist(), counts.tolist(), strict=True)] == sorted(total.items())


def test_whitened_vectors_equal_a_dense_decomposition(spark):
    random = np.random.default_rng(3)
    vectors = (random.standard_normal((300, 12)) * np.linspace(0.1, 1, 12)).astype(np.float32)
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    # Made-up odd rows: all are left out but the repeated one.
    odd = [(900, None, "x"), (901, [float("nan")] * 12, "x"), (902, [None] * 12, "x"), (903, [1.0, 2.0], "x"), (904, [], "x"), rows[0]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, component string").repartition(4)
    got = whitening.whiten(frame, components=5).collect()
    assert len(got) == 5 * 301
    x = np.floor(1024 * np.vstack([vectors, vectors[:1]]).astype(float)).astype(np.int64) + 100_000
    far = len(x) * x - x.sum(axis=0)
    matrix = (far / len(x)).T @ (far / len(x)) / len(x)
    values, axes = np.linalg.eigh(matrix)
    want = far / len(x) @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    by_row = {(r.vec_id, r.component): r for r in got}
    for c in range(5):
        mine = np.array([by_row[k, c + 1].whitened for k in range(300)])
        assert np.allclose(mine * np.sign(mine[0] * want[0, c]), want[:300, c], atol=1e-10)
        assert by_row[0, c + 1].explained == pytest.approx(values[::-1][c] / np.trace(matrix), rel=1e-12)
    assert [by_row[k, 1].deviation for k in range(300)] == (far[:300] ** 2).sum(axis=1).tolist()
    assert 0 <= got[0].identity_error < 1e-10


def test_whitening_without_spread(spark):
    frame = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(4)], "vec_id long, embedding array<double>")
    assert whitening.whiten(frame).isEmpty()
    assert whitening.whiten(frame.where("false")).isEmpty()
    line = spark.createDataFrame([(k, [float(k), 2.0 * k, 1e12]) for k in range(4)], "vec_id long, embedding array<double>")
    rows = whitening.whiten(line).collect()
    assert [r.component for r in rows] == [1] * 4
    assert {int(r.deviation) for r in rows} == {5 * (1024 * (4 * k - 6)) ** 2 for k in range(4)}


@pytest.mark.parametrize("size", [1, 2, 9, 60])
@pytest.mark.parametrize("fall", [0, 3, 9])
def test_contours_find_all_strong_eigenvalues(size, fall):
    side = np.random.default_rng(size).standard_normal((size, size)) * np.logspace(0, -fall / 2, size)
    matrix = side @ side.T
    values, axes = whitening.strongest(matrix, 8)
    want = np.linalg.eigvalsh(matrix)[::-1]
    want = want[want > whitening.NOISE * want.sum()][:8]
    assert np.allclose(values, want, rtol=1e-7)
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-12)
    assert np.linalg.norm(matrix @ axes - axes * values) < 1e-11 * want.sum()
    middle = float(np.sqrt(want[0] * want[-1])) * 1.0001
    assert whitening.count_above(matrix, middle) == (np.linalg.eigvalsh(matrix) > middle).sum()


def test_equal_eigenvalues_are_all_found():
    values, axes = whitening.strongest(np.eye(20), 8)
    assert np.allclose(values, 1) and axes.shape == (20, 8)


def test_pages_come_back_from_their_archives(spark):
    long = "<p>" + "long page " * 50_000
    # Made-up pages: equal ones, empty ones, and addresses that could break a header.
    pages = [(1, "http://a.example/x y\r\nWARC-Type: fake", "<p>a</p>"), (2, None, "<p>a</p>"), (3, "u", None), (4, "u", ""), (5, "é", long), (None, "u", "<p>a</p>")]
    frame = spark.createDataFrame([(*p, 7) for p in pages], "page_id long, url string, html string, sha1 int").repartition(3)
    archives = warc.archive_pages(frame)
    got = warc.read_archives(archives).collect()
    assert all(r.problem is None for r in got)
    assert sorted((r.record_id, r.record_type, r.refers_to, r.payload_bytes) for r in got) == [
        ("urn:page:", "revisit", "urn:page:2", 8), ("urn:page:1", "revisit", "urn:page:2", 8), ("urn:page:2", "response", None, 8),
        ("urn:page:3", "revisit", "urn:page:4", 0), ("urn:page:4", "response", None, 0), ("urn:page:5", "response", None, len(long)),
    ]
    assert {bytes(r.payload).decode() for r in got if r.payload is not None} == {"<p>a</p>", "", long}
    assert {r.record_type for r in warc.read_archives(warc.archive_pages(frame, revisit_bytes=10**9)).collect()} == {"response"}
    assert warc.read_archives(warc.archive_pages(frame.where("false"))).isEmpty()


def _archive(records, dictionary=None, packed=False):
    data = dictionary.as_bytes() if dictionary else b""
    if packed:
        data = zstandard.ZstdCompressor().compress(data)
    head = warc.DICTIONARY_FRAME.to_bytes(4, "little") + len(data).to_bytes(4, "little") + data if dictionary else b""
    return head + b"".join(zstandard.ZstdCompressor(dict_data=dictionary).compress(r) for r in records)


@pytest.mark.parametrize("packed", [False, True])
def test_frames_are_decoded_with_the_leading_dictionary(packed):
    records = [warc.record_bytes(f"urn:page:{k}", "u", f"page {k} ".encode() * 100, None, "2026-01-01T00:00:00Z") for k in range(300)]
    dictionary = warc.train_dictionary(records)
    data = _archive(records, dictionary, packed)
    skipped = (warc.SKIPPED_FRAMES + 3).to_bytes(4, "little") + (5).to_bytes(4, "little") + b"later"
    assert list(warc.frames(io.BytesIO(data + skipped + _archive(records[:1], dictionary)[8 + len(dictionary.as_bytes()) :]))) == [*records, records[0]]
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.frames(io.BytesIO(data[:-3])))
    with pytest.raises(ValueError, match="cannot be decoded"):
        list(warc.frames(io.BytesIO(data[8 + len(dictionary.as_bytes()) :] if not packed else b"not an archive")))


def test_broken_records_are_named():
    # Deliberately corrupted records, made up for the test.
    record = warc.record_bytes("urn:page:1", "u", b"text", None, "2026-01-01T00:00:00Z")
    assert "problem" not in warc.parse_record(record)
    broken = {
        "unknown version": record.replace(b"WARC/1.1", b"WARC/9"), "wrong length": record + b"x", "wrong digest": record.replace(b"text\r\n\r\n", b"next\r\n\r\n"),
        "missing header: warc-date": record.replace(b"WARC-Date", b"X-Date"), "malformed header": record.replace(b"WARC-Target-URI: u", b"nonsense"),
    }
    assert {name: warc.parse_record(r)["problem"] for name, r in broken.items()} == {name: name for name in broken}
