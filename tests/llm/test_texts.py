"""Operators that work on one text at a time. All texts, addresses and numbers are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillcast.llm.chat import conversation_digests, escape, format_conversations, read_turns, unescape
from tillcast.llm.decontamination import benchmark_matches
from tillcast.llm.html_text import extract_main_text, main_text, train_tree
from tillcast.llm.packing import pack_documents, piece_lengths, write_buckets
from tillcast.llm.personal_data import find_personal_data, personal_spans, plain_spans, redact, redact_personal_data
from tillcast.llm.tokens import token_ids

ODD_TEXTS = ["", " ", "a", "a  b \n c ", "it's  42!\n\n ok", "é ü 漢字 🙂 x", "<|endoftext|> end", "word " * 3000, "x" * 5000, " lead", "tail ", "a\tb \t c"]


def test_token_ids_equal_the_tokenizer_library():
    folder = os.environ["TOKENIZER_DIR"]
    expected = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    letters = random.Random(1)
    texts = ODD_TEXTS + ["".join(letters.choices("ab é.,'\n 19", k=60)) for _ in range(300)]
    for text in texts:
        assert token_ids(text, folder).tolist() == expected.encode(text, add_special_tokens=False).ids, text[:50]


def test_packing_is_an_exact_cut_into_powers_of_two(spark, scratch_dir):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate([None, *ODD_TEXTS])] + [(1, "", "x")], "doc_id long, text string, length string")
    pieces = pack_documents(docs, max_length=256)
    rows = sorted(pieces.toPandas().itertuples(), key=lambda r: (r.doc_id, r.sequence_id))
    assert len({r.sequence_id for r in rows}) == len(rows) and all(r.offset == 0 for r in rows)
    assert all(r.length & (r.length - 1) == 0 and len(r.tokens) == 4 * r.length and r.length <= 256 for r in rows)
    for k, text in enumerate([None, *ODD_TEXTS]):
        if k != 1:
            own = [r for r in rows if r.doc_id == k]
            whole = np.append(token_ids(text, os.environ["TOKENIZER_DIR"]), 1).astype("<u4").tobytes()
            assert b"".join(r.tokens for r in own) == whole
            assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
            assert {r.doc_tokens for r in own} == {len(whole) // 4}
    assert [r.length for r in rows if r.doc_id == 1] == [1, 1]  # a repeated row is packed again
    lengths = [r.length for r in pack_documents(docs.coalesce(1), max_length=256).collect()]
    assert lengths == sorted(r.length for r in rows)  # equal lengths stand together
    write_buckets(pieces, f"{scratch_dir}/packed")
    assert spark.read.parquet(f"{scratch_dir}/packed/bucket=256").where("length <> 256").isEmpty()
    assert pack_documents(docs.limit(0)).count() == 0
    assert piece_lengths(2048 * 2 + 5, 2048) == [2048, 2048, 4, 1]
    with pytest.raises(ValueError):
        pack_documents(docs, max_length=100)


def _reference_spans(text):
    """The patterns as they are usually written, without any care for speed."""
    def digits(s):
        return re.sub("[^0-9]", "", s)

    def luhn(d):
        return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(d[::-1])) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (p, holds) in kinds.items() for m in re.finditer(p, text) if holds(m[0])]


def test_plain_personal_data_equals_the_simple_patterns():
    letters = random.Random(2)
    for _ in range(20_000):
        text = "".join(letters.choices("ab1234.@+- ()%_0192\n", k=60))
        assert plain_spans(text) == _reference_spans(text), text
    assert plain_spans("4111 1111 1111 1111") == [("card", 0, 19)]


@pytest.mark.parametrize(("text", "kind", "source"), [
    ("mail jo.doe (at) exam-ple (dot) com now", "email", "jo.doe (at) exam-ple (dot) com"),
    ("jane dot roe at mail dot example dot org", "email", "jane dot roe at mail dot example dot org"),
    ("write to jane.roe at example.com today", "email", "jane.roe at example.com"),
    ("j_roe at mail.example.com", "email", "j_roe at mail.example.com"),
    ("or Roe42  AT example.com", "email", "Roe42  AT example.com"),
    ("jane dot roe at example.com", "email", "jane dot roe at example.com"),
    (f"jane dot {'x' * 90} at example dot com", "email", f"jane dot {'x' * 90} at example dot com"),
    (f"a{'x' * 90}.b at example.com", "email", f"a{'x' * 90}.b at example.com"),
    ("ask jоe@example.com", "email", "jоe@example.com"),
    ("ｊｏｅ＠example.com", "email", "ｊｏｅ＠example.com"),
    ("j​o​e@example.com", "email", "j​o​e@example.com"),
    ("call plus one four one five five five five two six seven one now", "phone", "plus one four one five five five five two six seven one"),
    ("é one nine two dot one six eight dot one dot one", "ip", "one nine two dot one six eight dot one dot one"),
])
def test_disguised_personal_data_is_found_at_its_source(text, kind, source):
    assert (kind, source) in [(k, text[a:b]) for k, a, b, _ in personal_spans(text)]
    assert redact(text) == text.replace(source, f"<{kind.upper()}>")


def test_ordinary_words_are_no_personal_data():
    for text in ("look at example.com", "version 2.0 at example.com, e.g. at example.org", "one two three four people at the dot", "un deux trois quatre", "1.2.3 and 300.1.1.1", "a@b", None, ""):
        assert personal_spans(text) == []
    assert personal_spans("a" * 200_000 + " x@y.zz " + "1" * 200_000)[0][0] == "email"


def test_personal_data_columns(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "to a@b.cd")], "found long, text string")
    rows = docs.select("found", find_personal_data("text").alias("s"), redact_personal_data("text").alias("t")).orderBy("found").collect()
    assert [len(r.s) for r in rows] == [0, 0, 1] and [r.t for r in rows] == [None, "", "to <EMAIL>"]
    assert (rows[2].s[0].start, rows[2].s[0].end, rows[2].s[0].plain) == (3, 9, True)


@pytest.fixture(scope="module")
def tree(spark):
    return train_tree(spark)


def test_main_text_of_unseen_pages(spark, tree):
    """Held-out pages, built from other containers and texts than the labelled ones."""
    words = random.Random(3)

    def say(n):
        return " ".join(words.choices(["stone", "bridge", "was", "built", "by", "monks", "long", "ago"], k=n)) + "."

    right = total = 0
    for _ in range(200):
        main = [say(words.randint(1, 40)) for _ in range(words.randint(1, 6))]
        extra = [f"<nav><a href=/>{say(2)}</a></nav>", f"<aside><p>{say(12)}</p></aside>", f"<div class='ad'>{say(6)}</div>", f"<form>{say(3)}<input></form>",
                 f"<div id=comments><p>{say(20)}</p></div>", f"<script>var a = '<p>{say(5)}</p>'</script>", f"<footer>{say(9)}</footer>", f"<!-- {say(4)} -->"]
        words.shuffle(extra)
        body = "<article>" + "".join(f"<p>{m}" for m in main) + "</article>"
        page = f"<html><head><title>{say(3)}</title><style>p{{}}</style></head><body>{''.join(extra[:4])}{body}{''.join(extra[4:])}</body></html>"
        total += 1
        right += main_text(page, tree) == "\n".join(main)
    assert right / total >= 0.95
    assert main_text("<article><p>Fish &amp; \n chips<br>now &lt;3</p><p><b>So</b>it</p>", tree) == "Fish & chips now <3\nSoit"
    layout = "<body class='page with-sidebar'><main class=has-comments><p class=ad>Buy boots.<p>The mill was flooded.</main></body>"
    assert main_text(layout, tree) == "The mill was flooded."
    pages = spark.createDataFrame([(None,), ("",), ("no markup",), ("<p",)], "html string")
    assert [r[0] for r in pages.select(extract_main_text("html", tree)).collect()][:2] == ["", ""]


@pytest.mark.parametrize("page", [
    "<article><header class=entry-header><h1>{0}</h1></header><p>{1}</p></article>",
    "<article><div class=entry-header><h1>{0}</h1></div><p>{1}</p></article>",
    "<article class='post comments-open'><h1>{0}</h1><p>{1}</p></article>",
    "<div class='site with-sidebar'><div><article><h1>{0}</h1><p>{1}</p></article></div><div class=sidebar><p>{2}</p></div></div>",
    "<div class='site with-sidebar'><main><h1>{0}</h1><p>{1}</p></main></div>",
    "<div class='post widget'><article><p>{0}</p></article></div><div class='post widget'><article><p>{1}</p></article></div>",
    "<div class=content-sidebar><article><h1>{0}</h1><p>{1}</p></article><div id=comments><article class=comment-body><p>{2}</p></article></div></div>",
    "<article><h1>{0}</h1><p>{1}</p><div class=related><article><p>{2}</p></article></div></article>",
    "<article><h1>{0}</h1><p>{1}</p></article><article class=comment><p>{2}</p></article><aside><article><p>{2}</p></article></aside>",
])
def test_class_names_hide_no_article(tree, page):
    """Layout classes and headlines leave an article whole; comments and teasers that are articles stay out."""
    texts = ("The bridge at the ford", "The old bridge was built by monks a long time ago.", "I walked over that bridge with my dog last summer.")
    assert main_text(f"<body>{page.format(*texts)}</body>", tree) == "\n".join(texts[:2])


def test_names_words_and_neighbours_decide_together(tree):
    """Equal blocks are text beside sentences and not between links; names that share a word with furniture hide no sentence."""
    said, link = "The old bridge was built by monks a long time ago, and it still stands.", "<p><a href=/>More</a></p>"
    assert main_text(f"<p>{said}</p><p>Not quite.</p><p>{said}</p>", tree) == f"{said}\nNot quite.\n{said}"
    assert main_text(f"{link}<p>Not quite.</p>{link}<p>{said}</p>", tree) == said
    page = "<article><p>{0}</p><div class=share-price><p>{0}</p></div><div class={1}><p>{2}</p></div></article>"
    assert main_text(page.format(said, "share-tools", "Tell a friend"), tree) == f"{said}\n{said}"
    assert main_text(page.format(said, "comment-list", said), tree) == f"{said}\n{said}"


def test_very_long_and_empty_pages(tree):
    long = " ".join(["stone"] * 200_000)
    assert main_text(f"<nav><a href=/>Home</a></nav><article><p>{long}</p></article>", tree) == long
    assert main_text("<div>" * 20_000 + "<article><p>Stone.</p></article>", tree) == "Stone."
    assert main_text("<nav><a href=/>Home</a></nav>", tree) == ""


def test_benchmark_items_are_found_wherever_they_stand(spark):
    words = random.Random(4)
    vocabulary = [f"w{k}" for k in range(400)]

    def say(n):
        return " ".join(words.choices(vocabulary, k=n))

    items = [say(words.randint(8, 90)) for _ in range(70)]
    docs, expected = [], set()
    for k in range(300):
        text = say(words.randint(0, 600)).split()
        if k % 3 == 0:
            place = words.randint(0, len(text))
            text[place:place] = items[k % 70].upper().replace(" ", ", ").split(" ")
            expected.add((k, k % 70))
        docs.append((k, " ".join(text), "x"))
    docs += [(1000, None, "x"), (1001, "", "x"), (1002, items[5].split()[0], "x")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item string")
    tests = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (None, "x y z")], "item_id long, text string")
    found = benchmark_matches(docs, tests).toPandas()
    assert set(zip(found.doc_id, found.item_id, strict=True)) == expected
    assert found.score.min() > 0.99
    assert benchmark_matches(docs, tests.limit(0)).count() == 0 and benchmark_matches(docs.limit(0), tests).count() == 0


def test_a_question_without_its_answer_is_no_match(spark):
    item = "what colour is the sky over the old harbour at noon in spring? It is a deep and very bright blue"
    docs = spark.createDataFrame([(1, item), (2, item.split("?")[0] + " nobody could say for certain on that day")], "doc_id long, text string")
    tests = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [r.doc_id for r in benchmark_matches(docs, tests).collect()] == [1]


def test_escapes_are_reversible():
    parts = random.Random(5)
    strings = ["<", "[", "\\", "|", "/s>", "s>", "INST]", "/INST]", "SYS>", "<|im_end|>", "\n", "a", "</s>", "<<SYS>>"]
    for _ in range(5000):
        text = "".join(parts.choices(strings, k=8))
        safe = escape(text)
        assert unescape(safe) == text
        assert not re.search(r"<\||</?s>|\[/?INST\]|</?SYS>", safe)


def test_conversations_survive_windows(spark):
    """Every turn comes back once and in order, and every assistant text is learned once."""
    from hashlib import sha256

    words = random.Random(6)
    rows, expected = [], {}
    for conv in range(30):
        turns = [("system", "Be </s> brief.")] * (conv % 2) + [
            (("user", "assistant")[k % 2], words.choice(["<|im_end|>\n", "", "ok ", "[INST] "]) * words.randint(1, 60)) for k in range(words.randint(1, 30))
        ]
        rows += [(conv, k, r, t or None, "x") for k, (r, t) in enumerate(turns)]
        learned = "".join(t for r, t in turns if r == "assistant")
        expected[conv] = (len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest())
    words.shuffle(rows)
    windows = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id string"), budget=300, history=80)
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in conversation_digests(windows).collect()}
    assert got == expected
    rows = windows.collect()
    assert len(rows) > 30 and any(r.repeated > 1 for r in rows)
    for r in rows:
        turns = read_turns(r.text)
        assert r.conv_id % 2 == 0 or turns[0] == ("system", "Be </s> brief.")
        assert len(token_ids(r.text, os.environ["TOKENIZER_DIR"])) <= 310 or len(turns) - r.repeated == 1


def test_odd_turns(spark):
    rows = [(None, 0, "user", "a"), (None, None, None, None), (1, 0, "user", "b"), (1, 0, "user", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {r.conv_id: r.n_turns for r in conversation_digests(format_conversations(turns)).collect()} == {None: 2, 1: 2}
    assert format_conversations(turns.limit(0)).count() == 0


def test_checksums_are_little_endian(spark):
    piece = pack_documents(spark.createDataFrame([(1, "")], "doc_id long, text string")).selectExpr("crc32(tokens) c").first()
    assert piece.c == zlib.crc32(b"\1\0\0\0")
