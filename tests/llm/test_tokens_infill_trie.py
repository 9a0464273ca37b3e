"""Tokenizing, fill-in-the-middle and conversation tries against plain Python, on rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from isotherm.llm import bpe, infill, trie

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BITS = ["'", "s", "t", "re", "ll", " ", "  ", "\n", "\t", "\x1c", "é", "中", "😀", "1", "٣", "-", "՘", "　", "The"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    made_up = ["".join(rng.choice(BITS) for _ in range(rng.randint(0, 30))) for _ in range(400)]
    return [None, "", " ", "<P>", "x<M>y", "a" * 50_000, "It's 'tis we'll\r\n  go " * 3000, *made_up, made_up[0], None]


@pytest.fixture(scope="module")
def docs(spark, texts, tmp_path_factory):
    """Stored documents with a column named like one of the results."""
    path = str(tmp_path_factory.mktemp("docs") / "docs.parquet")
    rows = [(k if k < len(texts) - 1 else None, t, "x", "y", "z") for k, t in enumerate(texts)]
    (spark.createDataFrame(rows, "doc_id BIGINT, text STRING, ids STRING, form STRING, decoded STRING")
     .coalesce(3).write.parquet(path))
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))


def test_encoding_equals_the_tokenizer_library_and_decodes(texts, docs, ranks):
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks).collect()
    ids = [*range(len(texts) - 1), None]
    assert sorted(((r.doc_id, r.ids, bytes(r.decoded).decode()) for r in got), key=str) == sorted(
        ((k, plain.encode_ordinary(t or ""), t or "") for k, t in zip(ids, texts)), key=str)
    assert sorted(map(str, bpe.encode_texts(docs, ranks, decode=True).collect())) == sorted(map(str, got))


def test_encoding_and_decoding_empty_tables_and_unknown_ids(spark, docs, ranks):
    assert bpe.decode_ids(bpe.encode_texts(docs.limit(0), ranks), ranks).count() == 0
    odd = spark.createDataFrame([(1, [0, 10**6]), (2, [-1]), (3, []), (4, None)], "doc_id INT, ids ARRAY<INT>")
    assert [r.decoded for r in bpe.decode_ids(odd, ranks).orderBy("doc_id").collect()] == [None, None, b"", None]


def test_infill_moves_the_middle_and_restores_exactly(texts, docs):
    rows = infill.restore_texts(infill.fill_in_middle(docs)).where("doc_id is not null").collect()
    assert len(rows) == len(texts) - 1 and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.restored == text and r.n == len(text)
        draws = [int(sha(f"1:{r.doc_id}")[k:k + 8], 16) for k in (0, 8, 16, 24)]
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None and r.middle_chars is None
            assert draws[2] % 100 >= 90 or not text or re.search("<[PSM]>", text)
            continue
        a, b = sorted(d % (len(text) + 1) for d in draws[:2])
        parts = {"P": text[:a], "M": text[a:b], "S": text[b:]}
        order = "SPM" if draws[3] % 100 < 20 else "PSM"
        assert r.form == order.lower() and (r.prefix_chars, r.middle_chars) == (a, b - a)
        assert r.output == "".join(f"<{k}>{parts[k]}" for k in order)
    assert infill.restore_texts(infill.fill_in_middle(docs.limit(0))).count() == 0


def plain_trie(conversations: dict[int, tuple]) -> set[tuple]:
    members, totals, rows = {}, {}, set()
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    for node in sorted(members, key=len, reverse=True):
        children = [n for n in members if n and n[:-1] == node]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        totals[node] = (sum(totals[n][0] for n in children) or 1,
                        sum(totals[n][1] for n in children) + (len(members[node]) - 1) * words)
        ends = ",".join(map(str, sorted(c for c in members[node] if conversations[c] == node)))
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                  len(children), *totals[node], sha(ends)))
    return rows


def test_trie_matches_brute_force_over_many_shards(spark):
    rng, rows = random.Random(3), []
    for conv_id in range(-5, 300):
        # A third of the conversations are copies, another third share their first turn.  Made up.
        turns = [(rng.choice(["user", None]), rng.choice(["a b", "", None, "c"])) for _ in range(rng.randint(1, 6))]
        if conv_id % 3 == 0:
            turns = [("user", "hello there"), ("assistant", "hi")]
        elif conv_id % 3 == 1:
            turns[0] = ("user", "one question")
        rows += [(conv_id, k or None, role, text, 0) for k, (role, text) in enumerate(turns)]
    rows += [(conv_id, 0, "user", "copied", 0) for conv_id in range(1000, 1000 + 3 * trie.PIECE)]
    frame = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", 0), rows[0], rows[0]],
                                  "conv_id BIGINT, turn INT, role STRING, text STRING, depth INT")
    expected = {}
    for conv_id, turn, role, text, _ in [*rows, rows[0], rows[0]]:
        expected.setdefault(conv_id, []).append((turn or 0, role or "", text or ""))
    expected = {c: tuple(t[1:] for t in sorted(turns)) for c, turns in expected.items()} | {999: ()}
    turns = trie.conversation_turns(frame)
    turns = turns.unionAll(turns.limit(1).select(F.lit(999), F.slice("turns", 1, 0)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = trie.prefix_trie(turns).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == plain_trie(expected)
    assert trie.prefix_trie(trie.conversation_turns(frame.limit(0))).count() == 0


def test_queue_spills_and_keeps_order():
    rng, queue = random.Random(1), trie.SpillingQueue(limit=5)
    items = [((rng.randrange(20),), k) for k in range(200)]
    for item in items:
        queue.push(item)
    assert len(queue.heap) <= 5 and len(queue.runs) > 10
    for priority in range(20):
        assert sorted(queue.take((priority,))) == sorted(k for p, k in items if p == (priority,))
