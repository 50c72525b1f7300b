"""Formatted chats, the prefix trie and fill-in-the-middle texts against plain versions."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from canteiro.llm.chat_format import chat_digests, format_chats, learnt_text, read_turns
from canteiro.llm.fill_in_middle import document_gaps, fill_in_middle, restored
from canteiro.llm.prefix_trie import prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, chat string, depth int"


def in_order(rows):
    """Roles and texts of each conversation, by turn with null first."""
    found = {}
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        found.setdefault(conv, []).append((role or "", text or ""))
    return found


@pytest.fixture(scope="module")
def chats():
    """Made-up turns that hold the marks, codes and line breaks of the chat format."""
    parts = ["### ", "</turn>", "\n", "\\", "\\b", "\\h", "\\t", "\\c", ": ", ":", "#", " ", "user", "Ä", "</turn", ">", ""]
    rng = random.Random(3)
    rows = []
    for conv in range(60):
        for turn in range(rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant", "assistant", None, "".join(rng.choices(parts, k=3))])
            text = rng.choice([None, "".join(rng.choices(parts, k=rng.randrange(12)))])
            rows.append((conv, None if rng.random() < 0.05 else turn, role, text, "x", 1))
    rows += [rows[5], (None, 1, "user", "a", "x", 1), (99, 0, "assistant", "long text " * 200_000, "x", 1)]
    return rows


def test_chats_read_back_as_the_same_turns(spark, chats):
    read = format_chats(spark.createDataFrame(chats, TURNS)).select(
        "conv_id", "chat", read_turns(F.col("chat")).alias("turns"), learnt_text(F.col("chat"), F.col("loss")).alias("learnt")
    )
    expected = in_order(chats)
    found = {r.conv_id: r for r in read.collect()}
    assert found.keys() == expected.keys()
    for conv, turns in expected.items():
        # Ties of one turn are ordered by what is written for them.
        assert sorted(map(tuple, found[conv].turns)) == sorted(turns)
        assert len(found[conv].learnt) == sum(len(text) for role, text in turns if role == "assistant")
    assert found[99].chat == f"### assistant: {'long text ' * 200_000}</turn>\n"


def test_chat_digests(spark):
    rows = [(1, 1, "assistant", "b</turn>", "", 0), (1, 0, "user", None, "", 0), (1, 2, "assistant", "c", "", 0)]
    (row,) = chat_digests(spark.createDataFrame(rows, TURNS)).collect()
    said = "user\n\nassistant\nb</turn>\nassistant\nc\n"
    assert row.n_turns == 3 and row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert row.loss_chars == 9 and row.loss_sha256 == hashlib.sha256(b"b</turn>c").hexdigest()
    assert chat_digests(spark.createDataFrame([], TURNS)).collect() == []


def plain_trie(conversations):
    """Nodes of the trie by walking every beginning of every conversation."""
    members, ends, children = {}, {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
            if depth:
                children.setdefault(tuple(turns[: depth - 1]), set()).add(tuple(turns[:depth]))
        ends.setdefault(tuple(turns), []).append(conv)

    def row(node):
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ids = ",".join(map(str, sorted(ends.get(node, []))))
        return (
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children.get(node, ())),
            sum(n not in children for n in below), saved, hashlib.sha256(ids.encode()).hexdigest(),
        )

    return {row(node) for node in members}


@pytest.mark.parametrize("band", [2, 16])
def test_prefix_trie(spark, band):
    rng = random.Random(9)
    rows = []
    for conv in [*range(-5, 40), 10**12, 31_000]:
        for turn in range(rng.randrange(1, 12)):
            rows.append((conv, turn or None, rng.choice(["user", None]), rng.choice(["", None, "é", "ab"]), "x", 1))
    rows += [(conv, turn, "user", "copy", "x", 1) for conv in range(50, 70) for turn in range(40)]
    ids = spark.createDataFrame([(7000,), (7001,), (50,), (None,)], "conv_id bigint")
    found = prefix_trie(spark.createDataFrame(rows + [(None, 1, "user", "a", "x", 1)], TURNS), ids, band).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_trie({**in_order(rows), 7000: [], 7001: []})


def test_prefix_trie_without_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).collect() == []
    (root,) = prefix_trie(none, spark.createDataFrame([(4,)], "conv_id bigint")).collect()
    assert tuple(root)[:7] == (4, 0, None, 1, 0, 1, 0)


def plain_gap(key, text):
    """The fill-in-the-middle text of one document, cut with a regular expression."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text or "", re.S)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    first, second = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", text or "", None, None
    spm = draws[3] % 100 < 20
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", output, len(prefix), len(middle)


def test_fill_in_middle(spark, odd_rows):
    rng = random.Random(4)
    parts = ["<", "P", ">", "S", "M", "word", "Word", "é", "\n", " ", "7", "\U0001f600", "\0", "$1", "\\"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)] + [r[1] for r in odd_rows] + ["a" * 3_000_000, "<P>"]
    rows = [(None if i == 3 else i, t, "x", "y") for i, t in enumerate(texts)]
    df = fill_in_middle(spark.createDataFrame(rows, "doc_id bigint, text string, form string, cut string"))
    assert df.columns == ["doc_id", "text", "cut", "form", "output", "n_units", "prefix_chars", "middle_chars"]
    found = df.select("*", restored(F.col("output"), F.col("form")).alias("back")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_units, r.form, r.output, r.prefix_chars, r.middle_chars) == plain_gap(r.doc_id, r.text)
        assert r.back == (r.text or "")


def test_document_gaps(spark, small_tables):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()}
    found = document_gaps(spark, small_tables).collect()
    assert len(found) == len(docs)
    for r in found:
        n, form, output, prefix, middle = plain_gap(r.doc_id, docs[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((docs[r.doc_id] or "").encode()).hexdigest()
