"""Cutting, conversation tries and repeated passages against plain recomputation, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from crewline.llm.conversation_trie import prefix_trie
from crewline.llm.fill_in_middle import fill_in_middle, restore_text
from crewline.llm.repeated_passages import remove_repeated_passages

ODD_TEXTS = [None, "", " ", "a", "\n\t ", "no <M> here", "<P", "<<P>", "é" * 50, "über 12 Äpfel\n" * 9, "x" * 70_000, "same text", "same text", "< P>S<M"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plainly_infilled(doc, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
    h = [int(sha(f"1:{doc}")[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_restored(spark):
    rows = [(i, ODD_TEXTS[i % len(ODD_TEXTS)], "kept") for i in range(8 * len(ODD_TEXTS))]
    found = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, form string"), ["doc_id", "text"]).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text, want = r.text or "", plainly_infilled(r.doc_id, r.text or "")
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.training_text) == want
        assert restore_text(r.training_text, r.form) == text
        assert (r.sha256, r.restored_sha256) == (sha(r.training_text), sha(text))


def test_cutting_without_ids_or_rows(spark):
    twice = spark.createDataFrame([(None, "one two three")] * 2, "doc_id long, text string")
    first, second = fill_in_middle(twice).collect()
    assert first == second
    assert fill_in_middle(twice.limit(0)).count() == 0


def plain_trie(conversations):
    """Every opening with its totals, from lists of (role, text) by id."""
    members, below = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            below[node[:-1]].add(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in below[node]) or 1
        saved[node] = sum(saved[k] for k in below[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(below[n]), leaves[n], saved[n],
                   sha(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(n)))) for n, m in members.items())


def rows_of(trie):
    return sorted(tuple(-1 if v is None else v for v in r) for r in trie.collect())


@pytest.mark.parametrize("part_turns,stretch_turns", [(1024, 1 << 21), (2, 5), (1, 40)])
def test_trie_in_parts_and_stretches(spark, part_turns, stretch_turns):
    rng = random.Random(part_turns)
    conversations = {i: [("user", rng.choice("ab") * rng.randint(1, 2)) for _ in range(rng.randint(0, 7))] for i in range(250)}
    turns = [(i, n, role, text, "more") for i, all_turns in conversations.items() for n, (role, text) in enumerate(all_turns)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    assert rows_of(prefix_trie(table, ids, part_turns=part_turns, stretch_turns=stretch_turns)) == plain_trie(conversations)


def test_trie_of_odd_conversations(spark):
    schema = "conv_id long, turn long, role string, text string"
    # Made up for this test: a null turn comes first, null and empty texts are the same, a repeated row is a turn.
    rows = [(1, 5, "user", "b"), (1, None, None, None), (2, 0, "", ""), (2, 1, "user", "b"), (2, 1, "user", "b"), (None, 0, "user", "b")]
    want = plain_trie({1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b"), ("user", "b")]})
    assert rows_of(prefix_trie(spark.createDataFrame(rows, schema))) == want
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0


def test_a_long_hot_conversation(spark):
    """Many copies of one conversation of several parts, and one that goes on."""
    turns = [("user", str(n)) for n in range(70)]
    conversations = {i: turns[:70 if i else 69] for i in range(60)}
    table = spark.createDataFrame([(i, n, *t) for i, ts in conversations.items() for n, t in enumerate(ts)],
                                  "conv_id long, turn long, role string, text string")
    assert rows_of(prefix_trie(table, part_turns=23)) == plain_trie(conversations)


def plainly_kept(texts, window):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k:k + window]), i)
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k:k + window])] < i for j in range(window)}
        out[i] = len(w), len(gone), " ".join(v for k, v in enumerate(w) if k not in gone)
    return out


@pytest.mark.parametrize("window", [7, 9, 13])
def test_repeated_passages(spark, window):
    rng = random.Random(window)
    texts = {i: " ".join(rng.choice("ab") * rng.choice((1, 1, 2)) for _ in range(rng.randint(0, 4 * window))) for i in range(200)}
    passages = ["".join(rng.choice("abcdefg \n") for _ in range(400)) for _ in range(5)]
    for i in range(200, 320):  # passages at every distance from each other, and whole copies
        texts[i] = " ".join([*(["x"] * rng.randint(0, 9)), rng.choice(passages), str(i), rng.choice(passages)[rng.randint(0, 200):]])
    texts |= {500 + i: t for i, t in enumerate(ODD_TEXTS)} | {600: texts[300], 601: texts[300]}
    found = remove_repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(7), window)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == plainly_kept(texts, window)


def test_repeated_and_missing_ids(spark):
    a, b = (" ".join(f"{c}{n}" for n in range(20)) for c in "ab")
    rows = [(1, a, "p"), (1, b, "q"), (1, b, "r"), (2, b, "s"), (None, a, "t"), (None, "new " + b, "u")]
    table = spark.createDataFrame(rows, "doc_id long, text string, places string")
    found = {r.places: (r.n_removed, r.kept_text) for r in remove_repeated_passages(table, carry=["places"]).collect()}
    assert found == {"p": (0, a), "q": (0, b), "r": (0, b), "s": (20, ""), "t": (20, ""), "u": (20, "new")}
    assert remove_repeated_passages(table.limit(0)).count() == 0
