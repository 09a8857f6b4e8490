"""Quality rules and ranking, benchmark passages and near duplicates against brute force on small rows.

All texts, junk included, are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from crewline.llm.decontamination import drop_contaminated, find_contamination
from crewline.llm.near_duplicates import fingerprint, keep_one_per_group, links, near_duplicate_groups, signed, smallest_connected
from crewline.llm.quality_ranking import keep_preferred, score_texts, train_ranking
from crewline.llm.quality_rules import RULES, Rule, judge_texts, keep_good_texts, order_rules
from crewline.llm.text_measures import TextMeasures

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string"


def table(spark, texts):
    """Documents of the given texts, with an extra column whose name the results use too."""
    rows = texts if texts and isinstance(texts[0], tuple) else list(enumerate(texts))
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x") for i, t in rows], SCHEMA)


def prose(r: random.Random, n: int) -> str:
    return " ".join("".join(r.choices("abcdefghijkl", k=r.randint(2, 8))) for _ in range(n))


def test_counts_equal_brute_force():
    r = random.Random(1)
    for _ in range(400):
        text = "".join(r.choices(["a", "b", "É", "#", " ", "\t", "\n", "\n", " ", "a b a ", "\x0b", "|"], k=r.randint(0, 40)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        t = TextMeasures(text)
        assert (t.n_words, t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(again))


def test_verdicts_and_rule_order(spark):
    r = random.Random(2)
    good = prose(r, 80)
    texts = [good, None, "", prose(r, 49), "one two three " * 40, good.replace(" ", "*** "), good.upper(), good, good.replace(" ", "!! "),
             prose(r, 30_000), f"{good}\n{good[:20]}\n{good[:20]}"]
    docs = table(spark, texts)
    found = {x.doc_id: (x.base_failed, x.kept) for x in judge_texts(docs, RULES).collect()}
    want = {0: (False, True), 1: (True, False), 2: (True, False), 3: (True, False), 4: (True, False), 5: (False, False),
            6: (False, False), 7: (False, True), 8: (False, False), 9: (False, True), 10: (False, True)}
    assert found == want
    kept = keep_good_texts(docs, order_rules(docs))
    assert kept.columns == docs.columns and sorted(x.doc_id for x in kept.collect()) == [0, 7, 9, 10]
    slow = Rule("slow", lambda t: bool(sum(range(20_000))) and not t.text)
    quick = Rule("quick", lambda t: not t.text)
    never = Rule("never", lambda t: False)
    assert [x.name for x in order_rules(docs, [never, slow, quick])] == ["quick", "slow", "never"]
    assert order_rules(docs.limit(0)) == list(RULES) and judge_texts(docs.limit(0), RULES).count() == 0


def test_ranking_tells_unseen_texts_apart(spark):
    r = random.Random(3)
    junk = [lambda t: t.replace(" ", "%% "), str.upper, lambda t: t.replace(" ", " | ")]
    label = [int(r.random() < 0.7) for _ in range(600)]
    texts = [prose(r, r.randint(5, 200)) for _ in label]
    docs = table(spark, [t if good else r.choice(junk)(t) for t, good in zip(texts, label)])
    labels = spark.createDataFrame([*((i, x) for i, x in enumerate(label) if i < 300), (None, 1), (5, None), (6, 7)], "doc_id long, quality int")
    model = train_ranking(docs, labels)
    rows = [x for x in score_texts(docs, model).collect() if x.doc_id >= 300]
    assert all(0 <= x.score <= 1 and x.predicted == (x.score >= 0.5) for x in rows)
    assert sum(x.predicted == label[x.doc_id] for x in rows) >= 0.95 * len(rows)
    odd = table(spark, [None, "", " ", texts[0] * 50])
    assert score_texts(odd, model).count() == 4
    one_kind = train_ranking(docs, labels.where("quality = 1"))
    assert keep_preferred(odd, one_kind).count() == 4  # nothing to prefer, so nothing goes
    assert keep_preferred(odd.limit(0), train_ranking(odd.limit(0), labels)).count() == 0


def graded(spark, n, bad_every):
    """Documents with an ever smaller share of symbols, and labels of which every so many are bad."""
    r = random.Random(10)
    texts = [" ".join(w + "%" * (r.random() < 0.5 * (1 - i / n)) for w in prose(r, r.randint(50, 250)).split()) for i in range(n)]
    return table(spark, texts), spark.createDataFrame([(i, int(i >= n // bad_every)) for i in range(n)], "doc_id long, quality int")


def test_threshold_covers_all_labelled_documents(spark):
    docs, labels = graded(spark, 3000, 4)
    for few in (200_000, 0):  # labels joined before and after measuring
        model = train_ranking(docs, labels, most_rows=200, few_labels=few)
        assert score_texts(docs, model).where("predicted = 0").count() == 750


def test_repeated_ids_do_not_crowd_out_the_others(spark):
    docs, labels = graded(spark, 300, 3)
    model = train_ranking(docs.union(docs.where("doc_id = 0").withColumn("doc_id", F.explode(F.array_repeat("doc_id", 1000)))), labels,
                          most_rows=400)
    assert score_texts(docs, model).where("predicted = 0").count() == 100


def test_a_rare_label_is_still_learned(spark):
    docs, labels = graded(spark, 3000, 1500)
    model = train_ranking(docs, labels, most_rows=50)
    assert model.weights.any() and score_texts(docs, model).where("predicted = 0").count() == 2


def overlap(text, items, size=10):
    """Hit words and items by comparing every window with every window."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for name, item in items:
        w = split(item)
        n = min(size, len(w))
        for i in range(len(w) - n + 1) if n else ():
            for at in range(len(words) - n + 1):
                if words[at:at + n] == w[i:i + n]:
                    hit.update(range(at, at + n))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


def test_overlap_equals_brute_force(spark):
    r = random.Random(4)
    text = lambda n: " ".join(r.choices(["a", "B", "c-d", "é", "É", "9"], k=n))
    items = [(i, text(r.randint(3, 16))) for i in range(12)] + [(20, None), (21, "!"), (3, "a B")]
    texts = [text(r.randint(0, 40)) for _ in range(60)] + [None, "", items[0][1] * 2, "x " * 5000 + items[1][1].upper()]
    docs, benchmark = table(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    want = {i: overlap(t, items) for i, t in enumerate(texts)}
    for block_bytes in (1 << 20, 60):  # in one set, and in several
        found = find_contamination(docs, benchmark, block_bytes=block_bytes).collect()
        got = {x.doc_id: (x.n_words, sum(x.hit_stretches[1::2]) - sum(x.hit_stretches[::2]), x.hit_items) for x in found}
        assert got == want
        clean = drop_contaminated(docs, benchmark, block_bytes=block_bytes)
        assert clean.columns == docs.columns
        assert sorted(x.doc_id for x in clean.collect()) == [i for i, w in want.items() if not w[1]]
    assert find_contamination(docs, benchmark.limit(0)).where("size(hit_items) > 0").count() == 0
    assert find_contamination(docs.limit(0), benchmark).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    r = random.Random(5)
    for text in [prose(r, n) for n in (1, 2, 3, 4, 50, 51)] + ["A a\tÀ  a A a", "a b c " * 30_000]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(None) == fingerprint(" \n") == 0


def grouped(codes, distance):
    """The smallest member of each code's group, by comparing all pairs."""
    root = {c: c for c in codes}
    top = lambda c: c if root[c] == c else top(root[c])
    for a in codes:
        for b in codes:
            if (a ^ b).bit_count() <= distance:
                x, y = sorted((top(a), top(b)), key=signed)
                root[y] = x
    return {signed(c): signed(top(c)) for c in codes}


def test_linked_codes_equal_brute_force(spark):
    r = random.Random(6)
    codes = {0, (1 << 64) - 1, *(r.getrandbits(64) for _ in range(300))}
    dense = r.getrandbits(64)
    codes |= {dense ^ x for x in range(256)}  # a full group of close codes
    for _ in range(500):  # chains and near misses
        c = r.choice(sorted(codes))
        codes.add(c ^ sum(1 << b for b in r.sample(range(64), r.randint(1, 4))))
    frame = spark.createDataFrame([(signed(c),) for c in codes], "code long")
    for distance in (0, 2, 3):
        pairs = links(frame, distance)
        assert pairs.count() < 30 * len(codes)
        got = {x.a: x.b for x in smallest_connected(pairs).collect()}
        assert {c: got.get(c, c) for c in map(signed, codes)} == grouped(codes, distance)


def test_groups_of_documents(spark):
    r = random.Random(7)
    long = prose(r, 3000)
    texts = [(9, long), (4, long + " end"), (5, prose(r, 100)), (6, None), (2, ""), (7, " "), (9, long), (None, prose(r, 90)), (None, long)]
    found = sorted(((x.doc_id, x.component_id) for x in near_duplicate_groups(table(spark, texts), distance=4).collect()), key=str)
    assert found == [(2, 2), (4, 4), (5, 5), (6, 2), (7, 2), (9, 4), (9, 4), (None, 4), (None, None)]
    kept = keep_one_per_group(table(spark, texts), distance=4)
    assert kept.columns == table(spark, texts).columns
    assert sorted((x.doc_id for x in kept.collect()), key=str) == [2, 4, 5, None]
    assert near_duplicate_groups(table(spark, texts).limit(0)).count() == 0


def test_one_of_repeated_rows_stays(spark):
    r = random.Random(9)
    same, other, nameless = prose(r, 200), prose(r, 200), prose(r, 200)
    docs = table(spark, [(1, same), (1, same), (1, same), (2, same), (3, other), (3, other), (None, nameless), (None, nameless)])
    assert sorted(((x.doc_id, x.text) for x in keep_one_per_group(docs).collect()), key=str) == sorted(
        [(1, same), (3, other), (None, nameless)], key=str)


def test_columns_of_any_name_are_kept(spark):
    docs = table(spark, [prose(random.Random(1), 90)] * 2).withColumnsRenamed({"lang": "row number", "source": "_number"})
    assert [(x["row number"], x["_number"]) for x in keep_one_per_group(docs).collect()] == [("en", "s")]


def test_pipeline_keeps_clean_documents_once(spark, small_dir):
    r = random.Random(8)
    clean = [(10_000 + i, prose(r, 120)) for i in range(20)]
    leaked = spark.read.parquet(f"{small_dir}/benchmark.parquet").first()["text"]
    others = [(20_000, clean[0][1]), (20_001, clean[1][1].replace(" ", "$$$ ")), (20_002, f"{prose(r, 80)} {leaked} {prose(r, 80)}"), (20_003, None)]
    docs = table(spark, clean + others).drop("n_words")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert sorted(x.doc_id for x in docs.collect()) == [i for i, _ in clean]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).collect()
    assert {p.doc_id for p in pieces} == {i for i, _ in clean} and np.all([p.length == len(p.ids) for p in pieces])


def test_pipeline_over_odd_tables(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
