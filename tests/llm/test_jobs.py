"""What the ready-made jobs report, recomputed plainly from the smallest data folder."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from crewline.llm import jobs
from crewline.llm.tokens import TokenEncoder, tokenizer_file


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def token_ids(texts):
    library = TokenEncoder(tokenizer_file(jobs.WORD_TOKENS)).library
    return {i: [*library.encode(t, add_special_tokens=False).ids, jobs.END_ID] for i, t in texts.items()}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_stored_tokens(spark, small_dir, token_ids):
    start, want = 0, []
    for i in sorted(token_ids):
        want.append((i, start, len(token_ids[i]), crc(token_ids[i])))
        start += len(token_ids[i])
    found = jobs.stored_tokens(spark, small_dir).select("doc_id", "start", "n_tokens", "ids_crc32")
    assert sorted(map(tuple, found.collect())) == want


def test_packed_sequences(spark, small_dir, token_ids):
    rows = jobs.packed_sequences(spark, small_dir).collect()
    covered = Counter()
    for r in rows:
        ids = token_ids[r.doc_id]
        assert r.ids_crc32 == crc(ids[r.start:r.start + r.length]) and r.doc_tokens == len(ids)
        covered[r.doc_id] += r.length
    assert covered == {i: len(ids) for i, ids in token_ids.items()}
    assert sum(covered.values()) > 0.97 * 2048 * len({r.sequence_id for r in rows})


def test_archived_pages(spark, small_dir):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    newest = {html: i for i, html in sorted(pages.items())}
    want = [(i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if newest[p] == i else "revisit",
             None if newest[p] == i else newest[p]) for i, p in sorted(pages.items())]
    assert sorted(map(tuple, jobs.archived_pages(spark, small_dir).collect())) == want


def test_benchmark_overlap(spark, small_dir, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect():
        w = word.findall(lowered(r.text))
        for i in range(len(w) - 9):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(str(r.item_id))
    want = []
    for doc, text in sorted(texts.items()):
        w, hit, items = word.findall(lowered(text)), set(), set()
        for i in range(len(w) - 9):
            if found := windows.get(tuple(w[i:i + 10])):
                hit.update(range(i, i + 10))
                items |= found
        want.append((doc, len(w), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)))
    assert sorted(map(tuple, jobs.benchmark_overlap(spark, small_dir).collect())) == want
    assert any(hits for *_, hits in want)


def test_fingerprint_groups(spark, small_dir, texts):
    codes = {}
    for doc, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        hashes = [xxh64_intdigest(" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        codes[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {doc: doc for doc in codes}
    for _ in codes:  # the smallest id spreads along links until nothing changes
        new = {a: min(group[b] for b in codes if (codes[a] ^ codes[b]).bit_count() <= 2) for a in codes}
        if new == group:
            break
        group = new
    want = [(doc, f"{codes[doc]:016x}", group[doc]) for doc in sorted(codes)]
    assert sorted(map(tuple, jobs.fingerprint_groups(spark, small_dir).collect())) == want


def test_quality_jobs(spark, small_dir, texts):
    scores = jobs.quality_scores(spark, small_dir).collect()
    assert {r.doc_id: r.held_out for r in scores} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in texts}
    verdicts = {r.doc_id: r for r in jobs.quality_verdicts(spark, small_dir).collect()}
    assert verdicts.keys() == texts.keys()
    for r in verdicts.values():
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and not (r.kept and r.base_failed)
