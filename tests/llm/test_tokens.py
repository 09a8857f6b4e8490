"""Token ids and counts against the libraries, packed sequences, and a round trip through token files."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from crewline.llm.packing import balanced_windows, differencing, pack_documents
from crewline.llm.token_counts import PieceCounter, count_tokens
from crewline.llm.token_files import checksums, read_token_files, write_token_files
from crewline.llm.tokens import TokenEncoder, tokenizer_file
from crewline.session import fresh_dir

# Bits of text made up to be hard to split: contractions, special strings, combining marks, odd spaces.
BITS = ["a", "B", "'s", "'", "9", " ", "  ", "\n", "é", "É", "ß", "<|endoftext|>", "|", ".", "▁", "\t", "中", "😀", "é",
        "\x00", "\x85", " ", "\xa0", "don't", "…", "½", "</s>", "<unk>", "\r", "the", "tokens"]
DOCUMENTS = [(1, "The tokens, the TOKENS."), (2, None), (3, ""), (4, "word " * 9000), (4, "again"), (None, "no id"), (None, None),
             (7, "Größe\n\nfür 42  x")]


def odd_texts(n: int) -> list[str]:
    r = random.Random(3)
    return ["".join(r.choices(BITS, k=r.randint(0, 12))) for _ in range(n)]


def word_ids(text: str | None) -> list[int]:
    return TokenEncoder(tokenizer_file("word_bpe_49k.json")).library.encode(text or "", add_special_tokens=False).ids


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def documents(spark):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in DOCUMENTS], "doc_id long, text string, start string, n_tokens int")


def test_ids_equal_the_library(spark):
    encoder = TokenEncoder(tokenizer_file("word_bpe_49k.json"), remember=50)
    texts = odd_texts(3000)
    for text, ids in zip([*texts, *texts], [*encoder.encode(texts), *(encoder.encode([t])[0] for t in texts)], strict=True):
        assert ids == np.array(encoder.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_counts_equal_the_library(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    counter = PieceCounter(model, remember=50)
    for text in odd_texts(3000):
        assert counter.count(text) == len(counter.library.encode(text)), text
    rows = count_tokens(documents(spark), model, limit=100).collect()
    want = [(i, len((t or "").encode()), n := len(counter.library.encode(t or "")), n > 100) for i, t in DOCUMENTS]
    assert sorted(map(tuple, rows), key=str) == sorted(want, key=str)


def test_differencing_spreads_sizes_evenly():
    r = np.random.default_rng(5)
    sizes = r.integers(1, 500, 300)
    sums = np.bincount(differencing(sizes, 20), weights=sizes, minlength=20)
    assert sums.max() - sums.min() <= 2
    assert differencing([], 3).tolist() == []
    # Three pieces of 6 don't fit in two windows of 10, though their sum does.
    assert sorted(balanced_windows([6, 6, 6], 10).tolist()) == [0, 1, 2]


@pytest.mark.parametrize("capacity", [64, 2048])
def test_every_id_is_in_one_piece(spark, capacity):
    rows = pack_documents(documents(spark), tokenizer_file("word_bpe_49k.json"), 1, capacity, longest_piece=capacity // 4,
                          with_ids=True).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) and r.ids_crc32 == crc(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id, r.doc_tokens].append((r.start, r.ids))
    for pieces in sequences.values():
        ends = [a + n for a, n in sorted(pieces)]
        assert [a for a, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= capacity
    want = defaultdict(list)
    for i, t in DOCUMENTS:
        ids = [*word_ids(t), 1]
        want[i, len(ids)] += ids
    assert {k: [x for _, ids in sorted(v) for x in ids] for k, v in texts.items()} == want


def test_token_files_keep_order_and_ids(spark):
    path = fresh_dir(spark, "token-files")
    write_token_files(documents(spark), tokenizer_file("word_bpe_49k.json"), 1, path)
    rows = read_token_files(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, None, 1, 2, 3, 4, 4, 7]
    assert [r.start for r in rows] == np.cumsum([0, *(len(r.ids) for r in rows[:-1])]).tolist()
    assert sorted((str(r.doc_id), r.ids) for r in rows) == sorted((str(i), [*word_ids(t), 1]) for i, t in DOCUMENTS)
    found = checksums(read_token_files(spark, path)).collect()
    assert sorted(r.ids_crc32 for r in found) == sorted(crc(r.ids) for r in rows)
    assert [r.ids for r in read_token_files(spark, path).where("doc_id = 7").collect()] == [[*word_ids(DOCUMENTS[-1][1]), 1]]


def test_empty_tables(spark):
    none, model = documents(spark).limit(0), tokenizer_file("word_bpe_49k.json")
    path = fresh_dir(spark, "token-files")
    write_token_files(none, model, 1, path)
    assert checksums(read_token_files(spark, path)).count() == 0
    assert pack_documents(none, model, 1).count() == 0
    assert count_tokens(none, tokenizer_file("piece_bpe_32k.model")).count() == 0
