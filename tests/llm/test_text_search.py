"""Tiling against a word-by-word version, and piece counts against a tokenizer library."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from pricepulse.llm.decontamination import contaminated, tile
from pricepulse.llm.unigram_counts import MARK, PieceCounter, count_pieces


def plain_tile(text, item, least):
    """Greedy string tiling by direct comparison."""
    used_t, used_i, tiles = set(), set(), []
    while True:
        best = (least - 1, None, None)
        for a in range(len(text)):
            for b in range(len(item)):
                k = 0
                while a + k < len(text) and b + k < len(item) and text[a + k] == item[b + k] and a + k not in used_t and b + k not in used_i:
                    k += 1
                if k > best[0]:
                    best = (k, a, b)
        k, a, b = best
        if a is None:
            return tiles
        tiles.append((a, b, k))
        used_t |= set(range(a, a + k))
        used_i |= set(range(b, b + k))


def test_tiles_equal_the_plain_version():
    rng = random.Random(2)
    for _ in range(150):
        text, item = ([rng.randrange(1, 6) for _ in range(rng.randint(0, 25))] for _ in range(2))
        found = tile(np.array(text, np.uint64), np.array(item, np.uint64), 3)
        assert sorted(found) == sorted(plain_tile(text, item, 3))


def test_reordered_and_odd_texts(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    words = item.split()
    rows = [
        (1, "x y " + " ".join(words[6:]) + " z " + " ".join(words[:6]).upper()),
        (2, "x y " + " ".join(words[:5]) + " z"),
        (3, None),
        (4, ""),
        (None, item),
        (5, "word " * 5000 + item),
    ]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, ""), (None, "one two")], "item_id long, text string")
    found = contaminated(docs, bench).collect()
    assert {(r["doc_id"], r["item_id"], r["coverage"], r["n_tiles"]) for r in found} == {(1, 7, 1.0, 2), (None, 7, 1.0, 1), (5, 7, 1.0, 1)}
    assert contaminated(docs, bench.limit(0)).count() == 0 and contaminated(docs.limit(0), bench).count() == 0


def test_short_items_are_found_inside_longer_texts(spark):
    rows = [(1, "so the answer is Forty Two again, forty two"), (2, "forty two"), (3, "forty and two"), (4, "forty"), (5, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(7, "forty two"), (8, "b c d e"), (9, "a b c d e f"), (10, " ")], "item_id long, text string")
    found = [tuple(r) for r in contaminated(docs, bench).collect()]
    assert sorted(found) == [(1, 7, 1.0, 1, 2), (2, 7, 1.0, 1, 2), (5, 8, 1.0, 1, 4), (5, 9, 1.0, 1, 6)]


def test_piece_counts_equal_the_tokenizer(spark):
    rng = random.Random(4)
    pieces = {MARK, "a", "b", "ab", "ba", "aab", MARK + "a", MARK + "ab", "abab", "c", "é"}
    vocabulary = [("<unk>", -9.0)] + [(p, -float(rng.randint(1, 4))) for p in sorted(pieces)]
    byte_pieces = [(f"<0x{b:02X}>", -9.0) for b in range(256)]
    texts = ["".join(rng.choice("aabbc é\nx漢") for _ in range(rng.randint(0, 30))) for _ in range(400)] + ["", " ", "  a  b ", MARK + "a", "a" * 5000]
    for entries, fallback in ((vocabulary, False), (vocabulary + byte_pieces, True)):
        library = Tokenizer(models.Unigram(entries, 0, fallback))
        library.pre_tokenizer = pre_tokenizers.Metaspace()
        want = [len(library.encode(t).ids) for t in texts]
        found = PieceCounter(tuple(entries), fallback).counts(pa.array(texts)).tolist()
        assert found == want, [x for x in zip(texts, found, want) if x[1] != x[2]][:5]
    library = Tokenizer(models.Unigram(vocabulary, 0, False))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    size = len(library.encode("ab").ids)
    docs = spark.createDataFrame([(1, None), (None, "ab"), (2, "")], "doc_id long, text string")
    assert {tuple(r) for r in count_pieces(docs, vocabulary, False).collect()} == {(1, 0), (None, size), (2, 0)}


def test_pieces_of_several_blanks_equal_the_uncut_tokenizer():
    rng = random.Random(6)
    blanks = [(MARK * n, -1.0 - n / 8) for n in (1, 2, 3, 4, 8)]
    words = [("<unk>", -9.0), ("a", -2.0), ("b", -2.5), ("ab", -3.0), (MARK + "a", -2.25), (MARK + "b", -4.0)]
    texts = ["".join(rng.choice(["a", "b", "é", "\n", " " * rng.randint(1, 20)]) for _ in range(rng.randint(0, 30))) for _ in range(400)]
    texts += ["a    b", "def a(b):\n        b = a  \n", " " * 40, ""]
    byte_pieces = [(f"<0x{b:02X}>", -9.0) for b in range(256)]
    over_words = [("a" + MARK + "b", -2.0), ("b" + MARK * 2, -1.5)]
    for entries, fallback in (
        (words + blanks, False),
        (words + blanks + byte_pieces, True),
        (words + blanks + over_words, False),
        (words + blanks[1:], False),
    ):
        library = Tokenizer(models.Unigram(entries, 0, fallback))
        library.pre_tokenizer = pre_tokenizers.Metaspace(split=False)
        want = [len(library.encode(t).ids) for t in texts]
        found = PieceCounter(tuple(entries), fallback).counts(pa.array(texts)).tolist()
        assert found == want, [x for x in zip(texts, found, want) if x[1] != x[2]][:5]
