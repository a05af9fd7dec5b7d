"""Token counts under a unigram vocabulary, without building the tokens.

Blanks become visible marks, and texts are cut before each run of them, so that
a word carries all blanks before it and entries of several blanks can match. If
the vocabulary has entries that go on from a word to the next, texts stay whole. An Aho-Corasick automaton lists the vocabulary entries that end at each
character of a word, and dynamic programming keeps, for every prefix, the best
score and how many pieces it takes. Of equally good entries that end at one
place, the longest wins. A character that the vocabulary lacks scores 10 below the
lowest entry; it counts one piece per byte with byte fallback, and otherwise
neighbouring ones count as one piece together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

MARK = "▁"
CACHED_WORDS = 300_000
LONGEST_CACHED = 200
ROWS = 500


class PieceCounter:
    """Counts the pieces of texts for a vocabulary of (piece, score)."""

    def __init__(self, vocabulary: tuple[tuple[str, float], ...], byte_fallback: bool):
        self.byte_fallback = byte_fallback
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - 10.0
        self.known: dict[str, int] = {}
        pieces = {piece for piece, _ in vocabulary}
        # Without an entry for the mark, unknown characters on both sides of a cut could belong together.
        self.cuts = (byte_fallback or MARK in pieces) and not any(MARK in piece.lstrip(MARK) for piece in pieces)

    def count(self, word: str) -> int:
        """Pieces of the best segmentation of one word."""
        n = len(word)
        score, pieces, missing = [0.0] + [-math.inf] * n, [0] * (n + 1), [False] * (n + 1)
        matches: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, value in self.automaton.iter(word):
            matches[end].append(value)
        for end, found in enumerate(matches, 1):
            best, start = -math.inf, end - 1
            for length, value in found:  # longest first
                if score[end - length] + value > best:
                    best, start = score[end - length] + value, end - length
            if not found or found[-1][0] > 1:
                if score[end - 1] + self.unknown > best:
                    score[end], missing[end] = score[end - 1] + self.unknown, True
                    size = len(word[end - 1].encode()) if self.byte_fallback else not missing[end - 1]
                    pieces[end] = pieces[end - 1] + size
                    continue
            score[end], pieces[end] = best, pieces[start] + 1
        return pieces[n]

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Pieces of each text; a null text has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        marked = pc.replace_substring(texts, " ", MARK)
        if self.cuts:
            marked = pc.replace_substring_regex(marked, f"([^{MARK}]){MARK}", rf"\1 {MARK}")
        parts = pc.split_pattern(marked, " ")
        offsets = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        coded = parts.flatten().dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64) * 2
        codes[offsets[:-1]] += 1  # the first part of a text lacks the mark that all others carry
        used, codes = np.unique(codes, return_inverse=True)
        words = coded.dictionary.take(pa.array(used // 2)).to_pylist()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        sizes = np.zeros(len(words), np.int64)
        for i, (word, first) in enumerate(zip(words, (used % 2).tolist())):
            if first and not word.startswith(MARK):
                word = MARK + word if word else ""
            if (size := self.known.get(word)) is None:
                size = self.count(word)
                if len(word) <= LONGEST_CACHED:
                    self.known[word] = size
            sizes[i] = size
        return np.add.reduceat(sizes[codes], offsets[:-1]) if len(texts) else sizes


@lru_cache(maxsize=1)
def _counter(vocabulary: tuple[tuple[str, float], ...], byte_fallback: bool) -> PieceCounter:
    return PieceCounter(vocabulary, byte_fallback)


def count_pieces(
    docs: DataFrame,
    vocabulary: list[tuple[str, float]],
    byte_fallback: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, ``n_tokens``) of every row.

    Null and empty texts have no tokens. Rows without an id and repeated rows
    are counted like others. An empty table gives an empty result; other
    columns are ignored.
    """
    entries = tuple(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(entries, byte_fallback)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                rows = batch.slice(at, ROWS)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(counter.counts(rows.column(1)))], [id_col, "n_tokens"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {dict(docs.dtypes)[id_col]}, n_tokens long")


def ranked_vocabulary(pieces: list[str], byte_pieces: list[str]) -> list[tuple[str, float]]:
    """Scores for pieces known only by frequency order: the k-th has log-probability -log(k) up to a constant."""
    scored = [(piece, -math.log(rank)) for rank, piece in enumerate(pieces, 1)]
    return scored + [(piece, -math.log(len(pieces) + 1)) for piece in byte_pieces]
