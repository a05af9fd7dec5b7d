"""Exact byte-level BPE ids of many texts, encoding each distinct word once.

Byte-level BPE first cuts a text with a pattern that always cuts before a
blank followed by a visible character. A text can therefore be split at its
blanks, and the ids of the parts follow each other unchanged. The one exception, a
blank between two other white-space characters (or before the end), sends the
whole text to the tokenizer.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricepulse.llm.fingerprints import ragged

CACHED_WORDS = 300_000
#: Words whose ids are looked up together; their arrays stay in a processor's cache.
RUN_WORDS = 2**14
_WHITE = r"[\s\x0b\x1c-\x1f\x{85}\pZ]"
BLANK_RUN = f"{_WHITE} (?:{_WHITE}|$)"


def byte_symbols() -> dict[int, str]:
    """The visible character that byte-level BPE writes for each byte.

    Visible Latin-1 characters stand for themselves; all other bytes take the
    characters from 256 on, in order.
    """
    shown = {*range(33, 127), *range(161, 256)} - {173}
    hidden = (b for b in range(256) if b not in shown)
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class WordCache(ABC):
    """Encodes batches of texts; keeps the ids of words that come back."""

    #: Texts that cannot be split at their blanks.
    whole = BLANK_RUN

    def __init__(self):
        self.place: dict[str, int] = {}
        self.start = self.length = self.uses = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _forget_rare(self) -> None:
        """Keep the words that more than one batch has used."""
        keep = np.flatnonzero(self.uses > 1)
        words = list(self.place)
        self.place = {words[i]: k for k, i in enumerate(keep.tolist())}
        self.length, self.uses = self.length[keep], self.uses[keep] - 1
        self.pool = self.pool[ragged(self.start[keep], self.length)]
        self.start = np.cumsum(self.length) - self.length

    @abstractmethod
    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each text has."""

    @abstractmethod
    def _new_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The places of the words in another order, all their ids in that order, and how many each word has."""

    def _places(self, words: list[str]) -> np.ndarray:
        """Where the ids of each of the distinct words are listed."""
        if len(self.place) > CACHED_WORDS:
            self._forget_rare()
        places = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(places < 0)
        if len(missing):
            new = [words[i] for i in missing.tolist()]
            order, flat, lengths = self._new_words(new)
            places[missing[order]] = len(self.length) + np.arange(len(new))
            self.start = np.concatenate([self.start, len(self.pool) + np.cumsum(lengths) - lengths])
            self.length = np.concatenate([self.length, lengths])
            self.pool = np.concatenate([self.pool, flat])
            self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])
            self.place.update(zip([new[i] for i in order.tolist()], range(len(self.length) - len(new), len(self.length))))
        self.uses[places] += 1
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        odd = pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False)
        parts = pc.split_pattern(pc.if_else(pa.array(odd), "", texts), " ")
        offsets = parts.offsets.to_numpy()
        coded = parts.flatten().dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64) * 2 + 1
        codes[offsets[:-1] - offsets[0]] -= 1  # the first part of a text has no blank before it
        seen = np.zeros(2 * len(coded.dictionary), bool)
        seen[codes] = True
        used, codes = np.flatnonzero(seen), (np.cumsum(seen) - 1)[codes]
        words = coded.dictionary.take(pa.array(used // 2)).to_numpy(zero_copy_only=False).tolist()
        places = self._places([" " + w if k else w for w, k in zip(words, (used % 2).tolist())])[codes]
        lengths = self.length[places]
        runs = [places[k : k + RUN_WORDS] for k in range(0, len(places), RUN_WORDS)]
        ids = np.concatenate([self.pool[:0], *(self.pool[ragged(self.start[run], self.length[run])] for run in runs)])
        counts = np.add.reduceat(lengths, offsets[:-1] - offsets[0]) if len(lengths) else np.zeros(len(texts), np.int64)
        if odd.any():
            whole, sizes = self._encode(pc.filter(texts, pa.array(odd)).to_pylist())
            ids = np.insert(ids, np.repeat(np.cumsum(counts)[odd], sizes), whole)
            counts[odd] = sizes
        return ids, counts
