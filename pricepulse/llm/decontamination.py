"""Benchmark decontamination by greedy string tiling.

A document is compared with a benchmark item when they share a run of
``least`` words, or all words of a shorter item. The longest common run of words is marked in both, then the
next longest among unmarked words, down to ``least`` words; Karp-Rabin
fingerprints of whole runs find each length without comparing words one by
one. The marked share of the item is its coverage, whatever the order of its
parts, so reordered passages count in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepulse.llm.fingerprints import Ranges, ragged, shingles, slices, words

#: Benchmark text that is sent to the tasks at once.
BLOCK_BYTES = 16 * 2**20


def _free_runs(ranges: Ranges, taken: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and fingerprints of all runs of ``length`` words that have no marked word."""
    marks = np.concatenate([[0], np.cumsum(taken)])
    starts = np.flatnonzero(marks[length:] == marks[: len(marks) - length])
    return starts, ranges.of(starts, starts + length)


def tile(text: np.ndarray, item: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Tiles (start in text, start in item, length), longest first, as greedy string tiling marks them."""
    sides = (Ranges(text), np.zeros(len(text), bool)), (Ranges(item), np.zeros(len(item), bool))
    tiles: list[tuple[int, int, int]] = []
    longest = min(len(text), len(item))
    while longest >= least:
        low, high = least - 1, longest  # a common run of one length has one of every shorter length
        while low < high:
            middle = (low + high + 1) // 2
            found = [_free_runs(*side, middle)[1] for side in sides]
            low, high = (middle, high) if np.isin(*found).any() else (low, middle - 1)
        longest = low
        if longest < least:
            break
        (at_text, of_text), (at_item, of_item) = (_free_runs(*side, longest) for side in sides)
        places: dict[int, list[int]] = {}
        for at, print_ in zip(at_item.tolist(), of_item.tolist()):
            places.setdefault(print_, []).append(at)
        for at, print_ in zip(at_text.tolist(), of_text.tolist()):
            if sides[0][1][at : at + longest].any():
                continue
            for other in places.get(print_, []):
                if not sides[1][1][other : other + longest].any():
                    sides[0][1][at : at + longest] = sides[1][1][other : other + longest] = True
                    tiles.append((at, other, longest))
                    break
    return tiles


class _Items:
    """Benchmark items of at least ``least`` words with their runs of so many, ready to be found in documents."""

    def __init__(self, ids: list, texts: list[str | None], least: int):
        self.ids, self.least = ids, least
        hashes, self.bounds = words(pa.array(texts, pa.large_string()))
        self.words = hashes
        seeds, bounds = shingles(hashes, self.bounds, least)
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owner = seeds[order], np.repeat(np.arange(len(ids)), np.diff(bounds))[order]

    def coverage(self, text: np.ndarray, at: np.ndarray, item: int) -> tuple[float, int, int]:
        """Share of an item's words in tiles, their number and the longest; ``at``: the text's shared seeds."""
        covered = np.zeros(len(text) + 1, bool)
        covered[np.minimum(ragged(at, np.full(len(at), self.least)), len(text))] = True
        inside = np.flatnonzero(covered[:-1])
        # Words outside shared seeds cannot be in a tile; each gap becomes one word that occurs nowhere.
        gaps = np.flatnonzero(np.diff(inside) > 1) + 1
        near = np.insert(text[inside], gaps, np.arange(1, len(gaps) + 1, dtype=np.uint64))
        own = self.words[self.bounds[item] : self.bounds[item + 1]]
        tiles = tile(near, own, self.least)
        return sum(t[2] for t in tiles) / len(own), len(tiles), max((t[2] for t in tiles), default=0)

    def search(self, hashes: np.ndarray, bounds: np.ndarray, threshold: float) -> Iterator[tuple]:
        seeds, seed_bounds = shingles(hashes, bounds, self.least)
        first = np.searchsorted(self.seeds, seeds, "left")
        count = np.searchsorted(self.seeds, seeds, "right") - first
        hit = np.flatnonzero(count)
        place = np.repeat(hit, count[hit])
        item = self.owner[ragged(first[hit], count[hit])]
        doc = np.searchsorted(seed_bounds, place, "right") - 1
        order = np.lexsort((place, item, doc))
        doc, item, place = doc[order], item[order], place[order]
        new = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0))
        for start, end in zip(new, np.append(new[1:], len(doc))):
            d, i = int(doc[start]), int(item[start])
            text = hashes[bounds[d] : bounds[d + 1]]
            share, n, longest = self.coverage(text, place[start:end] - seed_bounds[d], i)
            if share >= threshold:
                yield d, self.ids[i], share, n, longest


def _by_width(ids: list, texts: list[str], least: int) -> list[_Items]:
    """The items with words, those of fewer than ``least`` words apart by their number."""
    widths = np.minimum(np.diff(words(pa.array(texts, pa.large_string()))[1]), least)
    groups = [(int(width), np.flatnonzero(widths == width)) for width in np.unique(widths[widths > 0])]
    return [_Items([ids[i] for i in at], [texts[i] for i in at], width) for width, at in groups]


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    least: int = 5,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item whose words it covers to at least ``threshold``.

    Returns the document's id, ``item_id``, ``coverage``, ``n_tiles`` and
    ``longest`` (words). Items of fewer than ``least`` words are found where
    all their words stand in a row. Null, empty and blank texts match nothing;
    rows without an id are compared too; repeated rows give repeated pairs. An
    empty table on either side gives no pairs. Benchmarks of any size work:
    they are compared in blocks of about 16 MB, each with every document.
    """
    items = benchmark.select("item_id", "text").filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    kind, item_kind = dict(docs.dtypes)[id_col], dict(benchmark.dtypes)["item_id"]
    schema = f"`{id_col}` {kind}, item_id {item_kind}, coverage double, n_tiles long, longest long"
    rows = docs.select(id_col, text_col)

    def search(ids: list, texts: list[str]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = _by_width(ids, texts, least)
            for batch in batches:
                for part in slices(batch.column(1)):
                    some = batch.slice(part.start, part.stop - part.start)
                    hashes, bounds = words(some.column(1))
                    if found := [pair for items in known for pair in items.search(hashes, bounds, threshold)]:
                        at, *columns = zip(*found)
                        yield pa.RecordBatch.from_arrays(
                            [some.column(0).take(pa.array(at)), *map(pa.array, columns)],
                            [id_col, "item_id", "coverage", "n_tiles", "longest"],
                        )

        return rows.mapInArrow(run, schema)

    parts = []
    for block in range(blocks):
        of_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block
        found = items.filter(of_block).collect()
        parts.append(search([r["item_id"] for r in found], [r["text"] for r in found]))
    return reduce(DataFrame.unionByName, parts)
