"""Removal of long byte strings that occur more than once, by fingerprints of growing length.

A window of ``threshold`` bytes is a duplicate if the same bytes start
anywhere else. Ranking every byte position at every length would sort the
corpus many times over, so positions are thinned first without losing any:
every window is represented by one anchor inside it, chosen by content alone,
so equal windows have equal anchors at equal offsets. Spark groups anchors by
the rank of the string that starts there, a quarter of the threshold long,
and drops the unique ones. The others are ranked again at half the threshold,
and likewise by what stands before them, which bounds how far a repeated
string can reach. Stretches of windows that remain are ranked at full length,
first as a whole, then, where stretches around one anchor differ, in short
blocks, and window by window only where a repeated string begins or ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepulse.llm.fingerprints import Ranges, ragged
from pricepulse.llm.scratch import stored

_ROW = ["_id", "_check"]
#: Strings after and before an anchor, a quarter and half of the threshold long.
_RANKS = ["after1", "after2", "before1", "before2"]
#: Stretches that are ranked in one go within a task.
PARTS = 4000


def block_size(threshold: int) -> int:
    """Windows in a block: few enough that blocks have most of their bytes in common."""
    return max(threshold // 25, 1)


def _row_key(id_col: str, text_col: str) -> list[Column]:
    """128 bits that name a row by its id and text; rows equal in both are one."""
    return [F.xxhash64(id_col).alias("_id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("_check")]


def stretches(data: np.ndarray, threshold: int) -> tuple[np.ndarray, ...]:
    """Anchor, first and last window start of each stretch of windows that share an anchor.

    A window's anchor is its string of a quarter of the threshold with the
    lowest fingerprint, the leftmost if several are equal.
    """
    seed = threshold // 4
    windows, span = len(data) - threshold + 1, threshold - seed + 1
    ranges = Ranges(data)
    at = np.arange(len(data) - seed + 1)
    bits = np.uint64(int(len(data)).bit_length())
    low = ((ranges.of(at, at + seed) >> bits) << bits) | at.astype(np.uint64)
    step = 1
    while 2 * step <= span:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    owner = np.minimum(low[:windows], low[span - step : span - step + windows]) & np.uint64((1 << int(bits)) - 1)
    owner = owner.astype(np.int64)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    return ranges, owner[first], first, np.append(first[1:], windows) - 1


def _anchors(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    seed = threshold // 4
    for batch in batches:
        out: list[list[np.ndarray]] = []
        for i, text in enumerate(batch.column(2)):
            data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
            if len(data) < threshold:
                continue
            ranges, anchor, first, last = stretches(data, threshold)
            whole = ranges.of(first, last + threshold) ^ (anchor - first).astype(np.uint64)
            ranks = [ranges.of(anchor, np.minimum(anchor + k * seed, len(data))) for k in (1, 2)]
            ranks += [ranges.of(np.maximum(anchor - k * seed, 0), anchor) for k in (1, 2)]
            out.append([np.full(len(anchor), i), anchor, first, last, *ranks, whole])
        if out:
            row, anchor, first, last, *ranks = [np.concatenate(c) for c in zip(*out)]
            own = [batch.column(k).take(pa.array(row)) for k in (0, 1)]
            places = [pa.array(c.astype(np.int32)) for c in (anchor, first, last)]
            yield pa.RecordBatch.from_arrays(
                [*own, *places, *(pa.array(r.view(np.int64)) for r in ranks)],
                [*_ROW, "anchor", "first", "last", *_RANKS, "whole"],
            )


def _again(rows: DataFrame, rank: str) -> DataFrame:
    """The values of ``rank`` that occur more than once."""
    return rows.groupBy(rank).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(rank)


def _bounded(alive: DataFrame, threshold: int) -> DataFrame:
    """Add ``low`` and ``high``: the only windows of a stretch that can occur again.

    If the half-threshold string after an anchor is unique, a repeated window
    ends before that string does, and so on for the others.
    """
    seed = threshold // 4
    for rank in _RANKS[1:]:
        alive = alive.join(_again(alive, rank).withColumn(f"_{rank}", F.lit(True)), rank, "left")
    anchor = F.col("anchor")
    low = F.when(F.col("_before1").isNull(), anchor - seed + 1).when(F.col("_before2").isNull(), anchor - 2 * seed + 1)
    high = F.when(F.col("_after2").isNull(), anchor + 2 * seed - 1 - threshold)
    return alive.withColumn("low", F.greatest("first", low)).withColumn("high", F.least("last", high))


def _parts(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    """The bytes that the windows of each stretch to look into cover."""
    for batch in batches:
        rows = []
        for row, check, text, found in zip(*(column.to_pylist() for column in batch.columns)):
            for s in found:
                rows.append((row, check, s["anchor"], s["low"], text[s["low"] : s["high"] + threshold]))
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
        columns = zip(*rows) if rows else [()] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*_ROW, "anchor", "low", "part"])


def _flat_parts(parts: pa.Array) -> tuple[Ranges, np.ndarray, np.ndarray]:
    """All parts in a row: their fingerprints, where each starts, and its length."""
    parts = parts.cast(pa.large_binary())
    offsets = np.frombuffer(parts.buffers()[1], np.int64)[parts.offset : parts.offset + len(parts) + 1]
    data = np.frombuffer(parts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return Ranges(data), offsets[:-1] - offsets[0], np.diff(offsets)


def _blocks(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    """Blocks of neighbouring windows, cut at fixed distances from the anchor.

    ``core`` ranks what all windows of a block have in common, so blocks that
    share a window share it; ``whole`` ranks all that they cover.
    """
    size = block_size(threshold)
    for whole in batches:
        for at in range(0, len(whole), PARTS):
            batch = whole.slice(at, PARTS)
            ranges, base, length = _flat_parts(batch.column("part"))
            anchor, low = (batch.column(c).to_numpy().astype(np.int64) for c in ("anchor", "low"))
            high = low + length - threshold
            nearest, farthest = (anchor - high) // size, (anchor - low) // size
            row = np.repeat(np.arange(len(batch)), farthest - nearest + 1)
            block = ragged(nearest, farthest - nearest + 1)
            last_of_block = anchor[row] - block * size
            first = np.maximum(low[row], last_of_block - size + 1)
            last = np.minimum(high[row], last_of_block)
            shift = base[row] - low[row]
            core = ranges.of(last_of_block + shift, last_of_block + shift + threshold - size + 1) ^ block.astype(np.uint64)
            covered = ranges.of(first + shift, last + shift + threshold) ^ (anchor[row] - first).astype(np.uint64)
            own = [batch.column(c).take(pa.array(row)) for c in (*_ROW, "low")]
            places = [pa.array(c.astype(np.int32)) for c in (first, last)]
            ranks = [pa.array(c.view(np.int64)) for c in (core, covered)]
            yield pa.RecordBatch.from_arrays([*own, *places, *ranks], [*_ROW, "low", "first", "last", "core", "whole"])


def _windows(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    """The rank of every window of the blocks to look into."""
    for whole in batches:
        for at in range(0, len(whole), PARTS):
            batch = whole.slice(at, PARTS)
            ranges, base, _ = _flat_parts(batch.column("part"))
            low = batch.column("low").to_numpy()
            found = batch.column("_in")
            part = np.repeat(np.arange(len(batch)), np.diff(found.offsets.to_numpy()))
            first, last = (found.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
            row = np.repeat(part, last - first + 1)
            start = ragged(first, last - first + 1)
            inside = start + (base - low)[row]
            own = [batch.column(c).take(pa.array(row)) for c in _ROW]
            ranks = ranges.of(inside, inside + threshold).view(np.int64)
            yield pa.RecordBatch.from_arrays([*own, pa.array(start.astype(np.int32)), pa.array(ranks)], [*_ROW, "at", "rank"])


def _judged(pieces: DataFrame, shared: str) -> DataFrame:
    """Add ``_again``, whether all of a piece occurs elsewhere, and ``_look``, whether to compare its smaller parts.

    Pieces can only have windows in common if they agree in ``shared``. Where
    such pieces differ as a whole, one of each kind stands for its copies.
    Pieces that need neither are dropped.
    """
    place = F.struct(*_ROW, "first")
    kinds = pieces.groupBy(shared, "whole").agg(F.count(F.lit(1)).alias("_n"), F.min(place).alias("_one"))
    mixed = kinds.groupBy(shared).agg(F.count(F.lit(1)).alias("_kinds")).filter("_kinds > 1")
    kinds = kinds.join(mixed, shared, "left").filter("_n > 1 or _kinds > 1")
    return (
        pieces.join(kinds, [shared, "whole"])
        .withColumn("_again", F.col("_n") > 1)
        .withColumn("_look", F.col("_kinds").isNotNull() & (F.col("_one") == place))
        .filter("_again or _look")
        .drop("_n", "_one", "_kinds", "whole", shared)
    )


def repeated_windows(docs: DataFrame, threshold: int, id_col: str, text_col: str) -> DataFrame:
    """Per row key, ``_runs``: (first, last) starts of windows that occur more than once anywhere."""
    keyed = docs.select(*_row_key(id_col, text_col), F.col(text_col).cast("binary").alias("_text"))
    ranks = ", ".join(f"{rank} long" for rank in _RANKS)
    anchors = stored(
        keyed.filter(F.octet_length("_text") >= threshold).mapInArrow(
            lambda batches: _anchors(batches, threshold),
            f"_id long, _check long, anchor int, first int, last int, {ranks}, whole long",
        ),
        "anchors",
    )
    alive = stored(anchors.join(_again(anchors, "after1"), "after1", "left_semi"), "repeated-anchors")
    stretches = stored(
        _judged(_bounded(alive, threshold), "after1").select(
            *_ROW, "anchor", "first", "last", "low", "high", "_again", (F.col("_look") & F.expr("low <= high")).alias("_look")
        ),
        "stretches",
    )
    look = stretches.filter("_look").groupBy(*_ROW).agg(F.collect_set(F.struct("anchor", "low", "high")).alias("_in"))
    parts = stored(
        keyed.join(look, _ROW).mapInArrow(
            lambda batches: _parts(batches, threshold), "_id long, _check long, anchor int, low int, part binary"
        ),
        "parts",
    )
    blocks = parts.mapInArrow(
        lambda batches: _blocks(batches, threshold),
        "_id long, _check long, low int, first int, last int, core long, whole long",
    )
    blocks = stored(_judged(stored(blocks, "blocks"), "core"), "repeated-blocks")
    look = blocks.filter("_look").groupBy(*_ROW, "low").agg(F.collect_set(F.struct("first", "last")).alias("_in"))
    windows = stored(
        parts.join(look, [*_ROW, "low"]).mapInArrow(
            lambda batches: _windows(batches, threshold), "_id long, _check long, at int, rank long"
        ),
        "windows",
    )
    single = windows.join(_again(windows, "rank"), "rank", "left_semi").select(*_ROW, F.col("at").alias("first"), F.col("at").alias("last"))
    whole = stretches.filter("_again").select(*_ROW, "first", "last")
    found = whole.unionByName(blocks.filter("_again").select(*_ROW, "first", "last")).unionByName(single)
    return found.groupBy(*_ROW).agg(F.collect_set(F.struct("first", "last")).alias("_runs"))


def without_windows(data: bytes, runs: list[tuple[int, int]], threshold: int) -> tuple[bytes, int]:
    """The bytes outside all windows that start in ``runs``, and how many stretches were cut out."""
    if not runs:
        return data, 0
    found = np.array(runs, np.int64)
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, found[:, 0], 1)
    np.add.at(edges, found[:, 1] + threshold, -1)
    cut = np.cumsum(edges[:-1]) > 0
    return np.frombuffer(data, np.uint8)[~cut].tobytes(), int((np.diff(cut.astype(np.int8), prepend=0) == 1).sum())


def cut_repeated_passages(
    docs: DataFrame, threshold: int = 400, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``) of every row; ``kept`` is the remaining bytes.

    Every byte covered by a string of ``threshold`` UTF-8 bytes that also starts
    elsewhere, in the same text or another, is removed, all copies alike.
    Strings are judged on the input and never span two texts. A null text is
    empty; rows without an id are treated like others; rows that repeat both
    id and text repeat each other's bytes. An empty table gives an empty
    result. Cutting can split a character, so ``kept`` is binary.
    """
    runs = repeated_windows(docs, threshold, id_col, text_col)
    keyed = docs.select(id_col, F.col(text_col).cast("binary").alias("_text"), *_row_key(id_col, text_col))
    joined = keyed.join(runs, _ROW, "left").select(id_col, "_text", "_runs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                rows = []
                for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                    kept, spans = without_windows(text or b"", [tuple(r.values()) for r in found or []], threshold)
                    rows.append((len(text or b""), len(text or b"") - len(kept), spans, kept))
                types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(v, t) for v, t in zip(zip(*rows), types))],
                    [id_col, "n_bytes", "n_removed", "n_spans", "kept"],
                )

    kind = dict(docs.dtypes)[id_col]
    return joined.mapInArrow(run, f"`{id_col}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
