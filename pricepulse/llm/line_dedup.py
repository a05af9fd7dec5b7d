"""Removal of long lines that many documents share.

Line hashes are range-partitioned and sorted by hash, document (largest id
first) and position. One pass over each sorted partition then sees the first
document that holds a line before all others and marks the rest. Document ids
are part of the range, so a line that fills a third of the table is spread over many
partitions; only the two lines at a partition's ends need the counts of its
neighbours. What comes back are compressed keep bitmaps per document, not texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepulse.session import ensure_checkpoint_dir

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_COLUMNS = ["h1", "h2", "doc_id", "pos"]
_SCHEMA = "h1 long, h2 long, doc_id long, pos long, n_docs int"
#: A line's place is its number in these bits, then 32 bits of its text's hash, which tell rows with one id apart.
LINE_BITS = 31
#: Values of ``n_docs`` beside a count: a line to drop, and one that waits for its count.
DROP, OPEN = 0, -1


def _text_hash(text: Column) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(2**32))


def line_hashes(docs: DataFrame, min_chars: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A 128-bit hash, document and place of every line whose key has ``min_chars`` characters."""
    lines = docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"),
        _text_hash(F.col(text_col)).alias("_text"),
        F.posexplode(F.split(text_col, "\n")).alias("_line", "line"),
    )
    lines = lines.withColumn("pos", F.shiftleft("_text", LINE_BITS) + F.col("_line"))
    key = F.translate(F.btrim("line", F.lit(BLANKS)), UPPER, LOWER)
    return (
        lines.withColumn("key", key)
        .filter(F.char_length("key") >= min_chars)
        .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "pos")
    )


class _Marker:
    """Marks the lines of one sorted partition; holds back at most the lines of ``min_docs`` documents."""

    def __init__(self, min_docs: int):
        self.min_docs = min_docs
        self.key, self.last_doc, self.top_doc, self.n_docs = None, None, None, 0
        self.first, self.held = True, []

    def _close(self, at_end: bool) -> list[tuple]:
        """What is left to say about the current line when it, or the partition, ends."""
        if self.key is None:
            return []
        held, self.held = self.held, []
        if not (self.first or at_end):
            return []
        total = tuple(np.array([v]) for v in (*self.key, self.top_doc, -1, self.n_docs))
        return [(*rows, np.full(len(rows[0]), OPEN)) for rows in held] + [total]

    def add(self, h1: np.ndarray, h2: np.ndarray, doc: np.ndarray, pos: np.ndarray) -> list[tuple]:
        new_line = np.ones(len(h1), bool)
        new_line[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        new_line[0] = self.key != (h1[0], h2[0])
        new_doc = new_line.copy()
        new_doc[1:] |= doc[1:] != doc[:-1]
        new_doc[0] |= doc[0] != self.last_doc
        out = self._close(False) if new_line[0] else []
        starts = np.union1d([0], np.flatnonzero(new_line))
        ends = np.append(starts[1:], len(h1))
        seen = np.cumsum(new_doc)
        carried = 0 if new_line[0] else self.n_docs
        before = np.where(starts == 0, 0, seen[starts - 1])
        before[0] -= carried
        rank = seen - np.repeat(before, ends - starts)  # of the row's document among those with this line
        total = np.repeat(rank[ends - 1], ends - starts)
        last = np.arange(len(h1)) >= starts[-1]
        was_first = self.first and not (new_line[0] and self.key is not None)
        in_first = np.arange(len(h1)) < (ends[0] if was_first else 0)
        rows = (h1, h2, doc, pos)

        def pick(mask: np.ndarray, mark: int) -> tuple:
            return (*(v[mask] for v in rows), np.full(int(mask.sum()), mark))

        if self.held and total[0] >= self.min_docs:
            out += [(*held, np.full(len(held[0]), DROP)) for held in self.held]
            self.held = []
        out.append(pick(in_first, OPEN))
        out.append(pick(~in_first & (rank > 1) & (total >= self.min_docs), DROP))
        if was_first and len(starts) > 1:
            top = doc[0] if self.top_doc is None else self.top_doc
            out.append(tuple(np.array([v]) for v in (h1[0], h2[0], top, -1, rank[ends[0] - 1])))
        if len(starts) > 1 or new_line[0]:
            self.first = was_first and len(starts) == 1
            self.top_doc, self.held = doc[starts[-1]], []
        wait = last & ~in_first & (rank > 1) & (total < self.min_docs)
        if wait.any():
            self.held.append(tuple(v[wait] for v in rows))
        self.key, self.last_doc, self.n_docs = (h1[-1], h2[-1]), doc[-1], int(rank[-1])
        return out

    def end(self) -> list[tuple]:
        return self._close(True)


def _mark(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    marker = _Marker(min_docs)
    names = [part.split()[0] for part in _SCHEMA.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32()]

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        columns = [np.concatenate(values) for values in zip(*found)]
        return pa.RecordBatch.from_arrays([pa.array(v).cast(t) for v, t in zip(columns, types)], names)

    for batch in batches:
        if len(batch) and (found := marker.add(*(batch.column(c).to_numpy() for c in _COLUMNS))):
            yield batch_of(found)
    if found := marker.end():
        yield batch_of(found)


def repeated_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """(``doc_id``, ``pos``) of lines in at least ``min_docs`` documents, except in the largest id that has them."""
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    marked = (
        lines.repartitionByRange(parts, "h1", "h2", F.desc("doc_id"))
        .sortWithinPartitions("h1", "h2", F.desc("doc_id"), "pos")
        .mapInArrow(lambda batches: _mark(batches, min_docs), _SCHEMA)
        .checkpoint()
    )
    # Two lines per partition at most.
    totals = (
        marked.filter("pos = -1")
        .groupBy("h1", "h2")
        .agg(F.sum("n_docs").alias("_docs"), F.max("doc_id").alias("_top"))
        .filter(F.col("_docs") >= min_docs)
    )
    settled = marked.filter(F.col("n_docs") == OPEN).join(F.broadcast(totals), ["h1", "h2"])
    return (
        marked.filter((F.col("n_docs") == DROP) & (F.col("pos") >= 0))
        .select("doc_id", "pos")
        .unionByName(settled.filter("doc_id < _top").select("doc_id", "pos"))
    )


def keep_bitmaps(dropped: DataFrame) -> DataFrame:
    """(``doc_id``, ``_text``, ``keep``): one bit per line, zlib-compressed; lines past the last dropped one have none."""

    @F.udf("binary", useArrow=False)
    def pack(positions: list[int]) -> bytes:
        keep = np.ones((max(positions) // 8 + 1) * 8, np.uint8)
        keep[positions] = 0
        return zlib.compress(np.packbits(keep).tobytes())

    line = F.col("pos").bitwiseAND(2**LINE_BITS - 1).cast("int")
    lines = dropped.groupBy("doc_id", F.shiftright("pos", LINE_BITS).alias("_text")).agg(F.collect_list(line).alias("_lines"))
    return lines.select("doc_id", "_text", pack("_lines").alias("keep"))


def kept_lines(text: str | None, keep: bytes | None) -> tuple[str, int, int]:
    """The text without its dropped lines, the number of lines, and how many were dropped."""
    lines = (text or "").split("\n")
    if keep is None:
        return text or "", len(lines), 0
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[: len(lines)]
    kept = [line for line, bit in zip(lines, bits) if bit] + lines[len(bits) :]
    return "\n".join(kept), len(lines), len(lines) - len(kept)


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, ``kept_text``, ``n_lines``, ``n_dropped``) of every document.

    Lines are compared without white space at their ends and with A-Z in lower
    case. A line of ``min_chars`` characters in at least ``min_docs`` documents
    stays only in the one with the largest id, as often as it stands there. A
    null or empty text is one empty line. Rows without an id are returned
    unchanged and do not count; rows that repeat an id count as one
    document, but each keeps its own lines.
    An empty table gives an empty result; other columns are ignored.
    """
    bitmaps = keep_bitmaps(repeated_lines(line_hashes(docs, min_chars, id_col, text_col), min_docs))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col, _text_hash(F.col(text_col)).alias("_text"))
    joined = texts.join(bitmaps, ["doc_id", "_text"], "left").select("doc_id", text_col, "keep")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                rows = [kept_lines(*x) for x in zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
                columns = [pa.array(v, t) for v, t in zip(zip(*rows), [pa.string(), pa.int64(), pa.int64()])]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], [id_col, "kept_text", "n_lines", "n_dropped"])

    return joined.mapInArrow(run, f"`{id_col}` long, kept_text string, n_lines long, n_dropped long")
