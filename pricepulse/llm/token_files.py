"""Token-id files: frequency-ranked ids in one or more bytes, with separate control bytes.

Ids are replaced by their frequency rank over the whole corpus. Ranks below
256 take one data byte, all others ``wide`` bytes (two for vocabularies up to
65,536 ids). One control bit per id says which, eight ids to a control byte,
so a reader finds every length by table lookup and decodes without a loop.

A folder holds ``ranks`` (the ids by rank) and ``blocks``, binary files in
ascending document order. A block file is, in little-endian:

- ``TIDS``, then the number of documents and ``wide`` as 32-bit integers
- per document its id (64 bits; the smallest value means null) and its number
  of token ids (64 bits)
- the control bytes of all documents, each document starting a new byte
- the data bytes of all documents, and a line feed
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepulse.llm.bpe_automaton import compile_automaton, shared_encoder
from pricepulse.llm.fingerprints import ragged

MAGIC = b"TIDS"
BLOCK_BYTES = 16 * 2**20
ROWS = 500
#: Token ids that a reader decodes at once.
DECODED_IDS = 2**20
NULL_ID = -(2**63)
#: Whether each of the eight ids of a control byte is wide.
WIDE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def _binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column of consecutive byte ranges that stop at ``ends``."""
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    column = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    )
    return column.cast(pa.binary())


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column without nulls, and the length of each value."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], np.diff(offsets)


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """(``doc_id``, ``n_tokens``, ``ids``): low bytes of all ids, then their higher bytes, of each text and an end id."""

    shared = docs.sparkSession.sparkContext.broadcast(compile_automaton(tokenizer_json))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value, tokenizer_json)
        for whole in batches:
            for at in range(0, len(whole), ROWS):
                batch = whole.slice(at, ROWS)
                flat, counts = encoder.encode(batch.column(1))
                flat = np.insert(flat, np.cumsum(counts), end_id).astype("<u4")
                counts = counts + 1
                ends = np.cumsum(counts)
                planes = [
                    flat[e - n : e].view(np.uint8).reshape(-1, 4)[:, :3].T.ravel() for e, n in zip(ends, counts)
                ]
                ids = _binary(np.concatenate(planes), ends * 3)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts), ids], ["doc_id", "n_tokens", "ids"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def _flat_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    counts = batch.column("n_tokens").to_numpy()
    data, _ = _bytes_of(batch.column("ids"))
    low = ragged((np.cumsum(counts) - counts) * 3, counts)
    step = np.repeat(counts, counts)
    ids = data[low].astype(np.uint32)
    ids |= data[low + step].astype(np.uint32) << 8
    ids |= data[low + 2 * step].astype(np.uint32) << 16
    return ids, counts


def frequency_ranks(tokens: DataFrame) -> DataFrame:
    """(``id``, ``n``) of every id that occurs. One row per vocabulary entry at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared_encoder.cache_clear()  # a reused worker may still hold the words of the step before
        total = np.zeros(0, np.int64)
        for whole in batches:
            for at in range(0, len(whole), ROWS):
                found = np.bincount(_flat_ids(whole.slice(at, ROWS))[0], minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    return tokens.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _range_ends(tokens: DataFrame, parts: int) -> np.ndarray:
    """Ids that part the documents into about equal ranges, from the id column alone."""
    shares = [k / parts for k in range(1, parts)]
    if not shares:
        return np.zeros(0, np.int64)
    ends = tokens.agg(F.percentile_approx("doc_id", shares, max(10_000, 20 * parts))).first()[0]
    return np.array(ends or [], np.int64)


def _encoded(tokens: DataFrame, ranked: np.ndarray, wide: int, range_ends: np.ndarray) -> DataFrame:
    """(``doc_id``, ``n_tokens``, ``control``, ``data``, ``range``) of each document; no id is in the first range."""
    rank = np.zeros(int(ranked.max(initial=0)) + 1, np.uint32)
    rank[ranked] = np.arange(len(ranked))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared_encoder.cache_clear()
        for whole in batches:
            for at in range(0, len(whole), ROWS):
                batch = whole.slice(at, ROWS)
                ids, counts = _flat_ids(batch)
                ranks = rank[ids]
                big = ranks > 255
                sizes = 1 + (wide - 1) * big.astype(np.int64)
                starts = np.cumsum(sizes) - sizes
                data = np.empty(int(sizes.sum()), np.uint8)
                data[starts] = ranks & 255
                for k in range(1, wide):
                    data[starts[big] + k] = (ranks[big] >> (8 * k)) & 255
                control_sizes = -(-counts // 8)
                bits = np.zeros(int(control_sizes.sum()) * 8, np.uint8)
                bits[ragged((np.cumsum(control_sizes) - control_sizes) * 8, counts)] = big
                doc_ends = np.cumsum(sizes)[np.cumsum(counts) - 1]
                known = batch.column("doc_id").fill_null(NULL_ID).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        batch.column("n_tokens"),
                        _binary(np.packbits(bits, bitorder="little"), np.cumsum(control_sizes)),
                        _binary(data, doc_ends),
                        pa.array(np.searchsorted(range_ends, known).astype(np.int32)),
                    ],
                    ["doc_id", "n_tokens", "control", "data", "range"],
                )

    return tokens.mapInArrow(run, "doc_id long, n_tokens long, control binary, data binary, range int")


def _pack(docs: list[tuple[int | None, int, bytes, bytes]], wide: int) -> bytes:
    table = np.array([(NULL_ID if i is None else i, n) for i, n, _, _ in docs], "<i8")
    head = MAGIC + np.array([len(docs), wide], "<u4").tobytes() + table.tobytes()
    return b"".join([head, *(d[2] for d in docs), *(d[3] for d in docs)])


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text and write the folder ``path``, which must not exist.

    A null text has only the end id. Rows without an id come first; rows that
    repeat an id follow each other. An empty table writes no blocks. Other
    columns are ignored. Token ids are first stored beside the blocks as
    ``tokens``, so that counting and coding need not tokenize again.
    """
    spark = docs.sparkSession
    tokenize(docs, tokenizer_json, end_id, id_col, text_col).write.option("compression", "zstd").parquet(f"{path}/tokens")
    tokens = spark.read.parquet(f"{path}/tokens")
    frequency_ranks(tokens).write.parquet(f"{path}/ranks")
    ranked = _ranked(spark, path)
    wide = 2 if len(ranked) <= 2**16 else 3

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns[:4])):
                if held and size + len(row[2]) + len(row[3]) > BLOCK_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([_pack(held, wide)])], ["block"])
                    held, size = [], 0
                held.append(row)
                size += len(row[2]) + len(row[3])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([_pack(held, wide)])], ["block"])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Known range ends spare the sampling pass of a range partitioning, which would encode everything twice.
    blocks = (
        _encoded(tokens, ranked, wide, _range_ends(tokens, parts))
        .repartitionById(parts, F.col("range"))
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "n_tokens", "data")
        .mapInArrow(pack, "block binary")
    )
    # The text writer puts out a value's bytes as they are, then a line feed: one block, one file.
    blocks.select(F.col("block").cast("string")).write.option("maxRecordsPerFile", 1).text(f"{path}/blocks")


def _ranked(spark: SparkSession, path: str) -> np.ndarray:
    rows = spark.read.parquet(f"{path}/ranks").orderBy(F.desc("n"), "id").select("id").collect()
    return np.array([r[0] for r in rows], np.uint32)


def decode_block(block: bytes | pa.Buffer, ranked: np.ndarray) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Groups of neighbouring documents: their ids, their numbers of token ids, and all token ids.

    A group has about ``DECODED_IDS`` token ids; a longer document is alone.
    """
    if bytes(block[:4]) != MAGIC:
        raise ValueError("not a token-id block")
    n_docs, wide = np.frombuffer(block, "<u4", 2, 4)
    table = np.frombuffer(block, "<i8", 2 * int(n_docs), 12).reshape(-1, 2)
    ends = np.cumsum(table[:, 1])
    control_ends = np.concatenate([[0], np.cumsum(-(-table[:, 1] // 8))])
    body = np.frombuffer(block, np.uint8, offset=12 + table.nbytes)
    first, at = 0, int(control_ends[-1])
    while first < len(table):
        done = ends[first - 1] if first else 0
        last = max(int(np.searchsorted(ends, done + DECODED_IDS, "right")), first + 1)
        counts = table[first:last, 1]
        control = body[control_ends[first] : control_ends[last]]
        big = WIDE[control].ravel()[ragged((control_ends[first:last] - control_ends[first]) * 8, counts)].astype(bool)
        sizes = 1 + (int(wide) - 1) * big.astype(np.int64)
        starts = at + np.cumsum(sizes) - sizes
        ranks = body[starts].astype(np.uint32)
        for k in range(1, int(wide)):
            ranks[big] |= body[starts[big] + k].astype(np.uint32) << np.uint32(8 * k)
        yield [None if i == NULL_ID else i for i in table[first:last, 0].tolist()], counts, ranked[ranks]
        first, at = last, at + int(sizes.sum())


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``ids_crc32`` and, if wanted, ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers; ``ids_crc32`` is the
    checksum of these bytes.
    """
    ranked = _ranked(spark, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, counts, ids in chain.from_iterable(decode_block(b.as_buffer(), ranked) for b in batch.column(0)):
                data, ends = ids.astype("<u4").view(np.uint8), np.cumsum(counts) * 4
                sums = [zlib.crc32(data[e - 4 * n : e]) for e, n in zip(ends.tolist(), counts.tolist())]
                columns = [pa.array(doc_ids, pa.int64()), pa.array(counts), pa.array(sums, pa.int64())]
                if with_ids:
                    columns.append(_binary(data, ends))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_crc32", "ids"][: len(columns)])

    files = spark.read.format("binaryFile").schema(
        "path string, modificationTime timestamp, length long, content binary"
    ).load(f"{path}/blocks")
    schema = "doc_id long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    return files.select("content").mapInArrow(run, schema)
