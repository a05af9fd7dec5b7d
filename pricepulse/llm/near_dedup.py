"""Near-duplicate groups by circulant MinHash, with every link checked exactly.

Two permutations make the whole signature: the first scatters a document's
word shingles over a ring of 2**32 places, the second ranks the places. Each
coordinate of the signature is the lowest rank after shifting the ring by one
more place. Documents that agree in a band of coordinates share a bucket.

Documents with the same shingle set are one class and are compared once. In
a bucket, all classes are first compared with one of them, which joins most
near copies at one comparison each. Those left outside the bucket's largest
group are then compared with every other member, so no link between two classes
of a bucket is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepulse.llm.fingerprints import mix, ragged, shingles, slices, words
from pricepulse.session import ensure_checkpoint_dir

WIDTH = 5
BANDS = 32
ROWS = 4
#: Members of a bucket that are compared pair by pair, and of a block beyond that.
SMALL = 16
BLOCK = 500


def _ranks(places: np.ndarray) -> np.ndarray:
    """The second permutation: a bijection of 32-bit integers."""
    x = places ^ (places >> np.uint32(16))
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signatures(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """One row per non-empty set; sets are consecutive and begin at ``starts``."""
    places = (mix(hashes) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), size), np.uint32)
    for shift in range(size):
        out[:, shift] = np.minimum.reduceat(_ranks(places + np.uint32(shift)), starts)
    return out


def distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, and where each text's start and the last end.

    Texts are hashed in short runs, as hashing takes some fifty times a run's bytes.
    """
    hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for part in slices(texts):
        found, bounds = _distinct_in_run(texts[part], width)
        hashes.append(found)
        sizes.append(np.diff(bounds))
    return np.concatenate(hashes), np.cumsum(np.concatenate(sizes))


def _distinct_in_run(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, bounds = shingles(*words(texts), width)
    order = np.lexsort((hashes, np.repeat(np.arange(len(texts)), np.diff(bounds))))
    hashes = hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            rows = batch.slice(part.start, part.stop - part.start)
            hashes, bounds = distinct_shingles(rows.column(1), width)
            counts = np.diff(bounds)
            some = counts > 0
            starts = bounds[:-1][some]
            prints = np.zeros((2, len(counts)), np.uint64)
            bands = np.zeros((0, BANDS), np.uint64)
            if some.any():
                prints[0, some] = np.add.reduceat(mix(hashes), starts)
                prints[1, some] = np.bitwise_xor.reduceat(mix(hashes + np.uint64(1)), starts)
                wide = signatures(hashes, starts, BANDS * ROWS).astype(np.uint64).reshape(-1, BANDS, ROWS)
                bands = np.arange(BANDS, dtype=np.uint64)[None, :]
                for k in range(ROWS):
                    bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + wide[:, :, k])
            ends = np.concatenate([[0], np.cumsum(some)]) * BANDS
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    pa.array(counts),
                    *(pa.array(p.view(np.int64)) for p in prints),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(bands.ravel().view(np.int64))),
                ],
                ["doc_id", "n_shingles", "set1", "set2", "bands"],
            )


def _linked(batches: Iterator[pa.RecordBatch], width: int, similarity: float) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets are similar enough."""
    for batch in batches:
        for at in range(0, len(batch), 200):
            pairs = batch.slice(at, 200)
            sets = [distinct_shingles(pairs.column(k), width) for k in (2, 3)]
            keep = []
            for i in range(len(pairs)):
                a, b = (hashes[bounds[i] : bounds[i + 1]] for hashes, bounds in sets)
                both = len(a) + len(b) - len(np.union1d(a, b))
                keep.append(100 * both >= round(100 * similarity) * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays([pairs.column(k).filter(pa.array(keep)) for k in (0, 1)], ["a", "b"])


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(``node``, ``group``): the smallest node that each node of ``nodes`` reaches over (``a``, ``b``) edges.

    Every round takes the lowest group among the neighbours and then the group
    of that group, so long chains shrink by half each time.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    groups = nodes.select("node", F.col("node").alias("group")).checkpoint()
    while True:
        near = (
            both.join(groups.select(F.col("node").alias("a"), "group"), "a")
            .groupBy(F.col("b").alias("node"))
            .agg(F.min("group").alias("_near"))
        )
        lower = groups.join(near, "node", "left").select(
            "node", F.col("group").alias("_old"), F.least("group", "_near").alias("_mid")
        )
        jump = groups.select(F.col("node").alias("_mid"), F.col("group").alias("_far"))
        after = (
            lower.join(jump, "_mid", "left")
            .select("node", "_old", F.least("_mid", "_far").alias("group"))
            .checkpoint()
        )
        groups = after.select("node", "group")
        if after.filter("group < _old").isEmpty():
            return groups


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, similarity: float) -> DataFrame:
    """The (``a``, ``b``) pairs that are linked, judged on the full texts."""
    return (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("_b")), "b")
        .select("a", "b", "_a", "_b")
        .mapInArrow(lambda batches: _linked(batches, width, similarity), "a long, b long")
    )


def _compare_blocks(rows: pa.Table, width: int, similarity: float) -> pa.Table:
    """Links from the rows marked ``asks`` to all others, one for each group that they reach."""
    rows = rows.combine_chunks()
    node, group, asks = (rows.column(c).to_numpy() for c in ("node", "group", "asks"))
    hashes, bounds = distinct_shingles(rows.column("text").chunk(0), width)
    sizes = np.diff(bounds)
    told = np.repeat(~asks, sizes)
    owner = np.repeat(np.arange(len(node)), sizes)[told]
    order = np.argsort(hashes[told], kind="stable")
    known, owner = hashes[told][order], owner[order]
    links = []
    for q in np.flatnonzero(asks):
        own = hashes[bounds[q] : bounds[q + 1]]
        first, last = np.searchsorted(known, own, "left"), np.searchsorted(known, own, "right")
        both = np.bincount(owner[ragged(first, last - first)], minlength=len(node))
        near = np.flatnonzero(~asks & (100 * both >= round(100 * similarity) * (sizes + sizes[q] - both)))
        near = near[group[near] != group[q]]
        links += [(node[q], node[near[i]]) for i in np.unique(group[near], return_index=True)[1]]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_left(buckets: DataFrame, texts: DataFrame, width: int, similarity: float) -> DataFrame:
    """Links between members of a bucket (``bucket``, ``node``, ``group``) that are still in different groups.

    Members of a bucket's most frequent group need no comparison among
    themselves. All others are compared with everyone, pair by pair in small
    buckets and block by block in large ones, so a task holds two blocks at most.
    """
    main = buckets.groupBy("bucket").agg(F.mode("group", True).alias("_main"), F.count(F.lit(1)).alias("_all"))
    joined = buckets.join(main, "bucket")
    rest = joined.filter("group != _main").groupBy("bucket").agg(F.count(F.lit(1)).alias("_rest"))
    apart = joined.join(rest, "bucket").withColumn("asks", F.col("group") != F.col("_main")).checkpoint()
    small = apart.filter(F.col("_all") <= SMALL)
    pairs = (
        small.filter("asks")
        .select("bucket", F.col("node").alias("x"), F.col("group").alias("_g"))
        .join(small.select("bucket", "node", "group"), "bucket")
        .filter("group != _g")
        .select(F.least("x", "node").alias("a"), F.greatest("x", "node").alias("b"))
        .distinct()
    )

    def block(seed: int, rows: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "node"), F.ceil(F.col(rows) / BLOCK)).cast("int")

    def blocks(rows: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.ceil(F.col(rows) / BLOCK).cast("int") - 1))

    large = apart.filter(F.col("_all") > SMALL).join(texts.withColumnRenamed("doc_id", "node"), "node")
    own = ["bucket", "node", "group", "text"]
    asking = large.filter("asks").select(*own, F.lit(True).alias("asks"), block(1, "_rest").alias("i"), blocks("_all").alias("j"))
    asked = large.select(*own, F.lit(False).alias("asks"), blocks("_rest").alias("i"), block(2, "_all").alias("j"))
    found = (
        asking.unionByName(asked)
        .groupBy("bucket", "i", "j")
        .applyInArrow(lambda rows: _compare_blocks(rows, width, similarity), "a long, b long")
    )
    return _confirmed(pairs, texts, width, similarity).unionByName(found).checkpoint()


def near_duplicates(
    docs: DataFrame, width: int = WIDTH, similarity: float = 0.75, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of distinct ``width``-word shingles
    have a Jaccard similarity of at least ``similarity``; ``component_id`` is
    the smallest id reachable over links, and that document is kept. Two
    documents at a similarity of exactly 0.75 share no bucket with a probability of
    five in a million. A text with fewer words is one shingle. Null, empty and
    blank texts have none and stay alone. Rows without an id are left
    out; rows that repeat an id are one document, represented by its first text in
    order. An empty table gives an empty result; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = texts.mapInArrow(
        lambda batches: _sketch(batches, width),
        "doc_id long, n_shingles long, set1 long, set2 long, bands array<long>",
    ).checkpoint()
    classes = (
        sketches.filter("n_shingles > 0")
        .groupBy("n_shingles", "set1", "set2")
        .agg(F.min("doc_id").alias("node"))
    )
    members = sketches.join(classes, ["n_shingles", "set1", "set2"]).select("doc_id", "node").checkpoint()
    firsts = sketches.join(members.filter("doc_id = node").select("doc_id").distinct(), "doc_id", "left_semi")
    buckets = firsts.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("node")).distinct()
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("bucket")
    buckets = buckets.join(shared, "bucket", "left_semi").checkpoint()
    nodes = buckets.select("node").distinct().checkpoint()
    # Most near copies of a bucket are linked to any one of them.
    pivots = buckets.groupBy("bucket").agg(F.min("node").alias("x"))
    pairs = buckets.join(pivots, "bucket").filter("x < node").select(F.col("x").alias("a"), F.col("node").alias("b"))
    links = _confirmed(pairs.distinct(), texts, width, similarity).checkpoint()
    grouped = components(nodes, links)
    more = _links_left(buckets.join(grouped, "node"), texts, width, similarity)
    grouped = components(nodes, links.unionByName(more))
    whole = members.join(grouped, "node", "left").select("doc_id", F.coalesce("group", "node").alias("component_id"))
    counted = sketches.select("doc_id", "n_shingles").join(whole.distinct(), "doc_id", "left")
    return counted.select(
        F.col("doc_id").alias(id_col),
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
