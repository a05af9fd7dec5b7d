"""Mixing sources to target weights with a limit on repetitions.

Each source wants its weight's share of the words to take. A source that
would be read more than ``max_epochs`` times is clamped there, and what it
leaves is shared among the others by weight, again and again until nobody is
above the limit. Whole repetitions take every document of a source; the
fractional rest takes documents in a seeded random order and cuts the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepulse.session import ensure_checkpoint_dir

BUCKET_BITS = 12
SPACE = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def _key(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _order(id_col: str, seed: int) -> Column:
    # The size tells rows apart that share an id or have none.
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col("size").cast("long")), 1)


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of (``weight``, ``source_size``).

    Targets are ``level * weight``, at most ``max_epochs * source_size``. Each
    round clamps the sources above their limit and raises the level for the
    rest, until no new source is above it.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        above = cap <= F.lit(level) * F.col("weight")
        row = sources.agg(
            F.coalesce(F.sum(F.when(above, cap)), F.lit(0.0)).alias("used"),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0)).cast("double").alias("weight"),
            F.count(F.when(above, 1)).alias("n"),
        ).first()
        if row["n"] == clamped:
            break
        clamped = row["n"]
        if row["weight"] <= 0:
            break
        level = (total - row["used"]) / row["weight"]
    return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")))


def mixing_plan(
    sized: DataFrame, weights: DataFrame, share: float, max_epochs: float, seed: int = 0, id_col: str = "doc_id"
) -> DataFrame:
    """One row per source: its size, target, whole repetitions and where the fractional one ends.

    ``sized`` holds (id, ``source``, ``size``), ``weights`` one positive
    ``weight`` per ``source``; null is a source of its own.
    """
    keyed = sized.select(
        _key(F.col("source")).alias("_source"),
        F.col("size"),
        _order(id_col, seed).alias("_order"),
    ).withColumn("_bucket", F.shiftright("_order", 63 - BUCKET_BITS))
    buckets = keyed.groupBy("_source", "_bucket").agg(F.sum("size").alias("_words"))
    sources = (
        buckets.groupBy("_source")
        .agg(F.sum("_words").alias("source_size"))
        .join(weights.select(_key(F.col("source")).alias("_source"), "weight"), "_source")
        .checkpoint()
    )
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    filled = (
        water_fill(sources, share * total, max_epochs)
        .withColumn("_words", F.round("target").cast("long"))
        .withColumn("whole", F.coalesce(F.expr("_words div nullif(source_size, 0)"), F.lit(0)))
        .withColumn("_rest", F.col("_words") - F.col("whole") * F.col("source_size"))
        .drop("_words")
    )
    before = F.sum("_words").over(Window.partitionBy("_source").orderBy("_bucket")) - F.col("_words")
    cut_bucket = (
        buckets.withColumn("_before", before)
        .join(filled.select("_source", "_rest"), "_source")
        .filter((F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_before") + F.col("_words")))
        .select("_source", "_bucket", "_before", "_rest")
    )
    # Only the documents of the one bucket in which a source's rest ends are ordered.
    running = F.sum("size").over(Window.partitionBy("_source").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0))
    cut = (
        keyed.join(cut_bucket, ["_source", "_bucket"])
        .withColumn("_before", F.col("_before") + running - F.col("size"))
        .filter((F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_before") + F.col("size")))
        .select("_source", F.col("_order").alias("_cut"), (F.col("_rest") - F.col("_before")).alias("_part"))
    )
    return filled.join(cut, "_source", "left").drop("_rest")


def mix_sources(
    docs: DataFrame, weights: DataFrame, share: float, max_epochs: float, seed: int = 0, id_col: str = "doc_id"
) -> DataFrame:
    """``docs`` with ``source_size``, ``target``, ``whole``, ``part`` and ``taken``.

    ``docs`` has an id, ``source`` and ``size`` (its words). The mix takes
    ``whole`` copies of a document and then its first ``part`` words:
    ``taken`` words in all. Documents without words take none; rows that
    repeat both id and size share one decision; sources missing from ``weights`` are left
    out. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(id_col, "source", "size").checkpoint()
    plan = mixing_plan(sized, weights, share, max_epochs, seed, id_col).drop("weight")
    order = _order(id_col, seed)
    part = (
        F.when(order < F.col("_cut"), F.col("size")).when(order == F.col("_cut"), F.col("_part")).otherwise(F.lit(0))
    )
    return (
        docs.withColumn("_source", _key(F.col("source")))
        .join(plan, "_source")
        .withColumn("part", part.cast("long"))
        .withColumn("taken", F.col("whole") * F.col("size") + F.col("part"))
        .drop("_source", "_cut", "_part")
    )


def repeated_text(text: Column, size: Column, whole: Column, part: Column) -> Column:
    """The texts that the mix takes from a document, one array entry per copy.

    A copy that is cut short has its first ``part`` words, joined by single blanks.
    """
    words = F.split(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")), f"[{SPACE}]+")
    cut = F.array_join(F.slice(words, F.lit(1), part.cast("int")), " ")
    copies = F.array_repeat(text, (whole + F.when((part == size) & (size > 0), 1).otherwise(0)).cast("int"))
    return F.when((part > 0) & (part < size), F.concat(copies, F.array(cut))).otherwise(copies)
