"""Exact deduplication by merging sorted runs of text digests in a tree.

Every row is reduced to its digest, and rows are dealt into ``RUNS`` runs. A run
lists each of its texts once, in order of digest, with one identifier and a
count. In each round every ``FAN_IN`` neighbouring runs are sent to the first of
them and merged in order, until one run is left. Its answers then go back down to
the runs that hold each text, and from there to the rows.

All runs are cut into slices by the first bytes of the digest, so a merge is
spread over the cluster however few runs are left. A text that fills a third of
the table has one entry per run from the start, and its rows are answered run by
run, so no task ever gathers its copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUNS = 64
FAN_IN = 8
SLICE_BYTES = 2
_TEXT = ["_digest", "_check"]


def _digested(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("_id"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("_digest"),
        F.xxhash64(text).alias("_check"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(RUNS)).alias("_run"),
    )


def _merged(entries: DataFrame, best: Column, size: Column) -> DataFrame:
    """One entry per run and text. An entry's identifier is a struct, which Spark
    aggregates by sorting on the keys and passing through them once."""
    return entries.groupBy("_slice", "_run", *_TEXT).agg(best.alias("_best"), size.alias("group_size"))


def digest_runs(digests: DataFrame, keep_largest: bool = False) -> DataFrame:
    """The first runs: per run and text the identifier to keep (``_best``) and ``group_size``."""
    has_id = F.col("_id").isNotNull() if keep_largest else F.col("_id").isNull()
    identifier = F.struct(has_id.alias("rank"), F.col("_id").alias("id"))
    sliced = digests.withColumn("_slice", F.substring("_digest", 1, SLICE_BYTES))
    return _merged(sliced, (F.max if keep_largest else F.min)(identifier), F.count(F.lit(1)))


def merge_runs(runs: DataFrame, keep_largest: bool = False) -> DataFrame:
    """The one run that is left after all rounds: a row per distinct text.

    Two texts count as equal only when the SHA-256 digest and a second,
    independent 64-bit hash agree, which every merge verifies.
    """
    best = (F.max if keep_largest else F.min)("_best")
    left = RUNS
    while left > 1:
        left = -(-left // FAN_IN)
        sent = runs.withColumn("_run", F.floor(F.col("_run") / FAN_IN)).repartition("_slice", "_run")
        runs = _merged(sent, best, F.sum("group_size"))
    return runs.drop("_slice", "_run")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_largest: bool = False
) -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the smallest id stays, or the largest with
    ``keep_largest``. A null text equals an empty one. Rows without an id stay
    only where no copy has one. Rows that repeat both id and text are the same
    document and get the same answer. An empty table gives an empty result;
    other columns are ignored.
    """
    digests = _digested(docs, id_col, text_col)
    runs = digest_runs(digests, keep_largest)
    answers = runs.select("_run", *_TEXT).join(merge_runs(runs, keep_largest), _TEXT)
    keep_id = F.col("_best.id")
    return digests.join(answers, ["_run", *_TEXT]).select(
        F.col("_id").alias(id_col),
        keep_id.alias("keep_id"),
        "group_size",
        F.col("_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"),
    )
