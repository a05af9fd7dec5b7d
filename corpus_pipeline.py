"""The corpus pipeline: from raw documents to token-id files, in five stages.

Every stage takes (spark, docs, tables folder) and returns a DataFrame, which
``run`` writes as Parquet and hands to the next stage. All but the last keep
the columns of ``documents``. Stages set the session's Arrow batches to ``BATCH_ROWS``
rows, which changes no result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepulse.llm import decontamination, near_dedup, queries, source_mixing, token_files, toxicity
from pricepulse.llm.scratch import scratch_path
from pricepulse.session import ensure_checkpoint_dir
from pricepulse.sources.tables import read_table


#: Rows that Spark hands to Python at once. Texts are long, and the usual 10,000 fill an executor's memory beside its heap.
BATCH_ROWS = 500


def _short_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    _short_batches(spark)
    model = queries.toxicity_model(queries.read_documents(spark, data_dir), read_table(spark, data_dir, "labels"))
    return docs.filter(toxicity.toxicity_score(model) < queries.TOXIC_FROM)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and all documents without an id."""
    _short_batches(spark)
    dropped = near_dedup.near_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not hold half of any benchmark item."""
    _short_batches(spark)
    found = decontamination.contaminated(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated to meet their sources' targets; the last repetition of a source may be cut short."""
    ensure_checkpoint_dir(spark)
    size = source_mixing.word_count(F.col("text")).alias("size")
    sized = docs.select("doc_id", "source", size, F.struct("*").alias("_row"))
    weights = queries.cyclic_weights(docs)
    taken = source_mixing.mix_sources(sized, weights, queries.MIX_SHARE, queries.MAX_EPOCHS)
    texts = source_mixing.repeated_text(F.col("_row.text"), F.col("size"), F.col("whole"), F.col("part"))
    rows = taken.select("_row", F.explode(texts).alias("_text"))
    return rows.select(*(F.col("_text" if c == "text" else f"_row.`{c}`").alias(c) for c in docs.columns))


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token-id files and return what they hold for each document."""
    _short_batches(spark)
    path = scratch_path(spark, "pipeline-token-ids")
    token_files.write_token_files(docs, path, queries.default_tokenizer_json())
    return token_files.read_token_files(spark, path, with_ids=False)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_copies),
    ("benchmark_passages", without_benchmark_passages),
    ("source_mix", mixed),
    ("token_ids", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = queries.read_documents(spark, data_dir)
    path = scratch_path(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
