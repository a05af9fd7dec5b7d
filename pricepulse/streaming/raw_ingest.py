"""Streaming ingest of CSV extract files into the raw sales table.

Extract files land in a folder as tables of their lines (``line_id,
file_name, line_no, line``), in any number of parts. A Structured Streaming file
source picks them up; every micro-batch is parsed with the same header-bound
parser as the batch loader, and its results go to three outputs under the
raw folder, each in the batch's own ``batch_id=<n>`` folder:

- ``sales``: the good rows with ``source_file`` and ``source_line``;
- ``quarantine``: lines set aside, with the reason;
- ``lines``: the new lines as they landed.

Exactly once: the source's offset log fixes the files of each batch before
it runs, and a batch overwrites its own folders, so a batch that is run
again after a failure replaces what its first attempt wrote. A line that an
earlier batch took in adds nothing; the check reads only folders of lower
batch ids, so it gives the same answer on a rerun. Lines that land before
their file's header wait in ``lines`` and are parsed by the batch that brings it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricepulse.schema import RAW_SCHEMA
from pricepulse.sources import csv_extracts

LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("source_line", T.LongType()),
    T.StructField("reason", T.StringType()), T.StructField("line", T.StringType()),
])
LANDED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType()),
])
LOADED_SCHEMA = T.StructType([
    *RAW_SCHEMA.fields, T.StructField("source_file", T.StringType()), T.StructField("source_line", T.LongType()),
])


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A batch-folder output, or an empty table of ``schema`` plus
    ``batch_id`` before the first batch has written it."""
    try:
        return spark.read.option("basePath", path).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))
        raise


def ingest_batch(batch: DataFrame, batch_id: int, raw_dir: str) -> None:
    """Take in one micro-batch of landed lines and parse all that have a header now."""
    spark, key, folder = batch.sparkSession, ["file_name", "line_no"], f"batch_id={batch_id}"
    earlier = _read_or_empty(spark, f"{raw_dir}/lines", LANDED_SCHEMA).filter(F.col("batch_id") < batch_id)
    earlier = earlier.drop("batch_id")
    new = batch.dropDuplicates(key).join(earlier.select(*key), key, "left_anti")
    new.select(*earlier.columns).write.mode("overwrite").parquet(f"{raw_dir}/lines/{folder}")
    new = spark.read.schema(LANDED_SCHEMA).parquet(f"{raw_dir}/lines/{folder}")
    is_header = F.col("line_no") == 0
    waiting = earlier.join(new.filter(is_header).select("file_name"), "file_name", "left_semi")
    known = earlier.filter(is_header).join(new.select("file_name").distinct(), "file_name", "left_semi")
    headed = known.unionByName(new.filter(is_header)).select("file_name")
    ready = new.join(headed, "file_name", "left_semi").unionByName(waiting).unionByName(known)
    good, bad = csv_extracts.load_raw_sales(ready)
    good.write.mode("overwrite").parquet(f"{raw_dir}/sales/{folder}")
    bad.write.mode("overwrite").parquet(f"{raw_dir}/quarantine/{folder}")


def start_ingest(
    spark: SparkSession,
    landing: str,
    raw_dir: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream over ``landing`` (a path or glob of landed
    line tables). With ``available_now`` it takes in what has landed, in
    batches of ``files_per_batch`` landed files, and stops."""
    stream = (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, raw_dir))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw sales table the stream has built: every good row once."""
    return _read_or_empty(spark, f"{raw_dir}/sales", LOADED_SCHEMA).select(*csv_extracts.LOADED_COLUMNS)


def read_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lines the stream set aside, with file, line number and reason; lines
    whose header has not landed yet are among them as ``no_header``."""
    landed = _read_or_empty(spark, f"{raw_dir}/lines", LANDED_SCHEMA).drop("batch_id")
    headed = landed.filter("line_no = 0").select("file_name")
    _, waiting = csv_extracts.load_raw_sales(landed.join(headed, "file_name", "left_anti"))
    return _read_or_empty(spark, f"{raw_dir}/quarantine", QUARANTINE_SCHEMA).drop("batch_id").unionByName(waiting)
