"""The corpus pipeline from end to end on a small made-up corpus with odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from pricepulse.sources.tables import read_table, table_path


def _corpus(spark, folder):
    rng = random.Random(1)
    words = [f"word{i}" for i in range(400)]
    texts = {i: " ".join(rng.choice(words) for _ in range(40)) for i in range(160)}
    item = " ".join(f"question{i}" for i in range(20))
    # The insult is a nonsense word made up for this test.
    toxic = {i: texts[i] + " you blorp, you blorp" for i in range(20)}
    rows = {**texts, **toxic, 160: None, 161: "", 162: texts[30] + " end", 163: texts[30], 164: texts[31] + " " + item}
    docs = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or "")) for i, t in rows.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(table_path(folder, "documents"))
    labels = [(i, 1, int(i < 20)) for i in range(160)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(table_path(folder, "labels"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(table_path(folder, "benchmark"))


def test_stages_take_out_what_they_should(spark, scratch_dir):
    _corpus(spark, scratch_dir)
    docs = read_table(spark, scratch_dir, "documents")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        assert docs.columns == columns
        kept[name] = {r[0] for r in docs.select("doc_id").collect()}
    assert kept["toxicity"] == set(range(20, 165))
    assert kept["toxicity"] - kept["near_duplicates"] == {162, 163}
    assert kept["near_duplicates"] - kept["benchmark_passages"] == {164}


def test_the_run_gives_ids_of_every_kept_document(spark, scratch_dir):
    _corpus(spark, scratch_dir)
    found = corpus_pipeline.run(spark, scratch_dir)
    ids = {r[0] for r in found.select("doc_id").collect()}
    assert ids and not ids & {*range(20), 162, 163, 164}
    assert found.filter(F.col("n_tokens") < 1).count() == 0
