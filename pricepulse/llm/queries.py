"""The corpus operators applied to the whole tables of a folder."""

from __future__ import annotations

import os

import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepulse.llm import (
    bpe_automaton,
    centroid_clusters,
    decontamination,
    exact_dedup,
    filter_audit,
    line_dedup,
    near_dedup,
    repeated_passages,
    sharding,
    source_mixing,
    token_files,
    toxicity,
    unigram_counts,
)
from pricepulse.llm.row_numbers import row_numbers, running_totals
from pricepulse.llm.scratch import scratch_path
from pricepulse.sources.tables import read_table

SHARDS = 40
SHUFFLE_SEED = 17
MIX_SHARE = 1.5
MAX_EPOCHS = 2.0
SOURCE_WEIGHTS = (3, 1, 2)
TOXIC_FROM = 0.7


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def default_tokenizer_json() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical texts; the row with the largest id stays."""
    return exact_dedup.exact_duplicates(read_documents(spark, data_dir), keep_largest=True)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot in a reproducible shuffle over 40 shards."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(rows, SHARDS, SHUFFLE_SEED).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def cyclic_weights(sized: DataFrame) -> DataFrame:
    """One weight per source: 3, 1 and 2 in turn by name, null last."""
    ranked = row_numbers(sized.select("source").distinct(), [F.col("source").asc_nulls_last()], "_rank")
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), F.pmod("_rank", F.lit(len(SOURCE_WEIGHTS))).cast("int") + 1)
    return ranked.select("source", weight.alias("weight"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes."""
    sized = read_documents(spark, data_dir).select(
        "doc_id", "source", source_mixing.word_count(F.col("text")).alias("size")
    )
    sized = sized.checkpoint()
    mixed = source_mixing.mix_sources(sized, cyclic_weights(sized), MIX_SHARE, MAX_EPOCHS)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "whole", "part")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and report what the files hold."""
    path = scratch_path(spark, "token-ids")
    token_files.write_token_files(read_documents(spark, data_dir), path, default_tokenizer_json())
    rows = token_files.read_token_files(spark, path, with_ids=False)
    placed = running_totals(
        rows, [F.col("doc_id").asc_nulls_first(), F.col("n_tokens"), F.col("ids_crc32")], F.col("n_tokens"), "start"
    )
    return placed.select("doc_id", "start", "n_tokens", "ids_crc32")


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of 40 characters or more in at least 5 documents stay only in the one with the largest id."""
    return line_dedup.drop_repeated_lines(read_documents(spark, data_dir), min_chars=40, min_docs=5).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every 400-byte string that occurs more than once from all documents."""
    return repeated_passages.cut_repeated_passages(read_documents(spark, data_dir), threshold=400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 75% the same; the smallest id stays."""
    return near_dedup.near_duplicates(read_documents(spark, data_dir), width=5, similarity=0.75)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item's words in runs of five or more, or all of a shorter one."""
    return decontamination.contaminated(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def held_out() -> Column:
    """Whether a document is kept away from the toxicity labels that a model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A model fitted on the labelled documents that are not held out."""
    return toxicity.fit(docs, labels.filter(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model that has seen two thirds of the labels."""
    docs = read_documents(spark, data_dir)
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def piece_vocabulary() -> list[tuple[str, float]]:
    """The pieces of the 32k vocabulary in the folder that TOKENIZER_DIR names, scored by their order."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    usual = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return unigram_counts.ranked_vocabulary(
        [model.id_to_piece(i) for i in usual], [model.id_to_piece(i) for i in ids if model.is_byte(i)]
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pieces every document takes in the best split by the 32k vocabulary's order.

    The vocabulary comes from a BPE model without piece probabilities. Scores
    made up from its order stand in for them, so the counts are near those of
    the model's own tokenizer, mostly a few percent higher, but not equal.
    """
    return unigram_counts.count_pieces(read_documents(spark, data_dir), piece_vocabulary())


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable embeddings in 16 clusters after three moves of their centroids."""
    return centroid_clusters.cluster_vectors(read_table(spark, data_dir, "embeddings"), k=16, rounds=3)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes from every language, in all 120 orders."""
    return filter_audit.audit_filters(read_documents(spark, data_dir), read_table(spark, data_dir, "labels"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    coded = bpe_automaton.encode_and_decode(read_documents(spark, data_dir), default_tokenizer_json())
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
