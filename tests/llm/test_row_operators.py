"""Exact duplicates, shards, mixing, token files and toxicity on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricepulse.llm import token_files, toxicity
from pricepulse.llm.exact_dedup import exact_duplicates
from pricepulse.llm.queries import default_tokenizer_json
from pricepulse.llm.sharding import assign_shards, permute, row_at
from pricepulse.llm.source_mixing import mix_sources, repeated_text, word_count
from pricepulse.llm.token_files import read_token_files, write_token_files

SCHEMA = "doc_id long, text string"


def test_exact_duplicates(spark):
    rows = [(1, "a"), (2, "a"), (3, None), (4, ""), (5, "A"), (None, "a"), (5, "A")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA + ", keep_id int")
    found = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(docs, keep_largest=True).collect()}
    assert found == {(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False), (3, 4, 2, False), (4, 4, 2, True), (5, 5, 2, True)}
    assert exact_duplicates(docs).filter("doc_id = 1").first()["text_sha256"] == hashlib.sha256(b"a").hexdigest()
    assert exact_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("largest", [True, False])
def test_exact_duplicates_equal_direct_grouping(spark, largest):
    # Made-up rows: one text fills a third of the table, others repeat now and then, some rows have no id.
    rows = [(None if i % 97 == 0 else (i * 7919) % 3001, "hot" if i % 3 == 0 else f"text {i % 700}") for i in range(2000)]
    copies = {}
    for doc_id, text in rows:
        copies.setdefault(text, []).append(doc_id)
    want = []
    for doc_id, text in rows:
        keep = (max if largest else min)((i for i in copies[text] if i is not None), default=None)
        want.append((doc_id, keep, len(copies[text]), doc_id == keep, hashlib.sha256(text.encode()).hexdigest()))
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(7), keep_largest=largest)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))


def test_shards(spark):
    for n in (1, 2, 5, 64, 1000):
        places = permute(np.arange(n), n, 3)
        assert sorted(places.tolist()) == list(range(n))
        assert permute(places, n, 3, inverse=True).tolist() == list(range(n))
    docs = spark.createDataFrame([(None if i % 50 == 0 else i, "x") for i in range(203)], "doc_id long, shard string").drop("shard")
    found = assign_shards(docs, 7, 3).collect()
    slots = {}
    for r in found:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert row_at(r["shard"], r["slot"], 203, 7, 3) == r["row_number"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and {len(s) for s in slots.values()} == {29}
    assert assign_shards(docs.limit(0), 7).count() == 0


def test_mix_meets_targets(spark):
    rows = [(i, ["a", "b", None][i % 3 if i < 90 else 0], " w" * (1 + i % 17)) for i in range(300)] + [(999, "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", word_count(F.col("text")))
    weights = spark.createDataFrame([("a", 1), ("b", 3), (None, 2)], "source string, weight int")
    found = mix_sources(docs, weights, 1.5, 2.0).collect()
    total = sum(r["size"] for r in found)
    by_source = {}
    for r in found:
        assert r["taken"] <= 2 * r["size"]
        by_source.setdefault(r["source"], [0, r["target"], r["source_size"]])[0] += r["taken"]
    for taken, target, size in by_source.values():
        assert abs(taken - target) <= 1 and target <= 2 * size
    assert sum(t for _, t, _ in by_source.values()) == pytest.approx(1.5 * total)
    texts = mix_sources(docs, weights, 1.5, 2.0).select(
        "taken", F.explode(repeated_text(F.col("text"), F.col("size"), F.col("whole"), F.col("part"))).alias("t")
    )
    assert texts.agg(F.sum(word_count(F.col("t")))).first()[0] == sum(r["taken"] for r in found)
    assert mix_sources(docs.limit(0), weights, 1.5, 2.0).count() == 0


def test_mix_with_repeated_and_missing_ids(spark):
    # Made-up rows: every id stands for a long and a short document, and 40 rows have no id.
    rows = [(i // 2, "a", 100 if i % 2 else 3) for i in range(60)] + [(None, "b", 1 + i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = spark.createDataFrame([("a", 1), ("b", 1)], "source string, weight int")
    for seed in range(3):
        found = mix_sources(docs, weights, 0.7, 2.0, seed).collect()
        assert len(found) == len(rows) and all(r["part"] <= r["size"] for r in found)
        for source in "ab":
            chosen = [r for r in found if r["source"] == source]
            assert sum(r["taken"] for r in chosen) == pytest.approx(chosen[0]["target"], abs=1)


def test_token_files_round_trip(spark, scratch_dir):
    library = Tokenizer.from_str(default_tokenizer_json())
    texts = ["", None, "plain words, and  more   words.\n \n x", "é漢 naïve — it's", "word " * 4000, " ", "a"]
    rows = [(10 - i, t) for i, t in enumerate(texts)] + [(None, "no id"), (3, "same id")]
    write_token_files(spark.createDataFrame(rows, SCHEMA), f"{scratch_dir}/t", default_tokenizer_json())
    found = sorted((r["doc_id"] or 0, np.frombuffer(r["ids"], "<u4").tolist()) for r in read_token_files(spark, f"{scratch_dir}/t").collect())
    want = sorted((i or 0, library.encode(t or "", add_special_tokens=False).ids + [0]) for i, t in rows)
    assert found == want
    write_token_files(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/e", default_tokenizer_json())
    assert read_token_files(spark, f"{scratch_dir}/e").count() == 0 and os.path.isdir(f"{scratch_dir}/e")


def test_blocks_decode_alike_in_groups_of_any_size(monkeypatch):
    ranked = np.arange(5000, dtype=np.uint32)[::-1].copy()
    docs = []
    for doc_id, ranks in ((None, [4999]), (1, [7, 300, 255, 256, 1, 2, 3, 4, 5]), (2, [0]), (3, list(range(200, 900)))):
        wide = np.array(ranks) > 255
        data = b"".join(r.to_bytes(2 if r > 255 else 1, "little") for r in ranks)
        docs.append((doc_id, len(ranks), np.packbits(wide, bitorder="little").tobytes(), data, ranks))
    block = token_files._pack([d[:4] for d in docs], 2)
    for size in (1, 10, 2**20):
        monkeypatch.setattr(token_files, "DECODED_IDS", size)
        groups = list(token_files.decode_block(block, ranked))
        assert [i for ids, _, _ in groups for i in ids] == [d[0] for d in docs]
        assert np.concatenate([g[2] for g in groups]).tolist() == [4999 - r for d in docs for r in d[4]]


def test_toxicity_grammar_and_fit(spark):
    # The insult is a nonsense word made up for this test.
    model = toxicity.Model({"blorp$": 4.0})
    plain = model.clause_weight("a blorp there")
    assert model.clause_weight("you blorp") == plain * toxicity.TARGETED
    assert model.clause_weight("this is not a blorp") == plain * toxicity.NEGATED
    assert model.clause_weight("somebody said a blorp") == plain * toxicity.REPORTED
    assert model.clause_weight("nothing here") == 0
    rows = [(i, f"text {i} with {'blorp' if i % 5 == 0 else 'calm'} words", int(i % 5 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA + ", toxic int")
    fitted = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    docs = spark.createDataFrame([(1, "such a blorp!"), (2, "calm words"), (3, None), (4, "")], SCHEMA)
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity_score(fitted)).collect()}
    assert scores[1] > 0.7 > 0.3 > scores[2] == scores[3] == scores[4]


def test_toxicity_of_words_beside_any_punctuation(spark):
    # The insults are nonsense words made up for this test.
    model = toxicity.Model({"blorp$": 4.0, "éblor*": 4.0, "won't$": 4.0})
    texts = ["“blorp”", "¡blorp!", "l’blorp", "a\u00a0blorp", "«BLORP»", "ÉBLORPE", "a won't", "‘kill’", "Töten…", "TÖTEN", "calm “words”"]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    scores = [r[0] for r in docs.orderBy("doc_id").select(toxicity.toxicity_score(model)).collect()]
    assert scores == [model.score(math.log1p(model.clause_weight(t.lower()))) for t in texts]
    assert min(scores[:-1]) > scores[-1] == model.score(0.0)
