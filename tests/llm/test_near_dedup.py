"""Near-duplicate groups against a comparison of all pairs, on small made-up texts."""

from __future__ import annotations

import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from pricepulse.llm import near_dedup


def shingle_set(text, width=5):
    found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not found:
        return frozenset()
    return frozenset(tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1)))


def plain_groups(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: (len(sets[i]), root(i)) for i in ids}


def made_up_rows():
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for family in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(5, 120))]
        for _ in range(3 + 4 * (family == 0) * 10):
            words = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 30))):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append(" ".join(words).upper() if rng.random() < 0.2 else "\t".join(words))
    rows += [None, "", "  \n", "one", "One ", "two words", "one two three four", rows[0], rows[0], "x " * 3000]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("small, block", [(16, 500), (2, 7)])
def test_groups_equal_all_pairs(spark, monkeypatch, small, block):
    monkeypatch.setattr(near_dedup, "SMALL", small)
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, node long").repartition(3)
    found = near_dedup.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == plain_groups(rows)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found) and len(found) == len(rows)


def test_empty_table(spark):
    assert near_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_hashing_many_texts_takes_little_memory():
    texts = pa.array([" ".join(f"w{k * i % 997}" for k in range(700)) for i in range(1_000)])
    tracemalloc.start()
    hashes, bounds = near_dedup.distinct_shingles(texts, 5)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 50e6  # for 3 MB of texts
    for i in (0, 1, 500, 999):
        alone, _ = near_dedup.distinct_shingles(texts.slice(i, 1), 5)
        assert hashes[bounds[i] : bounds[i + 1]].tolist() == alone.tolist()
        assert len(alone) == len(shingle_set(texts[i].as_py()))
