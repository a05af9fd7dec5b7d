"""Vector clusters and filter interactions against direct versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from itertools import permutations

from pricepulse.llm.centroid_clusters import cluster_vectors
from pricepulse.llm.filter_audit import audit_filters, plain_changes

VECTORS = "vec_id long, embedding array<float>, cluster string"


def direct_clusters(rows, k, rounds, scale, seed):
    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in rows]
    by_hash = sorted((r for r in whole if r[0] is not None), key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in by_hash[:k]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[v for _, v in whole if near(v)[1] == i] for i in range(len(centroids))]
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = [(i, *near(v)[::-1]) for i, v in whole]
    inertia = [sum(d for _, c, d in found if c == i) for i in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {(i, c, d, inertia[c], sum(inertia), digests[c]) for i, c, d in found}


def test_clusters_equal_the_direct_version(spark):
    rng = random.Random(1)
    # Eighths are exact as floats; few values make ties and repeated vectors likely.
    rows = [(i, [rng.randint(-9, 9) / 8 for _ in range(3)]) for i in range(120)] + [(None, [0.5, 0.5, 0.5])]
    odd = [(200, None), (201, [1.0]), (202, [1.0, None, 2.0]), (203, [math.nan, 1.0, 1.0]), (204, [math.inf, 0.0, 0.0])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], VECTORS)
    found = {tuple(r) for r in cluster_vectors(vectors, k=5, rounds=3, dims=3, scale=8).collect()}
    assert found == direct_clusters(rows, 5, 3, 8, 1)


def test_few_and_huge_vectors(spark):
    vectors = spark.createDataFrame([(1, [3e38, -3e38], "x"), (1, [3e38, -3e38], "x"), (2, [0.0, 0.0], "x")], VECTORS)
    found = cluster_vectors(vectors, k=3, dims=2, scale=8).collect()
    assert len(found) == 3 and {r["distance"] for r in found} == {0}
    assert cluster_vectors(vectors.limit(0), dims=2).count() == 0


def direct_audit(docs, labels):
    good, toxic = ({i for i, *marks in labels if marks[k] == 1 and i is not None} for k in (0, 1))
    parts = {}
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        smaller = any((t or "") == text and i is not None and (doc_id is None or i < doc_id) for i, t, _ in docs)
        failures = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": smaller,
        }
        parts.setdefault(lang or "", []).append(({f for f, failed in failures.items() if failed}, doc_id in good, doc_id in toxic))
    out = set()
    for part, rows in parts.items():
        steps, shapley = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                lost, left = [r for r in left if name in r[0]], [r for r in left if name not in r[0]]
                shapley[name] += len(lost)
                failing, alone = sum(name in r[0] for r in rows), sum(r[0] == {name} for r in rows)
                counts = len(left), len(lost), failing - len(lost), alone, sum(r[1] for r in lost), sum(r[2] for r in lost)
                steps.append((name, (part, "".join(order), step, *counts)))
        out |= {(*row, shapley[name]) for name, row in steps}
    return out


def test_audit_equals_the_direct_version(spark):
    rng = random.Random(3)
    texts = [None, "", "A", "é É #", "   "]
    for size in (5, 99, 100, 140):
        for kinds in (3, 10**6):
            texts += [" ".join(rng.choice("aXé") * 2 + str(rng.randrange(kinds)) for _ in range(size)) + rng.choice(["", "|", "\n"]) for _ in range(3)]
    docs = [(i, rng.choice(texts), rng.choice(["en", "fr", None, ""])) for i in range(150)]
    docs += docs[:9] + [(i, text, "de") for i, text, _ in docs[:9]] + [(None, text, "en") for text in texts]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)] + [(4, 1, 0), (None, 1, 1)]
    found = audit_filters(
        spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, lang string, quality int"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == 600 * 4 and set(rows) == direct_audit(docs, labels)


def test_audit_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_swaps_reach_every_order_once():
    for n in range(1, 6):
        order, seen = list(range(n)), [tuple(range(n))]
        for level in plain_changes(n):
            order[level], order[level + 1] = order[level + 1], order[level]
            seen.append(tuple(order))
        assert len(seen) == len(set(seen)) == math.factorial(n)
