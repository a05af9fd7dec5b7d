"""Line and passage removal against plain Python versions, on small made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from pricepulse.llm.line_dedup import BLANKS, drop_repeated_lines
from pricepulse.llm.repeated_passages import cut_repeated_passages


def plain_line_dedup(rows, min_chars, min_docs):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))

    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [
            x for x in lines
            if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or doc_id == max(holders[key(x)])
        ]
        out[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_lines_equal_the_plain_version(spark):
    rng = random.Random(3)
    pool = [f"Line {i} " + "xyZ é "[: 1 + i % 6] * (i % 9) for i in range(12)]
    rows = [(i, "\n".join(rng.choice([" ", "", "\t"]) + rng.choice(pool) for _ in range(rng.randint(0, 7)))) for i in range(90)]
    rows += [(90, None), (91, ""), (92, "\n\n"), (93, "\n".join([pool[8]] * 50))] + [(100 + i, pool[7].upper()) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("pos", F.lit("x")).repartition(5)
    for min_chars, min_docs in ((10, 5), (1, 1), (12, 3), (10, 200)):
        found = {r[0]: tuple(r[1:]) for r in drop_repeated_lines(docs, min_chars, min_docs).collect()}
        assert found == plain_line_dedup(rows, min_chars, min_docs), (min_chars, min_docs)


def test_lines_of_odd_tables(spark):
    rows = [(None, "a shared line of text"), (None, "a shared line of text"), (1, "a shared line of text"), (1, "a shared line of text")]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), 5, 2).collect()
    assert [r["n_dropped"] for r in found] == [0] * 4
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_with_one_id_keep_their_own_lines(spark):
    rows = [(1, "shared line of text\nonly here in this one"), (1, "lone line of this row\nshared line of text"), (2, "shared line of text")]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), 5, 2).collect()
    assert sorted((r[0], r["kept_text"]) for r in found) == [(1, "lone line of this row"), (1, "only here in this one"), (2, "shared line of text")]


def plain_cut(rows, size):
    seen = {}
    for _, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - size + 1):
            seen[data[i : i + size]] = seen.get(data[i : i + size], 0) + 1
    out = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        cut = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if seen[data[i : i + size]] > 1:
                cut[i : i + size] = b"\1" * size
        spans = sum(1 for i in range(len(cut)) if cut[i] and not (i and cut[i - 1]))
        out[doc_id] = (len(data), sum(cut), spans, bytes(b for b, c in zip(data, cut) if not c))
    return out


def test_passages_equal_the_plain_version(spark):
    rng = random.Random(5)

    def letters(n, some="abcdefgh é"):
        return "".join(rng.choice(some) for _ in range(n))

    passage, long_text = letters(70), letters(400)
    rows = [(i, letters(rng.randint(0, 60)) + passage[rng.randint(0, 40) :] + letters(rng.randint(0, 60))) for i in range(60)]
    rows += [(100 + i, long_text[: 200 + i] + letters(1 + i % 3) + long_text[200 + i :]) for i in range(20)]
    rows += [(200, None), (201, ""), (202, "a" * 300), (203, "ab" * 90), (204, passage), (205, passage), (206, letters(20) * 4)]
    rows += [(300 + i, letters(80, "ab")) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("rank", F.lit(1)).repartition(5)
    for size in (16, 40, 100):
        found = {r[0]: (*r[1:4], bytes(r[4])) for r in cut_repeated_passages(docs, size).collect()}
        want = plain_cut(rows, size)
        assert found == want, [(k, found[k], want[k]) for k in want if found.get(k) != want[k]][:2]


def test_passages_of_odd_tables(spark):
    text = "one text that stands here more than once"
    rows = [(None, text), (None, text), (None, "short"), (1, "nothing of this occurs anywhere else")]
    found = cut_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 20).collect()
    assert sorted(r["n_removed"] for r in found) == [0, 0, len(text), len(text)]
    assert cut_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
