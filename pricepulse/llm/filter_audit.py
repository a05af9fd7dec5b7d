"""How text filters overlap: what each removes at every place in every order.

Spark reduces the documents to counts of failure masks, one bit per filter, for
each part of the table. A part's counts, at most one per mask, then form a
decision diagram: a node asks one filter, its two branches hold the documents
that pass and fail, equal branches are stored once, and every node carries the
counts below it. Swapping two neighbouring levels gives the diagram of another
order, so all orders follow from one diagram by single swaps. In each of them
the path on which every filter is passed shows what the steps remove and keep.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepulse.llm.fingerprints import slices, text_bytes, word_ranges

MARKUP = np.zeros(256, bool)
MARKUP[list(b"#$%&*|")] = True
COUNTS = ("n", "good", "toxic")
STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)
Weight = tuple[int, int, int]


def text_failures(texts: pa.Array) -> np.ndarray:
    """One bit each for texts that are short, repetitive, largely in capitals, or hold marks of markup.

    Distinct words are counted by 64-bit fingerprints of their bytes.
    """
    data, bounds = text_bytes(texts)
    ranges, starts, ends, words = word_ranges(texts, fold_case=False)
    hashes, edges = ranges.of(starts, ends), words.tolist()
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(edges, edges[1:])], np.int64)

    def held(found: np.ndarray) -> np.ndarray:
        before = np.concatenate([[0], np.cumsum(found)])
        return before[bounds[1:]] - before[bounds[:-1]]

    sizes, points = np.diff(words), held((data & 0xC0) != 0x80)
    capitals = held((data >= ord("A")) & (data <= ord("Z")))
    failures = [sizes < 100, distinct * 100 < sizes * 80, capitals * 100 > points * 10, held(MARKUP[data]) > 0]
    return sum(failed.astype(np.int32) << i for i, failed in enumerate(failures))


def failure_mask(text_col: str) -> Column:
    """``text_failures`` of a text column."""

    @F.arrow_udf("int")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, np.int32), *(text_failures(texts[rows]) for rows in slices(texts))]))

    return mask(F.col(text_col))


def mask_counts(docs: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """(``part``, ``mask``, ``n``, ``good``, ``toxic``): documents by the filters they fail.

    Bits 0 to 3 are ``text_failures``; bit 4 marks a text that a smaller id has too.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").alias("_id"),
        F.coalesce(part_col, F.lit("")).alias("part"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("_text"),
        # Rows without an id match no label and are spread by their text.
        F.when(F.col("doc_id").isNull(), F.xxhash64(text)).otherwise(0).alias("_spread"),
        failure_mask("text").alias("mask"),
    )
    marks = labels.groupBy(F.col("doc_id").alias("_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    marked = rows.join(marks.withColumn("_spread", F.lit(0).cast("long")), ["_id", "_spread"], "left").fillna(0, ["good", "toxic"])
    cells = marked.groupBy("_text", "_id", "mask", "good", "toxic", "part").agg(F.count(F.lit(1)).alias("n"))
    # All rows of one id and text share mask and labels; only their parts can differ.
    by_id = cells.groupBy("_text", "_id", "mask", "good", "toxic").agg(F.collect_list(F.struct("part", "n")).alias("parts"))
    order = F.struct(F.col("_id").isNull(), "_id")
    first = by_id.groupBy("_text").agg(F.min_by(F.struct("mask", "good", "toxic", "parts"), order).alias("first"))
    first = first.select("first.*").select("mask", "good", "toxic", F.inline("parts"))
    # All rows count as copies at first; those of the smallest id are then moved to the mask without that bit.
    moves = F.array(*(F.struct((F.col("mask") + bit).alias("mask"), (F.col("n") * sign).alias("n")) for bit, sign in ((16, -1), (0, 1))))
    moved = first.select("part", "good", "toxic", F.inline(moves))
    signed = cells.select("part", (F.col("mask") + 16).alias("mask"), "good", "toxic", "n").unionByName(moved)
    sums = (F.sum(F.col("n") * (F.lit(1) if c == "n" else F.col(c))).alias(f"_{c}") for c in COUNTS)
    return signed.groupBy("part", "mask").agg(*sums).toDF("part", "mask", *COUNTS)


class Diagram:
    """A decision diagram over failure masks whose nodes carry the counts below them."""

    def __init__(self, counts: dict[int, Weight], variables: int):
        self.children: list[tuple[int, int]] = []
        self.weights: list[Weight] = []
        self.known: dict[tuple, int] = {}
        nodes = [self._leaf(counts.get(mask, (0, 0, 0))) for mask in range(2**variables)]
        while len(nodes) > 1:  # the last variable's bit is the highest, so it joins the two halves last
            nodes = [self._node(passed, failed) for passed, failed in zip(nodes[::2], nodes[1::2])]
        self.root = nodes[0]
        self.order = list(range(variables))[::-1]

    def _add(self, key: tuple, children: tuple[int, int], weight: Weight) -> int:
        if key not in self.known:
            self.known[key] = len(self.weights)
            self.children.append(children)
            self.weights.append(weight)
        return self.known[key]

    def _leaf(self, weight: Weight) -> int:
        return self._add(("leaf", *weight), (-1, -1), weight)

    def _node(self, passed: int, failed: int) -> int:
        both = zip(self.weights[passed], self.weights[failed])
        return self._add((passed, failed), (passed, failed), tuple(a + b for a, b in both))

    def swap(self, level: int) -> None:
        """Exchange the variables of a level and the next one."""

        def moved(node: int, depth: int) -> int:
            passed, failed = self.children[node]
            if depth < level:
                return self._node(moved(passed, depth + 1), moved(failed, depth + 1))
            (neither, second), (first, both) = self.children[passed], self.children[failed]
            return self._node(self._node(neither, first), self._node(second, both))

        self.root = moved(self.root, 0)
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, Weight, Weight]]:
        """(variable, kept, removed) down the path on which everything is passed."""
        node = self.root
        for variable in self.order:
            node, failed = self.children[node]
            yield variable, self.weights[node], self.weights[failed]


def plain_changes(n: int) -> Iterator[int]:
    """Levels to swap with the next one, one after the other, to see every order of n variables once."""
    if n < 2:
        return
    down, up = range(n - 2, -1, -1), range(n - 1)
    yield from down
    for i, change in enumerate(plain_changes(n - 1)):
        yield change + (i + 1) % 2
        yield from down if i % 2 else up


def order_steps(counts: dict[int, Weight], names: str) -> list[tuple]:
    """(order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley) for every order and step."""
    diagram = Diagram(counts, len(names))
    orders = [(list(diagram.order), list(diagram.steps()))]
    for level in plain_changes(len(names)):
        diagram.swap(level)
        orders.append((list(diagram.order), list(diagram.steps())))
    failing, alone, total = {}, {}, dict.fromkeys(range(len(names)), 0)
    for _, steps in orders:
        failing[steps[0][0]] = steps[0][2][0]  # the first filter meets all that fail it
        alone[steps[-1][0]] = steps[-1][2][0]  # the last one only those that pass the others
        for variable, _, removed in steps:
            total[variable] += removed[0]
    return [
        ("".join(names[v] for v in order), i, kept[0], lost[0], failing[v] - lost[0], alone[v], lost[1], lost[2], total[v])
        for order, steps in orders
        for i, (v, kept, lost) in enumerate(steps, 1)
    ]


def audit_filters(docs: DataFrame, labels: DataFrame, names: str = "ABCDE", part_col: str = "lang") -> DataFrame:
    """What every filter keeps, removes and adds to the others, per part, order of the filters and step.

    The filters, in the order of ``names``: under 100 words; under 80% distinct
    words; over 10% capitals A-Z; any of ``#$%&*|``; the same text as a document
    with a smaller id. ``redundant`` documents fail the step's filter but were
    removed before it, ``unique_fails`` fail no other filter, and ``shapley``
    adds up what the filter removes over all orders.

    A null text counts as empty, a null part as an empty string. An id's largest
    labels count where it has several. Rows that repeat an id and its text are
    no copies of each other; rows without an id come after all others and match
    no label. An empty table gives an empty result; other columns are ignored.
    """

    def run(cells: pd.DataFrame) -> pd.DataFrame:
        counts = {int(mask): tuple(map(int, weight)) for mask, *weight in cells[["mask", *COUNTS]].itertuples(index=False)}
        found = pd.DataFrame(order_steps(counts, names), columns=[c.split()[0] for c in STEPS.split(", ")][1:])
        found.insert(0, "part", cells["part"].iloc[0])
        return found

    return mask_counts(docs, labels, part_col).groupBy("part").applyInPandas(run, STEPS)
