"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexicon turns words into symbols: insults with weights learned from labelled
documents, and short lists of threats, targets, negations and reporting verbs.
Three transducers read the symbols of a clause one after the other. The first
marks what a negation covers, the second what somebody else is said to have
said, the third attaches a target to an insult or threat. The marks scale the
weight of each match, and a logistic curve fitted to the labels turns a
document's clause weights into a score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Function words of the grammar, in English, German, French and Spanish.
THREATS = "kill hurt destroy beat burn töten umbringen tuer frapper matar golpear"
TARGETS = "you your u he she they them him her du ihr sie dich euch tu vous toi te usted ustedes tú"
NEGATIONS = "not no never isn't aren't don't nicht kein keine nie pas jamais nunca"
REPORTS = "said says called calls wrote told quoted sagte nannte dit appelé dijo llamó"
THREAT_WEIGHT = 3.0
NEGATED, REPORTED, TARGETED = 0.4, 0.5, 1.5
NEGATION_REACH = 3

CLAUSE_END = re.compile(r"[.!?;\n]+")
WORD = re.compile(r"[^\W\d_]+(?:'t)?")
PREFIXES = (4, 5, 6)
#: Labelled documents, toxic and other, that the lexicon and the curve are fitted on.
FIT_TOXIC, FIT_CLEAN = 2000, 8000
#: What an entry of the lexicon needs: toxic documents that hold it, as a share and a number, and log-odds.
MIN_SUPPORT, MIN_DOCUMENTS, MIN_LOG_ODDS, LEXICON_SIZE = 0.05, 4, 4.2, 2000

State = tuple[int, ...]


class Transducer:
    """Arcs (state, symbol kind) -> (state, factor); a missing arc uses ``other``, then stays with factor 1."""

    def __init__(self, arcs: dict[tuple[int, str], tuple[int, float]], other: dict[int, int] | None = None):
        self.arcs, self.other = arcs, other or {}

    def step(self, state: int, kind: str) -> tuple[int, float]:
        return self.arcs.get((state, kind)) or (self.other.get(state, state), 1.0)


def _hits(states: dict[int, float]) -> dict[tuple[int, str], tuple[int, float]]:
    return {(state, kind): (state, factor) for state, factor in states.items() for kind in ("insult", "threat")}


#: After a negation, the next few words are negated; each one brings the state closer to 0.
NEGATION = Transducer(
    {(k, "not"): (NEGATION_REACH, 1.0) for k in range(NEGATION_REACH + 1)}
    | {(k, kind): (k - 1, NEGATED) for k in range(1, NEGATION_REACH + 1) for kind in ("insult", "threat")},
    {k: k - 1 for k in range(1, NEGATION_REACH + 1)},
)
REPORT = Transducer({(0, "report"): (1, 1.0)} | _hits({1: REPORTED}))
TARGET = Transducer({(0, "target"): (1, 1.0)} | _hits({1: TARGETED}))
GRAMMAR = (NEGATION, REPORT, TARGET)


@dataclass(frozen=True)
class Model:
    """Insult weights by word (``word$``) or word start (``wor*``), and the curve's slope and offset."""

    insults: dict[str, float]
    slope: float = 1.0
    offset: float = -3.0
    kinds: dict[str, str] = field(
        default_factory=lambda: {
            word: kind
            for kind, words in (("threat", THREATS), ("target", TARGETS), ("not", NEGATIONS), ("report", REPORTS))
            for word in words.split()
        }
    )

    @cached_property
    def heads(self) -> set[str]:
        """The first letters of every word that can have a weight, as many as the shortest word start has."""
        threats = (word for word, kind in self.kinds.items() if kind == "threat")
        return {entry[: PREFIXES[0]] for entry in (*(insult[:-1] for insult in self.insults), *threats)}

    def symbol(self, word: str) -> tuple[str, float]:
        """The kind and weight of a lower-case word."""
        weight = max((self.insults.get(f, 0.0) for f in features(word)), default=0.0)
        if weight:
            return "insult", weight
        kind = self.kinds.get(word, "word")
        return kind, THREAT_WEIGHT * (kind == "threat")

    def clause_weight(self, clause: str) -> float:
        """The weight of all insults and threats in a lower-case clause, each scaled by the composed transducers."""
        states, total = [0] * len(GRAMMAR), 0.0
        for word in WORD.findall(clause):
            kind, weight = self.symbol(word)
            for k, part in enumerate(GRAMMAR):
                states[k], factor = part.step(states[k], kind)
                weight *= factor
            total += weight
        return total

    def text_weight(self, text: str) -> float:
        text = text.lower()
        if not any(self.symbol(word)[1] for word in WORD.findall(text) if word[: PREFIXES[0]] in self.heads):
            return 0.0
        return math.log1p(sum(self.clause_weight(clause) for clause in CLAUSE_END.split(text)))

    def score(self, weight: float) -> float:
        return 1.0 / (1.0 + math.exp(-(self.slope * weight + self.offset)))


def features(word: str) -> list[str]:
    return [word + "$"] + [word[:k] + "*" for k in PREFIXES if len(word) >= k]


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents of the partition each feature occurs."""
    counts: dict[str, list[int]] = {}
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for feature in {f for word in set(WORD.findall((text or "").lower())) for f in features(word)}:
                counts.setdefault(feature, [0, 0])[toxic] += 1
    clean, toxic = zip(*counts.values()) if counts else ((), ())
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.string()), pa.array(clean, pa.int64()), pa.array(toxic, pa.int64())],
        ["feature", "clean", "toxic"],
    )


def _fit_curve(weights: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, slightly regularised, by Newton's method. Classes weigh the same."""
    x = np.column_stack([weights, np.ones(len(weights))])
    share = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        gradient = x.T @ (share * (labels - p)) - 1e-3 * beta * [1, 0]
        hessian = (x * (share * p * (1 - p))[:, None]).T @ x + np.diag([1e-3, 1e-9])
        step = np.linalg.solve(hessian, gradient)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def _lexicon(sample: DataFrame) -> dict[str, float]:
    """Features that mark toxic documents, with their log-odds."""
    used = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = used.get(1, 0), used.get(0, 0)
    odds: Column = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    found = (
        sample.select("text", "toxic")
        .mapInArrow(_feature_counts, "feature string, clean long, toxic long")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter(F.col("toxic") >= max(MIN_DOCUMENTS, MIN_SUPPORT * toxic))
        .withColumn("weight", odds)
        .filter(F.col("weight") >= MIN_LOG_ODDS)
        .orderBy(F.desc("weight"), "feature")
        .limit(LEXICON_SIZE)
        .collect()
    )
    return {r["feature"]: r["weight"] for r in found}


def _weights(sample: DataFrame, model: Model) -> Column:
    @F.udf("double", useArrow=True)
    def weigh(text: str | None) -> float:
        return model.text_weight(text or "")

    return weigh(sample["text"])


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from the texts of ``docs`` whose ids ``labels`` marks ``toxic`` 0 or 1.

    About ``FIT_TOXIC`` and ``FIT_CLEAN`` labels at most, chosen by a hash of the
    id, are used, repeated texts once. They are chosen before any text is read.
    The lexicon grows in turns, each from the toxic rows in which the one before
    found nothing, which brings out the words of rarer languages. Without
    toxic rows it is empty and only threats score.
    """
    marks = labels.filter("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["n"] for r in marks.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    part = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(10**6)) / 1e6
    share = F.when(F.col("toxic") == 1, FIT_TOXIC / max(sizes.get(1, 1), 1)).otherwise(FIT_CLEAN / max(sizes.get(0, 1), 1))
    chosen = F.broadcast(marks.filter(part < share))  # about FIT_TOXIC + FIT_CLEAN pairs of numbers
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic").dropDuplicates().checkpoint()
    model, missed = Model({}), sample
    while more := _lexicon(missed):
        model = Model(more | model.insults)
        missed = sample.filter((F.col("toxic") == 0) | (_weights(sample, model) == 0))
    points = sample.select(_weights(sample, model), "toxic").collect()  # two numbers per sampled document
    weights, toxic = (np.array(values, float) for values in zip(*points)) if points else (np.zeros(0), np.zeros(0))
    if len(set(toxic)) < 2:
        return model
    return Model(model.insults, *_fit_curve(weights, toxic))


def toxicity_score(model: Model, text_col: str = "text") -> Column:
    """The score of a text column, from 0 to 1.

    A text without any match, also a null or empty one, gets the curve's
    lowest score. Only the text decides.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(model.text_weight(text.as_py() or "")) for text in texts], pa.float64())

    return score(F.col(text_col))
