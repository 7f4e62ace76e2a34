"""Toxicity scores by weak supervision.

Words and word beginnings that labelled toxic texts use far more often than
others form lexicons, each of which votes on a text. A generative label model
estimates from the votes alone how accurate every voter is and how much it
repeats the others, and gives each text a posterior. A linear classifier over
the single patterns learns from these posteriors and scores whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbasket.llm.graph import stored

# Labelled texts that teach, patterns learned from them, and voters they are dealt to.
SAMPLE_TEXTS, PATTERNS, VOTERS = 20_000, 400, 12
LEAST_TEXTS, LEAST_LOG_ODDS = 5, 2.5
_NO_LETTER = re.compile(r"[\W\d_]+")


@dataclass
class Classifier:
    """Weights of patterns; `` word `` is a whole word, `` word`` the beginning of one."""

    weights: dict[str, float]
    bias: float

    def score(self, texts: pd.Series) -> pd.Series:
        found = matcher(list(self.weights))
        values = np.array(list(self.weights.values()) or [0.0])
        sums = np.array([self.bias + values[found(t)].sum() for t in texts])
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))), dtype=float)


def matcher(patterns: list[str]):
    """A function that lists the numbers of the distinct patterns in a whole text."""
    automaton = ahocorasick.Automaton()
    for i, p in enumerate(patterns):
        automaton.add_word(p, i)
    automaton.make_automaton()

    def found(text: str | None) -> list[int]:
        if not text or not patterns:
            return []
        return list({i for _, i in automaton.iter(f" {_NO_LETTER.sub(' ', text.lower())} ")})

    return found


def learn_patterns(sample: DataFrame) -> list[str]:
    """The patterns that speak most clearly for a toxic text, by smoothed log odds of the texts that hold them."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    word = sample.select("toxic", F.explode(words).alias("w")).where("w <> ''")
    beginnings = F.transform(F.array(*(F.lit(n) for n in (5, 6, 7, 9))), lambda n: F.when(
        F.length("w") > n, F.concat(F.lit(" "), F.substr("w", F.lit(1), n))))
    whole = F.array(F.concat(F.lit(" "), "w", F.lit(" ")))
    held = word.select("toxic", F.explode(F.concat(whole, beginnings)).alias("pattern")).where("pattern IS NOT NULL")
    totals = sample.agg(F.sum("toxic"), F.count("*")).first()
    bad, good = (totals[0] or 0) + 1, totals[1] - (totals[0] or 0) + 1
    odds = F.log((F.col("p") + 0.5) / bad) - F.log((F.col("n") + 0.5) / good)
    return [r["pattern"] for r in held.groupBy("pattern").agg(F.sum("toxic").alias("p"), F.sum(1 - F.col("toxic")).alias("n"))
            .withColumn("odds", odds).where((F.col("p") >= LEAST_TEXTS) & (F.col("odds") >= LEAST_LOG_ODDS))
            .orderBy((F.col("odds") * F.sqrt("p")).desc(), "pattern").limit(PATTERNS).collect()]


def label_model(votes: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """Posterior of the toxic class, whose share is ``prior``, for every row of 0/1 ``votes``, by expectation maximisation.

    A voter counts the less, the more its votes agree with those of other
    voters beyond what the classes explain.
    """
    belief = np.where(votes.any(axis=1), 0.9, prior / 2)
    share = np.ones(votes.shape[1])
    for _ in range(rounds):
        rates = []
        for weight in (belief, 1 - belief):
            rates.append((votes * weight[:, None]).sum(axis=0) + 0.5)
            rates[-1] /= weight.sum() + 1
        toxic, clean = (np.clip(r, 1e-4, 1 - 1e-4) for r in rates)
        rest = votes - np.where(belief[:, None] > 0.5, toxic, clean)
        size = np.sqrt((rest ** 2).sum(axis=0)) + 1e-9
        repeats = np.abs(rest.T @ rest / np.outer(size, size))
        share = 1 / np.maximum(repeats.sum(axis=1), 1)
        ratio = votes * np.log(toxic / clean) + (1 - votes) * np.log((1 - toxic) / (1 - clean))
        belief = 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + ratio @ share, -30, 30)))
    return belief


def fit_linear(features: np.ndarray, target: np.ndarray, penalty: float = 0.1, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, by Newton steps with an L2 penalty."""
    x = np.c_[features, np.ones(len(features))]
    weights = np.zeros(x.shape[1])
    ridge = np.diag(np.r_[np.full(features.shape[1], penalty), 1e-6])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, x.T @ (target - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, texts: int = SAMPLE_TEXTS) -> Classifier:
    """Learn from ``docs (doc_id, text)`` and at most ``texts`` rows of ``labels (doc_id, toxic)``, chosen by hash.

    Only the numbers of the patterns found in those texts reach the driver. Null
    texts are empty, rows without a label teach nothing, and without any toxic
    text or telling pattern every score is the share of toxic labels.
    """
    order = F.xxhash64(F.col("doc_id"), F.lit("toxicity sample"))
    chosen = labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic")) \
        .orderBy(order, "doc_id", "toxic").limit(texts)
    sample = stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                    .join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "sample")
    patterns = learn_patterns(sample)

    def numbers(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        found = matcher(patterns)
        for column in columns:
            yield pd.Series([found(t) for t in column])

    held = sample.select("toxic", F.pandas_udf(numbers, "array<int>")("text").alias("found")).toPandas()
    prior = float((held["toxic"].sum() + 0.5) / (len(held) + 1))
    if not patterns:
        return Classifier({}, float(np.log(prior / (1 - prior))))
    features = np.zeros((len(held), len(patterns)))
    for row, found in zip(features, held["found"]):
        row[np.asarray(found, int)] = 1
    votes = np.stack([features[:, v::VOTERS].any(axis=1) for v in range(min(VOTERS, len(patterns)))], axis=1).astype(float)
    weights, bias = fit_linear(features, label_model(votes, prior))
    return Classifier(dict(zip(patterns, weights.tolist())), bias)


def score_toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to ``docs``; a null or empty text gets the score of a text without patterns."""
    def run(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in columns:
            yield classifier.score(column)

    return docs.withColumn("toxicity", F.pandas_udf(run, "double")(F.col("text").cast("string")))
