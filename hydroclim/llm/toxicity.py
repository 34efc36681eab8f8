"""Toxicity scores by weak supervision: voters, a generative label model and a linear classifier."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hydroclim.llm.storage import read_documents, stored

#: Most labelled rows that the model is fitted on, and most voters it has.
SAMPLE_ROWS = 20_000
VOTERS = 256
#: A word stem becomes a voter when its association with toxic rows is at least this (chi-squared, one degree).
MIN_ASSOCIATION = 12.0
#: How often a given label is taken to be right.
LABEL_ACCURACY = 0.995
STEM_LENGTHS = (3, 4, 6)
#: A stem votes again, louder, when at least so many words have it and it takes that share of all words.
LOUDER = {" often": (2, 1 / 150), " densely": (3, 1 / 80)}

WORD = re.compile(r"[^\W\d_]{3,}")
#: Pattern voters; their names hold a space, so no stem equals them.
PATTERNS = {
    "exclamation run": re.compile(r"!{2,}"),
    "masked word": re.compile(r"\w\*{2,}"),
    "stretched word": re.compile(r"([^\W\d_])\1{3}"),
    "capital words": re.compile(r"\b[A-Z]{4,}\s+[A-Z]{4,}\b"),
}


def votes(text: str | None) -> set[str]:
    """The stems of a text's words, by how often they occur, and the patterns that it shows."""
    words = WORD.findall((text or "").lower())
    found = {name for name, pattern in PATTERNS.items() if pattern.search(text or "")}
    for length in STEM_LENGTHS:
        stems = Counter([word[:length] for word in words if len(word) >= length])
        found.update(stems)
        for degree, (least, share) in LOUDER.items():
            enough = max(least, share * len(words))
            found.update([stem + degree for stem, count in stems.items() if count >= enough])
    return found


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by checksum of the id, never serves for learning; nor do rows without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [sorted(votes(text)) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.string()))], ["toxic", "votes"])


class LabelModel:
    """How often each voter fires on toxic and on clean texts, and which voters repeat each other.

    Fitted by expectation maximisation. The given label is one more voter, of
    known accuracy, so the others can overrule a wrong one. A
    voter's evidence is divided by one plus its correlations with the others
    among texts of the same class, so voters that always fire together count
    about once.
    """

    def __init__(self, fired: np.ndarray, labels: np.ndarray, rounds: int = 15):
        belief = np.clip(labels.astype(float), 0.02, 0.98)
        for _ in range(rounds):
            self.prior = np.clip(belief.mean(), 1e-3, 1 - 1e-3)
            self.toxic = (belief @ fired + 0.1) / (belief.sum() + 1)
            self.clean = ((1 - belief) @ fired + 0.1) / ((1 - belief).sum() + 10)
            self.share = 1 / (1 + self.correlations(fired, belief))
            belief = self.posterior(fired, labels)
        self.belief = belief

    def correlations(self, fired: np.ndarray, belief: np.ndarray) -> np.ndarray:
        rest = fired - np.outer(belief, self.toxic) - np.outer(1 - belief, self.clean)
        covariance = rest.T @ rest / max(1, len(fired))
        spread = np.sqrt(np.diag(covariance)) + 1e-9
        related = np.clip(covariance / np.outer(spread, spread), 0, 1)
        related[related < 0.1] = 0
        np.fill_diagonal(related, 0)
        return related.sum(axis=0)

    def posterior(self, fired: np.ndarray, labels: np.ndarray) -> np.ndarray:
        silent = self.share * np.log((1 - self.toxic) / (1 - self.clean))
        evidence = fired @ (self.share * np.log(self.toxic / self.clean) - silent) + silent.sum()
        given = np.where(labels == 1, 1, -1) * np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY))
        return sigmoid(np.log(self.prior / (1 - self.prior)) + evidence + given)


def sigmoid(values):
    return 1 / (1 + np.exp(-np.clip(values, -50, 50)))


def fit_linear(fired: np.ndarray, belief: np.ndarray, penalty: float = 0.3, rounds: int = 25) -> np.ndarray:
    """Logistic regression on posterior labels by Newton steps; the last weight is the intercept."""
    inputs = np.hstack([fired, np.ones((len(fired), 1))])
    ridge = np.diag([penalty] * fired.shape[1] + [1e-3])
    weights = np.zeros(inputs.shape[1])
    for _ in range(rounds):
        chance = sigmoid(inputs @ weights)
        slope = inputs.T @ (belief - chance) - ridge @ weights
        weights += np.linalg.solve(inputs.T * (chance * (1 - chance)) @ inputs + ridge, slope)
    return weights


def labelled_votes(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Label and votes of at most SAMPLE_ROWS labelled documents, chosen by hash of the id."""
    known = (labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("toxic", "text")
    return stored(sample.mapInArrow(voted, "toxic int, votes array<string>"), "toxicity-votes")


def fit_weights(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], float]:
    """Weight of each voter and the intercept."""
    sample = labelled_votes(docs, labels)
    totals = sample.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    rows, toxic = totals["rows"], totals["toxic"]
    if not toxic or toxic == rows:
        return {}, float(np.log((toxic + 0.5) / (rows - toxic + 1)))
    both, fired_rows = F.col("toxic_rows"), F.col("fired_rows")
    excess = both * rows - fired_rows * toxic
    association = excess * excess * float(rows) / (fired_rows * (rows - fired_rows + 0.5) * float(toxic) * float(rows - toxic))
    chosen = (sample.select("toxic", F.explode("votes").alias("voter")).groupBy("voter")
              .agg(F.sum("toxic").cast("double").alias("toxic_rows"), F.count(F.lit(1)).cast("double").alias("fired_rows"))
              .filter((excess > 0) & (both >= 3) & (association >= MIN_ASSOCIATION))
              .orderBy(association.desc(), "voter").limit(VOTERS))
    voters = [row["voter"] for row in chosen.collect()]
    seen = sample.select("toxic", F.array_intersect("votes", F.array(*map(F.lit, voters)).cast("array<string>")).alias("votes")).collect()
    place = {voter: number for number, voter in enumerate(voters)}
    fired, given = np.zeros((rows, len(voters))), np.array([row["toxic"] for row in seen])
    for number, row in enumerate(seen):
        fired[number, [place[voter] for voter in row["votes"]]] = 1
    *weights, intercept = fit_linear(fired, LabelModel(fired, given).belief).tolist()
    return dict(zip(voters, weights)), intercept


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1; only the text decides. A null text scores as an empty one."""
    weights, intercept = fit_weights(docs, labels)

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        sums = [sum(sorted(weights[voter] for voter in weights.keys() & votes(text))) for text in texts.to_pylist()]
        return pa.array(sigmoid(np.array(sums, float) + intercept))

    return docs.withColumn("score", score(docs["text"]))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that score 0.5 or more, columns unchanged."""
    whole = docs.select("doc_id", "text", F.struct(*[docs[c] for c in docs.columns]).alias("_doc"))
    return score_toxicity(whole, labels).filter("score < 0.5").select("_doc.*")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its toxicity score and prediction."""
    scored = score_toxicity(read_documents(spark, base).select("doc_id", "text"), spark.read.parquet(f"{base}/labels.parquet"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
