"""Text quality scores by a factorisation machine over hashed words, structure statistics and length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hydroclim.llm.quality import SpanHasher
from hydroclim.llm.storage import read_documents
from hydroclim.llm.textblocks import SPACE, blocks, lowered, word_spans
from hydroclim.llm.toxicity import held_out, sigmoid

#: Most labelled rows that the model is fitted on.
SAMPLE_ROWS = 10_000

#: Words are hashed to so many inputs.
WORD_INPUTS = 1 << 14
#: Structure statistics: shares of characters by class, and counts for each word.
CLASSES = {"upper": range(65, 91), "digit": range(48, 58), "symbol": b"#*$%&|<>@=_{}[]\\^~", "stop": b".!?", "pause": b",;:", "break": b"\n"}
IN_CLASS = {name: np.isin(np.arange(256), list(members)) for name, members in CLASSES.items()}
STATISTICS = len(CLASSES) + 2
#: One input for each doubling of the length in characters.
LENGTHS = 32
INPUTS = WORD_INPUTS + STATISTICS + LENGTHS

FACTORS = 8
ROUNDS = 25
BATCH_ROWS = 256


def inputs_of(data: np.ndarray, bounds: np.ndarray, n_chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, number and value of each non-zero input of a block, ordered by text.

    A word's value is the root of its share of the text's words, so the squares
    of a text's word values add up to 1 whatever its length.
    """
    texts = len(bounds) - 1
    starts, ends, owner = word_spans(data, bounds)
    buckets = SpanHasher(lowered(data))(starts, ends) % np.uint64(WORD_INPUTS)
    keys, counts = np.unique(owner * WORD_INPUTS + buckets.astype(np.int64), return_counts=True)
    words = np.maximum(1, np.bincount(owner, minlength=texts))
    per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])
    solid = np.maximum(1, per_text(~SPACE[data]))
    shares = [per_text(member[data]) / solid for member in IN_CLASS.values()]
    shares += [np.bincount(keys // WORD_INPUTS, minlength=texts) / words, solid / words / 20]
    statistics = np.sqrt(np.minimum(1, np.array(shares))).T.ravel()
    row = np.arange(texts)
    length = WORD_INPUTS + STATISTICS + np.minimum(LENGTHS - 1, np.log2(np.maximum(0, n_chars) + 1).astype(np.int64))
    text = np.concatenate([keys // WORD_INPUTS, np.repeat(row, STATISTICS), row])
    number = np.concatenate([keys % WORD_INPUTS, WORD_INPUTS + np.tile(np.arange(STATISTICS), texts), length])
    value = np.concatenate([np.sqrt(counts / words[keys // WORD_INPUTS]), statistics, np.ones(texts)])
    order = np.argsort(text, kind="stable")
    return text[order], number[order], value[order].astype(np.float32)


class FactorisationMachine:
    """A bias, a weight for each input and, for each pair of inputs, the product of their low-rank vectors."""

    def __init__(self, seed: int = 5):
        self.bias = 0.0
        self.table = np.zeros((INPUTS, 1 + FACTORS), np.float32)
        self.table[:, 1:] = np.random.default_rng(seed).normal(0, 0.05, (INPUTS, FACTORS))

    def sums(self, first: np.ndarray, number: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score, weighted vectors and their sum for texts whose inputs begin at ``first``; every text has inputs.

        The products of all pairs add up to half of (squared sum - sum of squares), in linear time.
        """
        terms = self.table[number] * value[:, None]
        total = np.add.reduceat(terms, first)
        squares = np.add.reduceat((terms[:, 1:] ** 2).sum(axis=1), first)
        return self.bias + total[:, 0] + ((total[:, 1:] ** 2).sum(axis=1) - squares) / 2, terms, total

    def scores(self, text: np.ndarray, number: np.ndarray, value: np.ndarray) -> np.ndarray:
        return sigmoid(self.sums(np.flatnonzero(np.diff(text, prepend=-1)), number, value)[0].astype(float))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rate: float = 0.3, penalty: float = 1e-4) -> None:
        """Logistic loss by gradient steps over small batches, each weight with its own step size."""
        chance = np.clip(labels.mean(), 0.01, 0.99)
        self.bias = float(np.log(chance / (1 - chance)))
        seen, order = np.full_like(self.table, 1e-3), np.random.default_rng(3)
        for _ in range(ROUNDS):
            for batch in np.array_split(order.permutation(len(rows)), -(-len(rows) // BATCH_ROWS)):
                number, value = (np.concatenate([rows[i][part] for i in batch]) for part in (0, 1))
                sizes = np.array([len(rows[i][0]) for i in batch])
                score, terms, total = self.sums(np.cumsum(sizes) - sizes, number, value)
                miss = ((sigmoid(score) - labels[batch]) / len(batch)).astype(np.float32)
                slope = np.repeat(total, sizes, axis=0) - terms
                slope[:, 0] = 1
                slope *= (np.repeat(miss, sizes) * value)[:, None]
                touched, place = np.unique(number, return_inverse=True)
                step = np.stack([np.bincount(place, slope[:, part]) for part in range(1 + FACTORS)], axis=1) + penalty * self.table[touched]
                seen[touched] += step ** 2
                self.table[touched] -= rate * step / np.sqrt(seen[touched])
                self.bias -= rate * float(miss.sum())


def characters(docs: DataFrame):
    """The length that the table states, or the text's own where it states none."""
    own = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    return F.coalesce(F.col("n_chars").cast("long"), own) if "n_chars" in docs.columns else own


def as_inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, bounds in blocks(batch.column("text")):
            text, number, value = inputs_of(data, bounds, batch.column("_chars")[rows].to_numpy())
            cuts = np.searchsorted(text, np.arange(1, len(bounds) - 1))
            packed = lambda values, kind: pa.array([part.astype(kind).tobytes() for part in np.split(values, cuts)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("quality")[rows], packed(number, "<u2"), packed(value, "<f4")], ["quality", "number", "value"])


def fitted(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """The model of at most SAMPLE_ROWS labelled documents, chosen by hash of the id; without labels every score is a half."""
    known = (labels.filter(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
             .groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
    sample = docs.select("doc_id", "text", characters(docs).alias("_chars")).join(F.broadcast(known), "doc_id")
    seen = sample.select("quality", "text", "_chars").mapInArrow(as_inputs, "quality int, number binary, value binary").collect()
    seen.sort(key=lambda row: (row["number"], row["value"], row["quality"]))
    model = FactorisationMachine()
    if seen:
        rows = [(np.frombuffer(row["number"], "<u2").astype(np.int64), np.frombuffer(row["value"], "<f4")) for row in seen]
        model.fit(rows, np.array([row["quality"] for row in seen], float))
    else:
        model.table[:] = 0
    return model


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``quality_score`` from 0 to 1, higher for good texts.

    Only the text and its length decide; a null text scores as an empty one.
    """
    model = fitted(docs, labels)

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array, n_chars: pa.Array) -> pa.Array:
        parts = [model.scores(*inputs_of(data, bounds, n_chars[rows].to_numpy())) for rows, data, bounds in blocks(texts)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return docs.withColumn("quality_score", score(docs["text"], characters(docs)))


def quality_scores(spark: SparkSession, base: str, threshold: float = 0.3) -> DataFrame:
    """Every document with its quality score; ``predicted`` is 1 from ``threshold`` on."""
    docs = read_documents(spark, base).select("doc_id", "text", "n_chars")
    scored = score_quality(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= threshold).cast("int").alias("predicted"))
