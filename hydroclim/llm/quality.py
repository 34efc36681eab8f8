"""Repetition rules: how much of a text lies in repeated word sequences and lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroclim.llm.storage import read_documents
from hydroclim.llm.textblocks import SPACE, blocks, sliced, word_spans

#: Words in the repeated sequences that are measured, with the largest share of
#: a text's word characters that may lie in sequences found twice or more.
NGRAM_LIMITS = {5: 0.25, 7: 0.22, 10: 0.20}
#: Largest share of word characters in lines that repeat an earlier line.
LINE_LIMIT = 0.30
SYMBOLS = b"#*$%&|<>"

#: Odd base of the rolling hash modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
#: A random number for each byte value, so that runs of one byte hash well.
BYTE_CODE = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def power_table(base: int, length: int) -> np.ndarray:
    """base ** 0 ... base ** (length - 1) modulo 2**64."""
    table = np.full(length, base, np.uint64)
    table[:1] = 1
    return np.multiply.accumulate(table)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class SpanHasher:
    """Rolling hash of any stretch of one byte array."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODE[data] * power_table(BASE, len(data)), out=self.sums[1:])
        self.back = power_table(INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    order = np.argsort(keys)
    equal = keys[order][1:] == keys[order][:-1]
    result = np.zeros(len(keys), bool)
    result[order[1:][equal]] = result[order[:-1][equal]] = True
    return result


def repeat_earlier(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which stretches equal an earlier one of their text; ``keys`` tells most apart, and those with equal keys are compared byte by byte."""
    result, seen = np.zeros(len(keys), bool), set()
    for line in np.flatnonzero(repeated(keys)):
        own = (owner[line], data[starts[line]:ends[line]].tobytes())
        result[line] = own in seen
        seen.add(own)
    return result


def in_repeated_ngrams(words: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """Which words lie in a sequence of ``length`` words that its text holds twice or more."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(len(words), bool)
    rolling = owner[:count].astype(np.uint64)
    for step in range(length):
        rolling = rolling * np.uint64(BASE) + words[step:step + count]
    inside = np.flatnonzero(owner[:count] == owner[length - 1:])
    starts = inside[repeated(mixed(rolling[inside]))]
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges[:-1]) > 0


def measures(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Counts of each text in one block."""
    texts = len(bounds) - 1
    starts, ends, owner = word_spans(data, bounds)
    sums = lambda flags: np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    per_text = lambda flags: np.diff(sums(flags)[bounds])
    letters = sums(~SPACE[data] & ((data & 0xC0) != 0x80))
    size = letters[ends] - letters[starts]
    # Each distinct word has a number of its own.
    distinct = sliced(data[~SPACE[data]], np.concatenate([[0], np.cumsum(ends - starts)])).cast(pa.binary()).dictionary_encode()
    words = mixed(distinct.indices.to_numpy().astype(np.uint64) + np.uint64(1))
    total = lambda flags, weights: np.bincount(owner[flags], weights[flags], texts).astype(np.int64)
    result = {"n_words": np.bincount(owner, minlength=texts), "word_chars": np.diff(letters[bounds]), "n_symbols": per_text(SYMBOL[data])}

    line_starts = np.unique(np.concatenate([bounds[:-1], np.flatnonzero(data == 0x0A) + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - (data[line_ends - 1] == 0x0A) if len(line_ends) else line_ends
    chars = letters[line_ends] - letters[line_starts]
    line_starts, line_ends, chars = line_starts[chars > 0], line_ends[chars > 0], chars[chars > 0]
    line_owner = np.searchsorted(bounds, line_starts, "right") - 1
    keys = mixed(SpanHasher(data)(line_starts, line_ends) + line_owner.astype(np.uint64) * np.uint64(BASE))
    again = repeat_earlier(data, line_starts, line_ends, line_owner, keys)
    result["n_dup_lines"] = np.bincount(line_owner[again], minlength=texts)
    result["line_chars"] = np.bincount(line_owner[again], chars[again], texts).astype(np.int64)
    for length in NGRAM_LIMITS:
        covered = in_repeated_ngrams(words, owner, length)
        result[f"chars_{length}"] = total(covered, size)
        if length == 5:
            result["n_repeat_words"] = total(covered, np.ones(len(size)))
    return result


NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "line_chars", *(f"chars_{n}" for n in NGRAM_LIMITS)]


def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, bounds in blocks(batch.column("text")):
            counts = measures(data, bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[rows], *(pa.array(counts[name], pa.int64()) for name in NAMES)], ["doc_id", *NAMES])


def repetition_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its repetition counts and verdict.

    Null and empty texts have no words and are not kept. ``base_failed`` marks
    texts under 10 words or with over a fifth of their words in repeated
    5-word sequences; the others are kept if the characters in repeated
    sequences of each length and in repeated lines stay within the limits.
    """
    docs = read_documents(spark, base).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = docs.mapInArrow(measured, "doc_id long, " + ", ".join(f"{name} long" for name in NAMES))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    within = F.col("line_chars") <= LINE_LIMIT * F.col("word_chars")
    for length, limit in NGRAM_LIMITS.items():
        within &= F.col(f"chars_{length}") <= limit * F.col("word_chars")
    return counts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & within).alias("kept"), "line_chars",
                         *(f"chars_{length}" for length in NGRAM_LIMITS))
