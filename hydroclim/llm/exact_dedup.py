"""Exact duplicate removal by composable polynomial fingerprints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hydroclim.llm.storage import read_documents, stored
from hydroclim.llm.textblocks import BLOCK_BYTES, joined_bytes

#: Bytes in one hashed chunk, and in one compared chunk.
HASH_CHUNK = 4096
COMPARE_CHUNK = 1 << 16
PRIME = (1 << 31) - 1
BASES = (1_000_003, 16_777_619)


def powers(base: int, exponents: np.ndarray) -> np.ndarray:
    """base ** exponents modulo the prime, by repeated squaring."""
    result, square, left = np.ones(len(exponents), np.uint64), base, exponents.copy()
    while left.any():
        result = np.where(left & 1, result * np.uint64(square) % np.uint64(PRIME), result)
        square, left = square * square % PRIME, left >> 1
    return result


def chunk_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of each chunk of at most HASH_CHUNK bytes; the chunks lie end to end."""
    table = powers(base, np.arange(HASH_CHUNK))
    result = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK_BYTES, "right")))
        low, high = starts[first], ends[last - 1]
        after = np.repeat(ends[first:last], ends[first:last] - starts[first:last]) - np.arange(low, high) - 1
        terms = (data[low:high].astype(np.uint64) + np.uint64(1)) * table[after]
        result[first:last] = np.add.reduceat(terms, starts[first:last] - low) % np.uint64(PRIME)
        first = last
    return result


def fingerprints(texts: pa.Array) -> np.ndarray:
    """62-bit fingerprint of each text.

    Chunks are hashed on their own. A chunk's hash times base ** (bytes that
    follow it) is its share of the text's hash, so shares can be summed in any
    order and no text needs more working memory than one block.
    """
    data, bounds = joined_bytes(texts)
    chunks = -(-np.diff(bounds) // HASH_CHUNK)
    owner = np.repeat(np.arange(len(chunks)), chunks)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
    starts = bounds[owner] + inside * HASH_CHUNK
    ends = np.minimum(starts + HASH_CHUNK, bounds[owner + 1])
    result = np.zeros(len(chunks), np.uint64)
    for base in BASES:
        shares = chunk_hashes(data, starts, ends, base) * powers(base, bounds[owner + 1] - ends) % np.uint64(PRIME)
        total = np.zeros(len(chunks), np.uint64)
        np.add.at(total, owner, shares)
        result = (result << np.uint64(31)) | total % np.uint64(PRIME)
    return result.astype(np.int64)


@F.arrow_udf(LongType())
def fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array(fingerprints(texts))


def differing_fingerprints(rows: DataFrame, key: list[str]) -> DataFrame:
    """Keys shared by texts that are not all equal.

    Texts of a shared key are compared chunk by chunk: the smallest and the
    largest bytes at each place must agree. Tasks reduce their own rows first,
    so thousands of copies send one chunk each way and no pairs are formed.
    """
    shared = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_copies")).filter("_copies > 1").drop("_copies")
    body = F.coalesce("doc.text", F.lit("")).cast("binary")
    places = F.sequence(F.lit(0), F.greatest(F.col("_bytes") - 1, F.lit(0)), F.lit(COMPARE_CHUNK))
    return (rows.select(*key, body.alias("_body")).join(shared, key, "left_semi")
            .select(*key, "_body", F.explode(places).alias("_place"))
            .select(*key, "_place", F.expr(f"substring(_body, _place + 1, {COMPARE_CHUNK})").alias("_chunk"))
            .groupBy(*key, "_place").agg(F.min("_chunk").alias("_low"), F.max("_chunk").alias("_high"))
            .filter("_low != _high").select(*key).distinct())


def exact_groups(rows: DataFrame) -> DataFrame:
    """One row per document of ``hashed_rows``: ``_row``, ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    The row with the largest doc_id of each group of equal texts stays. A null
    doc_id ranks below all others, and of rows that repeat the same id and
    text exactly one stays.
    """
    key = ["_print", "_bytes"]
    clashes = stored(differing_fingerprints(rows, key), "exact-dedup-clashes").withColumn("_clash", F.lit(True))
    # Different texts under one fingerprint are told apart by their digest.
    apart = F.when(F.col("_clash"), F.col("text_sha256")).otherwise("").alias("_apart")
    members = (rows.select("_row", F.col("doc.doc_id").alias("doc_id"), "text_sha256", *key)
               .join(clashes, key, "left").select("_row", "doc_id", "text_sha256", *key, apart))
    groups = (members.groupBy(*key, "_apart")
              .agg(F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "_row")).alias("_keep")))
    return (members.join(groups, [*key, "_apart"])
            .select("_row", "doc_id", F.col("_keep.doc_id").alias("keep_id"), "group_size",
                    (F.col("_row") == F.col("_keep._row")).alias("kept"), "text_sha256"))


def hashed_rows(docs: DataFrame) -> DataFrame:
    """``docs`` stored with a row number, digest and fingerprint; the whole row is in ``doc``, a null text counts as empty."""
    text = F.coalesce(docs["text"], F.lit(""))
    return stored(docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.sha2(text, 256).alias("text_sha256"),
        fingerprint(text).alias("_print"), F.octet_length(text).alias("_bytes"),
        F.monotonically_increasing_id().alias("_row")), "exact-dedup")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged."""
    rows = hashed_rows(docs)
    keep = exact_groups(rows).filter("kept").select("_row")
    return rows.join(keep, "_row", "left_semi").select("doc.*")


def equal_text_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the row that stays for its text, the number of equal texts and the text's digest."""
    rows = hashed_rows(read_documents(spark, base).select("doc_id", "text"))
    return exact_groups(rows).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
