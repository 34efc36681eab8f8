"""Removal of long repeated passages with a logarithmic family of sorted suffix indexes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroclim.llm.quality import BASE, SpanHasher, mixed
from hydroclim.llm.storage import read_documents, stored
from hydroclim.llm.textblocks import blocks, joined_bytes

#: Bytes that must repeat.
MATCH = 100
#: Length of the short strings that choose which suffixes are indexed.
GRAM = 48
#: Bits of a place that hold the offset in the text; the bits above tell apart texts that share an id.
OFFSET_BITS = 40
OFFSET = (1 << OFFSET_BITS) - 1


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the lowest value, the leftmost of equals, among ``width`` values from each place on."""
    index, span = np.arange(len(values)), 1
    while span < width:
        shift = min(span, width - span)
        right = values[shift:] < values[:-shift]
        values, index = np.where(right, values[shift:], values[:-shift]), np.where(right, index[shift:], index[:-shift])
        span += shift
    return index


def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The suffixes of each text that stand for all its 100-byte strings.

    A string is represented by the suffix at its lowest GRAM-byte hash, so
    equal strings are represented alike. Each row stands for ``count``
    neighbouring strings from ``place`` on: ``head`` is the hash of the
    suffix's first bytes, ``body`` that of all bytes of those strings.
    """
    for batch in batches:
        for rows, data, bounds in blocks(batch.column("text")):
            if len(data) < MATCH:
                continue
            hasher = SpanHasher(data)
            grams = hasher(np.arange(len(data) - GRAM + 1), np.arange(GRAM, len(data) + 1))
            chosen = lowest(grams, MATCH - GRAM + 1)
            owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            starts = np.flatnonzero(owner[:len(chosen)] == owner[MATCH - 1:])
            if not len(starts):
                continue
            chosen = chosen[starts]
            first = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (starts[1:] != starts[:-1] + 1)]))
            count = np.diff(np.append(first, len(starts)))
            low, at = starts[first], chosen[first]
            body = mixed(hasher(low, low + count + MATCH - 1) + (at - low).astype(np.uint64) * np.uint64(BASE))
            of = owner[low]
            tags = batch.column("tag")[rows].to_numpy() << OFFSET_BITS
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[at].view(np.int64)), pa.array(body.view(np.int64)), batch.column("doc_id")[rows].take(pa.array(of)),
                 pa.array(tags[of] | (low - bounds[of])), pa.array(count)], ["head", "body", "doc_id", "place", "count"])


ENTRY = "head long, body long, doc_id long, place long, count long"
FOUND = "doc_id long, place long, count long, again boolean"


#: Stands for a null doc_id.
NO_ID = np.iinfo(np.int64).min


class Level:
    """A sorted index: one entry for each head, with the suffix that came first under it."""

    def __init__(self, **columns: np.ndarray):
        self.columns = columns
        self.head = columns["head"]

    def take(self, places: np.ndarray) -> Level:
        return Level(**{name: values[places] for name, values in self.columns.items()})

    def find(self, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which heads are here, and where."""
        place = np.minimum(np.searchsorted(self.head, heads), len(self.head) - 1)
        found = np.flatnonzero(self.head[place] == heads)
        return found, place[found]

    def merged(self, other: Level) -> Level:
        both = Level(**{name: np.concatenate([values, other.columns[name]]) for name, values in self.columns.items()})
        return both.take(np.argsort(both.head, kind="stable"))

    def batch(self, again: bool) -> pa.RecordBatch:
        doc_id = self.columns["doc_id"]
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_id, mask=doc_id == NO_ID), pa.array(self.columns["place"]), pa.array(self.columns["count"]),
             pa.array(np.full(len(doc_id), again))], ["doc_id", "place", "count", "again"])


def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare suffixes, in the order of the corpus, with all earlier ones of the same partition.

    Each batch is sorted and scanned against the levels, then becomes a level
    itself; levels of similar size merge, so an entry is moved a logarithmic
    number of times. ``again`` marks strings that all occurred before. The
    others that are returned share their first bytes with another suffix and
    must be compared string by string; of these the level keeps only the first.
    """
    levels: list[Level] = []
    for batch in batches:
        entries = Level(**{name: batch.column(name).fill_null(NO_ID).to_numpy() for name in batch.schema.names},
                        told=np.zeros(batch.num_rows, bool))
        heads, first, own = np.unique(entries.head, return_index=True, return_inverse=True)
        new = entries.take(first)
        earliest = entries.take(first)  # of each head, over all levels
        fresh = np.ones(len(heads), bool)
        for level in levels:
            found, place = level.find(heads)
            fresh[found] = False
            for name, values in earliest.columns.items():
                values[found] = level.columns[name][place]
        before = earliest.take(own).columns
        same = entries.columns["body"] == before["body"]
        itself = (entries.columns["place"] == before["place"]) & (entries.columns["doc_id"] == before["doc_id"])
        yield entries.take(same & ~itself).batch(again=True)
        yield entries.take(~same).batch(again=False)

        differs = np.zeros(len(heads), bool)
        differs[own[~same]] = True
        yield earliest.take(differs & ~earliest.columns["told"]).batch(again=False)
        new.columns["told"][differs] = True
        for level in levels:
            found, place = level.find(heads)
            level.columns["told"][place[differs[found]]] = True
        if fresh.any():
            levels.append(new.take(fresh))
        while len(levels) > 1 and len(levels[-2].head) <= 2 * len(levels[-1].head):
            last = levels.pop()
            levels[-1] = levels[-1].merged(last)


def places(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Offset, count and ``again`` of the ranges of each text."""
    ranges = batch.column("ranges")
    ends = ranges.offsets.to_numpy()
    place, count, again = (ranges.values.field(name).to_numpy(zero_copy_only=False) for name in ("place", "count", "again"))
    for first, last in zip(ends, ends[1:]):
        yield place[first:last] & OFFSET, count[first:last], again[first:last]


def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each 100-byte string of the stretches to compare, as an entry of its own."""
    for batch in batches:
        doc_ids, tags = batch.column("doc_id"), batch.column("tag").to_numpy()
        for row, (place, count, again) in enumerate(places(batch)):
            place, count = place[~again], count[~again]
            data, _ = joined_bytes(batch.column("text").slice(row, 1))
            starts = np.unique(np.repeat(place - (np.cumsum(count) - count), count) + np.arange(count.sum()))
            head, constant = SpanHasher(data)(starts, starts + MATCH), np.ones(len(starts), np.int64)
            doc_id = pa.array(constant * (doc_ids[row].as_py() or 0), mask=np.full(len(starts), not doc_ids[row].is_valid))
            yield pa.RecordBatch.from_arrays(
                [pa.array(head.view(np.int64)), pa.array(0 * constant), doc_id, pa.array(starts | (tags[row] << OFFSET_BITS)), pa.array(constant)],
                ["head", "body", "doc_id", "place", "count"])


def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches to remove from each text, joined where they touch, and the digest of what is left."""
    for batch in batches:
        spans, digests = [], []
        for row, (place, count, _) in enumerate(places(batch)):
            order = np.argsort(place)
            start, end = place[order], np.maximum.accumulate((place + count + MATCH - 1)[order])
            apart = np.flatnonzero(start[1:] > end[:-1])
            starts, ends = start[np.append(0, apart + 1)[:len(start)]].tolist(), end[np.append(apart, len(end) - 1)[:len(end)]].tolist()
            text = joined_bytes(batch.column("text").slice(row, 1))[0].tobytes()
            digests.append(hashlib.sha256(b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))).hexdigest())
            spans.append([{"start": a, "end": b} for a, b in zip(starts, ends)])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(spans, kind), pa.array(digests, pa.string())],
                                         ["doc_id", "n_bytes", "spans", "kept_sha256"])


def compared(entries: DataFrame) -> DataFrame:
    """Suffixes with equal heads meet in one partition, in the order of the corpus."""
    return entries.repartition("head").sortWithinPartitions("doc_id", "place").mapInArrow(matched, FOUND)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, spans, kept_sha256``: the bytes of each text that lie in a 100-byte string seen earlier.

    Earlier means a smaller doc_id, or the same text further left. A null
    doc_id comes first and a null text is empty. Texts that share an id are
    ordered by hash; rows that repeat id and text count as one document and
    get the same result.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                       F.xxhash64(text).bitwiseAND(F.lit((1 << 23) - 1)).alias("tag"))
    same = lambda a, b: a["doc_id"].eqNullSafe(b["_id"]) & (a["tag"] == b["_tag"])
    listed = lambda found: (found.groupBy(F.col("doc_id").alias("_id"), F.shiftright("place", OFFSET_BITS).alias("_tag"))
                            .agg(F.collect_set(F.struct("place", "count", "again")).alias("ranges")))

    # Each step is stored, so that its shuffle files are gone before the next one writes its own.
    found = stored(listed(compared(docs.mapInArrow(suffixes, ENTRY))), "passage-ranges", drop_shuffles=True)
    joined = docs.join(found, same(docs, found), "left")
    rows = stored(joined.select("doc_id", "tag", F.octet_length("text").cast("long").alias("n_bytes"), "ranges",
                                F.when(F.col("ranges").isNull(), F.sha2("text", 256)).alias("kept_sha256"),
                                F.when(F.col("ranges").isNotNull(), F.col("text")).alias("text")), "repeated-passages", drop_shuffles=True)
    touched = rows.filter("ranges IS NOT NULL").select("doc_id", "tag", "n_bytes", "text", "ranges")
    open_rows = touched.filter(F.exists("ranges", lambda r: ~r["again"]))
    more = stored(listed(compared(open_rows.mapInArrow(strings, ENTRY)).filter("again")), "passage-strings", drop_shuffles=True).withColumnRenamed("ranges", "more")
    certain = F.filter("ranges", lambda r: r["again"])
    result = (touched.join(more, same(touched, more), "left")
              .select("doc_id", "n_bytes", "text", F.concat(certain, F.coalesce("more", F.array().cast("array<struct<place: long, count: long, again: boolean>>"))).alias("ranges"))
              .mapInArrow(removed, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept_sha256 string"))
    clean = rows.filter("ranges IS NULL").select("doc_id", "n_bytes", F.array().cast("array<struct<start: long, end: long>>").alias("spans"), "kept_sha256")
    return clean.union(result)


def repeated_bytes(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the number of bytes and stretches removed as repeats and the digest of the rest."""
    found = repeated_passages(read_documents(spark, base))
    size = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", size.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
