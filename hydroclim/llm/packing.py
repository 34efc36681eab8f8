"""Packing tokenised documents into sequences by linear grouping and best fit."""

from __future__ import annotations

import unicodedata
import zlib
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hydroclim.llm.pair_merging import WORD_END, PieceCache, merger, tokenizer_file, word_end_vocabulary
from hydroclim.llm.storage import numbered_within, read_documents
from hydroclim.llm.textblocks import SPACE, blocks

WORD_FILE = "word_bpe_49k.json"
CAPACITY = 4096
#: Token id that ends every document.
END_TOKEN = 1

#: How the tokenizer file splits a normalised text; white space is dropped.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

#: Pieces over this share of the capacity are large. They are rounded to this many sizes.
LARGE_SHARE = 1 / 8
GROUPS = 128


def fullest(sizes: list[int], limits: list[int], capacity: int) -> list[int]:
    """How many of each size fill a sequence best, within the limits."""
    source = np.full(capacity + 1, -1)
    reached = np.zeros(capacity + 1, bool)
    reached[0] = True
    for place, (size, limit) in enumerate(zip(sizes, limits)):
        layer = reached
        for _ in range(min(limit, capacity // size)):
            shifted = np.zeros_like(reached)
            shifted[size:] = layer[:-size]
            layer = shifted & ~reached
            source[layer] = place
            reached = reached | layer
    fill, pattern = int(np.flatnonzero(reached)[-1]), [0] * len(sizes)
    while fill:
        pattern[source[fill]] += 1
        fill -= sizes[source[fill]]
    return pattern


def configurations(sizes: list[int], counts: list[int], capacity: int) -> Iterator[tuple[int, list[int]]]:
    """Patterns of sizes and how many sequences use each, until every piece has a place."""
    left = list(counts)
    while any(left):
        pattern = fullest(sizes, left, capacity)
        times = min(have // need for have, need in zip(left, pattern) if need)
        left = [have - times * need for have, need in zip(left, pattern)]
        yield times, pattern


class PackingPlan:
    """Where the pieces of each length go, as runs; its size depends on the capacity, not on the number of pieces.

    Pieces of one length are numbered. A run says: pieces ``number`` and up of
    ``length`` go to the sequences from ``sequence`` on, ``each`` to a sequence,
    the first at ``offset``.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.sequences, self.runs = capacity, 0, []
        self.placed = defaultdict(int)
        self.room: dict[int, deque[tuple[int, int]]] = defaultdict(deque)  # free tokens -> (first sequence, how many)
        large = int(capacity * LARGE_SHARE)
        self.place_large({n: c for n, c in counts.items() if n > large})
        for length in range(large, 0, -1):
            self.place_small(length, counts.get(length, 0))

    def put(self, length: int, count: int, sequence: int, each: int, offset: int) -> None:
        self.runs.append((length, self.placed[length], sequence, each, offset))
        self.placed[length] += count

    def place_large(self, counts: dict[int, int]) -> None:
        """Round lengths up to the largest of their group, choose patterns of those sizes, then put in the real pieces."""
        share = max(1, -(-sum(counts.values()) // GROUPS))
        groups: list[deque[list[int]]] = []
        free = 0
        for length in sorted(counts, reverse=True):
            count = counts[length]
            while count:
                if not free:
                    groups.append(deque())
                    free = share
                taken = min(free, count)
                groups[-1].append([length, taken])
                free, count = free - taken, count - taken
        sizes = [group[0][0] for group in groups]
        totals = [sum(count for _, count in group) for group in groups]
        for times, pattern in configurations(sizes, totals, self.capacity):
            stretches = [(self.sequences, times, 0)]
            for group in (groups[place] for place, need in enumerate(pattern) for _ in range(need)):
                filled = []
                for first, count, fill in stretches:
                    while count:
                        length, have = group[0]
                        taken = min(have, count)
                        self.put(length, taken, first, 1, fill)
                        filled.append((first, taken, fill + length))
                        first, count, group[0][1] = first + taken, count - taken, have - taken
                        if have == taken:
                            group.popleft()
                stretches = filled
            for first, count, fill in stretches:
                self.room[self.capacity - fill].append((first, count))
            self.sequences += times

    def place_small(self, length: int, count: int) -> None:
        """Best fit: the fullest sequence that still has room takes the next piece."""
        free = length
        while count:
            while free < self.capacity and not self.room.get(free):
                free += 1
            if not self.room.get(free):
                new = -(-count // (self.capacity // length))
                self.room[self.capacity].append((self.sequences, new))
                self.sequences += new
            first, have = self.room[free].popleft()
            each = min(free // length, count)
            used = min(have, count // each)
            self.put(length, used * each, first, each, self.capacity - free)
            self.room[free - each * length].append((first, used))
            if used < have:
                self.room[free].appendleft((first + used, have - used))
            count -= used * each

    def lookup(self):
        """Column function: (length, number) to the sequence and the offset in it."""
        length, number, sequence, each, offset = np.array(sorted(self.runs) or [(0, 0, 0, 1, 0)], np.int64).T
        keys = (length << 48) | number

        @F.arrow_udf(StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())]))
        def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
            lengths, numbers = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (lengths, numbers))
            run = np.searchsorted(keys, (lengths << 48) | numbers, "right") - 1
            inside = numbers - number[run]
            return pa.StructArray.from_arrays(
                [pa.array(sequence[run] + inside // each[run]), pa.array(offset[run] + inside % each[run] * lengths)],
                ["sequence_id", "offset"])

        return place


def word_encoder(path: str):
    """Function from a word's bytes, white space around it allowed, to its token ids."""
    encode = merger(word_end_vocabulary(path))

    def encode_word(word: bytes) -> list[int]:
        # The tokenizer lower-cases each character on its own, so a last sigma keeps its common form.
        text = unicodedata.normalize("NFC", word.decode()).replace("Σ", "σ").lower()
        return [token for part in SPLIT.findall(text) for token in encode(part.encode() + WORD_END)]

    return encode_word


PIECES = "doc_id long, pieces array<struct<piece int, start long, length long, ids_crc32 long, ids binary>>"


def tokenised(batches: Iterator[pa.RecordBatch], path: str, capacity: int, keep_ids: bool) -> Iterator[pa.RecordBatch]:
    """The pieces of each document: its ids and the end token, cut at the capacity."""
    cache = PieceCache(word_encoder(path))
    end = np.array([END_TOKEN], "<u4")
    for batch in batches:
        for rows, data, bounds in blocks(batch.column("text")):
            solid = ~SPACE[data]
            words = np.flatnonzero(solid[1:] & ~solid[:-1]) + 1
            offsets = np.unique(np.concatenate([bounds, words]))
            ids, ends = cache.encode_slices(data, offsets)
            places = ends[np.searchsorted(offsets, bounds)]
            result = []
            for first, last in zip(places[:-1], places[1:]):
                document = np.append(ids[first:last], end)
                cuts = [document[start:start + capacity] for start in range(0, len(document), capacity)]
                result.append([{"piece": number, "start": number * capacity, "length": len(cut), "ids_crc32": zlib.crc32(cut),
                                "ids": cut.tobytes() if keep_ids else None} for number, cut in enumerate(cuts)])
            kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                                       ("ids_crc32", pa.int64()), ("ids", pa.binary())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[rows], pa.array(result, kind)], ["doc_id", "pieces"])


def pack_documents(docs: DataFrame, path: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Each piece of each document with its sequence and its place there.

    A null text is empty and still has its end token. Only documents longer
    than a sequence are cut. With ``keep_ids`` column ``ids`` holds the token
    ids, four bytes each. Rows that repeat an id are packed one by one. The
    plan is made from the number of pieces of each length alone.
    """
    pieces = (docs.select("doc_id", "text").mapInArrow(lambda batches: tokenised(batches, path, capacity, keep_ids), PIECES)
              .select("doc_id", F.inline("pieces")))
    pieces = numbered_within(pieces, "length", [F.col("doc_id"), F.col("piece"), F.col("ids_crc32")], "packing")
    counts = {row["length"]: row["pieces"] for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("pieces")).collect()}
    place = PackingPlan(counts, capacity).lookup()
    pieces = pieces.withColumn("_place", place("length", "number")).select("*", "_place.*").drop("_place", "number")
    return pieces if keep_ids else pieces.drop("ids")


def packed_sequences(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of every document, packed into as few sequences of at most 4096 tokens as the plan finds."""
    return pack_documents(read_documents(spark, base), tokenizer_file(WORD_FILE, tokenizer_dir))
