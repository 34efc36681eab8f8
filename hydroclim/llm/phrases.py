"""Phrase mining: word sequences that occur far more often than their parts suggest.

Texts are turned into word numbers block by block. Word sequences are counted
in counting quotient filters: a sequence's word numbers are permuted
invertibly, the first part of the result (the quotient) places it in the
filter and the rest (the remainder) is stored whole. So a filter is a sorted,
compact and lossless table of counts, and filters are merged like sorted lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydroclim.llm.storage import numbered_within, read_documents, stored
from hydroclim.llm.textblocks import joined_bytes, lowered, sliced

BLANK = np.isin(np.arange(256), [0x20, 0x09])
#: No phrase crosses one of these characters.
BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])

#: Bytes of text that become one block; a longer stretch without a break stays whole.
BLOCK_BYTES = 2 << 20
#: Entries that a task gathers before it hands its filter on, and entries meant for one merging task.
FILTER_ENTRIES = 2_000_000
#: Groups that the candidates of a language are ranked in before their best are ranked together.
RANKING_GROUPS = 64


# ---- word numbers ---------------------------------------------------------

def stretches(data: np.ndarray, bounds: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cuts ``data`` into stretches of about ``limit`` bytes that end with a text or at a break."""
    ends = np.union1d(np.flatnonzero(BREAK[data]) + 1, bounds[1:])
    first = 0
    while first < len(data):
        last = int(ends[max(np.searchsorted(ends, first + limit, "right") - 1, np.searchsorted(ends, first, "right"))])
        yield first, last
        first = last


def word_sequence(data: np.ndarray, starts_text: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of a stretch in lower case, and its words in order as places in that list plus 1; 0 stands at breaks."""
    solid = ~(BLANK[data] | BREAK[data])
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1] | starts_text[1:]
    last[:-1] &= ~solid[1:] | starts_text[1:]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    breaks = np.cumsum(BREAK[data] | starts_text)[begin]
    words = sliced(lowered(data)[solid], np.concatenate([[0], np.cumsum(end - begin)])).cast(pa.binary()).dictionary_encode()
    sequence = np.zeros(len(begin) + int(np.count_nonzero(np.diff(breaks))), np.uint32)
    sequence[np.arange(len(begin)) + np.cumsum(np.diff(breaks, prepend=breaks[:1]) > 0)] = words.indices.to_numpy().astype(np.uint32) + 1
    return words.dictionary, sequence


BLOCK = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64())), ("sequence", pa.binary())])


def as_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for number, lang in enumerate(langs.dictionary.to_pylist()):
            data, bounds = joined_bytes(batch.column("text").filter(pa.array(langs.indices.to_numpy() == number)))
            begins = np.zeros(len(data) + 1, bool)
            begins[bounds] = True
            for first, last in stretches(data, bounds):
                words, sequence = word_sequence(data[first:last], begins[first:last])
                if len(words):
                    counts = np.bincount(sequence, minlength=len(words) + 1)[1:]
                    yield pa.RecordBatch.from_pydict({"lang": [lang], "words": [words.cast(pa.string())], "counts": [counts], "sequence": [sequence.tobytes()]}, BLOCK)


# ---- counting quotient filters --------------------------------------------

def _mixed(one: np.ndarray, other: np.ndarray, turn: int, bits: int) -> np.ndarray:
    value = (one * np.uint64(0x9E3779B97F4A7C15) + other * np.uint64(0xC2B2AE3D27D4EB4F)) ^ np.uint64(0x165667B19E3779F9 * (turn + 1) % (1 << 64))
    return ((value ^ (value >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - bits)


def permuted(words: list[np.ndarray], bits: int) -> list[np.ndarray]:
    """Three numbers of ``bits`` bits, mixed so that the first depends on all; no two inputs give the same result."""
    words = list(words)
    for turn in range(4):
        words[turn % 3] = (words[turn % 3] + _mixed(words[(turn + 1) % 3], words[(turn + 2) % 3], turn, bits)) & np.uint64((1 << bits) - 1)
    return words


def restored(words: list[np.ndarray], bits: int) -> list[np.ndarray]:
    """The numbers that ``permuted`` was given."""
    words = list(words)
    for turn in reversed(range(4)):
        words[turn % 3] = (words[turn % 3] - _mixed(words[(turn + 1) % 3], words[(turn + 2) % 3], turn, bits)) & np.uint64((1 << bits) - 1)
    return words


class QuotientFilter(NamedTuple):
    """Counts by quotient and remainder, sorted by both."""

    quotient: np.ndarray
    remainder: np.ndarray
    count: np.ndarray

    @classmethod
    def summed(cls, quotient: np.ndarray, remainder: np.ndarray, count: np.ndarray) -> QuotientFilter:
        order = np.lexsort((remainder, quotient))
        quotient, remainder = quotient[order], remainder[order]
        new = np.ones(len(order), bool)
        new[1:] = (quotient[1:] != quotient[:-1]) | (remainder[1:] != remainder[:-1])
        first = np.flatnonzero(new)
        return cls(quotient[first], remainder[first], np.add.reduceat(count[order], first) if len(first) else count)

    @classmethod
    def of_sequence(cls, numbers: np.ndarray, bits: int) -> QuotientFilter:
        """Counts of all runs of two and three words; a number 0 ends a run."""
        numbers = np.concatenate([numbers, [0, 0]]).astype(np.uint64)
        one, two, three = numbers[:-2], numbers[1:-1], numbers[2:]
        pairs, triples = np.flatnonzero((one > 0) & (two > 0)), np.flatnonzero((one > 0) & (two > 0) & (three > 0))
        both = np.concatenate([pairs, triples])
        third = np.concatenate([np.zeros(len(pairs), np.uint64), three[triples]])
        quotient, high, low = permuted([one[both], two[both], third], bits)
        return cls.summed(quotient, high << np.uint64(bits) | low, np.ones(len(both), np.int64))

    @classmethod
    def merged(cls, filters: list[QuotientFilter]) -> QuotientFilter:
        return cls.summed(*map(np.concatenate, zip(*filters)))

    def shards(self, bits: int, shard_bits: int) -> Iterator[tuple[int, bytes, bytes, bytes]]:
        """The filter in parts by leading bits of the quotient: steps between quotients, remainders in as few bytes as hold them, counts."""
        width = -(-2 * bits // 8)
        shard = self.quotient >> np.uint64(bits - shard_bits)
        first = np.flatnonzero(np.diff(shard, prepend=np.uint64(1 << 63)))
        for begin, end in zip(first, [*first[1:], len(shard)]):
            steps = np.diff(self.quotient[begin:end], prepend=np.uint64(0)).astype("<u4")
            rest = self.remainder[begin:end].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
            yield int(shard[begin]), steps.tobytes(), rest.tobytes(), self.count[begin:end].astype("<u4").tobytes()

    @classmethod
    def unpacked(cls, steps: bytes, rest: bytes, counts: bytes, bits: int) -> QuotientFilter:
        width = -(-2 * bits // 8)
        steps = np.frombuffer(steps, "<u4")
        remainder = np.zeros((len(steps), 8), np.uint8)
        remainder[:, :width] = np.frombuffer(rest, np.uint8).reshape(-1, width)
        return cls(np.cumsum(steps, dtype=np.uint64), remainder.view("<u8").ravel(), np.frombuffer(counts, "<u4").astype(np.int64))

    def words(self, bits: int) -> list[np.ndarray]:
        return restored([self.quotient, self.remainder >> np.uint64(bits), self.remainder & np.uint64((1 << bits) - 1)], bits)


SHARD = pa.schema([("shard", pa.int64()), ("steps", pa.binary()), ("rest", pa.binary()), ("counts", pa.binary())])


def sequence_counts(blocks: DataFrame, words: int, occurrences: int, min_count: int) -> DataFrame:
    """Sequences of two (``third`` 0) and three words that occur ``min_count`` times or more, by word number.

    ``blocks`` holds, for each block, its ``sequence`` and the number of each
    of its words (``places``, ``numbers``); words without a number are too rare.
    """
    bits = max(4, words.bit_length())
    if bits > 32:
        raise ValueError(f"{words} words are more than 32-bit numbers can hold; raise min_count")
    shard_bits = min(bits, max(0, (2 * occurrences // FILTER_ENTRIES).bit_length()))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[QuotientFilter] = []

        def given_out() -> pa.RecordBatch:
            parts = list(QuotientFilter.merged(held).shards(bits, shard_bits))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(column, kind.type) for column, kind in zip(zip(*parts), SHARD)], schema=SHARD)

        for batch in batches:
            for sequence, places, numbers in zip(*(batch.column(name) for name in ("sequence", "places", "numbers"))):
                sequence = np.frombuffer(sequence.as_py(), np.uint32)
                number = np.zeros(int(sequence.max()) + 1, np.uint64)
                number[places.values.to_numpy()] = numbers.values.to_numpy()
                counts = QuotientFilter.of_sequence(number[sequence], bits)
                if len(counts.count):
                    held.append(counts)
                if sum(len(one.count) for one in held) >= FILTER_ENTRIES:
                    yield given_out()
        if held:
            yield given_out()

    def merged(parts: pa.Table) -> pa.Table:
        columns = [parts.column(name).to_pylist() for name in ("steps", "rest", "counts")]
        total = QuotientFilter.merged([QuotientFilter.unpacked(*part, bits) for part in zip(*columns)])
        often = QuotientFilter(*(values[total.count >= min_count] for values in total))
        return pa.table([*(word.astype(np.int64) for word in often.words(bits)), often.count], names=["first", "second", "third", "count"])

    shards = blocks.select("sequence", "places", "numbers").mapInArrow(counted, "shard long, steps binary, rest binary, counts binary")
    return shards.groupBy("shard").applyInArrow(merged, "first long, second long, third long, count long")


# ---- phrases ----------------------------------------------------------------

def _score(whole: Column, left: Column, right: Column) -> Column:
    """1000000 * whole * whole / (left * right), rounded down, in exact decimals."""
    exact = lambda column, digits: column.cast(f"decimal({digits},0)")
    return F.call_function("div", exact(exact(F.lit(1000000), 7) * exact(exact(whole, 15) * exact(whole, 15), 30), 38), exact(exact(left, 18) * exact(right, 18), 36))


def mine_phrases(docs: DataFrame, min_count: int = 10, per_lang: int = 2000) -> DataFrame:
    """The ``per_lang`` phrases of two and three words of each ``lang`` whose words belong together most.

    Words are in lower case (A to Z) and lie between blanks; phrases lie between
    breaks. A phrase counts from ``min_count`` occurrences (``a``) on. Of the ways
    to cut it in two, the one with the lowest score 1000000 a a / (l r) counts,
    where l and r count its parts. A pair that comes at least every other time
    inside one and the same longer phrase gives way to it. A null language is
    ``und``; ``n`` counts a language's words. Null and empty texts hold none.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    found = texts.mapInArrow(as_blocks, "lang string, words array<string>, counts array<long>, sequence binary")
    blocks = stored(found.withColumn("block", F.monotonically_increasing_id()), "phrase-blocks")
    words = blocks.select("lang", F.inline(F.arrays_zip("words", "counts"))).groupBy("lang", "words").agg(F.sum("counts").alias("count"))
    often = words.filter(F.col("count") >= min_count).select("lang", F.col("words").alias("word"), "count", F.lit(0).alias("_all"))
    vocabulary = stored(numbered_within(often, "_all", [F.col("lang"), F.col("word")], "phrase-words")
                        .select("lang", "word", F.col("count").alias("f"), (F.col("number") + 1).alias("number")), "phrase-vocabulary")
    sizes = vocabulary.agg(F.count(F.lit(1)), F.coalesce(F.sum("f"), F.lit(0))).first()

    numbers = (blocks.select("lang", "block", F.posexplode("words").alias("place", "word")).join(vocabulary, ["lang", "word"])
               .groupBy("block").agg(F.collect_list(F.struct((F.col("place") + 1).alias("place"), "number")).alias("_known"))
               .select("block", F.col("_known.place").alias("places"), F.col("_known.number").alias("numbers")))
    counts = stored(sequence_counts(blocks.select("block", "sequence").join(numbers, "block"), sizes[0], sizes[1], min_count), "phrase-counts")

    word = lambda place: vocabulary.select(F.col("number").alias(place), F.col("word").alias(f"{place}_word"), F.col("f").alias(f"{place}_f"), "lang")
    pair = counts.filter("third = 0").drop("third")
    triple = counts.filter("third > 0")
    inside = (triple.select(F.inline(F.array(F.struct("first", "second", "count"), F.struct(F.col("second").alias("first"), F.col("third").alias("second"), "count"))))
              .groupBy("first", "second").agg(F.max("count").alias("_longer")))
    pairs = (pair.join(inside, ["first", "second"], "left").filter("_longer is null or 100 * _longer < 50 * count")
             .join(word("first"), "first").join(word("second").drop("lang"), "second")
             .select("lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), F.col("count").alias("a"),
                     F.col("first_f").alias("l"), F.col("second_f").alias("r"), _score(F.col("count"), F.col("first_f"), F.col("second_f")).alias("score")))
    cut = lambda place, left, right: F.struct(_score(F.col("count"), F.col(left), F.col(right)).alias("score"), F.lit(place).alias("place"), F.col(left).alias("l"), F.col(right).alias("r"))
    triples = (triple.join(pair.withColumnRenamed("count", "_head"), ["first", "second"])
               .join(pair.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("count").alias("_tail")), ["second", "third"])
               .join(word("first"), "first").join(word("second").drop("lang"), "second").join(word("third").drop("lang"), "third")
               .withColumn("_cut", F.least(cut(1, "first_f", "_tail"), cut(2, "_head", "third_f")))
               .select("lang", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), F.col("count").alias("a"), "_cut.l", "_cut.r", "_cut.score"))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # The best of each group are ranked first, so that no task sorts all phrases of a language.
    best = (pairs.unionByName(triples).withColumn("_group", F.hash("phrase") % RANKING_GROUPS)
            .withColumn("_place", F.row_number().over(Window.partitionBy("lang", "_group").orderBy(*order))).filter(F.col("_place") <= per_lang))
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= per_lang)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def corpus_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The best phrases of each language of the folder's documents."""
    return mine_phrases(read_documents(spark, base))
