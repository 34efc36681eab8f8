"""Groups of documents with similar word sequences: a set-similarity join on token-combination prefixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from hydroclim.llm.quality import BASE, SpanHasher, mixed
from hydroclim.llm.storage import read_documents, stored
from hydroclim.llm.textblocks import blocks, lowered, word_spans

#: Counters of the frequency sketch, as a power of two.
SKETCH_BITS = 18
#: Sets under this size index pairs of frequent shingles, larger ones single shingles; sets that could be similar to both kinds do both.
PAIRED_UNDER = 48
#: Sets that share a signature are compared each with each up to this number, and above it with so many chosen ones first.
CROWD = 2
CENTRES = 3
#: Fewest bits of a set's parity map; larger sets have two to four bits for each shingle.
PARITY_BITS = 256
#: Bits of the map of wanted ids, 4 MB in all.
WANTED_BITS = 1 << 25


def shingle_sets(texts: pa.Array, length: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For each block: its rows, the distinct shingle hashes text by text, and the text of each.

    A text with fewer words than ``length`` has one shingle of all its words.
    """
    for rows, data, bounds in blocks(texts):
        starts, ends, owner = word_spans(data, bounds)
        words = SpanHasher(lowered(data))(starts, ends)
        count = np.bincount(owner, minlength=len(bounds) - 1)
        before = np.arange(len(owner)) - (np.cumsum(count) - count)[owner]
        size = np.minimum(count[owner], length)
        first = before <= count[owner] - size
        padded = np.concatenate([words, np.zeros(length, np.uint64)])
        rolling = np.zeros(len(words), np.uint64)
        for step in range(length):
            rolling = np.where(step < size, rolling * np.uint64(BASE) + padded[step:step + len(words)], rolling)
        shingles, owner = mixed(rolling[first] + size[first].astype(np.uint64)), owner[first]
        order = np.lexsort((shingles, owner))
        shingles, owner = shingles[order], owner[order]
        fresh = np.ones(len(order), bool)
        fresh[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
        yield rows, shingles[fresh], owner[fresh]


def sketched(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """How many shingles of a task's texts fall on each counter."""
    total = np.zeros(1 << SKETCH_BITS, np.int64)
    for batch in batches:
        for _, shingles, _ in shingle_sets(batch.column("text"), length):
            total += np.bincount((shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=len(total))
    slots = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "count"])


def frequent_slots(docs: DataFrame, length: int) -> np.ndarray:
    """Counters that stand out from the average by over four standard deviations of chance."""
    counts = np.zeros(1 << SKETCH_BITS)
    sums = docs.select("text").mapInArrow(lambda batches: sketched(batches, length), "slot long, count long").groupBy("slot").agg(F.sum("count"))
    for slot, count in sums.collect():
        counts[slot] = count
    return counts > counts.mean() + 4 * np.sqrt(counts.mean()) + 10


class Signer:
    """Signatures of each set; two similar sets that differ share at least one.

    Shingles are ordered by hash, frequent ones last. With a required overlap
    of o, the first n - o + 2 shingles of two similar sets share at least two.
    So either a rare one is shared, or two frequent ones are. Rare shingles are
    indexed alone. Frequent ones are indexed in pairs in small sets; in large
    sets they come this early only when nearly all shingles are frequent.

    With each signature goes the number of the set's shingles before it. Where
    a signature is the first thing that two sets share, none of these are in
    the other set, so both numbers together tell how much the sets differ.
    """

    def __init__(self, frequent: np.ndarray, length: int, percent: int):
        self.frequent, self.length, self.percent = frequent, length, percent

    def signatures(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(shingles)
        overlap = -(-self.percent * n // 100)
        if 100 * n < self.percent * (n + 1):
            return shingles[:0], np.zeros(0, np.int64)  # only an equal set is similar enough
        common = self.frequent[(shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
        order = np.lexsort((mixed(shingles), common))[:n - overlap + 2]
        early, common = shingles[order], common[order]
        parts, often = [early[~common]], early[common]
        before, before_often = [np.flatnonzero(~common)], np.flatnonzero(common)
        if n >= PAIRED_UNDER:
            parts.append(often)
            before.append(before_often)
        if self.percent * n <= 100 * PAIRED_UNDER:
            a, b = np.triu_indices(len(often), 1)
            parts.append(mixed(often[a] * np.uint64(BASE) + often[b]))
            before.append(before_often[b] - 1)
        return np.concatenate(parts), np.concatenate(before)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, shingles, owner in shingle_sets(batch.column("text"), self.length):
                ends = np.searchsorted(owner, np.arange(rows.stop - rows.start + 1))
                sets = [shingles[a:b] for a, b in zip(ends[:-1], ends[1:])]
                common = self.frequent[(shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
                signatures = [self.signatures(one) for one in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows], pa.array(np.diff(ends)), pa.array(set_ids(shingles, ends)),
                     pa.array([signs.view(np.int64) for signs, _ in signatures], pa.list_(pa.int64())),
                     pa.array([before.astype(np.int32) for _, before in signatures], pa.list_(pa.int32())),
                     pa.array([parity(one) for one in sets], pa.list_(pa.int64())),
                     pa.array(np.bincount(owner[~common], minlength=len(sets)))],
                    ["doc_id", "n_shingles", "set_id", "signatures", "before", "parity", "rare"])


def parity(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each bit.

    Two sets differ in at least as many shingles as their maps differ in bits.
    """
    bits = max(PARITY_BITS, 1 << (2 * len(shingles)).bit_length())
    odd = np.bincount((mixed(shingles) % np.uint64(bits)).astype(np.int64), minlength=bits) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def halved(bits: Column) -> Column:
    """The parity map with half as many bits."""
    half = F.shiftright(F.size(bits), 1)
    return F.zip_with(F.slice(bits, F.lit(1), half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseXOR(y))


def differing_bits(a: Column, b: Column) -> Column:
    """In how many bits two parity maps differ, at the size of the smaller; 0 when one is over twice as large."""
    a, b = F.when(F.size(a) > F.size(b), halved(a)).otherwise(a), F.when(F.size(b) > F.size(a), halved(b)).otherwise(b)
    each = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.coalesce(F.aggregate(each, F.lit(0), lambda total, bits: total + bits), F.lit(0))


def coarse(bits: Column) -> list[Column]:
    """The parity map at its fewest bits, as columns ``bits0`` and on."""
    words = PARITY_BITS // 64

    def folded(part: int) -> Column:
        return F.aggregate(F.filter(bits, lambda _, place: place % words == part), F.lit(0).cast("long"), lambda x, y: x.bitwiseXOR(y))

    return [folded(part).alias(f"bits{part}") for part in range(words)]


def within(differ: Column, n: Column, other_n: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough when at least ``differ`` shingles are in one of them only."""
    return (100 + percent) * differ <= (100 - percent) * (n + other_n)


def set_ids(shingles: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each whole set."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(shingles * np.uint64(BASE)), dtype=np.uint64)])
    return mixed(sums[ends[1:]] - sums[ends[:-1]] + np.diff(ends).astype(np.uint64)).view(np.int64)


def sets_of(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, shingles, owner in shingle_sets(batch.column("text"), length):
            ends = np.searchsorted(owner, np.arange(rows.stop - rows.start + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(set_ids(shingles, ends)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(shingles.view(np.int64)))],
                ["set_id", "shingles"])


def possible(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs ``a, b`` that sizes and parity maps do not rule out."""
    left, right = (known.select(F.col("set_id").alias(name), F.col("n").alias(f"_n{name}"), F.col("parity").alias(f"_{name}")) for name in "ab")
    differ = differing_bits(F.col("_a"), F.col("_b"))
    return (pairs.distinct().join(left, "a").join(right, "b")
            .filter(within(differ, F.col("_na"), F.col("_nb"), percent)).select("a", "b"))


def with_ids_of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``chosen``.

    A map of fixed size, with one bit set for each wanted id's hash, keeps most
    other rows out of the join, so their texts are not moved.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(WANTED_BITS)) + 1
    parts = (chosen.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    wanted = np.zeros(WANTED_BITS // 8, np.uint8)
    for row in parts:
        bits = np.frombuffer(row["bits"], np.uint8)
        wanted[(row["part"] - 1) * len(bits):row["part"] * len(bits)] = bits

    @F.arrow_udf(BooleanType())
    def perhaps(slots: pa.Array) -> pa.Array:
        places = slots.to_numpy(zero_copy_only=False) - 1
        return pa.array((wanted[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool))

    return docs.filter(perhaps(slot)).join(chosen, "doc_id", "left_semi")


def similar(docs: DataFrame, signed: DataFrame, pairs: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough, compared in full."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    # Of equal sets one document is read: the one with the smallest id.
    chosen = signed.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).join(wanted, "set_id", "left_semi").select("doc_id")
    texts = with_ids_of(docs.select("doc_id", "text"), chosen).select("text")
    sets = stored(texts.mapInArrow(lambda batches: sets_of(batches, length), "set_id long, shingles array<long>")
                  .join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"]), "similar-sets")
    left, right = (sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"_{name}")) for name in "ab")
    both = F.size(F.array_intersect("_a", "_b"))
    return (pairs.join(left, "a").join(right, "b")
            .filter(100 * both >= percent * (F.size("_a") + F.size("_b") - both)).select("a", "b"))


def components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (node, label) after joining the groups that ``links`` (a, b) connect; the smallest label wins.

    Each round takes the smallest label next to a group and then the label's
    own label, so the number of rounds grows with the logarithm of a chain.
    """
    named = links.join(labels.select(F.col("node").alias("a"), F.col("label").alias("x")), "a").join(
        labels.select(F.col("node").alias("b"), F.col("label").alias("y")), "b").filter("x != y")
    edges = stored(named.select("x", "y").union(named.select("y", "x")).distinct(), "similar-edges")
    if edges.isEmpty():
        return labels
    groups = edges.select(F.col("x").alias("group")).distinct().withColumn("to", F.col("group"))
    while True:
        near = (edges.join(groups.select(F.col("group").alias("y"), "to"), "y").groupBy(F.col("x").alias("group")).agg(F.min("to").alias("near")))
        lower = groups.join(near, "group").select("group", "to", F.least("to", "near").alias("next"))
        jump = lower.select(F.col("group").alias("next"), F.col("next").alias("far"))
        after = stored(lower.join(jump, "next", "left").select("group", F.coalesce("far", "next").alias("next"), "to"), "similar-groups")
        groups = after.select("group", F.col("next").alias("to"))
        if after.filter("next != to").isEmpty():
            break
    return stored(labels.join(groups.withColumnRenamed("group", "label"), "label", "left")
                  .select("node", F.coalesce("to", "label").alias("label")), "similar-labels")


def linked_sets(docs: DataFrame, signed: DataFrame, length: int, percent: int) -> DataFrame:
    """``node, label`` for each set that shares a signature with another: sets with one label are connected by links.

    Small crowds around a signature are compared pair by pair, large ones with
    a few of their members only, so a large group of near copies costs a few
    comparisons each. Where a large crowd still holds several groups, the sets
    outside its largest group are then compared with all others that coarse
    parity maps and the shingles before the signature leave possible.
    """
    by_sign = Window.partitionBy("sign")
    entries = (signed.select("set_id", F.col("n_shingles").alias("n"), "rare", F.explode(F.arrays_zip("signatures", "before")).alias("_s"))
               .select("set_id", "n", "rare", F.col("_s.signatures").alias("sign"), F.col("_s.before").alias("before")).repartition("sign")
               .groupBy("sign", "set_id").agg(F.first("n").alias("n"), F.first("rare").alias("rare"), F.min("before").alias("before"))
               .withColumn("sets", F.count(F.lit(1)).over(by_sign)).filter("sets > 1"))
    entries = stored(entries, "similar-signatures")
    nodes = entries.select("set_id").distinct()
    known = stored(signed.select("set_id", F.col("n_shingles").alias("n"), "parity").join(nodes, "set_id", "left_semi")
                   .dropDuplicates(["set_id"]), "similar-parities")
    labels = nodes.select(F.col("set_id").alias("node"), F.col("set_id").alias("label"))

    close = (F.col("n") * 100 >= F.col("other_n") * percent) & (F.col("other_n") * 100 >= F.col("n") * percent)
    first_shared = within(F.col("before") + F.col("other_before"), F.col("n"), F.col("other_n"), percent)
    other = entries.select("sign", F.col("set_id").alias("other"), F.col("n").alias("other_n"), F.col("before").alias("other_before"))
    small = entries.filter(F.col("sets") <= CROWD).join(other, "sign").filter(close & first_shared & (F.col("set_id") < F.col("other")))
    large = entries.filter(F.col("sets") > CROWD)
    pairs = small.select(F.col("set_id").alias("a"), F.col("other").alias("b"))
    for turn in range(CENTRES):
        # The first centre has the fewest rare shingles: it is the copy nearest to what the others share.
        rank = F.struct(F.lit(0) if turn else F.col("rare"), F.xxhash64("set_id", F.lit(turn)))
        centre = large.groupBy("sign").agg(F.min(F.struct(rank.alias("rank"), F.col("set_id").alias("other"),
                                                          F.col("n").alias("other_n"))).alias("c")).select("sign", "c.*")
        star = large.join(centre, "sign").filter(close & (F.col("set_id") != F.col("other")))
        pairs = pairs.union(star.select(F.least("set_id", "other"), F.greatest("set_id", "other")))
    pairs = stored(possible(pairs, known, percent), "similar-pairs")
    labels = components(labels, similar(docs, signed, pairs, length, percent))

    traits = labels.withColumnRenamed("node", "set_id").join(known.select("set_id", *coarse(F.col("parity"))), "set_id")
    now = stored(large.join(traits, "set_id"), "similar-rest")
    sizes = now.groupBy("sign", "label").agg(F.count(F.lit(1)).alias("members"))
    largest = sizes.groupBy("sign").agg(F.max(F.struct("members", "label")).alias("top"), F.count(F.lit(1)).alias("groups"))
    outside = now.join(largest.filter("groups > 1").select("sign", F.col("top.label").alias("top")), "sign").filter("label != top")
    maps = [name for name in now.columns if name.startswith("bits")]
    others = now.select("sign", F.col("set_id").alias("other"),
                        *[F.col(name).alias(f"other_{name}") for name in ["n", "before", "label", *maps]])
    differ = sum((F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}"))) for name in maps), F.lit(0))
    rest = (outside.join(others, "sign")
            .filter(close & first_shared & (F.col("label") != F.col("other_label")) & within(differ, F.col("n"), F.col("other_n"), percent))
            .select(F.least("set_id", "other").alias("a"), F.greatest("set_id", "other").alias("b")))
    rest = stored(possible(rest, known, percent).join(pairs, ["a", "b"], "left_anti"), "similar-pairs")
    return labels if rest.isEmpty() else components(labels, similar(docs, signed, rest, length, percent))


def similar_groups(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    Documents are linked when ``percent`` of the shingles that either has are in
    both, and grouped by links; the group is named by its smallest doc_id. Texts
    without words have no shingles and stand alone, as do rows without an id.
    """
    signer = Signer(frequent_slots(docs, length), length, percent)
    signed = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda batches: signer(batches), "doc_id long, n_shingles long, set_id long, signatures array<long>, before array<int>, parity array<long>, rare long"), "similar-signed")
    labels = linked_sets(docs, signed.filter("n_shingles > 0 AND doc_id IS NOT NULL"), length, percent)
    named = (signed.select("doc_id", "n_shingles", "set_id").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
             .withColumn("group", F.coalesce("label", "set_id")))
    first = named.filter("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("first"))
    return (named.join(first, "group", "left")
            .select("doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("first"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the near copies: of each group the document with the smallest id stays.

    Groups link documents with 80 % or more five-word shingles in common. Rows without an id stay.
    """
    copies = similar_groups(docs).filter("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def similar_document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its number of four-word shingles and its group at 85 % similarity."""
    return similar_groups(read_documents(spark, base), length=4, percent=85)
