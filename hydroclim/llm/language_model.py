"""Text log-probabilities from a log-bilinear model trained with noise-contrastive estimation."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroclim.llm.storage import read_documents, stored
from hydroclim.llm.textblocks import blocks, lowered_words

#: The end of a text, counted as a token; no word equals it.
END = b"\n"

#: A word has vectors of its own if it occurs so often and makes up at least
#: one in SHARED_WORDS of all tokens, so there are never more than that many.
FREQUENT = 50
#: Words whose counts every task holds; the counts of all others are joined.
SHARED_WORDS = 200_000
#: Groups of the other words, by their first HEAD bytes; the words of a group share vectors.
GROUPS = 1024
HEAD = 3
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 300_000

#: Earlier tokens that predict the next one, and the length of their vectors.
CONTEXT = 4
WIDTH = 16
#: Noise for each token: classes, by their expectation, and words drawn from the token's class.
CLASS_NOISE = 50
WORD_NOISE = 1
#: Tokens that a step learns from, and that are scored at a time.
STEP = 4096
SCORED_TOKENS = 1 << 15
#: A task with fewer steps of text goes over them again until it has taken so many.
LEAST_STEPS = 200
#: The tasks first learn on one in so many texts, then on all, each time from the average of what they learnt before.
SHARES = (8, 1)
RATE = 0.15
#: Rows of vectors that a task passes on at a time.
PASSED_ROWS = 10_000


def held_out(doc_id: Column) -> Column:
    """A seventh of the documents, by checksum of the id, and rows without an id never serve for learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(True))


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts of the texts a task reads."""
    held: Counter[bytes] = Counter()

    def passed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "count"])

    for batch in batches:
        for _, data, bounds in blocks(batch.column("text")):
            words, _ = lowered_words(data, bounds)
            held.update(dict(zip(words.dictionary.to_pylist(), np.bincount(words.indices.to_numpy()).tolist())))
            held[END] += len(bounds) - 1
            if len(held) > HELD_WORDS:
                yield passed()
                held.clear()
    yield passed()


class Encoder:
    """Turns texts into the numbers of their tokens and looks up the word counts that every task holds.

    Number 0 is the end of a text, then follow the frequent words, most
    frequent first, and the groups of all other words. A word of a group has
    the group's probability times its share in the group.
    """

    def __init__(self, shared: dict[bytes, int], ends: int, frequent: int, groups: np.ndarray):
        self.shared, self.ends, self.groups = shared, ends, np.log10(groups)
        self.own = frequent + 1
        self.place = {word: number for number, word in enumerate(list(shared)[:frequent], 1)}

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in blocks(batch.column("text")):
                yield self.encoded(batch.column("doc_id")[rows], batch.column("held_out")[rows], data, bounds)

    def encoded(self, doc_id: pa.Array, out: pa.Array, data: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        """Tokens and counts of each text, and the words whose counts are still to be joined."""
        texts = len(bounds) - 1
        words, owner = lowered_words(data, bounds)
        index, distinct = words.indices.to_numpy(), words.dictionary.to_pylist()
        number = np.array([self.place.get(word) or self.own + zlib.crc32(word[:HEAD]) % GROUPS for word in distinct], np.int32)
        count = np.array([self.shared.get(word, -1) for word in distinct], np.int64)
        ends = np.searchsorted(owner, np.arange(texts), "right")
        offsets = np.concatenate([[0], ends + np.arange(1, texts + 1)])
        tokens = np.insert(number[index], ends, 0)

        part = np.log10(np.maximum(count, 0) + 1)
        rare = number >= self.own
        within = np.where(rare, part - self.groups[np.where(rare, number - self.own, 0)], 0.0)
        known = np.bincount(owner, count[index] > 0, texts).astype(np.int64) + (self.ends > 0)
        unknown = count[index] < 0
        cells, times = np.unique(owner[unknown] * max(1, len(distinct)) + index[unknown], return_counts=True)
        of, word = np.divmod(cells, max(1, len(distinct)))
        listed = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(of, np.arange(texts + 1)), pa.int32()),
            pa.StructArray.from_arrays([words.dictionary.take(pa.array(word)), pa.array(times)], ["word", "times"]))
        stream = pa.Array.from_buffers(pa.large_binary(), texts, [None, pa.py_buffer(4 * offsets), pa.py_buffer(tokens.astype(np.int32))])
        return pa.RecordBatch.from_arrays(
            [doc_id, out, pa.array(np.diff(offsets)), pa.array(known), pa.array(np.bincount(owner, part[index], texts) + np.log10(self.ends + 1)),
             pa.array(np.bincount(owner, within[index], texts)), stream.cast(pa.binary()), listed],
            ["doc_id", "held_out", "n_tokens", "known", "held", "within", "tokens", "open"])


ENCODED = ("doc_id long, held_out boolean, n_tokens long, known long, held double, within double, tokens binary, "
           "open array<struct<word binary, times long>>")


def token_blocks(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of whole texts: their rows, their tokens after CONTEXT zeros, each token's place in its text, the texts' offsets."""
    for rows, data, bounds in blocks(column):
        tokens, offsets = data.view(np.int32), bounds // 4
        place = np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets))
        yield rows, np.concatenate([np.zeros(CONTEXT, np.int32), tokens]), place, offsets


class Vectors:
    """All vectors of the model as rows of one table: of earlier words, of their positions, of classes and of words.

    The prediction from the earlier words is the sum of their vectors, each
    weighted by the vector of its position. Its product with the vector of a
    class scores the class, that with the vector of a word scores the word
    within its class; the last element of both is a bias. Words of similar
    frequency form a class, about as many as there are classes, so making the
    probabilities add up to 1 takes two short sums.
    """

    def __init__(self, counts: np.ndarray):
        self.size = len(counts)
        self.span = int(np.ceil(np.sqrt(self.size)))
        starts = np.arange(0, self.size, self.span)
        self.members = np.minimum(self.span, self.size - starts)
        mass = np.add.reduceat(counts, starts)
        self.chance = (mass / mass.sum()).astype(np.float32)
        self.positions = self.size
        self.classes = self.positions + CONTEXT
        self.words = self.classes + len(starts)
        self.table = np.zeros((self.words + self.size, WIDTH + 1), np.float32)
        self.table[:self.size, :-1] = np.random.default_rng(11).normal(0, 0.1, (self.size, WIDTH))
        self.table[self.positions:self.classes, :-1] = CONTEXT ** -0.5
        self.table[self.classes:self.words, -1] = np.log(self.chance)
        self.table[self.words:, -1] = np.log(counts / np.repeat(mass, self.members))

    def predicted(self, stream: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors of the tokens of a stream, and the prediction for each token after the first CONTEXT."""
        seen, weights = self.table[stream], self.table[self.positions:self.classes]
        guess = seen[CONTEXT - 1:-1] * weights[0]
        for back in range(1, CONTEXT):
            guess += seen[CONTEXT - 1 - back:-1 - back] * weights[back] * (place >= back)[:, None]
        guess[:, -1] = 1
        return seen, guess

    def log_chance(self, stream: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Log10 probability of each token of a stream after the first CONTEXT."""
        tokens = stream[CONTEXT:]
        guess, group = self.predicted(stream, place)[1], tokens // self.span
        found = chosen(guess @ self.table[self.classes:self.words].T, group)
        order = np.argsort(group, kind="stable")
        bounds = np.searchsorted(group[order], np.arange(len(self.members) + 1))
        for number in np.flatnonzero(np.diff(bounds)):
            rows, first = order[bounds[number]:bounds[number + 1]], number * self.span
            words = self.table[self.words + first:self.words + first + self.members[number]]
            found[rows] += chosen(guess[rows] @ words.T, tokens[rows] - first)
        return found / np.log(10)


def chosen(scores: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Logarithm of the softmax of each row at one column."""
    scores -= scores.max(axis=1, keepdims=True)
    own = scores[np.arange(len(scores)), column]
    return own.astype(float) - np.log(np.exp(scores, out=scores).sum(axis=1))


def likely(scores: np.ndarray) -> np.ndarray:
    """Logistic function."""
    return 1 / (1 + np.exp(-np.clip(scores, -50, 50)))


def added(index: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of ``index`` and the sum of the rows of each."""
    order = np.argsort(index)
    ordered = index[order]
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    return ordered[first], np.add.reduceat(rows[order], first)


class Learner:
    """Noise-contrastive estimation: tells the tokens of the texts a task reads from noise.

    Classes are told from CLASS_NOISE classes drawn by frequency, whose
    expected effect is taken instead of draws; words from WORD_NOISE words drawn
    from the same class.
    """

    def __init__(self, vectors: Vectors, turn: int):
        self.vectors, self.turn = vectors, turn

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors times their weights, the number of steps that changed them."""
        table = self.vectors.table = self.vectors.table.copy()
        # Averaged vectors start with short steps, so that a task refines them instead of starting over.
        self.squares, self.weights = np.full_like(table, 1.0 if self.turn else 1e-6), np.zeros(len(table))
        self.random = np.random.default_rng(self.turn)
        early, steps = [], 0
        for batch in batches:
            for _, stream, place, _ in token_blocks(batch.column("tokens")):
                for first in range(0, len(place), STEP):
                    part = stream[first:first + STEP + CONTEXT], place[first:first + STEP]
                    self.step(*part)
                    steps += 1
                    if steps < LEAST_STEPS:
                        early.append(part)
        for again in range(LEAST_STEPS - steps if steps else 0):
            self.step(*early[again % steps])
        changed = np.flatnonzero(self.weights)
        for first in range(0, len(changed), PASSED_ROWS):
            rows = changed[first:first + PASSED_ROWS]
            columns = (table[rows] * self.weights[rows, None]).astype(np.float32).T
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(self.weights[rows]), *map(pa.array, columns)],
                                             ["number", "weight", *(f"v{n}" for n in range(WIDTH + 1))])

    def step(self, stream: np.ndarray, place: np.ndarray) -> None:
        model, tokens = self.vectors, stream[CONTEXT:]
        seen, guess = model.predicted(stream, place)
        group, every = tokens // model.span, np.arange(len(tokens))

        classes = model.table[model.classes:model.words]
        noise = CLASS_NOISE * model.chance
        against = -classes.T
        against[-1] += np.log(noise)
        with np.errstate(over="ignore"):  # an infinite exponential gives the right limit, 0
            error = np.exp(guess @ against)
        error += 1
        np.divide(noise, error, out=error)
        error[every, group] += error[every, group] / noise[group] - 1
        slope, class_slope = -(error @ classes), -(error.T @ guess)

        members = model.members[group]
        drawn = group * model.span + (self.random.random((WORD_NOISE, len(tokens))) * members).astype(np.int64)
        offset = np.log(WORD_NOISE / members).astype(np.float32)
        targets, slopes = [tokens, *drawn], []
        for number, target in enumerate(targets):
            words = model.table[model.words + target]
            miss = (number == 0) - likely(np.einsum("ij,ij->i", guess, words) - offset)
            slope += words * miss[:, None]
            slopes.append(guess * miss[:, None])

        slope[:, -1] = 0
        weights = model.table[model.positions:model.classes]
        back_slope, weight_slope = np.zeros_like(seen), np.zeros_like(weights)
        for back in range(CONTEXT):
            reached = slope * (place >= back)[:, None] if back else slope
            part = slice(CONTEXT - 1 - back, len(stream) - 1 - back)
            back_slope[part] += reached * weights[back]
            weight_slope[back] = np.einsum("ij,ij->j", reached, seen[part])
        word, word_slope = added(np.concatenate(targets), np.concatenate(slopes))
        self.change(*added(stream, back_slope))
        self.change(np.arange(model.positions, model.words), np.concatenate([weight_slope, class_slope]))
        self.change(model.words + word, word_slope)

    def change(self, rows: np.ndarray, slope: np.ndarray) -> None:
        """Move rows along their slope, in smaller steps the more they moved before."""
        squares = self.squares[rows] + slope ** 2
        self.squares[rows] = squares
        self.weights[rows] += 1
        self.vectors.table[rows] += RATE * slope / np.sqrt(squares)


def train(texts: DataFrame, counts: np.ndarray) -> Vectors:
    """Vectors learnt from the ``tokens`` of texts; ``counts`` holds the positive count of each token number.

    Each task learns from its own texts. A vector is then the average over the
    tasks, weighted by how often each of them changed it.
    """
    vectors = Vectors(counts)
    names = [f"v{n}" for n in range(WIDTH + 1)]
    schema = "number long, weight double, " + ", ".join(f"{name} float" for name in names)
    for turn, share in enumerate(SHARES):
        learner = Learner(vectors, turn)
        part = texts if share == 1 else texts.filter(F.crc32("tokens") % share == 0).coalesce(texts.sparkSession.sparkContext.defaultParallelism)
        learnt = stored(part.mapInArrow(lambda batches: learner(batches), schema).groupBy("number")
                        .agg(*[(F.sum(name) / F.sum("weight")).cast("float").alias(name) for name in names]),
                        "language-model-vectors", drop_shuffles=True).toArrow()
        vectors.table = vectors.table.copy()
        if learnt.num_rows:
            vectors.table[learnt.column("number").to_numpy()] = np.stack([learnt.column(name).to_numpy() for name in names], axis=1)
    return vectors


def scored(batches: Iterator[pa.RecordBatch], vectors: Vectors) -> Iterator[pa.RecordBatch]:
    """Add the model's log10 probability of each text's tokens."""
    for batch in batches:
        for rows, stream, place, offsets in token_blocks(batch.column("tokens")):
            chance = np.concatenate([vectors.log_chance(stream[first:first + SCORED_TOKENS + CONTEXT], place[first:first + SCORED_TOKENS])
                                     for first in range(0, len(place), SCORED_TOKENS)])
            kept = [batch.column(name)[rows] for name in KEPT]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(np.add.reduceat(chance, offsets[:-1]))], [*KEPT, "model"])


KEPT = ["row", "doc_id", "held_out", "n_tokens", "known", "held", "within"]
SCORED = "row long, doc_id long, held_out boolean, n_tokens long, known long, held double, within double, model double"


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of each text of ``doc_id, text`` by word counts alone and by the model.

    A null text is empty: it has its end token only. All counts come from every
    document that is not held out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", held_out(F.col("doc_id")).alias("held_out"))
    counts = stored(docs.filter(~F.col("held_out")).select("text").mapInArrow(counted, "word binary, count long")
                    .groupBy("word").agg(F.sum("count").alias("count")).filter("count > 0"), "language-model-counts", drop_shuffles=True)
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    top = counts.orderBy(F.desc("count"), "word").limit(SHARED_WORDS).toArrow()
    shared = dict(zip(top.column("word").to_pylist(), top.column("count").to_pylist()))
    least = max(FREQUENT, -(-total["tokens"] // SHARED_WORDS))
    end = counts.filter(F.col("word") == F.lit(END)).first()
    ends = end["count"] if end else 0
    shared.pop(END, None)
    own = [count for count in shared.values() if count >= least]

    sizes, rare = np.ones(GROUPS), np.zeros(GROUPS)
    group = F.crc32(F.expr(f"substring(word, 1, {HEAD})")) % GROUPS
    others = counts.filter((F.col("count") < least) & (F.col("word") != F.lit(END))).groupBy(group.cast("int").alias("group"))
    for row in others.agg(F.sum("count").alias("count"), F.count(F.lit(1)).alias("words")).collect():
        sizes[row["group"]], rare[row["group"]] = row["count"] + row["words"] + 1, row["count"]

    encoder = Encoder(shared, ends, len(own), sizes)
    encoded = stored(docs.mapInArrow(lambda batches: encoder(batches), ENCODED)
                     .withColumn("row", F.monotonically_increasing_id()), "language-model-tokens")
    vectors = train(encoded.filter(~F.col("held_out")).select("tokens"), np.array([ends, *own, *rare]) + 1.0)
    model = encoded.select(*KEPT, "tokens").mapInArrow(lambda batches: scored(batches, vectors), SCORED)

    found = (encoded.select("row", F.inline("open")).join(counts, "word").groupBy("row")
             .agg(F.sum("times").alias("_known"), F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("_part")))
    part = F.coalesce("_part", F.lit(0.0))
    smoothed = float(np.log10(total["tokens"] + total["words"] + 1))
    return model.join(found, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(total["tokens"]).cast("long").alias("train_tokens"),
        (F.col("held") + part - F.col("n_tokens") * smoothed).alias("base_score"),
        (F.col("model") + F.col("within") + part).alias("score"))


def text_log_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its token counts and its log10 probability by word counts and by the model."""
    return score_texts(read_documents(spark, base))
