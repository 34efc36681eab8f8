"""Byte-level BPE: split texts by scanning transition functions, merge pieces, decode ids."""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroclim.llm.pair_merging import PieceCache, merger, rank_file, tokenizer_file
from hydroclim.llm.storage import read_documents
from hydroclim.llm.textblocks import blocks, gathered, sliced

RANK_FILE = "byte_bpe_50k.tiktoken"

# What a character is to the splitter. Some kinds depend on the characters after it.
LETTER, NUMBER, OTHER = 0, 1, 2
SHORT_SUFFIX, LONG_SUFFIX = 3, 4  # apostrophe before s, t, m, d; before re, ve, ll
JOINING_SPACE = 5                 # a plain space before a visible character belongs to that character's piece
LONE_SPACE = 6                    # other white space before a visible character
SPACE_RUN = 7                     # white space before more white space or the end
TEXT_END = 8
KINDS = 9

# What the splitter remembers after a character.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACES, AFTER_SPACE, ONE_LEFT, TWO_LEFT = range(8)

#: Stands for the end of each text among the code points.
END_POINT = 0x110000


def step(state: int, kind: int) -> tuple[int, bool]:
    """The state after a character and whether the character begins a piece."""
    if kind == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return (FRESH if state == ONE_LEFT else ONE_LEFT), False
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, SPACE_RUN: IN_SPACES}.get(kind, IN_OTHERS)
    if kind in (LETTER, NUMBER, OTHER):
        return run, state not in (run, AFTER_SPACE)
    if kind in (SHORT_SUFFIX, LONG_SUFFIX):
        if state in (IN_OTHERS, AFTER_SPACE):
            return IN_OTHERS, False
        return (ONE_LEFT if kind == SHORT_SUFFIX else TWO_LEFT), True
    if kind == SPACE_RUN:
        return run, state != run
    return (AFTER_SPACE if kind == JOINING_SPACE else FRESH), True


@functools.cache
def automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tables of the transition functions.

    A function maps the state before a stretch of text to the state after it;
    stretches combine by composition, which is associative. Returned are the
    function of each kind of character, the composition table, the state that
    each function leads to from the start, and which kinds begin a piece in
    which state.
    """
    functions = [tuple(range(8)), *(tuple(step(state, kind)[0] for state in range(8)) for kind in range(KINDS))]
    functions = list(dict.fromkeys(functions))
    number = {function: place for place, function in enumerate(functions)}
    for first in functions:
        for second in functions:
            for joined in (tuple(second[state] for state in first), tuple(first[state] for state in second)):
                if joined not in number:
                    number[joined] = len(functions)
                    functions.append(joined)
    compose = np.array([[number[tuple(second[state] for state in first)] for second in functions] for first in functions], np.uint8)
    kinds = np.array([number[tuple(step(state, kind)[0] for state in range(8))] for kind in range(KINDS)], np.uint8)
    begins = np.array([[step(state, kind)[1] for kind in range(KINDS)] for state in range(8)])
    return kinds, compose, np.array([function[FRESH] for function in functions], np.uint8), begins


def scanned(functions: np.ndarray, compose: np.ndarray, width: int = 64) -> np.ndarray:
    """The composition of all functions up to each place: rows are scanned side by side, then joined by their totals."""
    count = len(functions)
    grid = np.zeros((-(-count // width), width), np.uint8)  # function 0 changes nothing
    grid.ravel()[:count] = functions
    for column in range(1, width):
        grid[:, column] = compose[grid[:, column - 1], grid[:, column]]
    if len(grid) > 1:
        before = scanned(grid[:, -1].copy(), compose, width)[:-1]
        grid[1:] = compose[before[:, None], grid[1:]]
    return grid.ravel()[:count]


@functools.cache
def code_point_kinds() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE_RUN for each code point."""
    kinds = np.full(END_POINT + 1, OTHER, np.uint8)
    for point in range(END_POINT):
        category = unicodedata.category(chr(point))[0]
        if category in "LN":
            kinds[point] = LETTER if category == "L" else NUMBER
    spaces = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    kinds[spaces] = SPACE_RUN
    kinds[END_POINT] = TEXT_END
    return kinds


def piece_starts(points: np.ndarray) -> np.ndarray:
    """Whether a piece begins at each code point; END_POINT follows each text and counts as a beginning."""
    kinds = code_point_kinds()[points]
    after = np.append(points[1:], [END_POINT] * 2)
    visible = np.append(kinds[1:] < SPACE_RUN, False)
    kinds[(kinds == SPACE_RUN) & visible] = LONE_SPACE
    kinds[(kinds == LONE_SPACE) & (points == ord(" "))] = JOINING_SPACE
    quotes = np.flatnonzero(points == ord("'"))
    first, second = after[quotes], after[quotes + 1]
    kinds[quotes[np.isin(first, [*map(ord, "stmd")])]] = SHORT_SUFFIX
    long = ((second == ord("e")) & ((first == ord("r")) | (first == ord("v")))) | ((first == ord("l")) & (second == ord("l")))
    kinds[quotes[long]] = LONG_SUFFIX
    by_kind, compose, reached, begins = automaton()
    states = np.append(np.uint8(FRESH), reached[scanned(by_kind[kinds], compose)[:-1]])
    return begins[states, kinds]


def split(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte offset of each piece of a block plus the end, and the number of pieces before each text."""
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
    points = np.insert(np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4"), chars[1:], END_POINT)
    size = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
    size[points == END_POINT] = 0
    starts = np.flatnonzero(piece_starts(points))
    real = points[starts] != END_POINT
    offsets = (np.cumsum(size) - size)[starts[real]]
    return np.append(offsets, len(data)), np.concatenate([[0], np.cumsum(real)[~real]])


class Vocabulary:
    """Token bytes laid end to end, for decoding many ids at once."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.ends = np.cumsum([0, *map(len, tokens)])
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of ``ids`` and the offset of each id in them, plus the end."""
        return gathered(self.bytes, self.ends, ids)


def encoded(batches: Iterator[pa.RecordBatch], rank_path: str) -> Iterator[pa.RecordBatch]:
    """doc_id, token ids (little-endian 32-bit) and decoded bytes of each text."""
    ranks = rank_file(rank_path)
    cache, vocabulary = PieceCache(merger(ranks)), Vocabulary(ranks)
    for batch in batches:
        for rows, data, bounds in blocks(batch.column("text")):
            offsets, firsts = split(data, bounds)
            ids, ends = cache.encode_slices(data, offsets)
            text, places = vocabulary.decode(ids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[rows], sliced(ids, 4 * ends[firsts]), sliced(text, places[ends[firsts]])],
                ["doc_id", "ids", "decoded"])


def encode_texts(docs: DataFrame, rank_path: str) -> DataFrame:
    """``doc_id``, ``ids`` (binary, four bytes an id) and ``decoded`` (binary) of each row; a null text is empty."""
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: encoded(batches, rank_path), "doc_id long, ids binary, decoded binary")


def byte_bpe_round_trip(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document with its number of tokens and the digests of its ids and of the bytes they decode to."""
    tokens = encode_texts(read_documents(spark, base), tokenizer_file(RANK_FILE, tokenizer_dir))
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
