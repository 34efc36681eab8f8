"""Byte-pair merging with a bounded cache of pieces."""

from __future__ import annotations

import base64
import functools
import json
import os
import struct
from collections.abc import Callable

import numpy as np
import tiktoken

from hydroclim.llm.textblocks import gathered, sliced

#: Pieces kept per worker process, and the longest piece kept. The cache starts anew when full.
CACHED_PIECES = 400_000
CACHED_BYTES = 64


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file of the tokenizer folder (default: environment variable TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def merger(ranks: dict[bytes, int]) -> Callable[[bytes], list[int]]:
    """Function from the bytes of one piece to its token ids."""
    return tiktoken.Encoding("pieces", pat_str=r".", mergeable_ranks=ranks, special_tokens={})._encode_single_piece


class PieceCache(dict):
    """Little-endian 32-bit token ids of each piece, made on first use."""

    def __init__(self, encode: Callable[[bytes], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: bytes) -> bytes:
        ids = struct.pack(f"<{len(ids := self.encode(piece))}I", *ids)
        if len(piece) <= CACHED_BYTES:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode_slices(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of consecutive slices of ``data``, and the number of ids before each slice plus the total.

        Each distinct slice is looked up once.
        """
        slices = sliced(data, offsets).dictionary_encode()
        ids = [*map(self.__getitem__, slices.dictionary.to_pylist())]
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
        return gathered(np.frombuffer(b"".join(ids), "<u4"), ends, slices.indices.to_numpy())


@functools.cache
def rank_file(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64 text, a space and the id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def printable_bytes() -> dict[str, int]:
    """The characters that stand for each byte in the vocabulary of a byte-level tokenizer file.

    Visible Latin-1 characters stand for themselves, the other bytes in order for U+0100 and up.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(0x100 + place): byte for place, byte in enumerate(hidden)}


#: Stands for the end of a word; no UTF-8 text holds this byte.
WORD_END = b"\xff"


@functools.cache
def word_end_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a tokenizer file whose tokens may end in a word-end mark."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    byte, end, ranks = printable_bytes(), model["end_of_word_suffix"], {}
    for token, rank in model["vocab"].items():
        body = token.removesuffix(end)
        if all(char in byte for char in body):
            ranks.setdefault(bytes(byte[char] for char in body) + (WORD_END if body != token else b""), rank)
    return ranks
