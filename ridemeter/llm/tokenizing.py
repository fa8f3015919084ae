"""Tokenizer base class and shared encoding utilities.

Token ids are serialized as *packed ids*: a binary value of little-endian unsigned 32-bit integers.
Spark can measure, slice and hash it without unpacking, and ``numpy.frombuffer(ids, "<u4")`` decodes it.
"""

import hashlib
import os
import string
import struct
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa

from ridemeter.llm.workers import as_bytes

ID_BYTES = 4
# Bytes of text per tokenizer call. Larger batches have more repeated pieces to deduplicate.
ENCODE_BATCH_BYTES = 4 << 20

# Limits for each worker's piece cache: the number of entries and the length of a cached piece.
CACHED_PIECES = 600_000
MAX_CACHED_PIECE_LENGTH = 48


def _build_byte_mask(charset: bytes) -> bytes:
    return bytes(byte in charset for byte in range(256))


_LETTERS = _build_byte_mask(string.ascii_letters.encode())
_BREAKS = _build_byte_mask(b"\t\r\n")
_WORD_TERMINATORS = _build_byte_mask(b".,;:!? \t\r\n")
# Possible UTF-8 lead bytes of a whitespace or control character.
_WHITESPACE_LEAD_BYTES = _build_byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")


@dataclass(frozen=True)
class Tokenizer(ABC):
    """Base class for tokenizers. The vocabulary is serialized with the job, so executors don't need the file."""

    name: str
    vocabulary: bytes = field(repr=False)

    @classmethod
    def from_file(cls, file_name: str, directory: str | None = None, **options) -> Self:
        """Load a vocabulary from ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], file_name)
        return cls(path.stem, path.read_bytes(), **options)

    @property
    def version(self) -> str:
        """The tokenizer name plus a content hash of its vocabulary."""
        return f"{self.name}@{hashlib.sha256(self.vocabulary).hexdigest()[:12]}"

    @abstractmethod
    def encode_all(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each UTF-8 text as packed ids."""


class PieceCache:
    """Splits texts into pieces and caches their token ids, calling ``encode_fn`` only for cache misses.

    Texts are split before a space that precedes a word, on both sides of a line break that precedes
    a word, and where whitespace or punctuation follows an ASCII letter. Splitting, deduplicating
    pieces and concatenating their ids are all vectorized, which avoids a Python loop over every word.
    """

    def __init__(self, encode_fn: Callable[[list[bytes]], list[bytes]]):
        self._encode_new = encode_fn
        self._known: dict[bytes, bytes] = {}

    def encode_all(self, texts: Sequence[bytes]) -> list[bytes]:
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        piece_offsets = _find_piece_offsets(data, text_offsets)
        pieces = _to_binary_array(pa.py_buffer(data), piece_offsets).dictionary_encode()
        ids = pa.array(self._look_up(as_bytes(pieces.dictionary)), pa.large_binary())
        return concat_by_offsets(
            ids.take(pieces.indices), np.searchsorted(piece_offsets, text_offsets)
        )

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, pieces))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            miss_indices,
            self._encode_new([pieces[i] for i in miss_indices]),
            strict=True,
        ):
            encoded[i] = ids
            if len(pieces[i]) <= MAX_CACHED_PIECE_LENGTH:
                self._known[pieces[i]] = ids
        trim_cache(self._known)
        return encoded


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def concat_by_offsets(
    values: pa.LargeBinaryArray, group_offsets: np.ndarray
) -> list[bytes]:
    """Concatenate the ``values`` between each pair of consecutive ``group_offsets``."""
    _, byte_offsets, data = values.buffers()
    return as_bytes(
        _to_binary_array(
            data, np.frombuffer(byte_offsets, np.int64)[values.offset + group_offsets]
        )
    )


def trim_cache(cache: dict) -> None:
    """Evict the newer half of a full cache. Frequent pieces appear early, so older entries get more hits."""
    if len(cache) >= CACHED_PIECES:
        for _ in range(len(cache) - CACHED_PIECES // 2):
            cache.popitem()


def _find_piece_offsets(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of piece boundaries in ``data``, whose texts are delimited by ``text_offsets``."""
    is_letter, is_break, is_terminator, maybe_whitespace = (
        np.frombuffer(data.translate(mask), bool)
        for mask in (_LETTERS, _BREAKS, _WORD_TERMINATORS, _WHITESPACE_LEAD_BYTES)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (is_break | (np.frombuffer(data, np.uint8) == ord(" ")))[
        :-1
    ] & ~maybe_whitespace[1:]
    # A word after a text's last byte belongs to the next text, so it must not trigger a split.
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= (is_boundary[:-2] & is_break[:-1]) | (
        is_letter[:-1] & is_terminator[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _to_binary_array(data: pa.Buffer, offsets: np.ndarray) -> pa.LargeBinaryArray:
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), data]
    )
