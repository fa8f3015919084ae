"""Byte-level byte-pair encoding (BPE) and decoding with a rank file.

Each pre-token is stored as a linked list of bytes. Adjacent pairs found in the vocabulary are added
to a :class:`RankQueue`. A merge enqueues the two pairs it creates; the two it invalidates are skipped
as stale when dequeued. This avoids rescanning, so the cost per byte is about the same for a
million-byte pre-token as for a short word.
"""

import base64
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from ridemeter.llm.columns import with_struct_fields
from ridemeter.llm.rank_queue import RankQueue
from ridemeter.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    ID_BYTES,
    PieceCache,
    Tokenizer,
    concat_by_offsets,
    pack_ids,
)
from ridemeter.llm.workers import as_text, to_code_points, map_bytes, unicode_categories

# Pre-tokenization pattern: contractions, then letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()
# Sentinel for a missing rank or token id.
_NONE = -1
_MERGE_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class BytePairTokenizer(Tokenizer):
    """BPE tokenizer backed by a rank file with one base64 token and its rank per line.

    Text is pre-tokenized with ``SPLIT_PATTERN``. Special token strings are encoded as ordinary text.
    """

    def encode_all(self, texts: Sequence[bytes]) -> list[bytes]:
        return _get_codec(self.vocabulary).pieces.encode_all(texts)

    def decode_all(self, encoded: Sequence[bytes]) -> list[bytes]:
        """Decode each sequence of packed token ids to bytes."""
        return _get_codec(self.vocabulary).decode_all(encoded)


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``ids``, the packed token ids of the full ``text``. Null or empty text yields no ids."""
    return docs.withColumn(
        "ids",
        map_bytes(F.col("text"), tokenizer.encode_all, "binary", ENCODE_BATCH_BYTES),
    )


def decode(encoded_docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Decode the packed ``ids`` into a binary ``decoded`` column.

    The output is binary because a slice of token ids may end mid-character. Null ids decode to empty
    bytes, out-of-vocabulary ids decode to U+FFFD, and a truncated trailing id is ignored.
    """
    return encoded_docs.withColumn(
        "decoded", map_bytes(F.col("ids"), tokenizer.decode_all, "binary")
    )


def encode_and_decode(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one Python UDF, for verifying that encoding is lossless."""

    def round_trip_batch(texts: list[bytes]) -> list[tuple[bytes, bytes]]:
        encoded = tokenizer.encode_all(texts)
        return list(zip(encoded, tokenizer.decode_all(encoded), strict=True))

    return with_struct_fields(
        docs,
        map_bytes(
            F.col("text"),
            round_trip_batch,
            "struct<ids binary, decoded binary>",
            ENCODE_BATCH_BYTES,
        ),
    )


def _pre_tokenize(piece: bytes) -> list[bytes]:
    """Return all matches of ``SPLIT_PATTERN``, with a fast path for the common case of one ASCII word.

    The ``regex`` module is the fastest engine, but it uses a newer Unicode version than the tokenizer
    libraries. For compatibility, pieces with newly assigned characters fall back to ``tokenizers``.
    """
    if piece.removeprefix(b" ").isalpha():
        return [piece]
    text, (fast_engine, fallback_engine) = as_text(piece), _get_regex_engines()
    if (
        text.isascii()
        or text.isprintable()
        or not _unassigned_code_point_mask()
        .take(to_code_points(text), mode="clip")
        .any()
    ):
        return list(map(str.encode, fast_engine.findall(text, concurrent=False)))
    return [match.encode() for match, _ in fallback_engine.pre_tokenize_str(text)]


@cache
def _get_regex_engines() -> tuple[regex.Pattern, Split]:
    return regex.compile(SPLIT_PATTERN), Split(
        Regex(SPLIT_PATTERN), "removed", invert=True
    )


@cache
def _unassigned_code_point_mask() -> np.ndarray:
    return unicode_categories() == "Cn"


class _Codec:
    """Worker-side encoder and decoder for a vocabulary. Pre-tokens never span two cached pieces."""

    def __init__(self, rank_file: bytes):
        lines = (line.rpartition(b" ") for line in rank_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        # The last entry is the fallback for out-of-vocabulary ids.
        tokens_by_id = [
            tokens_by_rank.get(rank, _UNKNOWN_TOKEN)
            for rank in range(max(tokens_by_rank) + 2)
        ]
        self._tokens = pa.array(tokens_by_id, pa.large_binary())
        byte_tokens = [bytes([byte]) for byte in range(256)]
        self._byte_ids = np.array([self._ranks[token] for token in byte_tokens])
        self._byte_pair_ranks = np.array(
            [[self._ranks.get(a + b, _NONE) for b in byte_tokens] for a in byte_tokens]
        )
        self._queue = RankQueue(len(self._tokens))
        self.pieces = PieceCache(self._encode_pieces)

    def decode_all(self, encoded: Sequence[bytes]) -> list[bytes]:
        aligned = [packed[: len(packed) - len(packed) % ID_BYTES] for packed in encoded]
        ids = np.minimum(np.frombuffer(b"".join(aligned), "<u4"), len(self._tokens) - 1)
        return concat_by_offsets(
            self._tokens.take(ids), np.cumsum([0, *map(len, aligned)]) // ID_BYTES
        )

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        pre_tokenized = list(map(_pre_tokenize, pieces))
        distinct = dict.fromkeys(chain.from_iterable(pre_tokenized))
        ids_by_pre_token = {
            token: pack_ids([self._ranks[token]])
            for token in distinct
            if token in self._ranks
        }
        out_of_vocab = [
            pre_token for pre_token in distinct if pre_token not in ids_by_pre_token
        ]
        for start in range(0, len(out_of_vocab), _MERGE_BATCH_SIZE):
            batch = out_of_vocab[start : start + _MERGE_BATCH_SIZE]
            ids_by_pre_token.update(
                zip(batch, self._encode_together(batch), strict=True)
            )
        return [
            b"".join(map(ids_by_pre_token.__getitem__, pre_tokens))
            for pre_tokens in pre_tokenized
        ]

    def _encode_together(self, pre_tokens: list[bytes]) -> list[bytes]:
        """Encode a batch of pre-tokens in one concatenated buffer to amortize the queue overhead."""
        buffer = b"".join(pre_tokens)
        boundaries = np.cumsum([0, *map(len, pre_tokens)])
        byte_values = np.frombuffer(buffer, np.uint8)
        is_boundary = np.zeros(len(buffer) + 1, bool)
        is_boundary[boundaries] = True
        pair_ranks = np.where(
            is_boundary[1:],
            _NONE,
            self._byte_pair_ranks[byte_values, np.roll(byte_values, -1)],
        )
        rank_order = np.argsort(pair_ranks, kind="stable")
        ranks, group_starts = np.unique(pair_ranks[rank_order], return_index=True)
        for rank, positions in zip(
            ranks.tolist(), np.split(rank_order, group_starts[1:]), strict=True
        ):
            if rank != _NONE:
                self._queue.fill(rank, positions.tolist())

        ids = np.array(
            self._merge(
                buffer,
                self._byte_ids[byte_values].tolist(),
                pair_ranks.tolist(),
                is_boundary.tolist(),
            )
        )
        token_starts = np.flatnonzero(ids != _NONE)
        packed = ids[token_starts].astype("<u4").tobytes()
        return [
            packed[start:end]
            for start, end in pairwise(
                (np.searchsorted(token_starts, boundaries) * ID_BYTES).tolist()
            )
        ]

    def _merge(
        self,
        buffer: bytes,
        ids: list[int],
        pair_ranks: list[int],
        is_boundary: list[bool],
    ) -> list[int]:
        """Apply all merges, lowest rank first and leftmost on ties. Tokens are indexed by their start offset."""
        get_rank, push = self._ranks.get, self._queue.push
        next_pos = list(range(1, len(buffer) + 1))
        prev_pos = list(range(-1, len(buffer)))
        for merge_rank, start in self._queue.drain():
            if pair_ranks[start] != merge_rank:
                continue
            right_start = next_pos[start]
            next_pos[start] = end = next_pos[right_start]
            prev_pos[end] = start
            ids[start] = merge_rank
            ids[right_start] = pair_ranks[right_start] = _NONE
            pair_ranks[start] = rank = (
                _NONE
                if is_boundary[end]
                else get_rank(buffer[start : next_pos[end]], _NONE)
            )
            if rank != _NONE:
                push(rank, start)
            if not is_boundary[start]:
                prev_start = prev_pos[start]
                pair_ranks[prev_start] = rank = get_rank(buffer[prev_start:end], _NONE)
                if rank != _NONE:
                    push(rank, prev_start)
        return ids


_get_codec = lru_cache(maxsize=2)(_Codec)
