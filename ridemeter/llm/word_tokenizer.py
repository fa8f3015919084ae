"""Vocabularies of the ``tokenizers`` library that ignore the white space between words."""

import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import tokenizers

from ridemeter.llm.tokenizing import ID_BYTES, PieceCache, Tokenizer, pack_ids
from ridemeter.llm.workers import as_text

_SPACING_PROBE = (
    " It's one word,  two\twords\r\nand 3 4 more . So: is it so? Yes; it is! The end.\n"
)
_WORDS_PER_CALL = 64


@dataclass(frozen=True)
class WordTokenizer(Tokenizer):
    """Gives the library's ids without added special tokens, but encodes a recurring word only once.

    That is exact where a word's ids don't depend on its neighbours; other vocabularies are refused.
    """

    def __post_init__(self) -> None:
        if not _get_encoder(self.vocabulary).has_independent_words():
            raise ValueError(
                f"{self.name} encodes white space or spans words, so they can't be encoded one by one"
            )

    def encode_all(self, texts: Sequence[bytes]) -> list[bytes]:
        return _get_encoder(self.vocabulary).pieces.encode_all(texts)


class _Encoder:
    def __init__(self, vocabulary: bytes):
        # A task has one core, so the library must not start threads for all of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_buffer(vocabulary)
        suffix = getattr(self._library.model, "end_of_word_suffix", None) or ()
        self._word_ends = {
            number
            for token, number in self._library.get_vocab().items()
            if token.endswith(suffix)
        }
        self.pieces = PieceCache(self._encode_pieces)

    def has_independent_words(self) -> bool:
        probe = " ".join(
            [
                _SPACING_PROBE,
                *map(str, self._library.get_added_tokens_decoder().values()),
            ]
        )
        whole, respaced = map(pack_ids, self._ids([probe, " ".join(probe.split())]))
        return whole == respaced == self.pieces.encode_all([probe.encode()])[0]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._library.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        texts = list(map(as_text, pieces))
        encoded = (
            self._encode_words([text for text in texts if text.lstrip(" ").isalpha()])
            if self._word_ends
            else {}
        )
        others = [text for text in texts if text not in encoded]
        encoded.update(zip(others, map(pack_ids, self._ids(others)), strict=True))
        return [encoded[text] for text in texts]

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Encode many words as one text, which halves the library's work, and cut the ids at the word ends.

        Every word has at least one end. A group with more ends than words can't be cut, and is left out.
        """
        groups = [
            words[first : first + _WORDS_PER_CALL]
            for first in range(0, len(words), _WORDS_PER_CALL)
        ]
        encoded = {}
        for group, ids in zip(
            groups, self._ids(list(map(" ".join, groups))), strict=True
        ):
            ends = [
                ID_BYTES * count
                for count, number in enumerate(ids, start=1)
                if number in self._word_ends
            ]
            if len(ends) == len(group):
                packed = pack_ids(ids)
                encoded.update(
                    zip(
                        group,
                        (packed[start:end] for start, end in pairwise([0, *ends])),
                        strict=True,
                    )
                )
        return encoded


_get_encoder = lru_cache(maxsize=2)(_Encoder)
