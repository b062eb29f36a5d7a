"""A byte-level BPE tokenizer, loaded from a public rank file."""

from __future__ import annotations

import base64
import os
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from copydesk.llm import arrays
from copydesk.llm.words import Texts, byte_class

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that the rank files' vocabularies apply before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_WORD_END = re.compile(r"\S\s")
_MAX_RUN_LENGTH = 4096
_SPACE = byte_class(rb"\x20")
# UTF-8 leading bytes that never start a whitespace character.
_NON_WHITESPACE = byte_class(rb"[!-~\xC3-\xE0\xE4-\xF4]")


@dataclass(frozen=True)
class Tokenizer:
    """Encodes text as token ids below ``n_ordinary``. The remaining ids are reserved for special
    tokens, so input text can never produce one.
    """

    encoding: tiktoken.Encoding
    token_bytes: np.ndarray

    @property
    def n_ordinary(self) -> int:
        return len(self.token_bytes)

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Load a rank file, by default from the directory in ``TOKENIZER_DIR``.

        Only the driver needs the file; the vocabulary is serialized and sent to the executors.
        """
        if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"give the path of a rank file or set {TOKENIZER_DIR_ENV_VAR}"
            )
        content = Path(
            path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
        ).read_bytes()
        entries = (line.split() for line in content.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        encoding = tiktoken.Encoding(
            "bpe", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
        token_bytes[list(ranks.values())] = [len(token) for token in ranks]
        return cls(encoding, token_bytes)

    def encode(self, text: str) -> np.ndarray:
        """Encode a full text losslessly as token ids.

        BPE merging is very slow on a huge word or whitespace run, so such runs are encoded in
        chunks of ``_MAX_RUN_LENGTH`` characters.
        """
        ends = range(_MAX_RUN_LENGTH, len(text), _MAX_RUN_LENGTH)
        splits = [
            end
            for end in ends
            if not _WORD_END.search(text, end - _MAX_RUN_LENGTH, end)
        ]
        chunks = (text[start:end] for start, end in pairwise([0, *splits, len(text)]))
        return np.concatenate(
            [
                self.encoding.encode_to_numpy(chunk, disallowed_special=())
                for chunk in chunks
            ]
        )

    def encode_column(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Nulls have no tokens.

        Tokens never cross the boundary before a word's leading space, so the texts are split
        there and each distinct piece is encoded only once.
        """
        texts = Texts(column)
        is_word_start = np.zeros(len(texts.bytes) + 1, bool)
        is_word_start[:-2] = texts.mask(_SPACE)[:-1] & texts.mask(_NON_WHITESPACE)[1:]
        is_word_start[texts.bounds - 1] = False
        is_split = is_word_start.copy()
        is_split[texts.bounds] = True
        splits = np.flatnonzero(is_split)
        pieces = arrays.to_binary(texts.bytes, splits).dictionary_encode()

        indices = pieces.indices.to_numpy()
        sizes = np.diff(splits)
        is_word = np.zeros(len(pieces.dictionary), bool)
        is_word[
            indices[is_word_start[splits[:-1]] & (sizes < _MAX_RUN_LENGTH // 4)]
        ] = True
        ids = self._encode_pieces(
            pieces.dictionary.cast(pa.large_string()), is_word
        ).take(indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(splits, texts.bounds)]
        return ids.flatten().to_numpy(), np.diff(offsets)

    def _encode_pieces(self, pieces: pa.Array, is_word: np.ndarray) -> pa.ListArray:
        """Encode each piece. Words are batched in one call, as leading spaces delimit them."""
        words = Texts(pieces.filter(is_word))
        word_ids = self.encode(words.bytes.decode())
        ends = np.searchsorted(
            arrays.counts_to_offsets(self.token_bytes[word_ids]), words.bounds
        )
        others = [self.encode(piece) for piece in pieces.filter(~is_word).to_pylist()]
        counts = np.concatenate(
            [np.diff(ends), np.array([len(ids) for ids in others], np.int64)]
        )
        sort_order = np.argsort(~is_word, kind="stable")
        encoded = arrays.to_lists(np.concatenate([word_ids, *others]), counts)
        return encoded.take(np.argsort(sort_order))
