"""Subword tokenization with a pretrained byte-pair encoding (BPE) vocabulary."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from ratingsflow.llm.ragged import to_list_array
from ratingsflow.llm.words import Vocabulary, Words

TOKEN_ID_DTYPE = np.dtype("<u2")

_DEFAULT_TOKENIZER_FILE = "byte_bpe_multi_50k.tiktoken"
_WORD_CACHE_SIZE = 500_000

# BPE merging is quadratic in the pre-token length, so very long words are split into several pre-tokens.
_PRETOKENIZE_PATTERN = r" ?[^ ]{1,64}"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read BPE merge ranks from a ``.tiktoken`` file, by default the multilingual one in ``TOKENIZER_DIR``.

    Only the driver needs the file. The result is sorted by token bytes, which saves that work in each task.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Pass the path of a .tiktoken file, or set TOKENIZER_DIR.")
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER_FILE))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    if max(ranks.values()) >= np.iinfo(TOKEN_ID_DTYPE).max:
        raise ValueError("Subword ids must fit 16 bits.")
    return dict(sorted(ranks.items()))


class SubwordEncoder:
    """BPE encoder that prefixes each word with a space and keeps a bounded cache of encoded words across chunks.

    A token's id is its index in the sorted ``spellings`` list.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self.spellings = sorted(ranks)
        self.id_of_rank = np.zeros(max(ranks.values()) + 1, TOKEN_ID_DTYPE)
        self.id_of_rank[list(map(ranks.get, self.spellings))] = np.arange(len(ranks))
        self.opens_word = np.array([token.startswith(b" ") for token in self.spellings])
        self.known_hashes = np.empty(0, np.int64)
        self.known_ids = pa.array([], pa.binary())

    def encode(self, words: Words, vocabulary: Vocabulary) -> pa.Array:
        """Return the token ids of each text, packed into one binary value per text."""
        indices, hashes = pd.factorize(
            np.concatenate([self.known_hashes, vocabulary.hashes])
        )
        indices = indices[len(self.known_hashes) :]
        uncached_words = words.strings(
            vocabulary.examples[indices >= len(self.known_hashes)]
        )
        token_ids = pa.concat_arrays(
            [self.known_ids, self._encode_each(uncached_words)]
        )
        self.known_hashes, self.known_ids = (
            hashes[:_WORD_CACHE_SIZE],
            token_ids[:_WORD_CACHE_SIZE],
        )
        return pc.binary_join(
            to_list_array(token_ids.take(indices).take(vocabulary.codes), words.bounds),
            b"",
        )

    def _encode_each(self, words: pa.Array) -> pa.Array:
        joined = b" ".join([b"", *words.to_numpy(zero_copy_only=False)]).decode(
            errors="replace"
        )
        token_ids = self.id_of_rank.take(
            self.encoding.encode_to_numpy(joined, disallowed_special=())
        )
        offsets = (
            np.append(np.flatnonzero(self.opens_word[token_ids]), len(token_ids))
            * TOKEN_ID_DTYPE.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(token_ids),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)


def unpack_token_ids(values: list[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(value, TOKEN_ID_DTYPE) for value in values]
