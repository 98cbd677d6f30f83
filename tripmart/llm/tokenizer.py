"""Loading the public tokenizer files; each Python worker loads a file once."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain
from typing import TYPE_CHECKING

import numpy as np

from tripmart.llm.pieces import WordStore

if TYPE_CHECKING:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

#: Longer texts take the library more time for each word.
WORDS_AT_ONCE = 50


@lru_cache(maxsize=2)
def load_json(path: str) -> Tokenizer:
    """A ``tokenizers`` file, without truncation and padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks are the parallelism
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    return found


@lru_cache(maxsize=2)
def load_pieces(path: str) -> SentencePieceProcessor:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


@lru_cache(maxsize=2)
def word_store(tokenizer: Tokenizer, width: np.dtype) -> WordStore:
    """Encodes lists of texts to ids of this width, with a byte-level BPE tokenizer.

    New words are encoded in texts of ``WORDS_AT_ONCE``.  Every token that begins with a
    space then begins a word.
    """
    spaced = np.zeros(tokenizer.get_vocab_size(), bool)
    space = chr(256 + 32)  # how byte-level vocabularies write a space
    spaced[[i for token, i in tokenizer.get_vocab().items() if token.startswith(space)]] = True

    def encode(texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, width).tobytes() for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_spaced(words: list[str]) -> list[bytes]:
        if not words:
            return []
        lines = [" " + " ".join(words[at : at + WORDS_AT_ONCE]) for at in range(0, len(words), WORDS_AT_ONCE)]
        found = tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(x.ids for x in found), width)
        cuts = np.append(np.flatnonzero(spaced[ids]), len(ids)) * width.itemsize
        joined, ends = ids.tobytes(), cuts.tolist()
        return [joined[a:b] for a, b in zip(ends, ends[1:], strict=False)]

    return WordStore(encode, encode_spaced, tuple(x.content for x in tokenizer.get_added_tokens_decoder().values()))
