"""Token ids of whole texts, as packed little-endian 16-bit arrays.

A byte-level BPE tokenizer first cuts a text into words and then merges bytes inside
each word, so a word's ids never depend on its neighbours. Texts repeat words far more
often than they introduce new ones: each Python worker therefore keeps the ids of the
words that it has met and asks the tokenizer only for new ones.

A space between two other characters always starts a new word for these tokenizers.
So does a single line break, which is kept with the word after it: the words on both sides
of a break make too many pairs to remember. Texts with longer runs of white space, where the
cut depends on what follows the run, go through the tokenizer whole, as do texts that spell
out one of its special tokens.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

ID_TYPE = np.dtype("<u2")
# Words kept per worker (about 130 bytes each) before the store starts afresh.
WORDS_KEPT = 1_000_000
# Marks and first words of lines, which follow no space, kept apart from them.
BARE_WORDS_KEPT = 1 << 14
# How this family of tokenizers cuts a text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Words(dict):
    """Ids of the words met so far, by word without its leading space."""

    def __init__(self, tokenizer):
        import regex

        super().__init__()
        self._merge = tokenizer.model.tokenize
        self._letters = _byte_letters()
        self._bare = lru_cache(BARE_WORDS_KEPT)(self.merged)
        self.cut = regex.compile(WORD_PATTERN).findall

    def merged(self, word: str) -> bytes:
        """The ids of one word as the pattern cuts it."""
        if word[0] == " " and word.isascii() and word.isprintable():
            spelled = self._letters[0x20] + word[1:]
        else:
            spelled = word.encode().decode("latin-1").translate(self._letters)
        return b"".join([t.id.to_bytes(2, "little") for t in self._merge(spelled)])

    def __missing__(self, chunk: str) -> bytes:
        """Ids of a chunk without spaces: with the space before it, unless a line break starts it."""
        if chunk.isalpha():
            ids = self.merged(" " + chunk)
        else:
            words = self.cut(chunk if chunk[:1] == "\n" else " " + chunk)
            # Only a word shorter than the chunk may be looked up, or this never ends.
            ids = b"".join(
                [self[w[1:]] if w[0] == " " and 1 < len(w) <= len(chunk) else self._bare(w) for w in words]
            )
        self[chunk] = ids
        return ids


class WordIds:
    """Encodes texts with one tokenizer file, remembering the ids of words."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._long_space = re.compile(r"\s\s").search
        if self._tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("token ids must fit 16 bits")
        self._words = _Words(self._tokenizer)

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, two bytes each."""
        if self._long_space(text) or any(s in text for s in self._special):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype=ID_TYPE).tobytes()
        first, *rest = text.replace("\n", " \n").split(" ")
        words = self._words
        if len(words) > WORDS_KEPT:
            words.clear()
        return b"".join([*map(words.merged, words.cut(first)), *map(words.__getitem__, rest)])


@lru_cache(maxsize=2)
def word_ids(tokenizer_file: str) -> WordIds:
    """The encoder of this process for a tokenizer file."""
    return WordIds(tokenizer_file)
