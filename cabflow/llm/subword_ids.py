"""Subword ids of words, found by the ``tokenizers`` library for many words in one call."""

from __future__ import annotations

import os
from collections.abc import Iterable
from itertools import filterfalse

import numpy as np
from tokenizers import Tokenizer

from cabflow.llm.text_units import LONGEST_KEPT, splits_cleanly

#: How a byte-level vocabulary writes a leading space.
SPACE = "Ġ"
#: Short texts are encoded at less cost a word than one long text.
WORDS_A_TEXT = 200
#: What the library returns takes far more memory than the ids, so few words are encoded at once.
WORDS_AT_ONCE = 50 * WORDS_A_TEXT


class WordIds(dict):
    """Ids of words after a space, as little-endian 32-bit bytes; ``None`` where the space
    does not start a piece of its own. The first ``limit`` words stay, the frequent ones among
    them; later ones are kept only until the next call of :meth:`learn`."""

    def __init__(self, vocabulary: bytes, limit: int, plain_special: bool = False) -> None:
        super().__init__()
        # Spark runs a task for each core; threads of the library's own would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.tokenizer.encode_special_tokens = plain_special
        self.limit = limit
        self.passing: dict[str, bytes] = {}
        n = self.tokenizer.get_vocab_size()
        self.spaced = np.array([self.tokenizer.id_to_token(i).startswith(SPACE) for i in range(n)])

    def text(self, text: str) -> bytes:
        """The ids of a whole text."""
        return self._bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes | None:
        """Words that were not learned, such as very long ones, are encoded each time."""
        if word in self.passing:
            return self.passing[word]
        return self.text(f" {word}") if splits_cleanly(word) else None

    def learn(self, words: Iterable[str]) -> None:
        """Encode all new words of ``words``, some at a time as one text. Only their first ids
        start with a space, which tells where each word's ids begin."""
        new = set(filterfalse(self.__contains__, words))
        self.passing = {}
        # Words that are not clean have blanks at an end or are empty; see ``splits_cleanly``.
        new = [word for word in new if len(word) <= LONGEST_KEPT and word.strip() == word != ""]
        if not new:
            return
        for at in range(0, len(new), WORDS_AT_ONCE):
            self._learn(new[at: at + WORDS_AT_ONCE])

    def _learn(self, new: list[str]) -> None:
        texts = [" " + " ".join(new[at: at + WORDS_A_TEXT]) for at in range(0, len(new), WORDS_A_TEXT)]
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(text.ids, "<u4") for text in encoded])
        starts = np.flatnonzero(self.spaced[ids])
        if len(starts) == len(new):
            ends = np.append(starts[1:], len(ids))
            (self if len(self) < self.limit else self.passing).update(zip(new, map(ids.tobytes().__getitem__, map(
                slice, (4 * starts).tolist(), (4 * ends).tolist())), strict=True))

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        return np.array(ids, dtype="<u4").tobytes()
