"""Fast whole-text tokenization with a ``tokenizers`` file whose words are independent.

Words repeat, so each distinct word is encoded once per Python worker and looked up by its
hash afterwards.  That is exact for tokenizers that drop white space, lower-case A-Z and
never join a letter or digit with punctuation, such as BPE with word-end marks.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from velocast.llm.hashing import span_hashes

# Words remembered per worker; about 30 bytes each.
REMEMBERED_WORDS = 4_000_000
_SPACE, _ALNUM, _PUNCTUATION, _OTHER = range(4)


def _byte_classes() -> np.ndarray:
    classes = np.full(256, _OTHER, dtype=np.uint8)
    for code in range(128):
        char = chr(code)
        if char in " \t\n\v\f\r":
            classes[code] = _SPACE
        elif char.isalnum():
            classes[code] = _ALNUM
        elif char.isprintable() and char not in "'<|>":
            # An apostrophe may belong to a contraction, and <|...|> to a special token.
            classes[code] = _PUNCTUATION
    return classes


_CLASSES = _byte_classes()


class WordTokenizer:
    """Encodes blocks of texts, word by word, with the tokenizer stored at ``path``."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.separator = self._ids(";")
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted word hashes
        self.first = np.zeros(0, np.int64)  # place of each word's ids
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``(ids, first id of each text, word hashes, first word of each text)`` of a block."""
        starts, ends = _word_parts(data, offsets)
        hashes = span_hashes(data, starts, ends, lower=True)
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = self._look_up(distinct, data, starts[example], ends[example])
        count = self.count[at][which]
        ends_at = np.cumsum(count)
        total = int(ends_at[-1]) if len(ends_at) else 0
        source = np.arange(total) + np.repeat(self.first[at][which] - (ends_at - count), count)
        first_word = np.searchsorted(starts, offsets)
        return self.ids[source], np.concatenate([[0], ends_at])[first_word], hashes, first_word

    def _look_up(self, distinct: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Places of the given words among the known ones, after learning the new ones."""
        if len(self.known) + len(distinct) > REMEMBERED_WORDS:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[at] != distinct) if len(self.known) else (
            np.arange(len(distinct))
        )
        if len(new):
            ids, count = self._encode_words(data.tobytes(), starts[new], ends[new])
            first = len(self.ids) + np.cumsum(count) - count
            self.ids = np.concatenate([self.ids, ids])
            spot = at[new]
            self.known = np.insert(self.known, spot, distinct[new])
            self.first = np.insert(self.first, spot, first)
            self.count = np.insert(self.count, spot, count)
            at = np.searchsorted(self.known, distinct)
        return at

    def _encode_words(
        self, raw: bytes, starts: np.ndarray, ends: np.ndarray, group: int = 500
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, end to end, and how many each word has.

        Words go to the tokenizer in groups with a separator between them.  It keeps some hundred
        bytes for each id that it returns, so only one group is held at a time.
        """
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for i in range(0, len(starts), group):
            spans = zip(starts[i : i + group], ends[i : i + group])
            words = [raw[a:b].decode("utf-8", "replace") for a, b in spans]
            found = self._ids(" ; ".join(words) + " ;")
            stops = np.flatnonzero(found == self.separator[0])
            if len(self.separator) == 1 and len(stops) == len(words):
                ids.append(np.delete(found, stops))
                counts.append(np.diff(stops, prepend=-1) - 1)
            else:  # a word holds the separator itself
                each = [self._ids(word) for word in words]
                ids += each
                counts.append(np.array([len(e) for e in each], np.int64))
        return np.concatenate(ids), np.concatenate(counts)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for this file, with the words that it remembers."""
    return WordTokenizer(path)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(word hashes, first word of each text)`` of a block, as ``WordTokenizer.encode`` gives them."""
    starts, ends = _word_parts(data, offsets)
    return span_hashes(data, starts, ends, lower=True), np.searchsorted(starts, offsets)


def _word_parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans between white space, also cut where ASCII letters or digits meet punctuation."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = _CLASSES[data]
    before, after = kind[:-1], kind[1:]
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = ((before == _SPACE) != (after == _SPACE)) | (before + after == 3) & (before * after == 2)
    edge[offsets] = True
    bounds = np.flatnonzero(edge)
    solid = kind[bounds[:-1]] != _SPACE
    return bounds[:-1][solid], bounds[1:][solid]
