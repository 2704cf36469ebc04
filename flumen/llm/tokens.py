"""Token ids of whole texts, word by word.

The tokenizer drops white space and no token reaches across it, so a text's ids
are those of its words one after another. It also takes capital letters for small
ones. Words repeat, so each worker keeps the ids of the words it has seen, up to a
bound.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
#: Closes every document.
END_ID = 1
ID_BYTES = 4
#: Words that a worker keeps; a million take about 150 MB.
CACHED_WORDS = 2_000_000
#: Bytes of text whose new words are looked for together.
PIECE = 1 << 20
#: Words that the tokenizer is given as one text, and what stands between them.
WORDS_TOGETHER = 1_000
BETWEEN = " ~ "
#: One such character after a letter or digit at a word's end has a token of its own.
MARKS = b".,;:!?"


def read_vocabulary(folder: str | None = None) -> str:
    """The tokenizer file's content, to be sent to the workers. The folder defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
        self._tokenizer = Tokenizer.from_str(vocabulary)
        # Words used since the last turn, and those of the turn before: frequent words stay, rare ones go.
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._between = self._tokenizer.encode(BETWEEN, add_special_tokens=False).ids

    def _learn(self, words: list[bytes]) -> None:
        """Encodes the words as one text, in which the tokens between them tell them apart."""
        texts = [w.decode() for w in words]
        encoded = self._tokenizer.encode(BETWEEN.join(texts), add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4")
        ends = np.flatnonzero(ids == self._between[0])
        if len(ends) == len(words) - 1:
            starts, ends = [0, *(ends + 1).tolist()], [*ends.tolist(), len(ids)]
        else:  # some words hold that token themselves: a token's place tells which word it is from
            places = np.array([start for start, _ in encoded.offsets], np.int64)
            lengths = np.array([len(t) for t in texts])
            begins = np.cumsum(lengths + len(BETWEEN)) - lengths - len(BETWEEN)
            starts, ends = np.searchsorted(places, begins).tolist(), np.searchsorted(places, begins + lengths).tolist()
        for word, start, end in zip(words, starts, ends, strict=True):
            self._known[word] = ids[start:end].tobytes()

    def _encoded(self, texts: list[list[bytes]]) -> Iterator[bytes]:
        if len(self._known) > CACHED_WORDS // 2:
            self._older, self._known = self._known, {}
        missing = set().union(*texts).difference(self._known)
        kept = missing.intersection(self._older)
        self._known.update((w, self._older[w]) for w in kept)
        new = missing - kept
        marked = [w for w in new if w[-1] in MARKS and w[-2:-1].isalnum()]
        new.difference_update(marked)
        new.update(part for w in marked for part in (w[:-1], w[-1:]) if part not in self._known)
        new = list(new)
        for i in range(0, len(new), WORDS_TOGETHER):
            self._learn(new[i : i + WORDS_TOGETHER])
        self._known.update((w, self._known[w[:-1]] + self._known[w[-1:]]) for w in marked)
        for words in texts:
            yield b"".join(map(self._known.__getitem__, words)) + END_ID.to_bytes(ID_BYTES, "little")

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers, END_ID last. Null is an empty text."""
        waiting, size = [], 0
        for text in texts:
            data = b"" if text is None else text.encode("utf-8", "replace").lower()
            waiting.append(data.split())
            size += len(data)
            if size >= PIECE:
                yield from self._encoded(waiting)
                waiting, size = [], 0
        yield from self._encoded(waiting)


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)
