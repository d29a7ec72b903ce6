"""Tokenise texts with a byte-level BPE vocabulary, encoding each distinct word once per task.

Tokens never reach across the border between a word and the blank after it.
A batch of texts is therefore cut there, and only words that a task has not
met before are encoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tillroll.llm.words import text_slices

# How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_BYTES = 1 << 20
# A task forgets the words it has met when there are more than this.
KNOWN_WORDS = 250_000

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_ASCII_WORD = np.zeros(256, dtype=bool)
_ASCII_WORD[48:58] = _ASCII_WORD[65:91] = _ASCII_WORD[97:123] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[33:127] = True
_MARK &= ~_ASCII_WORD
_MARK[[39, 124]] = False  # an apostrophe may start an ending such as 's, a bar may belong to a special token
# First bytes of two-byte characters that are never blanks.
_TWO_BYTES = np.zeros(256, dtype=bool)
_TWO_BYTES[0xC3:0xE0] = True


def byte_values() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def word_starts(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where each word begins, with the blanks before it; ``starts`` says where the texts in ``raw`` do."""
    solid = ~_BLANK[raw] & (raw < 128)
    solid[1:] |= (raw[1:] >= 128) & _TWO_BYTES[raw[:-1]]
    cut = np.ones(len(raw), dtype=bool)
    cut[1:] = (_BLANK[raw[1:]] & solid[:-1]) | (_MARK[raw[1:]] & _ASCII_WORD[raw[:-1]])
    cut[starts[:-1][starts[:-1] < len(raw)]] = True
    return np.flatnonzero(cut)


class WordEncoder:
    """Encodes texts as the ``tokenizers`` library does with the given vocabulary file, without added special tokens."""

    def __init__(self, path: str):
        vocabulary = Tokenizer.from_file(path)
        special = {t.content: i for i, t in vocabulary.get_added_tokens_decoder().items()}
        values = byte_values()
        ranks = {bytes(values[c] for c in token): i for token, i in vocabulary.get_vocab().items() if token not in special}
        self.encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.sizes = np.zeros(self.encoding.n_vocab, dtype=np.int64)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.sizes[i] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids = np.zeros(0, dtype=np.uint32)
        self.ends = np.zeros(1, dtype=np.int64)

    def _numbers(self, words: list[bytes]) -> np.ndarray:
        if len(self.known) + len(words) > KNOWN_WORDS:
            self._forget()
        known = self.known
        new = [w for w in words if w not in known]
        # Words that begin with a blank and end with a letter or mark can be encoded in one go.
        apart = [w for w in new if w[0] != 32 or not (33 <= w[-1] < 127 or len(w) > 2 and _TWO_BYTES[w[-2]])]
        if apart:
            alone = set(apart)
            joined = [w for w in new if w not in alone]
        else:
            joined = new
        self._learn(joined, [b"".join(joined)])
        self._learn(apart, apart)
        return np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words))

    def _learn(self, words: list[bytes], texts: list[bytes]) -> None:
        """Remember the ids of new ``words``, of which ``texts`` consists."""
        if not words:
            return
        ids = np.concatenate([self.encoding.encode_to_numpy(t.decode(), allowed_special="all") for t in texts])
        done = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(w) for w in words])) + 1
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.ends = np.concatenate([self.ends, self.ends[-1] + done])
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids of a few texts at a time and where each text's ids start; null counts as empty."""
        for _, _, raw, starts in text_slices(texts, SLICE_BYTES):
            if not len(raw):
                yield np.zeros(0, dtype=np.uint32), np.zeros(len(starts), dtype=np.int64)
                continue
            first = word_starts(raw, starts)
            offsets = np.append(first, len(raw)).astype(np.int64)
            words = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(raw)])
            coded = words.dictionary_encode()
            number = self._numbers(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
            begin = self.ends[number]
            size = self.ends[number + 1] - begin
            total = np.r_[0, np.cumsum(size)]
            where = np.repeat(begin - total[:-1], size) + np.arange(total[-1])
            yield self.ids[where], total[np.searchsorted(first, starts)]
