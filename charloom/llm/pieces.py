"""Texts cut into pieces that a byte-pair tokenizer encodes independently.

Pre-tokenizers begin a new word at a space that a visible character follows, and
at punctuation behind a letter or digit, so the ids of a text are those of its
pieces, joined. Each distinct piece is encoded once and its ids are looked up
wherever it stands.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from charloom.llm.texts import Words, _byte_values, text_bytes

#: Bytes that surely begin a visible character: printable ASCII, and lead bytes
#: of blocks without spaces. Not "<", which may begin a special token.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_VISIBLE[[*range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True
_VISIBLE[ord("<")] = False
_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
#: Punctuation that neither special tokens nor contractions hold.
_MARK = np.zeros(256, bool)
_MARK[list(b".,;:!?)")] = True


class Pieces(Words):
    """The pieces of some texts: each text's bytes, cut before separating spaces
    and before punctuation that ends a word."""

    def __init__(self, texts: pa.Array):
        self.n_rows = len(texts)
        self.data, offsets = text_bytes(texts)
        cut = np.zeros(len(self.data) + 1, bool)
        cut[offsets] = True
        data = self.data
        if len(data) > 2:
            cut[:-2] |= (data[:-1] == 32) & _VISIBLE[data[1:]]
            # Letters from U+00C0 to U+00FF, without the two signs among them.
            latin = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
            letter = _LETTER[data[1:-1]] | latin[:-1]
            cut[2:-1] |= letter & _MARK[data[2:]]
        edges = np.flatnonzero(cut)
        self.start, self.end = (edges[:-1], edges[1:]) if len(self.data) else (edges[:0], edges[:0])
        self.row = np.searchsorted(offsets, self.start, side="right") - 1
        self.hash = self._hashes(_byte_values(False))

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first copy of each distinct piece, and for each piece which of those it equals."""
        _, first, same = np.unique(self.hash, return_index=True, return_inverse=True)
        return first, same

    def strings(self, which: np.ndarray) -> list[str]:
        data = self.data.tobytes()
        return [data[a:b].decode() for a, b in zip(self.start[which].tolist(), self.end[which].tolist())]


def load_tokenizer(path: str):
    """A tokenizer of the tokenizers library that encodes whole texts: no truncation, no padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already fill the cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def runs(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of ranges that begin at `begin` and have `sizes` elements, joined."""
    ends = np.cumsum(sizes)
    return np.repeat(begin - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def join_ids(ids: np.ndarray, offsets: np.ndarray, same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of pieces in order, given those of distinct pieces (flat, with offsets), and how many each piece has."""
    sizes = np.diff(offsets)[same]
    return ids[runs(offsets[same], sizes)], sizes


#: Pieces that one call of the tokenizer encodes.
GROUP = 64


def encode_pieces(tokenizer, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each piece by itself, joined, and how many each piece has.

    A call costs more than the encoding of a short word, so pieces are encoded in
    groups. Between them stands a special token, at which the tokenizer parts a text
    before anything else; its id then marks where each piece ends."""
    marks = [(i, t.content) for i, t in tokenizer.get_added_tokens_decoder().items()
             if t.special and not (t.normalized or t.lstrip or t.rstrip or t.single_word)]
    if not marks or any(marks[0][1] in p for p in pieces):
        each = [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        return np.array([i for ids in each for i in ids], np.uint32), np.array([len(ids) for ids in each], np.int64)
    end, mark = marks[0]
    groups = [mark.join([*pieces[i:i + GROUP], ""]) for i in range(0, len(pieces), GROUP)]
    ids = [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(groups, add_special_tokens=False)]
    ids = np.concatenate([np.empty(0, np.uint32), *ids])
    return ids[ids != end], np.diff(np.flatnonzero(ids == end), prepend=-1) - 1


class PieceEncoder:
    """Encodes texts, remembering up to `remember` distinct pieces between calls."""

    def __init__(self, path: str, remember: int = 800_000):
        self.tokenizer, self.remember = load_tokenizer(path), remember
        self._forget()

    def _forget(self) -> None:
        """Known pieces: sorted hashes, and where in `ids` each one's ids begin and how many they are."""
        self.keys, self.ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self.begin, self.size = np.empty(0, np.int64), np.empty(0, np.int64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, joined, and how many each text has."""
        pieces = Pieces(texts)
        first, same = pieces.distinct()
        if len(self.keys) > self.remember:
            self._forget()
        keys = pieces.hash[first]
        at = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(np.searchsorted(self.keys, keys, side="right") == at)
        ids, size = encode_pieces(self.tokenizer, pieces.strings(first[new]))
        begin = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, ids])
        self.keys, self.begin, self.size = (
            np.insert(old, at[new], add) for old, add in ((self.keys, keys[new]), (self.begin, begin), (self.size, size)))
        found = np.searchsorted(self.keys, keys)[same]
        sizes = self.size[found]
        return self.ids[runs(self.begin[found], sizes)], np.bincount(pieces.row, sizes, minlength=len(texts)).astype(np.int64)


@lru_cache(1)
def worker_encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker: later tasks know the pieces of earlier ones."""
    return PieceEncoder(path)
