"""Token ids of whole texts, with each distinct piece of text encoded once in a process.

A text is cut where its tokenizer always parts it, so that a piece has the same
ids wherever it stands.  The ids equal those of ``encode(text,
add_special_tokens=False)``; texts that hold a special token's own string go to
the tokenizer whole.  Pieces are taken as equal when their 64-bit hashes are.
"""

from __future__ import annotations

from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

from borderweave.llm.words import U64, WHITE_SPACE, find_words, span_hashes, text_chunks

#: Size of the table of known pieces, a power of two; half of it can be filled.
SLOTS = 1 << 22
CLOSING = np.isin(np.arange(256), list(b".,;:!?"))
LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
#: Last bytes of white space beyond ASCII, as in U+00A0 and U+2003; such characters may join a run of blanks.
MAYBE_SPACE = np.isin(np.arange(256), [0x80 + i for i in (*range(11), 0x1F, 0x20, 0x28, 0x29, 0x2F)])
#: A text is cut between two bytes if the second one's AFTER and the first one's BEFORE have a bit in common.
CLOSES = CLOSING.astype(np.uint8).tobytes()
AFTER = (CLOSING * 1 + WHITE_SPACE * 2).astype(np.uint8).tobytes()
BEFORE = (LETTER * 1 + ~(WHITE_SPACE | MAYBE_SPACE) * 2).astype(np.uint8).tobytes()


class Numbers:
    """Numbers 0, 1, ... for distinct 64-bit hashes in the order they come, held in an open-addressing table."""

    def __init__(self, slots: int) -> None:
        self.mask = U64(slots - 1)
        self.table = np.full(slots, -1, np.int32)
        self.hashes = np.zeros(slots // 2, U64)
        self.used = 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The hashes' numbers, -1 for unknown ones."""
        slot = (hashes & self.mask).astype(np.int64)
        number = self.table[slot]
        other = np.flatnonzero((number >= 0) & (self.hashes[number] != hashes))
        while len(other):
            slot[other] = (slot[other] + 1) & int(self.mask)
            number[other] = self.table[slot[other]]
            other = other[(number[other] >= 0) & (self.hashes[number[other]] != hashes[other])]
        return number

    def add(self, hashes: np.ndarray) -> None:
        """Number distinct hashes that have no number yet."""
        numbers = np.arange(self.used, self.used + len(hashes), dtype=np.int32)
        self.hashes[numbers] = hashes
        self.used += len(hashes)
        slot = (hashes & self.mask).astype(np.int64)
        while len(numbers):
            free = self.table[slot] < 0
            self.table[slot[free]] = numbers[free]
            left = self.table[slot] != numbers
            numbers, slot = numbers[left], (slot[left] + 1) & int(self.mask)


class PieceIds:
    """Ids of the pieces met so far; subclasses say where texts are cut."""

    def __init__(self, tokenizer_path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self, room: int = 0) -> None:
        """Start again, with room for so many pieces at least."""
        self.known = Numbers(max(SLOTS, 1 << (2 * room).bit_length()))
        #: Where each piece's ids end in ``flat``, after a 0.
        self.ends = np.zeros(len(self.known.hashes) + 1, np.int64)
        self.flat = np.zeros(1 << 16, np.uint32)

    def pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes and byte spans of the pieces, none of which reaches over a text's end."""
        raise NotImplementedError

    def plain(self, text: str) -> str | None:
        """The text as the tokenizer's model takes it, if it surely needs no further splitting."""
        raise NotImplementedError

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        tokenize = self.tokenizer.model.tokenize
        plain = [self.plain(t) for t in texts]
        rest = iter(
            self.tokenizer.encode_batch_fast(
                [t for t, p in zip(texts, plain, strict=True) if p is None], add_special_tokens=False
            )
        )
        found = [next(rest).ids if p is None else [token.id for token in tokenize(p)] for p in plain]
        first = self.known.used
        ends = self.ends[first] + np.cumsum([len(i) for i in found])
        self.ends[first + 1 : first + 1 + len(found)] = ends
        if ends[-1] > len(self.flat):
            self.flat = np.resize(self.flat, 2 * ends[-1])
        self.flat[self.ends[first] : ends[-1]] = list(chain.from_iterable(found))
        self.known.add(hashes)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts that lie end to end in ``data``, and each text's first one (one more entry than texts)."""
        raw = data.tobytes()
        whole = set()
        for mark in self.special:
            at = raw.find(mark)
            while at >= 0:
                whole.add(int(np.searchsorted(offsets, at, "right")) - 1)
                at = raw.find(mark, at + 1)
        hashes, starts, ends = self.pieces(data, offsets)
        if whole:
            own = ~np.isin(np.searchsorted(offsets, starts, "right") - 1, list(whole))
            hashes, starts, ends = hashes[own], starts[own], ends[own]
        number = self.known.find(hashes)
        new = np.flatnonzero(number < 0)
        if len(new):
            which, unique = pd.factorize(hashes[new])
            example = np.empty(len(unique), np.int64)
            example[which[::-1]] = new[::-1]
            if self.known.used + len(unique) > len(self.known.hashes):
                # The table is full: start again with the pieces of these texts.
                self.forget(len(hashes))
                return self.encode(data, offsets)
            spans = zip(starts[example].tolist(), ends[example].tolist(), strict=True)
            self._learn(unique, [raw[a:b].decode() for a, b in spans])
            number[new] = self.known.used - len(unique) + which
        begin = self.ends[number]
        counts = self.ends[number + 1] - begin
        total = np.concatenate(([0], np.cumsum(counts)))
        ids = self.flat[np.arange(total[-1]) + np.repeat(begin - total[:-1], counts)]
        first = total[np.searchsorted(starts, offsets)]
        if not whole:
            return ids, first
        texts = np.split(ids, first[1:-1])
        for row in whole:
            text = raw[offsets[row] : offsets[row + 1]].decode()
            texts[row] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.concatenate(texts), np.concatenate(([0], np.cumsum([len(t) for t in texts])))


def _edges(data: np.ndarray, offsets: np.ndarray, after: bytes) -> np.ndarray:
    """Places where texts begin and end or are cut, in order."""
    raw = data.tobytes()
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = np.frombuffer(raw.translate(after), np.uint8)[1:] & np.frombuffer(raw.translate(BEFORE), np.uint8)[:-1]
    edge[offsets] = True
    return np.flatnonzero(edge)


class WordIds(PieceIds):
    """For tokenizers that ignore case and white space and part a letter from closing punctuation."""

    def pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = find_words(data, _edges(data, offsets, CLOSES), lower=True)
        return found.hashes, found.starts, found.ends

    def plain(self, text: str) -> str | None:
        return text.lower() if text.isascii() and text.isalpha() else None


class ByteIds(PieceIds):
    """For byte-level tokenizers that keep white space, a single blank going with the word after it."""

    def pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        edges = _edges(data, offsets, AFTER)
        return span_hashes(data, edges[:-1], edges[1:]), edges[:-1], edges[1:]

    def plain(self, text: str) -> str | None:
        word = text.removeprefix(" ")
        return text.replace(" ", "Ġ") if word.isascii() and word.isalpha() else None


@cache
def shared_ids(kind: type[PieceIds], tokenizer_path: str) -> PieceIds:
    """The pieces that this process has met; tasks that share a worker share them."""
    return kind(tokenizer_path)


def encode_texts(pieces: PieceIds, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a text column, each text's followed by ``end_id``, and each text's first one; null texts are empty."""
    ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for _, _, data, offsets in text_chunks(texts):
        found, first = pieces.encode(data, offsets)
        own = np.zeros(len(found) + len(first) - 1, bool)
        own[first[1:] + np.arange(len(first) - 1)] = True
        with_end = np.full(len(own), end_id, np.uint32)
        with_end[~own] = found
        ids.append(with_end)
        counts.append(np.diff(first) + 1)
    return np.concatenate(ids), np.concatenate(([0], np.cumsum(np.concatenate(counts))))


def binary_rows(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """One binary value for each span of ``values``, holding its numbers' bytes."""
    size = values.dtype.itemsize
    if values.nbytes < 1 << 31:
        offsets = pa.py_buffer((first * size).astype(np.int32))
        return pa.BinaryArray.from_buffers(pa.binary(), len(first) - 1, [None, offsets, pa.py_buffer(values)])
    return pa.array([values[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())
