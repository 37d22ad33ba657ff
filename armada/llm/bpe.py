"""Byte-level BPE: texts to token ids and back, merged in numpy matrices.

A text is cut at single spaces between words, where the split pattern always starts a new match.
Units are numbered, and the ids of a text are gathered by the numbers of its units. Only units not met
before are split by the pattern, all at once, and only pieces not met before are merged.
New pieces of similar length form one padded matrix, in which every row merges its leftmost
lowest-ranked pair each round and moves up by one column.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterator
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32(2**31 - 1)
#: Longer pieces (in bytes) are merged one by one, with all places of a pair in one round.
LONG = 256
MATRIX_CELLS = 2_000_000


def read_ranks(path: str) -> list[bytes]:
    """Token bytes by id from a tiktoken rank file."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


class PairTable:
    """The rank of a pair of ids, in a hashed numpy table with linear probing."""

    def __init__(self, tokens: list[bytes]):
        ids = {token: i for i, token in enumerate(tokens) if token}
        pairs = [(ids[t[:k]] << 32 | ids[t[k:]], i) for t, i in ids.items()
                 for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids]
        keys, ranks = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
        self.mask = (1 << (4 * len(pairs)).bit_length()) - 1
        self.keys = np.full(self.mask + 1, -1, np.int64)
        self.ranks = np.full(self.mask + 1, NONE, np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]  # of several keys for a slot, the last one stays
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = ranks[placed]
            keys, ranks, slots = keys[~placed], ranks[~placed], (slots[~placed] + 1) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(40)).astype(np.int64) & self.mask

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs, ``NONE`` where they don't merge."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._slots(keys)
        held = self.keys[slots]
        found = np.where(held == keys, self.ranks[slots], NONE)
        open_ = np.flatnonzero((held != keys) & (held != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self.mask
            held = self.keys[slots[open_]]
            hit = held == keys[open_]
            found[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (held != -1)]
        return found.reshape(left.shape)


class Numbered(dict):
    """Strings numbered as they are looked up, with the ids of all of them in one array."""

    def __init__(self):
        super().__init__()
        self.ids, self.starts, self.sizes = np.empty(0, "<u4"), np.empty(0, np.int64), np.empty(0, np.int64)

    def __missing__(self, string: str) -> int:
        number = self[string] = len(self)
        return number

    def numbers(self, groups: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all strings, and where each group ends among them."""
        ends = np.cumsum(np.fromiter(map(len, groups), np.int64, len(groups)))
        return np.fromiter(map(self.__getitem__, chain.from_iterable(groups)), np.int64, ends[-1] if len(ends) else 0), ends

    def new(self) -> list[str]:
        """The strings that have a number but no ids yet."""
        return [*islice(reversed(self), len(self) - len(self.sizes))][::-1]

    def add(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Ids of the new strings, one after another, and how many each has."""
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])

    def ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these strings in a row, and where those of the first 0, 1, 2 ... strings end."""
        sizes = self.sizes[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(self.starts[numbers] - ends[:-1], sizes)
        places += np.arange(ends[-1])
        return self.ids[places], ends


def _cut(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    data, ends = ids.tobytes(), (4 * ends).tolist()
    return [data[start:end] for start, end in zip([0, *ends], ends, strict=False)]


class Encoder:
    """Ids of texts, the same as the ``tiktoken`` library gives without special tokens."""

    def __init__(self, ranks_path: str, memory: int = 800_000):
        """After about ``memory`` units the encoder forgets what it has learnt."""
        self.memory = memory
        self.tokens = read_ranks(ranks_path)
        self.pairs = PairTable(self.tokens)
        self.split = regex.compile(PATTERN)
        self.bytes_to_id = np.zeros(256, np.int32)
        for i, token in enumerate(self.tokens):
            if len(token) == 1:
                self.bytes_to_id[token[0]] = i
        self.padding = len(self.tokens)  # merges with nothing
        self.pieces, self.units = Numbered(), Numbered()

    def encode(self, texts: list[str]) -> list[bytes]:
        """For each text its ids as little-endian unsigned 32-bit numbers."""
        if max(len(self.units), len(self.pieces)) > self.memory:
            self.pieces, self.units = Numbered(), Numbered()
        split = [text.split(" ") for text in texts]
        heads = [units.pop(0) for units in split]  # the only units without a space before them
        numbers, last = self.units.numbers(split)
        del split  # from here on numbers do, and the strings take much memory
        self.learn_units()
        ids, ends = self.units.ids_of(numbers)
        tails = _cut(ids, ends[last])
        odd = np.searchsorted(last, np.flatnonzero(np.diff(ends) == 0), side="right").tolist()
        for i in {*odd, *(i for i, head in enumerate(heads) if head[-1:].isspace())}:
            heads[i], tails[i] = texts[i], b""  # white space beside a space: units can't be told apart
        ids, ends, last = self.encode_pieces(list(map(self.split.findall, heads)))
        return list(map(bytes.__add__, _cut(ids, ends[last]), tails))

    def encode_pieces(self, groups: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces, where those of the first 0, 1, 2 ... pieces end, and where each group ends among the pieces."""
        numbers, last = self.pieces.numbers(groups)
        self.pieces.add(*self.merge(self.pieces.new()))
        return *self.pieces.ids_of(numbers), last

    def learn_units(self) -> None:
        """Split new units by the pattern as one text; those that are empty or begin or end with white space get no ids."""
        new = self.units.new()
        is_plain = np.fromiter((unit.strip() == unit != "" for unit in new), bool, len(new))
        plain = list(compress(new, is_plain))
        pieces = self.split.findall("".join(map(" ".__add__, plain)))
        ids, ends, _ = self.encode_pieces([pieces])
        piece_ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        unit_ends = np.cumsum(np.fromiter(map(len, plain), np.int64, len(plain)) + 1)
        sizes = np.zeros(len(new), np.int64)
        sizes[is_plain] = np.diff(ends[np.searchsorted(piece_ends, unit_ends) + 1], prepend=0)
        self.units.add(ids, sizes)

    def merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new pieces and how many each has, by matrices of pieces of similar length."""
        raw = [piece.encode("utf-8") for piece in pieces]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        starts = np.cumsum(lengths) - lengths
        data = self.bytes_to_id[np.frombuffer(b"".join(raw) + bytes(LONG), np.uint8)]
        out: list[bytes] = [b""] * len(raw)
        for i in np.flatnonzero(lengths > LONG):
            out[i] = self.merge_long(data[starts[i]:starts[i] + lengths[i]]).astype("<u4").tobytes()
        widths = np.where(lengths > LONG, 0, -(-lengths // 4) * 4)
        for width in np.unique(widths[widths > 0]):
            same = np.flatnonzero(widths == width)
            for part in np.array_split(same, -(-len(same) * width // MATRIX_CELLS)):
                places = np.arange(width)
                ids = np.where(places < lengths[part, None], data[starts[part, None] + places], self.padding)
                for i, row in zip(part.tolist(), self.merge_rows(ids.astype(np.int32)), strict=True):
                    out[i] = row
        return np.frombuffer(b"".join(out), "<u4"), np.fromiter(map(len, out), np.int64, len(out)) // 4

    def merge_rows(self, ids: np.ndarray) -> list[bytes]:
        """One merge per row and round; a row leaves the matrix when none of its pairs merges."""
        out: list[bytes] = [b""] * len(ids)
        live = np.arange(len(ids))
        ranks = self.pairs(ids[:, :-1], ids[:, 1:])
        while len(live):
            width = ids.shape[1]
            best = ranks.min(axis=1) if width > 1 else np.full(len(ids), NONE)
            done = best == NONE
            if done.any():
                ends = 4 * (ids[done] != self.padding).sum(axis=1)
                rows, at = ids[done].astype("<u4").tobytes(), range(0, 4 * width * len(ends), 4 * width)
                for i, start, size in zip(live[done].tolist(), at, ends.tolist(), strict=True):
                    out[i] = rows[start:start + size]
                live, ids, ranks, best = live[~done], ids[~done], ranks[~done], best[~done]
                continue
            rows, at = np.arange(len(ids)), ranks.argmin(axis=1)
            ids[rows, at] = best
            ids = self._without(ids, rows, at + 1)
            ranks = self._without(ranks, rows, at)
            left, right = at > 0, at < width - 2
            ranks[rows[left], at[left] - 1] = self.pairs(ids[rows[left], at[left] - 1], ids[rows[left], at[left]])
            ranks[rows[right], at[right]] = self.pairs(ids[rows[right], at[right]], ids[rows[right], at[right] + 1])
        return out

    @staticmethod
    def _without(matrix: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        keep = np.ones(matrix.shape, bool)
        keep[rows, columns] = False
        return matrix[keep].reshape(len(matrix), -1)

    def merge_long(self, ids: np.ndarray) -> np.ndarray:
        """As ``merge_rows`` for one long piece, but a round merges a pair wherever it occurs.

        That changes nothing unless a pair made on the way has a lower rank; then only the leftmost
        place is merged in that round.
        """
        while len(ids) > 1:
            ranks = self.pairs(ids[:-1], ids[1:])
            best = ranks.min()
            if best == NONE:
                break
            at = np.flatnonzero(ranks == best)
            runs = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - runs) % 2 == 0]  # in a run of one id, every other place
            first = ids[at[0]]
            merged = ids.copy()
            merged[at] = best
            merged = np.delete(merged, at + 1)
            if len(at) > 1:
                new = np.full(1, best, np.int32)
                around = self.pairs(merged[:-1], merged[1:])
                touched = (merged[:-1] == best) | (merged[1:] == best)
                if min(around[touched].min(initial=NONE), self.pairs(new, np.array([first]))[0]) < best:
                    merged = np.delete(ids, at[0] + 1)
                    merged[at[0]] = best
            ids = merged
        return ids

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.cache
def encoder(ranks_path: str, memory: int = 800_000) -> Encoder:
    """One encoder per Python worker."""
    return Encoder(ranks_path, memory)


def text_slices(batch: pa.RecordBatch, chars: int = 4_000_000) -> Iterator[tuple[list, list[str]]]:
    """``doc_id`` and text lists of bounded size from a batch; null texts are empty."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
        ids.append(doc_id.as_py())
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size >= chars:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, ids, decoded``: token ids as little-endian unsigned 32-bit numbers, and the bytes they stand for.

    Null and empty texts have no ids. Repeated rows give repeated results. Other columns of
    ``docs`` are ignored. Every worker must be able to read ``ranks_path``.
    """
    def run(batches):
        own = encoder(ranks_path, memory=400_000)  # ids and decoded bytes need the room
        for batch in batches:
            for doc_ids, texts in text_slices(batch, chars=1_000_000):
                ids = own.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(ids, pa.binary()), pa.array(map(own.decode, ids), pa.binary())],
                    ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def token_digests(encoded: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of the rows of ``encode_documents``."""
    def run(batches):
        for batch in batches:
            rows = [np.frombuffer(x.as_buffer() if len(x.as_buffer()) else b"", "<u4") for x in batch.column("ids")]
            sha = lambda data: hashlib.sha256(data).hexdigest()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(r) for r in rows], pa.int64()),
                 pa.array([sha(" ".join(map(str, r.tolist())).encode()) for r in rows], pa.string()),
                 pa.array([sha(x.as_buffer()) for x in batch.column("decoded")], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
