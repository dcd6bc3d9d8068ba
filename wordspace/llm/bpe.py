"""Byte-level BPE encoding and decoding that encodes repeated passages once.

A rolling hash over the bytes cuts texts into chunks where the content says
so, so a passage that many documents share gives the same chunks in each.
Every worker keeps the ids of the chunks it has met.  A cut may tear words apart, so each join is
encoded anew, from the last place before it to the first place after it that
no token can span; where a chunk has no such place, the join grows over it into
the next.  The ids then agree exactly with those of the whole text.
"""

from __future__ import annotations

import json
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from wordspace.llm import words as w

#: A cut follows about one byte in so many.
CHUNK_BYTES = 512
#: What a worker remembers of chunks, in bytes; then it starts afresh.
MEMORY_BYTES = 16 << 20
#: How byte-level BPE splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Spaces that always begin a token, whatever surrounds them: those between
    a visible character and a letter.  ASCII and U+00C0-U+00FF are looked at."""
    space = np.flatnonzero(data[2:-2] == 32) + 2
    before, after, next_ = data[space - 1], data[space + 1], data[space + 2]
    visible = _VISIBLE[before] | (data[space - 2] == 0xC3) & (before >= 0x80)
    letter = _LETTER[after] | (after == 0xC3) & (next_ != 0x97) & (next_ != 0xB7)
    return space[visible & letter]


def _byte_of() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: printable
    Latin-1 ones for themselves, the others for code points from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """A vocabulary file's encoder, with the worker's memory of chunks."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        byte_of = _byte_of()
        ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items()}
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        for token in special:
            ranks.pop(token.encode(), None)
        if any(" " in token for token in special):
            raise ValueError("special tokens with spaces are not supported")
        self.special = tuple(special)
        self.ranks, self.special_ids = ranks, special
        tokens = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        texts = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.length = np.array([len(t) for t in texts])
        self.start = np.cumsum(self.length) - self.length
        self.chunks: dict[bytes, np.ndarray] = {}
        self.remembered = 0

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        """Made when first used: workers that only decode do without."""
        return tiktoken.Encoding(
            "vocabulary", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens=self.special_ids
        )

    def _ids(self, text: bytes) -> np.ndarray:
        """Ids of a piece of text that begins and ends where no token can span."""
        ids = self.chunks.get(text)
        if ids is None:
            string = text.decode()
            if any(token in string for token in self.special):
                found = self.encoding.encode(string, allowed_special="all")
            else:
                found = self.encoding.encode_ordinary(string)
            ids = self.chunks[text] = np.array(found, np.int32)
            self.remembered += len(text) + 4 * len(ids) + 300
        return ids

    def encode_all(self, texts: pa.Array) -> pa.Array:
        data, at = w.bytes_of(texts)
        raw = data.tobytes()
        cuts, safe = _cuts(data), _word_starts(data)
        # Each cut's join reaches from the last safe place before it to the next one.
        place = np.searchsorted(safe, cuts)
        before, after = np.append(safe, -1)[place - 1], np.append(safe, len(data) + 1)[place]
        bounds = np.searchsorted(cuts, at)
        ids, counts = [], []
        for i, (start, end) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
            if self.remembered > MEMORY_BYTES:
                self.chunks.clear()
                self.remembered = 0
            edges = [start]
            own = slice(bounds[i], bounds[i + 1])
            for a, b in zip(before[own].tolist(), after[own].tolist()):
                if start < a and b < end:
                    if a > edges[-1]:
                        edges += [a, b]
                    elif len(edges) > 1:
                        edges[-1] = b
            edges.append(end)
            own_ids = [self._ids(raw[a:b]) for a, b in zip(edges[:-1], edges[1:]) if a < b]
            ids += own_ids
            counts.append(sum(map(len, own_ids)))
        offsets = np.cumsum([0, *counts]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))

    def decode_all(self, ids: pa.Array) -> pa.Array:
        offsets = np.cumsum([0, *ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)])
        flat = ids.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        known = (flat >= 0) & (flat < len(self.length))
        flat = np.where(known, flat, 0)
        length = np.where(known, self.length[flat], 0)
        ends = np.cumsum(length)
        data = self.bytes[np.repeat(self.start[flat] - ends + length, length) + np.arange(length.sum())].tobytes()
        at = np.concatenate([[0], ends])[offsets]
        return pa.array([data[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:])], pa.string())


def _cuts(data: np.ndarray) -> np.ndarray:
    """Places to cut: where a hash of the last eight bytes falls in a small range,
    and a character begins."""
    n = len(data) - 8
    if n <= 0:
        return np.zeros(0, np.int64)
    window = np.empty(n, w.U64)
    for k in range(8):
        part = data[k : k + (n - k + 7) // 8 * 8]
        window[k::8] = part[: len(part) // 8 * 8].view("<u8")[: len(window[k::8])]
    hit = window * w.U64(0x9E3779B97F4A7C15) < w.U64(2**64 // CHUNK_BYTES)
    at = np.flatnonzero(hit) + 8
    return at[(data[at] & 0xC0) != 0x80]


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> Codec:
    return Codec(vocabulary)


def encode(text: str | Column, vocabulary: str) -> Column:
    """Token ids of a text; none for NULL or empty ones.

    `vocabulary` is the content of a byte-level BPE file in the tokenizers
    library's JSON format.  Special tokens are recognised in the text, none is
    added.  The column is evaluated once, however often it is used.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        own = codec(vocabulary)
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *(own.encode_all(part) for part in w.slices(texts))])

    return ids.asNondeterministic()(F.col(text).cast("string") if isinstance(text, str) else text)


def decode(ids: str | Column, vocabulary: str) -> Column:
    """The text of token ids, special tokens included; unknown ids give nothing, NULL the empty text."""

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        own = codec(vocabulary)
        parts = [own.decode_all(column.slice(at, 256)) for at in range(0, len(column), 256)]
        return pa.concat_arrays([pa.array([], pa.string()), *parts])

    return text.asNondeterministic()(F.col(ids) if isinstance(ids, str) else ids)
