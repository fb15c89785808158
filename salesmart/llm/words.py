"""Word and phrase fingerprints, computed with numpy over many texts at once.

A word is a run of bytes other than ASCII white space (0x20, 0x09-0x0D). UTF-8
never uses those bytes inside a character, so byte and character words agree.
All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

U64 = np.uint64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.int64).astype(U64)
_STEP = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(4096, _STEP, dtype=U64))
SLICE_BYTES = 1 << 18


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly over the 64-bit range (the splitmix64 finalizer)."""
    x = values + U64((seed * _STEP + _STEP) % 2**64)
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


class Words(NamedTuple):
    """Fingerprints of the words of texts `first`, `first + 1`, ...; text i owns hashes[offsets[i]:offsets[i + 1]]."""

    first: int
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """For each word, which text of this slice it belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def _hash_block(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word starts, word hashes) of a block that begins and ends at word borders."""
    outside = np.ones(len(data) + 2, dtype=bool)
    outside[1:-1] = _SPACE[data]
    borders = np.flatnonzero(outside[1:] != outside[:-1])
    starts, ends = borders[0::2], borders[1::2]
    if not len(starts):
        return starts, np.empty(0, dtype=U64)
    lead = int(starts[0])
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data) - lead) - np.repeat(starts - lead, spans)
    terms = _BYTE[data[lead:]] * _POWERS[place & 4095]
    if spans.max() > 4096:
        terms *= (2 * (place >> 12) + 1).astype(U64)
    terms[outside[1 + lead:-1]] = 0
    return starts, mix(np.add.reduceat(terms, starts - lead) ^ (ends - starts).astype(U64))


def hash_bytes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like `_hash_block` for data of any length, in blocks cut at white space so that memory stays bounded."""
    if len(data) <= 2 * SLICE_BYTES:
        return _hash_block(data)
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        while end < len(data):
            gaps = np.flatnonzero(_SPACE[data[end:end + 65536]])
            if len(gaps):
                end += int(gaps[0])
                break
            end = min(end + 65536, len(data))
        began, found = _hash_block(data[at:end])
        starts.append(began + at)
        hashes.append(found)
        at = end
    return np.concatenate(starts), np.concatenate(hashes)


def hash_words(texts: Sequence[bytes | None]) -> Iterator[Words]:
    """Hash the words of UTF-8 texts, about a quarter of a megabyte of whole texts at a time; None counts as empty."""
    first = 0
    while first < len(texts):
        last, held = first, 0
        while last < len(texts) and (last == first or held < SLICE_BYTES):
            held += len(texts[last] or b"") + 1
            last += 1
        part = [t or b"" for t in texts[first:last]]
        begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in part])])
        starts, hashes = hash_bytes(np.frombuffer(b"\n".join(part), dtype=np.uint8))
        yield Words(first, hashes, np.searchsorted(starts, begins))
        first = last


def phrases(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Fingerprint of every run of `length` consecutive items (empty if there are fewer).

    Built by doubling: a phrase of n + m items combines those of n and m items.
    """
    step = (_STEP ^ (seed * 0xD1342543DE82EF95)) % 2**64 | 1
    if len(hashes) < length:
        return np.empty(0, dtype=U64)
    done, result, block, size = 0, None, hashes, 1
    while True:
        if length & size:
            count = len(hashes) - done - size + 1
            part = block[done:done + count]
            result = part if result is None else result[:count] * U64(pow(step, size, 2**64)) + part
            done += size
        if done == length:
            return mix(result, seed + 1)
        block = block[:-size] * U64(pow(step, size, 2**64)) + block[size:]
        size *= 2


def inside(offsets: np.ndarray, length: int) -> np.ndarray:
    """Positions whose run of `length` items stays within one text."""
    total = int(offsets[-1])
    ends = np.repeat(offsets[1:], np.diff(offsets))
    return np.flatnonzero(np.arange(total) + length <= ends)


def sliding_min(values: np.ndarray, length: int) -> np.ndarray:
    """Smallest of every `length` consecutive values."""
    if len(values) < length:
        return values[:0]
    size, low = 1, values
    while size * 2 <= length:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    rest = length - size
    return low if not rest else np.minimum(low[:-rest], low[rest:])
