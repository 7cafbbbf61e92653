"""Tokenise and hash UTF-8 text inside Arrow batches, without a Python loop per word.

A token's hash is a polynomial over its bytes modulo 2**64.  One running sum
over a block of texts gives every token's hash by subtraction, so the cost is a
few machine operations per byte.  Blocks hold about a megabyte of text; a longer
document forms a block of its own, so texts are always taken whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0
WORD = 1
MARK = 2

BLOCK_BYTES = 1 << 20
#: Running sums cover this many bytes at a time.
_STRETCH = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, salt: int = 0) -> np.ndarray:
    """``n`` fixed, well-spread 64-bit values."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _BASE + np.uint64(salt))


def _alphabet() -> tuple[np.ndarray, np.ndarray]:
    """Hash value and class of every byte: A-Z as a-z, ASCII white space apart."""
    values = seeds(256, salt=7) | np.uint64(1)
    values[65:91] = values[97:123]
    white = [0x20, *range(0x09, 0x0E)]
    values[white] = 0
    classes = np.full(256, MARK, np.uint8)
    classes[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = WORD
    classes[white] = SPACE
    return values, classes


VALUES, CLASSES = _alphabet()
#: Everything between white space is one token.
PLAIN = np.where(CLASSES == SPACE, SPACE, WORD).astype(np.uint8)
#: Only letters, digits and non-ASCII characters form tokens.
LETTERS = np.where(CLASSES == WORD, WORD, SPACE).astype(np.uint8)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES + 1)
        _powers = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, _BASE))])
        _inverses = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, _INVERSE))])
    return _powers, _inverses


class Block:
    """Some whole texts: their bytes end to end, and where each one starts."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = data
        self.bounds = bounds

    @classmethod
    def of(cls, texts: Iterable[str | None], lower: bool = False) -> "Block":
        if lower:
            texts = pc.utf8_lower(pa.array(texts, pa.large_string())).to_pylist()
        parts = [(t or "").encode("utf-8") for t in texts]
        bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
        return cls(np.frombuffer(b"".join(parts), np.uint8), bounds)

    def spans(self, classes: np.ndarray = PLAIN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(starts, ends, first)``: byte spans of the tokens, and each text's first token.

        A token is a run of bytes of one class; ``SPACE`` bytes belong to none.
        ``first`` has one more entry than there are texts.
        """
        kind = classes[self.data]
        n = len(kind)
        if n == 0:
            none = np.zeros(0, np.int64)
            return none, none, np.zeros(len(self.bounds), np.int64)
        breaks = np.empty(n + 1, bool)
        breaks[0] = breaks[n] = True
        np.not_equal(kind[1:], kind[:-1], out=breaks[1:n])
        breaks[self.bounds] = True
        full = kind != SPACE
        starts = np.flatnonzero(breaks[:n] & full)
        ends = np.flatnonzero(breaks[1:] & full) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    def tokens(self, classes: np.ndarray = PLAIN) -> tuple[np.ndarray, np.ndarray]:
        """``(hashes, first)``: every token's 64-bit hash, letter case of A-Z aside."""
        starts, ends, first = self.spans(classes)
        return self.hashes(starts, ends), first

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each byte span."""
        out = np.zeros(len(starts), np.uint64)
        stretch = starts // _STRETCH
        for part in range(-(-len(self.data) // _STRETCH)):
            here = np.flatnonzero(stretch == part)
            if len(here):
                base, to = part * _STRETCH, int(ends[here].max())
                powers, inverses = _power_tables(to - base + 1)
                total = np.zeros(to - base + 1, np.uint64)
                np.cumsum(VALUES[self.data[base:to]] * powers[:to - base], out=total[1:])
                first = starts[here] - base
                out[here] = (total[ends[here] - base] - total[first]) * inverses[first]
        return mix(out)


def blocks(batch: pa.RecordBatch, column: str = "text", max_bytes: int = BLOCK_BYTES,
           lower: bool = False) -> Iterator[tuple[slice, Block]]:
    """Cut a batch into runs of rows of about ``max_bytes`` of text each; null texts are empty.

    Token hashes ignore the case of A-Z; ``lower`` makes them ignore that of all letters.
    """
    texts = batch.column(column)
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends, at = np.cumsum(sizes, dtype=np.int64), 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        # Only this run is copied and converted, so memory doesn't follow the batch's size.
        part = texts.slice(at, to - at).fill_null("").cast(pa.large_string())
        if lower:
            part = pc.utf8_lower(part)
        _, offsets, data = part.buffers()
        bounds = np.frombuffer(offsets, np.int64)[part.offset:part.offset + len(part) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        yield slice(at, to), Block(raw[bounds[0]:bounds[-1]], bounds - bounds[0])
        at = to


def shingles(tokens: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``k`` tokens, and each text's first run.

    A text of fewer than ``k`` tokens gives its whole sequence as one run; a
    text without tokens gives none.
    """
    counts = np.diff(first)
    runs = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)]).astype(np.int64)
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(bounds[-1]) - bounds[text] + first[text]
    ends = first[text + 1]
    padded = np.concatenate([tokens, np.zeros(k, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for j, factor in enumerate(seeds(k, salt=11) | np.uint64(1)):
        term = padded[at + j] * factor
        out += term if j == 0 else np.where(at + j < ends, term, np.uint64(0))
    return mix(out), bounds
