"""Toxicity scores from a small recurrent network, trained and run in numpy.

A word enters the network twice: as an embedding of the whole word, if it is
frequent in the training texts, and as the mean embedding of its character
pieces (three letters in a row, and its beginnings), which carries over to unseen
and altered spellings.  Gated recurrent
layers read a window of words in both directions, attention pools their states,
and a logistic output gives the window's score.  Windows of ``WINDOW`` words
overlap by ``OVERLAP`` and cover the whole text; a document scores as its most
toxic window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.labels import fitted, held_out, training_rows
from ledgerlake.llm.text import LETTERS, Block, blocks, mix
from ledgerlake.llm.workers import frugal

WINDOW = 32
OVERLAP = 8
WIDTH = 8
PIECE_BITS = 15
#: Lengths in bytes of the beginnings of a word that count as pieces.
BEGINNINGS = (4, 8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _tanh(x: np.ndarray) -> np.ndarray:
    return 2 * _sigmoid(2 * x) - 1


def add_rows(target: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each row of ``values`` to the named row of ``target``; rows may repeat."""
    if len(rows):
        order = np.argsort(rows, kind="stable")
        one, at = np.unique(rows[order], return_index=True)
        target[one] += np.add.reduceat(values[order], at, axis=0)


class Words:
    """The distinct words of a block: which of them stands where, and their character pieces."""

    def __init__(self, block: Block):
        starts, ends, self.first = block.spans(LETTERS)
        self.hashes, one, self.at = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
        # In portions, as the bytes of all distinct words take many times their size here.
        parts = [pieces(block, starts[one[i:i + 50_000]], ends[one[i:i + 50_000]]) for i in range(0, len(one), 50_000)]
        self.pieces = np.concatenate([np.zeros(0, np.int32), *[p for p, _ in parts]])
        self.piece_first = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *[n for _, n in parts]]))])


def pieces(block: Block, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of some words, one word after the other, and how many each has."""
    lengths = ends - starts
    # Three bytes in a row, with a mark at either side of the word: one piece per byte.
    word = np.repeat(np.arange(len(starts)), lengths)
    byte = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + starts[word]
    data = np.append(block.data, np.uint8(0))
    before = np.where(byte > starts[word], data[byte - 1], 0).astype(np.uint64)
    after = np.where(byte + 1 < ends[word], data[byte + 1], 0).astype(np.uint64)
    triples = mix((before << np.uint64(16)) | (data[byte].astype(np.uint64) << np.uint64(8)) | after)
    # The word's beginnings.
    long = (byte + 1 - starts[word] >= BEGINNINGS[0]) & (byte + 1 - starts[word] <= BEGINNINGS[1])
    heads = block.hashes(starts[word[long]], byte[long] + 1)
    owner = np.concatenate([word, word[long]])
    found = np.concatenate([triples, heads])[np.argsort(owner, kind="stable")]
    return (found >> np.uint64(64 - PIECE_BITS)).astype(np.int32), np.bincount(owner, minlength=len(starts))


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, start, end)`` of every window; the last one of a long text ends with it."""
    counts = np.diff(first)
    step = WINDOW - OVERLAP
    n = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // step)), 0)
    text = np.repeat(np.arange(len(counts)), n)
    place = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    start = np.minimum(place * step, np.maximum(0, counts[text] - WINDOW)) + first[text]
    return text, start, np.minimum(start + WINDOW, first[text + 1])


class ToxicityModel:
    """The network's parameters, with forward and backward passes over batches of windows."""

    def __init__(self, known: np.ndarray, seed: int = 0):
        draw = np.random.default_rng(seed)
        normal = lambda *shape, scale: (draw.standard_normal(shape) * scale).astype(np.float32)
        self.known = known  # hashes of frequent words, sorted; row 0 of `word` is for all others
        self.p = {
            "word": normal(len(known) + 1, WIDTH, scale=0.1), "piece": normal(1 << PIECE_BITS, WIDTH, scale=0.1),
            "input": normal(2, 2 * WIDTH, 3 * WIDTH, scale=0.3), "gates": np.zeros((2, 3 * WIDTH), np.float32),
            "state": normal(2, WIDTH, 3 * WIDTH, scale=0.3), "attend": normal(2 * WIDTH, scale=0.3),
            "out": normal(2 * WIDTH, scale=0.3), "bias": np.full(1, -2, np.float32)}

    def word_rows(self, hashes: np.ndarray) -> np.ndarray:
        """Row of ``word`` for each hash."""
        if not len(self.known):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, at + 1, 0)

    def inputs(self, words: Words) -> np.ndarray:
        """Both embeddings of every distinct word, side by side."""
        mean, first = np.zeros((len(words.hashes), WIDTH), np.float32), words.piece_first
        for i in range(0, len(mean), 50_000):
            own = first[i:i + 50_001]
            mean[i:i + 50_000] = np.add.reduceat(self.p["piece"][words.pieces[own[0]:own[-1]]], own[:-1] - own[0], axis=0)
        mean /= np.diff(first)[:, None].astype(np.float32)
        return np.concatenate([self.p["word"][self.word_rows(words.hashes)], mean], axis=1)

    def forward(self, x: np.ndarray, at: np.ndarray, keep: bool = False):
        """Logit of each window.  ``at``: (window, place) rows of ``x``, -1 past a window's end."""
        n, length = at.shape
        mask = (at >= 0).astype(np.float32)
        states = np.zeros((length, n, 2 * WIDTH), np.float32)
        trace = []
        for way in (0, 1):
            fed = x @ self.p["input"][way] + self.p["gates"][way]
            h = np.zeros((n, WIDTH), np.float32)
            for t in range(length)[::1 - 2 * way]:
                a, b = fed[at[:, t]], h @ self.p["state"][way]
                gate = _sigmoid(a[:, :2 * WIDTH] + b[:, :2 * WIDTH])
                r, z = gate[:, :WIDTH], gate[:, WIDTH:]
                new = _tanh(a[:, 2 * WIDTH:] + r * b[:, 2 * WIDTH:])
                if keep:
                    trace.append((way, t, h, r, z, new, b[:, 2 * WIDTH:]))
                h = (new + z * (h - new)) * mask[:, t, None]
                states[t, :, way * WIDTH:(way + 1) * WIDTH] = h
        focus = np.where(mask.T > 0, states @ self.p["attend"], -1e9)
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        pooled = np.einsum("tn,tnw->nw", focus, states)
        logit = pooled @ self.p["out"] + self.p["bias"][0]
        return (logit, mask, states, trace, focus, pooled) if keep else logit

    def gradients(self, words: Words, x: np.ndarray, at: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss over the windows."""
        logit, mask, states, trace, focus, pooled = self.forward(x, at, keep=True)
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        d = ((_sigmoid(logit) - labels) / len(labels)).astype(np.float32)
        g["out"], g["bias"][0] = pooled.T @ d, d.sum()
        d_pooled = d[:, None] * self.p["out"]
        d_focus = np.einsum("nw,tnw->tn", d_pooled, states)
        d_focus = focus * (d_focus - (focus * d_focus).sum(axis=0))
        g["attend"] = np.einsum("tn,tnw->w", d_focus, states)
        d_states = focus[:, :, None] * d_pooled + d_focus[:, :, None] * self.p["attend"]
        live = at.T >= 0
        d_gates = np.zeros((2, at.shape[1], len(at), 3 * WIDTH), np.float32)
        back, last = np.zeros((len(at), WIDTH), np.float32), 1
        for way, t, h, r, z, new, b in reversed(trace):
            if way != last:
                back, last = np.zeros_like(back), way
            dh = (back + d_states[t, :, way * WIDTH:(way + 1) * WIDTH]) * mask[:, t, None]
            d_new = dh * (1 - z) * (1 - new ** 2)
            d_z, d_r = dh * (h - new) * z * (1 - z), d_new * b * r * (1 - r)
            into = np.concatenate([d_r, d_z, d_new * r], axis=1)
            g["state"][way] += h.T @ into
            back = dh * z + into @ self.p["state"][way].T
            d_gates[way, t] = np.concatenate([d_r, d_z, d_new], axis=1)
        d_x = np.zeros_like(x)
        for way in (0, 1):
            d_fed = np.zeros((len(x), 3 * WIDTH), np.float32)
            add_rows(d_fed, at.T[live], d_gates[way][live])
            g["input"][way], g["gates"][way] = x.T @ d_fed, d_fed.sum(axis=0)
            d_x += d_fed @ self.p["input"][way].T
        add_rows(g["word"], self.word_rows(words.hashes), d_x[:, :WIDTH])
        lengths = np.diff(words.piece_first)
        add_rows(g["piece"], words.pieces, np.repeat(d_x[:, WIDTH:] / lengths[:, None], lengths, axis=0))
        return g

    def window_scores(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """``(text, score)`` of every window of a block."""
        words = Words(block)
        text, start, end = windows(words.first)
        if not len(text):
            return text, np.zeros(0)
        x = self.inputs(words)
        logits = [self.forward(x, places(words, start[i:i + 4096], end[i:i + 4096])) for i in range(0, len(text), 4096)]
        return text, _sigmoid(np.concatenate(logits))

    def score(self, block: Block) -> np.ndarray:
        """The score of each text's most toxic window; 0 for a text without words."""
        out = np.zeros(len(block.bounds) - 1)
        np.maximum.at(out, *self.window_scores(block))
        return out


def places(words: Words, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """(window, place) index of the distinct word at each place, -1 past the end."""
    at = start[:, None] + np.arange(WINDOW)
    return np.where(at < end[:, None], words.at[np.minimum(at, len(words.at) - 1)], -1)


def train(rows: pd.DataFrame, rounds: int = 3, steps: int = 150, batch: int = 256, frequent: int = 4,
          rate: float = 0.02) -> ToxicityModel:
    """Fit on ``text, label``.

    Labels mark documents, not windows.  The first round therefore learns from
    random windows; each later one learns from the window of every document that
    the network so far finds most toxic, which is the one that decides the
    document's score, besides random windows of clean documents.
    """
    draw = np.random.default_rng(0)
    block = Block.of(rows["text"], lower=True)
    words = Words(block)
    text, start, end = windows(words.first)
    labels = rows["label"].to_numpy(np.float32) if len(rows) else np.zeros(0, np.float32)
    # In how many texts each word occurs.
    pairs = np.unique(words.at * len(rows) + np.repeat(np.arange(len(rows)), np.diff(words.first)))
    counts = np.bincount(pairs // max(1, len(rows)), minlength=len(words.hashes))
    del pairs
    model = ToxicityModel(words.hashes[counts >= frequent])
    toxic, clean = np.flatnonzero(labels[text] == 1), np.flatnonzero(labels[text] == 0)
    if not len(toxic) or not len(clean):
        return model
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.p.items()}
    step = 0
    for turn in range(rounds):
        if turn:
            scores = np.concatenate([
                model.window_scores(Block.of(rows["text"][i:i + 200], lower=True))[1] for i in range(0, len(rows), 200)])
            order = np.lexsort((scores, text))
            top = order[np.flatnonzero(np.diff(text[order], append=-1))]
            toxic = top[labels[text[top]] == 1]
            hardest = top[labels[text[top]] == 0]
        for _ in range(steps):
            half = batch // 2
            others = draw.choice(clean, half) if not turn else np.concatenate(
                [draw.choice(hardest, half // 2), draw.choice(clean, half - half // 2)])
            chosen = np.concatenate([draw.choice(toxic, half), others])
            at = places(words, start[chosen], end[chosen])
            # Only the words of this batch take part.
            used, inside = np.unique(at[at >= 0], return_inverse=True)
            local = np.full(at.shape, -1)
            local[at >= 0] = inside
            part = _subset(words, used)
            g = model.gradients(part, model.inputs(part), local, labels[text[chosen]])
            step += 1
            for k, v in model.p.items():
                m, s = moments[k]
                m += 0.1 * (g[k] - m)
                s += 0.01 * (g[k] ** 2 - s)
                v -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)
                if k in ("word", "piece"):
                    v *= 1 - 0.05 * rate
    return model


def _subset(words: Words, used: np.ndarray) -> Words:
    part = Words.__new__(Words)
    part.hashes = words.hashes[used]
    lengths = np.diff(words.piece_first)[used]
    part.piece_first = np.concatenate([[0], np.cumsum(lengths)])
    part.pieces = words.pieces[np.arange(part.piece_first[-1])
                               + np.repeat(words.piece_first[used] - part.piece_first[:-1], lengths)]
    return part


def _model(labelled: DataFrame, labels: DataFrame, per_class: int) -> Broadcast[ToxicityModel]:
    return labelled.sparkSession.sparkContext.broadcast(
        fitted(training_rows(labelled, labels, "toxic", per_class), train))


def score_toxicity(docs: DataFrame, labelled: DataFrame, labels: DataFrame, threshold: float = 0.5,
                   per_class: int = 2000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    The network learns from at most ``per_class`` rows of either value of
    ``labels.toxic``, whose texts it finds in ``labelled``.  Held-out rows are never
    among them, and it reads nothing but texts.
    Null, empty and wordless texts score 0.  A null ``doc_id`` counts as not held
    out, repeated rows score alike, and other columns are ignored.
    """
    held = _model(labelled, labels, per_class)

    @frugal
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [held.value.score(block) for _, block in blocks(batch, lower=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate([np.zeros(0), *found]))], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labelled: DataFrame, labels: DataFrame, threshold: float = 0.5,
                  per_class: int = 2000) -> DataFrame:
    """The rows of ``docs`` whose texts score below ``threshold``, with all their columns.

    Every row is judged by its own text, so rows that share a ``doc_id`` can fare
    differently, and equal texts fare alike.  Null, empty and wordless texts stay.
    Rows are dropped where they are scored; nothing is shuffled.
    """
    held = _model(labelled, labels, per_class)

    @frugal
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in blocks(batch, lower=True):
                yield batch.slice(rows.start, rows.stop - rows.start).filter(
                    pa.array(held.value.score(block) < threshold))

    return docs.mapInArrow(keep, docs.schema)
