"""Text quality by logistic regression over hashed word n-grams, trained with FTRL.

Tokens are runs of letters and digits and runs of punctuation.  A document's
features are the shares of its single tokens and token pairs, and of tokens that
repeat one of the three before them, hashed into a table of weights.  Follow-the-regularised-leader updates keep most weights at
exactly zero, and scoring is one sparse dot product per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.labels import fitted, held_out, training_rows
from ledgerlake.llm.text import CLASSES, Block, blocks, seeds, shingles

BITS = 18
#: Shares are small numbers; this brings a typical document's values near one.
SCALE = 20.0


def features(block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
    """Kinds of features: the weight slot of every one, and each text's first."""
    tokens, first = block.tokens(CLASSES)
    kinds = [shingles(tokens, first, n) for n in (1, 2)]
    place = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    for gap, names in enumerate(seeds(6, salt=29).reshape(3, 2), start=1):
        repeats = np.zeros(len(tokens), np.int64)
        repeats[gap:] = (tokens[gap:] == tokens[:-gap]) & (place[gap:] >= gap)
        kinds.append((names[repeats], first))
    return [((hashes >> np.uint64(64 - BITS)).astype(np.int64), bounds) for hashes, bounds in kinds]


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]


class QualityModel:
    """Weights and bias of the regression."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights = weights.astype(np.float32)
        self.bias = bias

    @classmethod
    def train(cls, rows: pd.DataFrame, passes: int = 4, alpha: float = 0.5, beta: float = 1.0,
              l1: float = 0.05, l2: float = 0.5) -> "QualityModel":
        """Fit on ``text, label``, one row at a time; without rows every text scores 0.5."""
        n = 1 << BITS
        z, squares = np.zeros(n + 1), np.zeros(n + 1)
        examples = []
        for text, label in zip(rows["text"], rows["label"]):
            slots, values = [np.array([n])], [np.ones(1)]
            for found, _ in features(Block.of([text])):
                slot, count = np.unique(found, return_counts=True)
                slots.append(slot)
                values.append(SCALE * count / max(1, len(found)))
            examples.append((np.concatenate(slots), np.concatenate(values), label))

        def weights(at: np.ndarray) -> np.ndarray:
            rate = (beta + np.sqrt(squares[at])) / alpha + l2
            # The bias, in the last slot, is not regularised towards zero.
            edge = np.where(at == n, 0.0, l1)
            return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - edge, 0) / rate

        order = np.random.default_rng(0)
        for _ in range(passes):
            for i in order.permutation(len(examples)):
                at, x, label = examples[i]
                w = weights(at)
                slope = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
                # A slot may serve a word and a pair at once; add.at counts both.
                grown = np.sqrt(squares[at] + slope ** 2) - np.sqrt(squares[at])
                np.add.at(z, at, slope - grown / alpha * w)
                np.add.at(squares, at, slope ** 2)
        final = weights(np.arange(n + 1))
        return cls(final[:n], float(final[n]))

    def score(self, block: Block) -> np.ndarray:
        """Probability of good quality for each text."""
        total = np.full(len(block.bounds) - 1, self.bias)
        for slots, bounds in features(block):
            total += SCALE * _sums(self.weights[slots], bounds) / np.maximum(1, np.diff(bounds))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, per_class: int = 3000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    The model learns from at most ``per_class`` rows of either value of
    ``labels.quality``, held-out rows never among them, and reads nothing but
    texts.  Null and empty texts get the score of a text without features.  A
    null ``doc_id`` counts as not held out, repeated rows score alike, and other
    columns are ignored.
    """
    spark = docs.sparkSession
    held = spark.sparkContext.broadcast(
        fitted(training_rows(docs, labels, "quality", per_class), QualityModel.train))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [held.value.score(block) for _, block in blocks(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate([np.zeros(0), *found]))], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
