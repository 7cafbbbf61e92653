"""Score documents by masked pseudo-likelihood.

A small network sees the two words on either side of a masked word and predicts
it.  A document's score is the sum, over all its words, of the logarithm of the
probability given to the word that stands there.

The vocabulary and its frequencies are counted over the whole corpus.  The network
tells the most frequent words apart and predicts a shared class for the others; a
word of such a class has the class's probability times its share of the class's
words.  Counts of common words travel to the tasks, those of all others are joined.

Training is spread over the corpus too: in each round every task starts from the
shared parameters and learns from its documents; the parameters that come back are
averaged, weighted by words learned from.  The rounds divide all words of the corpus
among them, so each word is masked and predicted once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import LETTERS, blocks, mix
from ledgerlake.llm.workers import frugal
from ledgerlake.sources.tables import stored

#: The output is a choice of one of GROUPS groups, then of one of MEMBERS words in it.
GROUPS, MEMBERS = 32, 64
CLASSES = GROUPS * MEMBERS
#: Words that are too rare for a class of their own share these by hash.
SHARED = 512
#: Words that make up more than one in COMMON of the corpus, so fewer than COMMON, have their counts sent to every task.
COMMON = 1 << 18
WIDTH = 16
AROUND = (-2, -1, 1, 2)
CHUNK = 4096


def _log_share(x: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Logarithm of the softmax of each column of ``x`` at one place."""
    top = x.max(axis=0)
    return x[at, np.arange(len(at))] - top - np.log(np.exp(x - top).sum(axis=0))


def _error(x: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Slope of the log loss of each column's softmax when ``at`` is right."""
    x = np.exp(x - x.max(axis=0))
    x /= x.sum(axis=0)
    x[at, np.arange(len(at))] -= 1
    return x


def _runs(ordered: np.ndarray) -> list[slice]:
    """The runs of equal values of an ordered array."""
    cuts = [0, *(np.flatnonzero(np.diff(ordered)) + 1).tolist(), len(ordered)]
    return [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:]) if a < b]


def _order(classes: np.ndarray) -> np.ndarray:
    """Places of ``classes`` in ascending order; short numbers sort several times faster."""
    return np.argsort(classes.astype(np.uint16), kind="stable")


def _find(keys: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(found, at)``: which words are among the sorted ``keys``, and where."""
    if not len(keys):
        return np.zeros(len(words), bool), np.zeros(len(words), np.int64)
    at = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
    return keys[at] == words, at


class Vocabulary:
    """Class of every word: the most frequent ones have their own, the others share some."""

    def __init__(self, frequent: np.ndarray, counts: np.ndarray, common: np.ndarray, common_counts: np.ndarray):
        order = np.argsort(frequent)
        self.hashes, self.classes, self.counts = frequent[order], order, counts
        order = np.argsort(common)
        self.common, self.common_counts = common[order], common_counts[order]

    def of(self, words: np.ndarray) -> np.ndarray:
        """The class of each word."""
        found, at = _find(self.hashes, words)
        shared = CLASSES - SHARED + (words % np.uint64(SHARED)).astype(np.int64)
        return np.where(found, self.classes[at], shared) if len(self.hashes) else shared

    def log_shares(self, words: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(shares, rare)``: logarithm of each word's share of its class.

        ``rare`` holds the places of words whose counts are not at hand; their
        shares lack the logarithm of the count.
        """
        out = np.zeros(len(words))
        shared = np.flatnonzero(classes >= CLASSES - SHARED)
        found, at = _find(self.common, words[shared])
        out[shared] = -np.log(self.counts[classes[shared]])
        out[shared[found]] += np.log(self.common_counts[at[found]])
        return out, shared[~found]


def contexts(classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """(word, neighbour) classes; places beyond a text's ends hold ``CLASSES``."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = np.arange(len(classes))[:, None] + np.array(AROUND)
    inside = (place >= first[text][:, None]) & (place < first[text + 1][:, None])
    return np.where(inside, classes[np.clip(place, 0, max(0, len(classes) - 1))], CLASSES)


def masked_places(words: np.ndarray, first: np.ndarray, turn: int, rounds: int) -> np.ndarray:
    """The places of a block that round ``turn`` learns to predict; every place belongs to one of the rounds.

    They depend on the text's words too, so an opening that many texts share is
    masked at other places in each.
    """
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words, dtype=np.uint64)])
    text = mix(sums[first[1:]] - sums[first[:-1]])
    place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    draw = mix(place.astype(np.uint64) ^ np.repeat(text, np.diff(first)))
    return np.flatnonzero(draw % np.uint64(rounds) == turn)


class MaskedModel:
    """The network's parameters; it starts from the words' frequencies."""

    SHAPES = {"near": (len(AROUND), CLASSES + 1, WIDTH), "group": (WIDTH, GROUPS), "group_bias": (GROUPS,),
              "word": (GROUPS, WIDTH, MEMBERS), "word_bias": (GROUPS, MEMBERS)}

    def __init__(self, p: dict[str, np.ndarray]):
        self.p = p

    @classmethod
    def start(cls, counts: np.ndarray) -> "MaskedModel":
        draw = np.random.default_rng(0)
        p = {k: (draw.standard_normal(s) * 0.1).astype(np.float32) for k, s in cls.SHAPES.items()}
        shares = (counts + 1.0).reshape(GROUPS, MEMBERS)
        p["group_bias"] = np.log(shares.sum(axis=1) / shares.sum()).astype(np.float32)
        p["word_bias"] = np.log(shares / shares.sum(axis=1, keepdims=True)).astype(np.float32)
        return cls(p)

    def hidden(self, around: np.ndarray) -> np.ndarray:
        return np.tanh(sum(self.p["near"][j].take(around[:, j], axis=0) for j in range(len(AROUND))))

    def groups(self, h: np.ndarray) -> np.ndarray:
        """Scores of all groups, one column per row of ``h``."""
        return self.p["group"].T @ h.T + self.p["group_bias"][:, None]

    def words(self, h: np.ndarray, group: int) -> np.ndarray:
        """Scores of one group's words, one column per row of ``h``."""
        return self.p["word"][group].T @ h.T + self.p["word_bias"][group][:, None]

    def log_probabilities(self, around: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log probability of each target word in its context."""
        out = np.zeros(len(target))
        for i in range(0, len(target), 1 << 14):
            order = i + _order(target[i:i + (1 << 14)])
            part, h = target[order], self.hidden(around[order])
            group = part // MEMBERS
            found = _log_share(self.groups(h), group)
            for run in _runs(group):
                found[run] += _log_share(self.words(h[run], group[run.start]), part[run] % MEMBERS)
            out[order] = found
        return out

    def learn(self, around: np.ndarray, target: np.ndarray, squares: dict[str, np.ndarray], rate: float) -> None:
        """One step of gradient descent, each parameter at its own pace."""
        order = _order(target)
        around, target = around[order], target[order]
        n, h, group = len(target), self.hidden(around), target // MEMBERS
        g = {k: np.zeros_like(v) for k, v in self.p.items() if k != "near"}
        d = _error(self.groups(h), group)
        g["group"], g["group_bias"], d_h = (d @ h).T, d.sum(axis=1), d.T @ self.p["group"].T
        for run in _runs(group):
            one = group[run.start]
            d = _error(self.words(h[run], one), target[run] % MEMBERS)
            g["word"][one], g["word_bias"][one] = (d @ h[run]).T, d.sum(axis=1)
            d_h[run] += d.T @ self.p["word"][one].T
        for k, v in g.items():
            squares[k] += (v / n) ** 2
            self.p[k] -= rate * (v / n) / np.sqrt(squares[k] + 1e-8)
        d_h *= 1 - h ** 2
        for j in range(len(AROUND)):
            order = _order(around[:, j])
            ordered = around[order, j]
            at = np.flatnonzero(np.diff(ordered, prepend=-1))
            slope, rows = np.add.reduceat(d_h.take(order, axis=0), at, axis=0) / n, ordered[at]
            squares["near"][j][rows] += slope ** 2
            self.p["near"][j][rows] -= rate * slope / np.sqrt(squares["near"][j][rows] + 1e-8)


def count_vocabulary(docs: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """Count the words of all texts.

    Returns the vocabulary, and ``word, n`` for every word.  Only frequent and
    common words reach the driver.
    """

    @frugal
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in blocks(batch, lower=True, max_bytes=1 << 23):
                words, counts = np.unique(block.tokens(LETTERS)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts.astype(np.int64))],
                                                 ["word", "n"])

    counts = stored(docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")), "word-counts")
    top = counts.orderBy(F.desc("n"), "word").limit(CLASSES - SHARED).collect()
    frequent = np.array([r["word"] for r in top], np.int64)
    totals = np.zeros(CLASSES)
    totals[:len(top)] = [r["n"] for r in top]
    # The hash's lowest bits name the shared class, for signed numbers as for unsigned ones.
    for r in counts.groupBy(F.col("word").bitwiseAND(F.lit(SHARED - 1)).alias("part")).agg(F.sum("n").alias("n")).collect():
        totals[CLASSES - SHARED + r["part"]] = r["n"]
    own = frequent & (SHARED - 1)
    size = int(totals[CLASSES - SHARED:].sum())
    np.subtract.at(totals, CLASSES - SHARED + own, totals[:len(top)])
    common = counts.where(F.col("n") > size // COMMON).toArrow()
    return Vocabulary(frequent.view(np.uint64), totals, common["word"].to_numpy().view(np.uint64),
                      common["n"].to_numpy()), counts


def _average(docs: DataFrame, vocabulary: Vocabulary, model: MaskedModel, turn: int, rounds: int,
             rate: float) -> MaskedModel:
    """One round: train on every partition of ``docs`` and average what comes back."""
    held = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    @frugal
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, start = held.value
        local = MaskedModel({k: v.copy() for k, v in start.p.items()})
        squares = {k: np.zeros_like(v) for k, v in local.p.items()}
        learned, waiting = 0, []

        def learn(least: int) -> None:
            nonlocal waiting, learned
            around, target = (np.concatenate(x) for x in zip(*waiting))
            while len(target) >= least:
                local.learn(around[:CHUNK], target[:CHUNK], squares, rate)
                learned += min(CHUNK, len(target))
                around, target = around[CHUNK:], target[CHUNK:]
            waiting = [(around, target)]

        for batch in batches:
            for _, block in blocks(batch, lower=True):
                hashes, first = block.tokens(LETTERS)
                classes = words.of(hashes)
                masked = masked_places(hashes, first, turn, rounds)
                waiting.append((contexts(classes, first)[masked], classes[masked]))
                learn(CHUNK)
        if waiting:
            learn(1)
        if learned:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(local.p)), pa.array([learned] * len(local.p)),
                 pa.array([v.reshape(-1) for v in local.p.values()], pa.list_(pa.float32()))],
                ["name", "learned", "numbers"])

    fitted = docs.select("text").mapInArrow(fit, "name string, learned long, numbers array<float>").select(
        "name", "learned", array_to_vector("numbers").alias("numbers"), F.spark_partition_id().alias("task"))
    mean = [Summarizer.mean(F.col("numbers"), F.col("learned")).alias("numbers"), F.sum("learned").alias("learned")]
    # In two steps, so that no task reads what all others learned.  Each holds one running mean.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fitted = fitted.groupBy("name", F.pmod("task", F.lit(parts)).alias("part")).agg(*mean).groupBy("name").agg(*mean)
    found = {r["name"]: r["numbers"].toArray().astype(np.float32) for r in fitted.collect()}
    return MaskedModel({k: found[k].reshape(s) for k, s in MaskedModel.SHAPES.items()}) if found else model


def score_likelihood(docs: DataFrame, rounds: int = 2, rate: float = 0.1) -> DataFrame:
    """``doc_id, n_words, log_likelihood, mean_log_likelihood`` for every row of ``docs``.

    The network is trained on ``docs`` itself, in ``rounds`` passes over all texts
    that together learn to predict every word once.
    Words are runs of letters and digits, case aside.  Null, empty and wordless
    texts have a sum of 0 and no mean.  Repeated rows count each time in training
    and score alike; columns beside ``doc_id`` and ``text`` are not read.
    """
    vocabulary, counts = count_vocabulary(docs)
    model = MaskedModel.start(vocabulary.counts)
    for turn in range(rounds):
        model = _average(docs, vocabulary, model, turn, rounds, rate)
    held = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    @frugal
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, network = held.value
        for batch in batches:
            for rows, block in blocks(batch, lower=True):
                hashes, first = block.tokens(LETTERS)
                classes = words.of(hashes)
                shares, rare = words.log_shares(hashes, classes)
                total = np.concatenate([[0.0], np.cumsum(
                    network.log_probabilities(contexts(classes, first), classes) + shares)])
                n = len(first) - 1
                uncounted = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, first).astype(np.int32)),
                                                     pa.array(hashes[rare].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(rows.start, n), pa.array(np.diff(first).astype(np.int64)),
                     pa.array(total[first[1:]] - total[first[:-1]]), uncounted],
                    ["doc_id", "n_words", "log_likelihood", "rare"])

    # Stored, so that the numbers given to the rows stay the same for both uses.
    scored = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, n_words long, log_likelihood double, rare array<long>").withColumn(
        "_row", F.monotonically_increasing_id()), "likelihoods")
    # A word that occurs once adds log 1, which is nothing.
    added = scored.select("_row", F.explode("rare").alias("word")).join(counts.where("n > 1"), "word").select(
        "_row", F.log("n").alias("log_likelihood"))
    summed = scored.drop("rare").unionByName(added, allowMissingColumns=True).groupBy("_row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.sum("log_likelihood").alias("log_likelihood"))
    return summed.drop("_row").withColumn("mean_log_likelihood",
                                          F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
