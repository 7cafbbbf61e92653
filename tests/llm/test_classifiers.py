"""Classifiers on invented texts: held-out accuracy, odd rows and numerical gradients."""

import random
import zlib

import numpy as np
import pytest

from ledgerlake.llm.quality import score_quality
from ledgerlake.llm.text import Block
from ledgerlake.llm.toxicity import ToxicityModel, Words, _sigmoid, places, score_toxicity, windows, without_toxic

# Stand-ins for offensive words, made up for the test.
BAD = ["grumblewort", "snarkfish", "blatherskite"]


def labelled(spark, documents, texts, label):
    docs = documents([(i, t) for i, (t, _) in enumerate(texts)], score=7, label=9)
    rows = [(i, y) for i, (_, y) in enumerate(texts)] + [(10_000, 1), (10_001, None)]
    return docs, spark.createDataFrame(rows, f"doc_id long, {label} int")


def accuracy(found, texts):
    held = [r for r in found if r.held_out and r.doc_id < len(texts)]
    assert {r.doc_id for r in held} == {i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 5 == 0}
    return np.mean([r.predicted == texts[r.doc_id][1] for r in held])


def test_toxicity_is_learned_from_a_few_words(spark, documents, prose):
    draw, texts = random.Random(0), []
    for i in range(300):
        words = prose(i, draw.choice([5, 40, 150])).split()
        if toxic := i % 3 == 0:
            words[draw.randrange(len(words))] = draw.choice(BAD) + draw.choice(["", "!", ","])
        texts.append((" ".join(words), int(toxic)))
    docs, labels = labelled(spark, documents, texts, "toxic")
    odd = documents([(-1, None), (-2, ""), (-3, "?!"), (None, BAD[0]), (-4, BAD[1]), (-4, BAD[1])], score=7, label=9)
    found = score_toxicity(docs.unionByName(odd), docs, labels).collect()
    assert len(found) == 306 and accuracy(found, texts) > 0.9
    assert all(r.score == 0 for r in found if r.doc_id in (-1, -2, -3))
    assert len({r.score for r in found if r.doc_id == -4}) == 1


def test_toxicity_without_labels_keeps_every_row(spark, documents):
    docs, labels = labelled(spark, documents, [("a b", 0), ("c", 0)], "toxic")
    assert without_toxic(docs, docs, labels.limit(0)).count() == 2
    assert score_toxicity(docs.limit(0), docs, labels).count() == 0


def test_windows_cover_every_word():
    first = np.cumsum([0, 0, 1, 32, 33, 500])
    text, start, end = windows(first)
    assert (end - start <= 32).all() and 1 not in text[end - start == 0]
    assert sorted(set(np.concatenate([np.arange(a, b) for a, b in zip(start, end)]))) == list(range(first[-1]))


def test_gradients_equal_differences():
    block = Block.of(["some words stand here for the test", "few"])
    words = Words(block)
    _, start, end = windows(words.first)
    at, labels = places(words, start, end), np.array([1.0, 0.0])
    model = ToxicityModel(words.hashes[:3])
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}

    def loss():
        p = _sigmoid(model.forward(model.inputs(words), at))
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    found, draw = model.gradients(words, model.inputs(words), at, labels), np.random.default_rng(0)
    for name, values in model.p.items():
        used = np.argwhere(np.abs(found[name]) > 1e-5)
        for i in map(tuple, draw.permutation(used)[:4]):
            old = values[i]
            values[i] = old + 1e-3
            high = loss()
            values[i] = old - 1e-3
            slope = (high - loss()) / 2e-3
            values[i] = old
            assert found[name][i] == pytest.approx(slope, rel=0.05, abs=2e-5), name


def test_quality_tells_prose_from_junk(spark, documents, prose):
    texts = []
    for i in range(300):
        words = prose(i, 20 + i % 60).split()
        junk = [" | ".join(words), "### ".join(words), " ".join(w + " " + w for w in words)][i % 3]
        texts.append((junk, 0) if i % 4 == 0 else (" ".join(words), 1))
    docs, labels = labelled(spark, documents, texts, "quality")
    odd = documents([(-1, None), (-2, ""), (None, "a"), (-4, "b"), (-4, "b")], score=7, label=9)
    found = score_quality(docs.unionByName(odd), labels).collect()
    assert len(found) == 305 and accuracy(found, texts) > 0.95
    assert all(0 <= r.score <= 1 for r in found)
    assert score_quality(docs, labels.limit(0)).first().score == 0.5
    assert score_quality(docs.limit(0), labels).count() == 0
