"""Importance resampling against a plain version, on texts made up for the test."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
from xxhash import xxh64_intdigest

from ledgerlake.llm.resampling import Spans, intern, resample, with_buckets


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def plain(rows, target, percent, min_words):
    bucket = lambda f: crc32(f.encode()) % 10_000
    s = Counter(bucket(f) for _, text in rows for f in features(text)[1])
    t = Counter(bucket(f) for text in target for f in features(text)[1])
    n_s, n_t = s.total() + 10_000, t.total() + 10_000
    gain = [math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in range(10_000)]
    out = []
    for i, text in rows:
        words, found = features(text)
        h = int(sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in found)
        out.append([i, len(words), len(found), weight,
                    weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    entered = sorted((r for r in out if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(entered[:percent * len(entered) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, out))


def test_equals_a_plain_version(documents, prose):
    draw = random.Random(3)
    vocabulary = (prose(1, 40) + " É ß Zwölf donaudampfschifffahrtsgesellschaft 42 Straße x").split()
    text = lambda n: "".join(draw.choice(vocabulary) + draw.choice([" ", "  ", ", ", "\n", "\x00-"]) for _ in range(n))
    rows = [(i, text(draw.choice([0, 1, 2, 3, 19, 20, 60]))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "..."), (903, "ab"), (904, "cd"), (905, "w" * 70_000 + " end"), (906, text(300_000))]
    target = [text(30), "", None]
    found = resample(documents(rows, weight=1, rank=2, place=3), documents(target), percent=30, min_words=20)
    assert found.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect())) == plain(rows, target, 30, 20)


def test_odd_tables(documents):
    docs = documents([(None, "a b c"), (1, "a b c"), (1, "a b c")])
    found = resample(docs, documents(["a"]).limit(0), percent=100, min_words=1).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3] and {r.n_features for r in found} == {6}
    assert resample(docs.limit(0), docs, percent=5).count() == 0


def test_table_keys_and_slots():
    draw = np.random.default_rng(5)
    data = draw.integers(97, 100, 5000).astype(np.uint8)
    starts = draw.integers(0, 4900, 20_000)
    ends = starts + draw.integers(0, 100, 20_000) // draw.integers(1, 20, 20_000)
    spans = Spans(data, starts, ends)
    texts = [data[a:b].tobytes() for a, b in zip(starts, ends)]
    assert spans.keys.tolist() == [xxh64_intdigest(t) for t in texts]
    assert spans.checksums(np.arange(len(texts))).tolist() == [crc32(t) for t in texts]
    spans.keys &= np.uint64(0xFF)  # many different spans now share a key
    slot, owner = intern(spans)
    assert len(owner) == len(set(texts))
    assert all(texts[owner[s]] == t for s, t in zip(slot, texts))


def test_stored_buckets_are_those_of_every_feature(documents):
    texts = ["One two, THREE one two", None, "", "ñandú 7", "a b"]
    for row in with_buckets(documents(texts).select("doc_id", "text"), 10_000).collect():
        want = sorted(crc32(f.encode()) % 10_000 for f in features(texts[row.doc_id])[1])
        assert sorted(np.frombuffer(row.buckets, "<u2").tolist()) == want and row.n_features == len(want)
