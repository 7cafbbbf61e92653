import re

import numpy as np
import pyarrow as pa

from ledgerlake.llm.text import CLASSES, Block, blocks, shingles

TEXTS = ["", None, "one", "The the THE cat", " \t\n\x0b\x0c\r ", "a-b  c!!", "Äß x ñ", "x" * 300 + " end", "no\x00break"]


def test_tokens_are_what_white_space_separates():
    block = Block.of(TEXTS)
    starts, ends, first = block.spans()
    data = block.data.tobytes()
    for i, text in enumerate(TEXTS):
        found = [data[a:b].decode() for a, b in zip(starts[first[i]:first[i + 1]], ends[first[i]:first[i + 1]])]
        assert found == re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_equal_words_have_equal_hashes_wherever_they_stand():
    hashes, first = Block.of(TEXTS).tokens()
    a, b, c, cat = hashes[first[3]:first[4]]
    assert a == b == c != cat
    words = {w.lower() for t in TEXTS for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")}
    assert len(np.unique(hashes)) == len(words)


def test_classes_split_words_from_marks():
    hashes, _ = Block.of(["the&&& cat&&&"]).tokens(CLASSES)
    assert len(hashes) == 4 and hashes[1] == hashes[3]


def test_shingles_match_a_plain_version():
    texts = ["a b c d e", "a b", "", "b c d", "a b c d e"]
    runs, bounds = shingles(*Block.of(texts).tokens(), 3)
    plain = []
    for t in texts:
        w = t.split()
        plain.append([tuple(w[i:i + 3]) for i in range(len(w) - 2)] if len(w) >= 3 else [tuple(w)] * bool(w))
    assert np.diff(bounds).tolist() == [len(p) for p in plain]
    names = {}
    for run, name in zip(runs.tolist(), [x for p in plain for x in p]):
        assert names.setdefault(run, name) == name
    assert len(names) == len({x for p in plain for x in p})


def test_blocks_cover_a_batch_and_keep_long_texts_whole():
    texts = ["aa", None, "b" * 50, "", "cc", "dd"]
    batch = pa.RecordBatch.from_arrays([pa.array(["skipped", *texts])], ["text"]).slice(1)
    found = list(blocks(batch, max_bytes=4))
    assert [i for rows, _ in found for i in range(rows.start, rows.stop)] == list(range(6))
    joined = [b.data[x:y].tobytes().decode() for _, b in found for x, y in zip(b.bounds[:-1], b.bounds[1:])]
    assert joined == [t or "" for t in texts]


def test_long_data_is_hashed_in_stretches(monkeypatch):
    text = " ".join(f"w{i}" for i in range(400))
    whole = Block.of([text]).tokens()[0]
    monkeypatch.setattr("ledgerlake.llm.text._STRETCH", 64)
    assert (Block.of([text]).tokens()[0] == whole).all()
