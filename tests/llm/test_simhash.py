import hashlib
import random

import pytest

from ledgerlake.llm.queries import document_fingerprints
from ledgerlake.llm.simhash import compare_edited, near_fingerprints


def test_edited_texts_follow_the_next_document(documents, prose):
    texts = {3: prose(1, 40), 10: "", 7: None, 8: "Grüße ñandú", 2: prose(2, 700), 50: "x", 51: prose(1, 40), 60: "x"}
    found = {r.doc_id: r for r in compare_edited(documents(list(texts.items()), text_2="a", range=1)).collect()}
    order = sorted(texts, reverse=True)
    for i, doc_id in enumerate(order):
        text, after = texts[doc_id] or "", texts[order[(i + 1) % len(order)]] or ""
        cut = len(text) // 3
        edited = text[:len(text) - cut] + after[:cut]
        assert found[doc_id].n_chars == len(text)
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[3].fingerprint == found[51].fingerprint
    assert found[2].near_edited > found[2].near_next + 0.1


def test_lone_and_repeated_and_missing_rows(documents):
    docs = documents([(1, "a b c d e f")])
    assert compare_edited(docs).first().near_next == 1
    assert compare_edited(docs.limit(0)).count() == 0
    assert compare_edited(documents([(1, "a b"), (1, "a b"), (None, "c")])).count() == 3


def test_near_copies_are_counted_and_named(spark, documents, prose, tmp_path):
    words = prose(1, 200).split()
    changed = " ".join([*words[:90], "other", *words[91:]])
    texts = {20: " ".join(words), 21: " ".join(words), 22: changed, 23: changed, 40: prose(2, 200), 41: prose(3, 200)}
    documents(list(texts.items())).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.near_count, r.near_docs) for r in document_fingerprints(spark, str(tmp_path)).collect()}
    assert found == {20: (3, [20, 22]), 40: (0, [40])} | {i: (None, None) for i in (21, 22, 23, 41)}


@pytest.mark.parametrize("radius", [3, 12])
def test_search_finds_every_pair_within_the_radius(spark, radius):
    draw = random.Random(0)
    values = [draw.getrandbits(128) for _ in range(40)]
    for v in values[:20]:
        for flips in range(1, radius + 3):
            values.append(v ^ sum(1 << b for b in draw.sample(range(128), flips)))
    df = spark.createDataFrame([(f"{v:032x}",) for v in values + values[:3]] + [(None,)], "fingerprint string")
    want = {(f"{a:032x}", f"{b:032x}", (a ^ b).bit_count()) for a in values for b in values if (a ^ b).bit_count() <= radius}
    found = near_fingerprints(df, df, radius=radius).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_near_fingerprints_send_no_table_through_the_driver(spark):
    rows = spark.createDataFrame([(f"{i:032x}",) for i in range(40)], "fingerprint string")
    found = near_fingerprints(rows, rows, radius=2)
    assert found.count() > 40
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
