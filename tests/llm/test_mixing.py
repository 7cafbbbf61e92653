import numpy as np
import pytest

from ledgerlake.llm.mixing import mix_sources, mixed_documents, taken_words, water_fill


def test_water_fill_reshares_what_capped_sources_cannot_take():
    assert water_fill([10, 100, 100], [5, 2, 1], 210, 3).tolist() == [30, 120, 60]
    assert water_fill([0, 10], [5, 1], 10, 3).tolist() == [0, 10]
    assert water_fill([10, 10], [1, 1], 100, 3).tolist() == [30, 30]
    assert water_fill([], [], 0, 3).tolist() == []


def test_sources_reach_their_targets_and_no_document_is_overused(documents, prose):
    rows = [(i, prose(i, 1 + i * 7 % 400), [None, "b", "a", "Z"][i % 4]) for i in range(200)]
    rows += [(1000, None, "a"), (1001, "", "empty"), (1002, "tiny text", "small")]
    docs = documents(rows, size=1, start=2, target=3)
    found = taken_words(mix_sources(docs, slot_words=16)).collect()
    assert len(found) == len(rows)
    source = {r[0]: r[2] for r in rows}
    names = ["Z", "a", "b", "empty", "small", None]
    sizes = [sum(len((r[1] or "").split()) for r in rows if r[2] == s) for s in names]
    targets = dict(zip(names, water_fill(sizes, [5, 2, 1, 5, 2, 1], sum(sizes), 3)))
    for name in names:
        mine = [r for r in found if source[r.doc_id] == name]
        assert all(r.target == pytest.approx(targets[name]) for r in mine)
        assert abs(sum(r.taken for r in mine) - targets[name]) <= 1
    assert all(r.taken <= 3 * r.size for r in found)
    again = taken_words(mix_sources(docs.repartition(7), slot_words=16)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))


def test_schedule_keeps_shares_in_every_stretch(documents, prose):
    mix = mix_sources(documents([(i, prose(i, 100), "ab"[i % 2]) for i in range(100)]), weights=(3, 1), slot_words=10)
    order = [r.source_no for r in mix.pieces.select("slot", "source_no").distinct().orderBy("slot").collect()]
    for at in range(0, len(order) - 100, 50):
        assert abs(np.mean(np.array(order[at:at + 100]) == 0) - 0.75) < 0.05


def test_documents_of_the_mix(documents, prose):
    docs = documents([(i, prose(i, 50), "ab"[i % 2]) for i in range(40)])
    found = mixed_documents(docs, weights=(5, 1))
    assert found.columns == docs.columns
    by = found.groupBy("source").count().rdd.collectAsMap()
    assert by["a"] == pytest.approx(33, abs=2) and by["b"] == pytest.approx(7, abs=2)
    assert taken_words(mix_sources(docs.limit(0))).count() == 0
