import zlib
from collections import defaultdict

from ledgerlake.llm.sharding import assign_shards, with_shard


def test_every_row_has_a_shard_a_slot_and_its_sizes(documents):
    texts = {i: "é" * (i % 5) for i in range(500)} | {900: None}
    found = assign_shards(documents(list(texts.items()), slot=1, shard=2), shards=16).collect()
    slots = defaultdict(list)
    for r in found:
        body = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(body) + 1, zlib.crc32(body), "key")
        assert r.grown_shard in (r.shard, 16)
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(16)) and len(found) == 501
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 10 <= sum(r.grown_shard == 16 for r in found) <= 60


def test_shards_do_not_depend_on_other_rows(documents):
    docs = documents(["a"] * 100)
    whole = {r.doc_id: r.shard for r in with_shard(docs, 7).collect()}
    assert {r.doc_id: r.shard for r in with_shard(docs.where("doc_id > 50"), 7).collect()}.items() <= whole.items()


def test_odd_rows(documents):
    found = assign_shards(documents([(None, "a"), (None, "a"), (1, "b"), (1, "b")]), shards=1).collect()
    assert sorted(r.slot for r in found) == [0, 1, 2, 3]
    assert assign_shards(documents(["a"]).limit(0)).count() == 0
