import random
import re
from itertools import combinations

from ledgerlake.llm.near_duplicates import near_duplicates, without_near_duplicates


def brute_force(rows, k):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[j:j + k]) for j in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {(i, len(sets[i]), find(i), find(i) == i) for i in sets}


def test_equals_brute_force_on_copies_edits_and_odd_texts(documents, prose):
    draw = random.Random(1)
    texts = ["", None, "  ", "one", "ONE", "two words", "two  words", prose(9, 3000)]
    for family in range(6):
        base = prose(family, 80).split()
        for _ in range(25):
            words = list(base)
            for _ in range(draw.randrange(5)):
                words[draw.randrange(80)] = prose(draw.random(), 1)
            texts.append(" ".join(words))
    rows = list(enumerate(texts, start=3))
    draw.shuffle(rows)
    found = near_duplicates(documents(rows, value=1, id=2, n=3, cluster=4), k=4)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, 4)


def test_chain_of_edits_is_one_component(documents, prose):
    words, texts = prose(0, 60).split(), []
    for i in range(30):
        texts.append(" ".join(words))
        words[2 * i] = prose(100 + i, 1)
    assert brute_force(list(enumerate(texts)), 5) == {tuple(r) for r in near_duplicates(documents(texts), k=5).collect()}


def test_null_ids_and_repeated_rows(documents, prose):
    text = prose(1, 30)
    found = near_duplicates(documents([(5, text), (5, text), (None, text), (7, text)])).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found) == [
        (0, None, True), (5, 5, True), (5, 5, True), (7, 5, False)]


def test_empty_table_and_filter(documents, prose):
    docs = documents([(1, prose(1, 30)), (2, prose(1, 30)), (3, prose(2, 30)), (4, None)])
    assert near_duplicates(docs.limit(0)).count() == 0
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]
