import random
from itertools import combinations, product

from ledgerlake.llm.decontamination import find_overlaps, without_benchmark


def overlaps(docs, items, **options):
    return {(r.doc_id, r.item_id): r for r in find_overlaps(docs, items, **options).collect()}


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").selectExpr("*", "1 as doc_id")


def test_passages_are_found_despite_case_marks_and_substitutions(spark, documents, prose):
    passage, other = prose(1, 30), prose(2, 16)
    changed = passage.split()
    changed[7], changed[15], changed[22] = "new", "words", "here"
    docs = documents([
        (1, f"{prose(3, 200)} {passage} {prose(4, 50)}"), (2, passage.upper().replace(" ", ", ")),
        (3, f"{prose(5, 20)} {' '.join(changed)} {prose(6, 20)}"), (4, prose(7, 400)), (5, None), (6, ""),
        (7, " ".join(passage.split()[:10])), (8, f"{other}. {passage}"), (8, f"{other}. {passage}")], item_id=0)
    bench = items(spark, [(10, passage), (11, other), (12, None), (13, ""), (14, "..."), (15, passage)])
    found = overlaps(docs, bench)
    assert set(found) == {(i, j) for i in (1, 2, 3, 8) for j in (10, 15)} | {(8, 11)}
    assert found[1, 10][2:] == (200, 30, 30)
    assert found[3, 10][2:] == (20, 30, 27)
    assert overlaps(docs, bench, block_words=1) == found
    assert sorted(r.doc_id for r in without_benchmark(docs, bench).collect()) == [4, 5, 6, 7]


def test_short_items_are_found_wherever_words_were_changed(spark, documents, prose):
    rows, bench, want = [], [], set()
    for n, changes in ((15, 1), (15, 2), (16, 1), (17, 4), (18, 2), (15, 3)):
        item = prose(100 * n + changes, n).split()
        bench.append((10 * n + changes, " ".join(item)))
        for places in list(combinations(range(n), changes))[::1 + 4 * (changes > 2)]:
            text = " ".join("changed" if i in places else w for i, w in enumerate(item))
            rows.append((len(rows), f"{prose(1, 20)} {text} {prose(2, 20)}"))
            if n - changes >= 13:
                want.add((rows[-1][0], bench[-1][0]))
    found = overlaps(documents(rows), items(spark, bench))
    assert set(found) == want
    assert all(r.n_equal >= 13 and 4 * r.n_equal >= 3 * r.n_words for r in found.values())


def test_accented_capitals_and_short_items(spark, documents):
    docs = documents([(1, "DÉJÀ VU ÉTÉ LÀ ÎLE et encore"), (2, "déjà vu été là"), (3, "déjà vu été")])
    assert set(overlaps(docs, items(spark, [(1, "déjà vu été là île")]))) == {(1, 1), (2, 1)}


def test_items_under_13_words_equal_brute_force(spark, documents):
    """Few different words, so that many items occur by chance, changed or cut off."""
    draw = random.Random(8)
    text = lambda n: [draw.choice("abcdef") for _ in range(n)]
    docs, bench = [text(60) for _ in range(100)], [text(n) for n in range(1, 13) for _ in range(6)]
    want = set()
    for (i, doc), (j, item) in product(enumerate(docs), enumerate(bench)):
        n = len(item)
        for shift in range(1 - n, len(doc)):
            same = [0 <= shift + k < len(doc) and doc[shift + k] == w for k, w in enumerate(item)]
            stretches = [sum(same[a:b]) for a in range(n) for b in range(a + 1, n + 1) if 4 * sum(same[a:b]) >= 3 * (b - a)]
            if max(stretches, default=0) >= n - n // 4:
                want.add((i, j))
    found = overlaps(documents([" ".join(d) for d in docs]), items(spark, [(j, " ".join(b)) for j, b in enumerate(bench)]))
    assert len({j for _, j in want}) > 40
    assert set(found) == want
    assert all(4 * r.n_equal >= 3 * r.n_words for r in found.values())


def test_overlaps_by_chance_drop_nothing(spark, documents):
    docs = documents(["of the people and some more", "by a word or two of the people"])
    assert without_benchmark(docs, items(spark, [(1, "of the people")])).count() == 2
    assert without_benchmark(docs, items(spark, [(1, "or two of the people")])).count() == 1


def test_empty_tables(spark, documents):
    none = items(spark, []).limit(0)
    assert find_overlaps(documents(["a b c"]), none).count() == 0
    assert find_overlaps(documents(["a"]).limit(0), items(spark, [(1, "a b c d e f")])).count() == 0
