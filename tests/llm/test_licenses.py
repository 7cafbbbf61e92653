from ledgerlake.llm.licenses import NOTICES, notices, scan_licenses


def test_every_notice_is_found_in_long_and_short_texts(spark, documents, prose):
    rows, want = [], set()
    for i, (name, text) in enumerate(NOTICES.items()):
        for j in range(6):
            rows.append((10 * i + j, f"{prose(j, 100 + j)}\n{text.upper() if j % 2 else text}\n{prose(i, j * 30)}"))
            want.add((10 * i + j, name))
        rows.append((10 * i + 9, text))
        want.add((10 * i + 9, name))
    rows += [(900, prose(1, 500)), (901, None), (902, ""), (903, "MIT"), (None, NOTICES["MIT"]), (9, rows[6][1])]
    found = scan_licenses(documents(rows, license="x", start=1, words=2), notices(spark)).collect()
    assert {(r.doc_id, r.license) for r in found} == want and len(found) == len(want)
    assert all(r.containment == 1 for r in found)


def test_a_long_notice_may_be_altered(spark, documents, prose):
    text = prose(5, 120)
    words = text.split()
    words[50] = "changed"
    known = notices(spark, {"own": text, "short": "two words", "none": ""})
    found = scan_licenses(documents([(1, f"{prose(6, 70)} {' '.join(words)}"), (2, " ".join(words[:60]))]), known)
    assert [(r.doc_id, r.license, round(r.containment, 2)) for r in found.collect()] == [(1, "own", 0.97)]


def test_empty_tables(spark, documents):
    assert scan_licenses(documents(["a"]).limit(0), notices(spark)).count() == 0
    assert scan_licenses(documents([NOTICES["MIT"]]), notices(spark).limit(0)).count() == 0
