"""The Merkle manifest against a plain tree built in memory, on rows made up for the test."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, place int"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    fields = [row[0], row[1], row[2], row[3], text]
    return h(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def tree(nodes):
    """The root of some nodes, and for each node its run and place in it on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            run = nodes[at[i] // 8 * 8:at[i] // 8 * 8 + 8]
            path.append((run, at[i] % 8))
            at[i] //= 8
        nodes = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def plain(rows):
    """``doc_id -> (leaf, subroot, root, siblings, folded)`` with every text checked in lower case."""
    languages = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    members = [sorted((r for r in rows if r[2] == v), key=lambda r: r[0]) for v in languages]
    trees = [tree([leaf(r, r[4]) for r in group]) for group in members]
    root, upper = tree([t[0] for t in trees])
    out = {}
    for group, (subroot, paths), rest in zip(members, trees, upper):
        for row, path in zip(group, paths):
            folded = leaf(row, row[4] and row[4].lower())
            siblings = []
            for run, i in path + rest:
                siblings += run[:i] + run[i + 1:]
                folded = h(*run[:i], folded, *run[i + 1:])
            out[row[0]] = (leaf(row, row[4]), subroot, root, "".join(siblings), folded)
    return out


def found(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    result = merkle.manifest(docs, merkle.lower_ascii(F.col("text"))).collect()
    assert len(result) == len(rows)
    for r in result:
        assert merkle.fold(r.leaf, r.proof) == r.root
    return {r.doc_id: (r.leaf, r.subroot, r.root, r.proof.replace("*", "").replace("/", ""), r.folded_root) for r in result}


@pytest.mark.parametrize("n", [1, 2, 9, 700])
def test_equals_a_plain_tree(spark, n):
    rows = [(i * 7 % 1009, "web" if i % 3 else None, [None, "en", "en", "en", "", "é"][i % 6] if n > 2 else "en",
             i, [None, "", "Some Text", "short"][i % 4]) for i in range(n)]
    assert found(spark, rows) == plain(rows)


def test_a_tree_of_several_tiers_and_a_long_text(spark):
    rows = [(i, "web", "en", 5, f"Row {i}") for i in range(4200)] + [(9000, "web", "fr", 9, "A b " * 500_000)]
    assert found(spark, rows) == plain(rows)


def test_repeated_rows_and_no_rows(spark):
    rows = [(3, "a", "en", 1, "X"), (3, "a", "en", 1, "X"), (3, "a", "en", 1, "other"), (None, None, None, None, None)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    result = merkle.manifest(docs).collect()
    assert len(result) == 4 and len({r.root for r in result}) == 1
    assert all(r.folded_root == r.root for r in result)
    assert merkle.manifest(docs.limit(0)).collect() == []
