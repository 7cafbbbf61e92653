"""Merkle manifest of a dataset: one digest that commits to every document, and proofs for each.

A document's leaf is the digest of all its fields.  Documents of one language, in
the order of their ids, are the leaves of a tree whose nodes hash up to ``FANOUT``
children; the languages' roots are the leaves of a last tree.  Whoever holds the
root can check a single document with its proof, without the other documents.

Trees are cut into superblocks of ``FANOUT ** LEVELS`` nodes.  On the way up each
superblock is reduced to one digest, which is a node of the next tier.  On the way
down the nodes of a superblock meet the proof of its top, which consists of the outer
nodes that they need; one task then has all it takes to finish their proofs
and to fold them.  No task holds more than a superblock, however large a tree is.

A proof is text: one part per level, separated by ``/``.  A part holds the digests that
are hashed together with the node, in order, and ``*`` in the node's own place.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import numbered
from ledgerlake.sources.tables import stored

FANOUT = 8
LEVELS = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(parts: Iterable[str]) -> str:
    """Lower-case hex SHA-256 of texts put end to end."""
    return sha256("".join(parts).encode("utf-8")).hexdigest()


def leaf_digest(**replaced: Column) -> Column:
    """Digest of a document's fields, each with its length in bytes, or ``-`` if null."""
    fields = [replaced.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields]), 256)


def lower_ascii(text: Column) -> Column:
    """The text with A-Z, and no other letters, in lower case."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def fold(leaf: str, proof: str) -> str:
    """The root that a leaf and its proof lead to."""
    for part in proof.split("/") if proof else ():
        before, after = part.split("*")
        leaf = digest((before, leaf, after))
    return leaf


def _levels(n: int) -> int:
    """How many levels of a tree of ``n`` nodes lie inside one superblock."""
    levels = 0
    while n > 1 and levels < LEVELS:
        n, levels = -(-n // FANOUT), levels + 1
    return levels


def _tiers(nodes: pd.DataFrame) -> list[list[str]]:
    """All digests of a superblock, level by level from its nodes to its top."""
    tiers = [nodes.sort_values("place")["digest"].tolist()]
    for _ in range(_levels(int(nodes["n"].iloc[0]))):
        below = tiers[-1]
        tiers.append([digest(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return tiers


def _top(nodes: pd.DataFrame) -> pd.DataFrame:
    first = nodes.iloc[0]
    return pd.DataFrame({"tree": [first["tree"]], "place": [first["block"]],
                         "n": [-(-first["n"] // FANOUT ** LEVELS)], "digest": [_tiers(nodes)[-1][0]]})


def _finish(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Join the proofs inside a superblock with that of its top, and fold every candidate leaf."""
    nodes, above = nodes.sort_values("place").reset_index(drop=True), outer.iloc[0]
    parts = []
    for level in _tiers(nodes)[:-1]:
        runs = [level[i:i + FANOUT] for i in range(0, len(level), FANOUT)]
        parts.append(["".join(run[:i]) + "*" + "".join(run[i + 1:]) for run in runs for i in range(len(run))])
    rest = [above["proof"]] if above["proof"] else []
    proofs = ["/".join([part[i // FANOUT ** k] for k, part in enumerate(parts)] + rest) for i in range(len(nodes))]
    return nodes[["tree", "place", "doc_id"]].assign(
        leaf=nodes["digest"], subroot=above["subroot"], root=above["root"], proof=proofs,
        folded_root=[fold(leaf, proof) for leaf, proof in zip(nodes["candidate"], proofs)])


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FANOUT ** LEVELS))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The tiers of superblock tops above ``nodes``; the last one has a single node for each tree."""
    tiers = [nodes]
    while len(tiers) == 1 or (tiers[-1].agg(F.max("n")).first()[0] or 0) > 1:
        tops = _blocks(tiers[-1].select("tree", "place", "n", "digest")).groupBy("tree", "block").applyInPandas(
            _top, "tree long, place long, n long, digest string")
        tiers.append(stored(tops, "merkle-tops"))
    return tiers


def _descend(tiers: list[DataFrame], outer: DataFrame) -> DataFrame:
    """Proofs for the lowest tier, given ``subroot, root, proof`` of the node on top of each tree."""
    for nodes in reversed(tiers[:-1]):
        if "doc_id" not in nodes.columns:
            nodes = nodes.withColumns({"doc_id": F.lit(None).cast("long"), "candidate": F.col("digest")})
        above = outer.select("tree", F.col("place").alias("block"), "subroot", "root", "proof")
        outer = _blocks(nodes).groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInPandas(
            _finish, "tree long, place long, doc_id long, leaf string, subroot string, root string, "
                     "proof string, folded_root string")
    return outer


def manifest(docs: DataFrame, candidate: Column | None = None) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof, folded_root`` of every document.

    ``candidate`` is the text to be checked in place of ``text``, say from a copy of the
    dataset; ``folded_root`` is where it leads with the original's proof, so it differs
    from ``root`` exactly if the text does.  Null fields and empty ones have different
    leaves.  Null languages form a tree of their own, before the others.  Rows with
    the same ``doc_id`` are ordered by their leaves, and each gets a row.  Other
    columns are ignored.  No documents give no rows.
    """
    text = F.col("text") if candidate is None else candidate
    leaves = stored(docs.select("doc_id", "lang", leaf_digest().alias("digest"),
                                leaf_digest(text=text).alias("candidate")), "merkle-leaves")
    placed = numbered(leaves, [F.col("doc_id"), F.col("digest"), F.col("candidate")], "lang")
    nodes = stored(placed.select(F.col("group_at").alias("tree"), "place", F.col("group_rows").alias("n"),
                                 F.col("doc_id").cast("long").alias("doc_id"), "digest", "candidate"), "merkle-nodes")
    by_language = _climb(nodes)
    subroots = by_language[-1].select("tree", "digest")
    last = numbered(subroots, [F.col("tree")])
    whole = _climb(stored(last.select(F.lit(0).cast("long").alias("tree"), "place", F.col("group_rows").alias("n"),
                                      F.col("tree").alias("doc_id"), "digest", F.col("digest").alias("candidate")),
                          "merkle-subroots"))
    root = whole[-1].select("tree", "place", F.lit("").alias("subroot"), F.col("digest").alias("root"),
                            F.lit("").alias("proof"))
    outer = _descend(whole, root).select(F.col("doc_id").alias("tree"), F.lit(0).cast("long").alias("place"),
                             F.col("leaf").alias("subroot"), "root", "proof")
    return _descend(by_language, stored(outer, "merkle-languages")).select("doc_id", "leaf", "subroot", "root", "proof", "folded_root")
