"""Similarity joins and transitive clusters without cross joins.

Treat each character occurrence ``(char, k)`` of a string as a token, and put the tokens
in one global order, rarest first, between a start and an end mark.  Strings of
lengths ``a`` and ``b`` with ``c`` tokens in common have at least
``3c + 1 - a - b`` pairs of neighbouring tokens in common, as each token that only one
of them has parts two neighbours at most.  A Jaro similarity above 0.9 needs
``c/a + c/b > 1.7``, which makes that more than ``0.4 * length + 1`` for either string.

So neighbouring tokens are what the join is keyed by, with the classic prefix filter: of its
``length + 1`` pairs of neighbours a string posts the rarest ``length - floor(0.4 * length)``,
and two similar strings post at least one in common.  The filter is exact, the index
grows with the length of the text, and it holds ids, not the text itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.similarity import jaro, jaro_similarity
from ledgerlake.operators.ranking import global_position
from ledgerlake.session import checkpoint_root
from ledgerlake.sources.tables import stored

THRESHOLD = 0.9
#: Characters are counted in four classes for each of these 64-bit words.
WORDS = 8
#: Strings that are compared with one another in one go.
BLOCK = 500


def _numbered(df: DataFrame, group: Sequence[str], text: str) -> DataFrame:
    """Distinct strings with an id, their length, and how many of their characters fall into each of some classes."""
    kinds = F.transform(F.filter(F.split(text, ""), lambda c: c != ""), lambda c: F.pmod(F.xxhash64(c), F.lit(4 * WORDS)))
    # A count of n, up to 16, is written as n ones, so that words differ in as many bits as counts differ by.
    ones = F.transform(F.sequence(F.lit(0), F.lit(4 * WORDS - 1)), lambda i: F.pow(
        F.lit(2), F.least(F.size(F.filter(kinds, lambda k: k == i)), F.lit(16))).cast("long") - 1)
    words = {f"w{j}": reduce(Column.bitwiseOR, [F.shiftleft(F.get("ones", F.lit(4 * j + k)), 16 * k) for k in range(4)])
             for j in range(WORDS)}
    return stored(df.select(*group, F.col(text).alias("text"), F.length(text).alias("len"), ones.alias("ones"))
                  .where("text is not null").withColumns(words).drop("ones")
                  .withColumn("id", F.monotonically_increasing_id()), "similarity-texts")


def _tokens(texts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Each character occurrence of each string: ``id, len, ch, occ``."""
    chars = texts.select(*group, "id", "len", F.posexplode(F.split("text", "")).alias("pos", "ch")).where("ch != ''")
    return chars.withColumn("occ", F.row_number().over(Window.partitionBy("id", "ch").orderBy("pos"))).drop("pos")


def _ordered(tokens: DataFrame, counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """One row per string: its tokens, as numbers, in the global order."""
    return tokens.join(counts, [*group, "ch", "occ"]).groupBy(*group, "id", "len").agg(
        F.sort_array(F.collect_list(F.struct("n", "ch", "occ"))).alias("tokens")).select(
        *group, "id", "len", F.transform("tokens", lambda t: F.xxhash64(t["ch"], t["occ"])).alias("tokens"))


def _neighbours(ordered: DataFrame, group: Sequence[str]) -> DataFrame:
    """Every two neighbouring tokens of each string, as a hash, with the marks at both ends."""
    before, after = (F.concat(F.array(F.lit(0)), "tokens"), F.concat("tokens", F.array(F.lit(0))))
    return ordered.select(*group, "id", "len", F.explode(F.arrays_zip(before.alias("a"), after.alias("b"))).alias("p")).select(
        *group, "id", "len", F.xxhash64("p.a", "p.b").alias("pair")).distinct()


def _posted(pairs: DataFrame, counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """The rarest neighbours of each string: as many as the prefix filter needs."""
    rarest_first = Window.partitionBy("id").orderBy("n", "pair")
    return (pairs.join(counts, [*group, "pair"]).withColumn("rank", F.row_number().over(rarest_first))
            .where(F.col("rank") <= F.col("len") - F.floor(F.col("len") * 4 / 10)).drop("rank", "n"))


def similar_pairs(left: DataFrame, right: DataFrame, group: Sequence[str], text: str,
                  self_join: bool, threshold: float = THRESHOLD) -> DataFrame:
    """``text_l, text_r, score`` of all pairs within ``group`` whose Jaro similarity is above ``threshold``.

    ``left`` and ``right`` hold distinct ``group + [text]`` rows, and ``threshold`` is 0.9
    at least.  A self join returns pairs with ``text_l < text_r`` only.  Before any Python
    runs, each candidate is checked against an upper bound computed in the JVM: with ``c``
    common tokens, Jaro is at most ``(c/|a| + c/|b| + 1) / 3``.
    """
    words = [f"w{j}" for j in range(WORDS)]
    sides = [_numbered(left, group, text)] + ([] if self_join else [_numbered(right, group, text)])

    def counted(parts: list[DataFrame], *key: str) -> DataFrame:
        every = parts[0] if self_join else parts[0].unionByName(parts[1])
        return every.groupBy(*group, *key).agg(F.count("*").alias("n"))

    tokens = [_tokens(side, group) for side in sides]
    order = counted(tokens, "ch", "occ")
    ordered = [stored(_ordered(side, order, group), "similarity-tokens") for side in tokens]
    pairs = [_neighbours(side, group) for side in ordered]
    rarity = counted(pairs, "pair")
    posts = [_posted(side, rarity, group).join(texts.select("id", *words), "id") for side, texts in zip(pairs, sides)]

    l = posts[0].select(*group, "pair", *[F.col(c).alias(f"{c}_l") for c in ("id", "len", *words)])
    r = posts[-1].select(*group, "pair", *[F.col(c).alias(f"{c}_r") for c in ("id", "len", *words)])
    # What the counts differ by can't be common, and a score above 0.9 needs more than
    # 1.7 * l * r / (l + r) common characters.
    apart = reduce(Column.__add__, [F.bit_count(F.col(f"w{j}_l").bitwiseXOR(F.col(f"w{j}_r"))) for j in range(WORDS)])
    both = F.col("len_l") + F.col("len_r")
    close = 10 * both * (both - apart) > 34 * F.col("len_l") * F.col("len_r")
    if self_join:
        close = close & (F.col("id_l") < F.col("id_r"))
    candidates = l.join(r, [*group, "pair"]).where(close).select("id_l", "id_r").distinct()

    def side(i: int, mark: str) -> DataFrame:
        return sides[i].join(ordered[i].select("id", "tokens"), "id").select(
            *(group if mark == "l" else []), *[F.col(c).alias(f"{c}_{mark}") for c in ("id", "text", "len", "tokens")])

    common = F.size(F.array_intersect("tokens_l", "tokens_r"))
    bound = (common / F.col("len_l") + common / F.col("len_r") + 1) / 3
    plausible = candidates.join(side(0, "l"), "id_l").join(side(-1, "r"), "id_r").where(bound > threshold)
    if self_join:
        plausible = plausible.select(*group, F.least("text_l", "text_r").alias("text_l"),
                                     F.greatest("text_l", "text_r").alias("text_r"))
    return plausible.select(*group, "text_l", "text_r").withColumn("score", jaro_similarity("text_l", "text_r")).where(F.col("score") > threshold)


def _spanning_links(texts: list[str], left: np.ndarray, right: np.ndarray, threshold: float) -> list[tuple[str, str]]:
    """Similar pairs of a ``left`` and a ``right`` string that connect whatever all such pairs connect."""
    sizes = np.array([len(t) for t in texts])
    _, kinds = np.unique(np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), return_inverse=True)
    # How often each string has each character; beyond 256 different ones some are counted together.
    counts = np.zeros((min(int(kinds.max(initial=0)) + 1, 256), len(texts)), np.int32)
    np.add.at(counts, (kinds % 256, np.repeat(np.arange(len(texts)), sizes)), 1)
    root = list(range(len(texts)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links, others = [], counts[:, right]
    for i in left.tolist():
        common = np.minimum(others, counts[:, i, None]).sum(axis=0)
        bound = (common / sizes[i] + common / sizes[right] + 1) / 3
        near = np.flatnonzero((bound > threshold) & (right > i))
        for j in right[near[np.argsort(-bound[near], kind="stable")]].tolist():
            a, b = find(i), find(j)
            if a != b and jaro(*sorted((texts[i], texts[j]))) > threshold:
                root[b] = a
                links.append((texts[i], texts[j]))
    return links


def similar_links(nodes: DataFrame, group: Sequence[str], text: str, threshold: float = THRESHOLD) -> DataFrame:
    """``src, dst`` within ``group``: similar pairs that connect all strings which chains of similar pairs connect.

    ``nodes`` holds distinct ``group + [text]`` rows.  Many spellings of a label are all
    similar to one another, so their pairs are far more than the strings.  Here no list of pairs is
    ever written: strings are cut into blocks by length, two blocks at a time are compared
    in memory, and a pair that is already connected there is neither scored nor returned.
    Blocks whose lengths rule out a similarity above 0.9 don't meet.
    """
    spark = nodes.sparkSession
    sized = nodes.select(*group, F.col(text).alias("text"), F.length(text).alias("len")).where("len > 0")
    placed = stored(global_position(sized, [F.col("len"), F.col("text")], group=group, name="at").withColumn(
        "block", F.floor(F.col("at") / BLOCK)), "similarity-blocks")
    spans = placed.groupBy(*group, "block").agg(F.min("len").alias("least"), F.max("len").alias("most"))
    later = spans.select(*group, F.col("block").alias("right"), F.col("least").alias("next_least"))
    meetings = spans.withColumnRenamed("block", "left").join(later, list(group)).where(
        (F.col("left") <= F.col("right")) & (10 * F.col("most") > 7 * F.col("next_least")))
    meetings = meetings.select(*group, "left", "right", F.explode(F.array_distinct(F.array("left", "right"))).alias("block"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["block", "text"], ignore_index=True)
        first = rows["block"] == rows["left"]
        links = _spanning_links(rows["text"].tolist(), np.flatnonzero(first),
                                np.flatnonzero(rows["block"] == rows["right"]), threshold)
        keys = tuple(rows[g].iloc[0] for g in group)
        return pd.DataFrame([keys + link for link in links], columns=[*group, "src", "dst"], dtype=object)

    # Spread by hand: what is compared is small, and the comparing is the work.
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    schema = ", ".join([*(f"{g} string" for g in group), "src string", "dst string"])
    return (placed.join(meetings, [*group, "block"]).select(*group, "left", "right", "block", "text")
            .repartition(tasks, *group, "left", "right").groupBy(*group, "left", "right").applyInPandas(compare, schema))


def connected_components(nodes: DataFrame, edges: DataFrame, group: Sequence[str], node: str) -> DataFrame:
    """Smallest node of each connected component, by contracting edges until none is left.

    ``nodes`` has ``group + [node]``; ``edges`` has ``group + [src, dst]``.  In
    each round every vertex merges into the neighbour that comes first in a hashed
    order, if that is before itself.  The order is random, so a fixed share of the
    vertices goes in each round and long chains take few rounds.  There is no
    limit on rounds; each shrinks the graph, so the loop ends.  Edges inside a
    merged vertex are dropped, and the driver only sees whether any are left.
    """
    checkpoint_root(nodes.sparkSession)

    def vertex(name: str) -> Column:
        return F.struct(*group, F.col(name).alias("id"))

    links = edges.select(vertex("src").alias("src"), vertex("dst").alias("dst")).where("src != dst").distinct().checkpoint()
    ends = links.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    merged = ends.withColumn("root", F.col("vertex")).checkpoint()
    while not links.isEmpty():
        around = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        rank = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("v"))
        first = around.groupBy("src").agg(F.min(rank("dst")).alias("near"))
        into = first.select(F.col("src").alias("old"), F.least("near", rank("src"))["v"].alias("new")).checkpoint()
        merged = merged.join(into, merged["root"] == into["old"], "left").select(
            "vertex", F.coalesce("new", "root").alias("root")).checkpoint()
        half = links.join(into, links["src"] == into["old"]).select(F.col("new").alias("src"), "dst")
        links = half.join(into, half["dst"] == into["old"]).select("src", F.col("new").alias("dst")).where(
            "src != dst").distinct().checkpoint()
    smallest = merged.groupBy("root").agg(F.min("vertex").alias("least"))
    found = merged.join(smallest, "root").select(
        F.col("vertex").alias("_vertex"), F.col("least.id").alias("_least"))
    return nodes.select(*group, node, vertex(node).alias("_node")).join(
        found, F.col("_node") == F.col("_vertex"), "left").select(
        *group, node, F.coalesce("_least", node).alias("cluster"))
