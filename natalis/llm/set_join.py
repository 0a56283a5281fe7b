"""Documents whose word shingles overlap, found without comparing all of them.

Two sets can only reach a Jaccard similarity if they share a shingle among the first of
each, in any order common to all sets. Shingles with the rarest word pairs come first
here, so the index lists of these prefixes stay short: a shingle is in no more texts than its
rarest pair, and one with a pair of a single text needs no list at all.

Relations between the sets save most of the rest:

* Equal sets are one entry of the index.
* Sets are first compared with one leader each, the set that leads most of their lists, and
  the differences to it are kept. Sets that this connects need no comparison with each other.
  New leaders are tried as long as they connect many more.
* Lists that still hold unconnected sets are sorted by position and cut into blocks. The
  positions of two sets limit how much they can share, so whole pairs of blocks are skipped.
* Small parity maps go along with these lists: two sets differ in at least as many shingles
  as their maps differ in bits. Members of one family that are not similar are told apart
  where they meet, and never become a row.
* Bitmaps of the sets settle most pairs that are left.
* What the others share follows from what one set shares with the other's leader, less the
  shingles that only the leader has, plus those that it lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalis.llm.components import connected_components
from natalis.llm.shingle_sets import shingle_sets, pair_classes
from natalis.operators.joins import join_small
from natalis.sources.tables import checkpoint

# Entries of an index list that are compared as one block, and those that meet in one task.
BLOCK, LIST_PART = 64, 4_096
# Bits of a set's bitmap, and of the smaller map that goes along with index entries.
BITS, PARITY_BITS = 4_096, 1_024
MAX_BROADCAST_ROWS = 200_000
# New leaders are tried as long as they connect one in so many of the sets left.
LEAST_GAIN = 20


def _needed(a, b, percent: int):
    """The least number of common shingles that makes two sets of these sizes similar."""
    return -((-percent * (a + b)) // (100 + percent))


def _parity(values: np.ndarray) -> bytes:
    """One bit for each class of shingle hashes: whether the set has an odd number of them."""
    return np.packbits(np.bincount((values % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1).tobytes()


def _index(docs: DataFrame, text: str, width: int, percent: int) -> DataFrame:
    """``docs`` with the ``name``, ``size`` and ``parity`` of each set and its index entries:
    its first shingles with their places, but for those that no other text can have.

    Equal sets of one partition have entries once.
    """
    classes = docs.sparkSession.sparkContext.broadcast(pair_classes(docs, text))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            found = []
            for one in shingle_sets(batch[text].tolist(), width, classes.value):
                size, name = len(one.values), one.name
                first = np.zeros(0, np.int64)
                if size and name not in seen:
                    seen.add(name)
                    first = np.lexsort((one.values, one.rarity))[: size - -(-percent * size // 100) + 1]
                at = np.flatnonzero(one.rarity[first] > 1)
                found.append((name, size, _parity(one.values) if len(at) else None, one.values[first[at]].view(np.int64), at.astype(np.int32)))
            yield batch.drop(columns=text).assign(**dict(zip(("name", "size", "parity", "shingles", "places"), map(list, zip(*found)))))

    kept = docs.drop(text).schema.simpleString()[len("struct<"):-1]
    return docs.mapInPandas(index, f"{kept}, name bigint, size int, parity binary, shingles array<bigint>, places array<int>")


def _sets_of(docs: DataFrame, text: str, width: int, indexed: DataFrame, names: DataFrame) -> DataFrame:
    """``name, set, bits`` for the sets called ``names``; only one text of each is read.

    ``bits`` has one bit set for every shingle, chosen by its hash.
    """
    @F.pandas_udf("set array<long>, bits array<long>")
    def sets(texts: pd.Series) -> pd.DataFrame:
        found = [one.values for one in shingle_sets(texts.tolist(), width)]
        flags = np.zeros((len(found), BITS), dtype=bool)
        for row, values in zip(flags, found):
            row[(values % np.uint64(BITS)).astype(np.int64)] = True
        return pd.DataFrame({"set": [v.view(np.int64) for v in found], "bits": list(np.packbits(flags, axis=1).view(np.int64))})

    wanted = indexed.join(names.distinct(), "name", "left_semi").groupBy("name").agg(F.min("text_hash").alias("text_hash"))
    texts = join_small(docs.select(F.col(text), F.xxhash64(text).alias("text_hash")), wanted, "text_hash", "inner", MAX_BROADCAST_ROWS)
    return texts.dropDuplicates(["name"]).select("name", sets(text).alias("s")).select("name", "s.set", "s.bits")


def _meeting_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """``a, b, common``: pairs of sets in different groups that may be similar, and how many
    lists they share, from index lists with ``shingle, name, size, at, group, parity``."""
    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in (*batches, None):
            rows = held if batch is None else batch if held is None else pd.concat([held, batch])
            if rows is None or not len(rows):
                continue
            meeting = rows["meeting"].to_numpy()
            # The last list of a batch may go on in the next one.
            whole = len(rows) if batch is None else int(np.searchsorted(meeting, meeting[-1]))
            held = rows.iloc[whole:]
            edges = np.flatnonzero(np.diff(meeting[:whole])) + 1
            columns = [rows[c].to_numpy()[:whole] for c in ("name", "size", "at", "group", "part")]
            columns.append(np.frombuffer(b"".join(rows["parity"].iloc[:whole]), dtype=np.uint64).reshape(whole, -1))
            found = [p for start, end in zip([0, *edges], [*edges, whole]) for p in _pairs_of_list(*(c[start:end] for c in columns), percent)]
            if found:
                yield pd.DataFrame(np.concatenate(found), columns=["a", "b", "a_size", "b_size"])

    parts = lists.groupBy("shingle").agg(F.ceil(F.count("*") / LIST_PART).cast("int").alias("parts"))
    dealt = lists.join(parts, "shingle").withColumn("part", F.pmod(F.xxhash64("name"), "parts").cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        F.xxhash64("shingle", F.least("part", "other"), F.greatest("part", "other")).alias("meeting"),
        "name", "size", "at", "group", "parity", F.when(F.col("part") != F.col("other"), F.col("part")).otherwise(-1).alias("part"))
    return (met.repartition("meeting").sortWithinPartitions("meeting", "at").mapInPandas(pairs, "a long, b long, a_size long, b_size long")
            .groupBy("a", "b", "a_size", "b_size").agg(F.count("*").alias("common"))
            .filter(_may_be_similar("common", "a_size", "b_size", percent)).drop("common"))


def _pairs_of_list(name: np.ndarray, size: np.ndarray, at: np.ndarray, group: np.ndarray, part: np.ndarray,
                   parity: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """Pairs of one index list, sorted by position, whose positions let them be similar.

    Two sets share at most the lesser number of shingles before their places in the list,
    and the lesser number from there on. Of two blocks, the best case decides whether
    their sets are looked at, and their parity maps settle what is left. Where two parts of a list meet, only pairs across them count.
    """
    rest = size - at
    starts = np.arange(0, len(name), BLOCK)
    before, after, least = np.maximum.reduceat(at, starts), np.maximum.reduceat(rest, starts), np.minimum.reduceat(size, starts)
    for i, start in enumerate(starts):
        mine = slice(start, start + BLOCK)
        best = np.minimum(before[i], before[i:]) + np.minimum(after[i], after[i:])
        for j in np.flatnonzero(best >= _needed(least[i], least[i:], percent)) + i:
            other = slice(starts[j], starts[j] + BLOCK)
            shared = np.minimum(at[mine, None], at[None, other]) + np.minimum(rest[mine, None], rest[None, other])
            fits = (shared >= _needed(size[mine, None], size[None, other], percent)) & (group[mine, None] != group[None, other])
            fits &= (part[mine, None] != part[None, other]) | (part[mine, None] < 0)
            a, b = np.nonzero(np.triu(fits, 1) if i == j else fits)
            a, b = a + start, b + starts[j]
            most = size[a] + size[b] - 2 * _needed(size[a], size[b], percent)
            near = np.bitwise_count(parity[a] ^ parity[b]).sum(axis=1, dtype=np.int64) <= most
            a, b = a[near], b[near]
            if len(a):
                a, b = np.where(name[a] < name[b], a, b), np.where(name[a] < name[b], b, a)
                yield np.stack([name[a], name[b], size[a], size[b]], axis=1)


def _similar(shared: str, a: str, b: str, percent: int) -> Column:
    return F.col(shared) * 100 >= percent * (F.col(a) + F.col(b) - F.col(shared))


def _may_be_similar(lists: str, a: str, b: str, percent: int) -> Column:
    """Whether sets of sizes ``a`` and ``b`` that meet in so many index lists can be similar:
    all that they share stands there, but for the shingles after the first of one of them."""
    after = F.ceil(F.greatest(a, b) * percent / 100) - 1
    return (F.col(lists) + after) * (100 + percent) >= (F.col(a) + F.col(b)) * percent


def _only(these: str, those: str) -> Column:
    """How many bits are set in ``these`` alone."""
    return F.aggregate(F.zip_with(these, those, lambda x, y: F.bit_count(x.bitwiseAND(F.bitwise_not(y)))), F.lit(0), lambda n, bits: n + bits)


def _near_leaders(docs: DataFrame, indexed: DataFrame, lists: DataFrame, text: str, width: int, percent: int, turn: int) -> DataFrame:
    """Sets that are similar to the leader of most of their lists, if it is in another group:
    ``name, leader, size, lacks, adds``, the last two being where they differ.

    A list is led by one of its sets, another one every ``turn``.
    """
    order = F.xxhash64(F.lit(turn), "name")
    heads = lists.groupBy("shingle").agg(F.min_by("name", order).alias("leader"), F.min_by("group", order).alias("_group"))
    sizes = indexed.groupBy(F.col("name").alias("leader")).agg(F.max("size").alias("leader_size"))
    chosen = checkpoint(lists.join(heads, "shingle").filter(F.col("group") != F.col("_group"))
                        .groupBy("name", "size", "leader").agg(F.count("*").alias("lists"))
                        .groupBy("name", "size").agg(F.max_by("leader", F.struct("lists", "leader")).alias("leader"), F.max("lists").alias("lists"))
                        # Those that share fewer than half of their first shingles rarely turn out similar.
                        .filter(F.col("lists") * 200 >= (100 - percent) * F.col("size")).join(sizes, "leader"))
    sets = checkpoint(_sets_of(docs, text, width, indexed, chosen.select("name").union(chosen.select("leader"))).drop("bits"))
    leaders = sets.select(F.col("name").alias("leader"), F.col("set").alias("led"))
    return (chosen.join(sets, "name").join(leaders, "leader").select(
        "name", "leader", "size", "leader_size", F.array_except("led", "set").alias("lacks"), F.array_except("set", "led").alias("adds"))
        .withColumn("shared", F.col("size") - F.size("adds")).filter(_similar("shared", "size", "leader_size", percent))
        .drop("leader_size", "shared"))


def link_sets(docs: DataFrame, indexed: DataFrame, text: str, width: int, percent: int) -> DataFrame:
    """Links ``a, b`` between the names of different sets of at least ``percent`` similarity.

    Not every such pair is listed, but any two sets that are connected through such pairs
    are connected through the links returned. ``indexed`` holds the index entries of ``docs``.
    """
    entries = indexed.select("name", "size", F.explode(F.arrays_zip("shingles", "places")).alias("e")).select(
        "name", "size", F.col("e.shingles").alias("shingle"), F.col("e.places").alias("at"))
    shared = entries.groupBy("shingle").agg(F.min("name").alias("_first"), F.max("name").alias("_last")).filter("_first < _last")
    lists = checkpoint(entries.join(shared.select("shingle"), "shingle", "left_semi").distinct().withColumn("group", F.col("name")))
    near = None
    for turn in count():
        found = checkpoint(_near_leaders(docs, indexed, lists, text, width, percent, turn))
        near = found if near is None else near.unionByName(found)
        if found.count() * LEAST_GAIN <= lists.select("name").distinct().count():
            break
        links = near.select(F.col("name").alias("a"), F.col("leader").alias("b"))
        groups = checkpoint(connected_components(links, "a", "b"))
        placed = lists.drop("group").join(groups.withColumnRenamed("node", "name"), "name", "left").select(
            "shingle", "name", "size", "at", F.coalesce("root", "name").alias("group"))
        mixed = placed.groupBy("shingle").agg(F.min("group").alias("_g"), F.max("group").alias("_h")).filter("_g < _h").select("shingle")
        lists = checkpoint(placed.join(mixed, "shingle", "left_semi"))
    links = near.select(F.col("name").alias("a"), F.col("leader").alias("b"))
    near = near.dropDuplicates(["name"])
    maps = indexed.filter("parity is not null").groupBy("name").agg(F.first("parity").alias("parity"))
    maps = checkpoint(maps.join(lists.select("name").distinct(), "name", "left_semi"))
    met = checkpoint(_meeting_pairs(join_small(lists, maps, "name", "inner", MAX_BROADCAST_ROWS), percent))
    sets = checkpoint(_sets_of(docs, text, width, indexed, met.select(F.col("a").alias("name")).union(met.select("b"))))

    # A shingle whose bit the other set lacks is not shared, which settles most pairs.
    bits = lambda side: sets.select(F.col("name").alias(side), F.col("bits").alias(f"{side}_bits"))
    pairs = checkpoint(met.join(bits("a"), "a").join(bits("b"), "b").withColumn("most", F.least(
        F.col("a_size") - _only("a_bits", "b_bits"), F.col("b_size") - _only("b_bits", "a_bits")))
        .filter(_similar("most", "a_size", "b_size", percent)).select("a", "b"))

    # A set close to its leader shares with others nearly what the leader does.
    close = near.select(F.col("name").alias("a"), "leader", "size", "lacks", "adds")
    led = pairs.join(close.select("a", "leader"), "a").select("leader", "b").distinct()
    others = sets.select(F.col("name").alias("b"), F.col("set").alias("other"))
    leaders = checkpoint(_sets_of(docs, text, width, indexed, led.select(F.col("leader").alias("name")))).select(
        F.col("name").alias("leader"), F.col("set").alias("led"))
    answers = checkpoint(led.join(leaders, "leader").join(others, "b").select(
        "leader", "b", F.size("other").alias("other_size"), F.size(F.array_intersect("led", "other")).alias("common")))
    derived = pairs.join(close, "a").join(answers, ["leader", "b"]).withColumn("most", F.col("common") + F.size("adds"))
    open_pairs = derived.filter(_similar("most", "size", "other_size", percent)).join(others, "b").withColumn(
        "shared", F.col("common") - F.size(F.array_intersect("lacks", "other")) + F.size(F.array_intersect("adds", "other")))
    plain = (pairs.join(close.select("a"), "a", "left_anti").join(sets.select(F.col("name").alias("a"), "set"), "a").join(others, "b")
             .select("a", "b", F.size("set").alias("size"), F.size("other").alias("other_size"),
                     F.size(F.array_intersect("set", "other")).alias("shared")))
    found = open_pairs.select(plain.columns).unionByName(plain).filter(_similar("shared", "size", "other_size", percent))
    return links.unionByName(found.select("a", "b"))


def group_by_shingles(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id`` for every row of ``docs``.

    Documents are linked when their sets of distinct ``width``-word shingles have a Jaccard
    similarity of at least ``percent``; ``component_id`` is the smallest key reachable. A text
    of fewer words is one shingle. Null texts and texts without words have an empty set and
    are linked with nothing. Null keys take part but name a group only if it has no other.
    Repeated rows stay; an empty table gives an empty result.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    named = checkpoint(_index(rows, "text", width, percent))
    first = named.filter("size > 0").groupBy("name").agg(F.min("key").alias("first"))
    components = connected_components(link_sets(rows, named, "text", width, percent), "a", "b").withColumnRenamed("node", "name")
    groups = checkpoint(first.join(components, "name", "left").withColumn("root", F.coalesce("root", "name")))
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    found = named.join(groups.join(smallest, "root").select("name", "component_id"), "name", "left")
    return found.select(F.col("key").alias(key), F.col("size").cast("long").alias("n_shingles"),
                        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))
