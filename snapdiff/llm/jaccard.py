"""Exact join of texts whose sets of word shingles are similar.

A text's shingles are ordered from rare to frequent. If two texts are similar,
one of the first few shingles is shared, so texts meet only where their
prefixes do. Shingles that very many texts hold would bring unrelated texts
together: in that class the prefix is extended, and two shingles together make
one meeting point. Every text that meets another is then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.components import components
from snapdiff.llm.shared_counts import block_count, in_key_order, squeeze, total_counts, unsqueeze
from snapdiff.llm.staging import in_small_batches, stored
from snapdiff.llm.words import mix, range_hashes, read_words
from snapdiff.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: A shingle in more texts than this belongs to the frequent class.
FREQUENT = 500
#: Texts with at most SHORT shingles also meet at single frequent shingles.
SHORT = 20
#: Texts at one point are compared in tiles of this many against as many.
TILE = 2048
#: Bits of the summary that rules out most pairs before their sets are compared.
BITS = 512


def shingle_sets(column: pa.Array | pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct shingle, by text and hash.

    A text with fewer than ``size`` words has all of them as its only shingle.
    """
    owners, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for words in read_words(column, lower=True):
        at, found = words.windows(size)
        few = np.flatnonzero((words.counts > 0) & (words.counts < size))
        owner = np.r_[words.owner[at] if len(at) else at, few]
        found = np.r_[found, range_hashes(words.hashes, words.bounds[few], words.bounds[few + 1])]
        order = np.lexsort((found, owner))
        owner, found = owner[order], found[order]
        new = np.r_[True, (owner[1:] != owner[:-1]) | (found[1:] != found[:-1])][: len(owner)]
        owners.append(owner[new] + words.first)
        hashes.append(found[new])
    return np.concatenate(owners), np.concatenate(hashes)


def first_of_each(table: pa.Table) -> pa.Table:
    """One row for each ``node``."""
    _, first = np.unique(table["node"].to_numpy(), return_index=True)
    return table.take(pa.array(np.sort(first)))


def prefix_points(hashes: np.ndarray, counts: np.ndarray, n: int, missing: int, short: bool, frequent: int) -> np.ndarray:
    """Where a text with ``n`` shingles meets texts that lack at most ``missing`` of them.

    ``hashes`` and ``counts`` are its shingles that other texts share, from rare
    to frequent; all others come before them.

    Single shingles: of the first ``missing + 1``, one is shared. Frequent ones
    only count in pairs: they are dealt into groups, and the prefix reaches so
    far that, after ``missing`` losses, more are left than there are groups;
    two of them then share a group. The number of groups follows the size of
    the text, so a text also uses the next larger size, which a longer partner
    may have. ``short`` texts also meet at single frequent shingles.
    """
    alone = n - len(hashes)
    single = mix(hashes[: max(0, missing + 1 - alone)])
    rare = int(np.searchsorted(counts, frequent, "right"))
    if alone + rare > missing:
        return single
    found = [single if short else single[:rare]]
    for scale in (n.bit_length(), n.bit_length() + 1):
        groups = max(1, (1 << scale) >> 4)
        part = np.sort(hashes[rare : missing + 1 - alone + groups])
        group = mix(part + np.uint64(scale)) % np.uint64(groups)
        order = np.argsort(group, kind="stable")
        part, group = part[order], group[order]
        for step in range(1, len(part)):
            same = group[step:] == group[:-step]
            if not same.any():
                break
            found.append(mix(part[:-step][same] * np.uint64(3) + mix(part[step:][same] + np.uint64(scale))))
    return np.unique(np.concatenate(found))


def meeting_points(hashes: np.ndarray, counts: np.ndarray, n: int, percent: int, frequent: int) -> tuple[np.ndarray, np.ndarray]:
    """The points where a text can meet similar ones, and which of them hold for longer partners too.

    A partner that is at least as long shares more of this text's shingles, so
    a shorter prefix is enough on this side. In every similar pair, the shorter
    text has such a point.
    """
    short = n <= SHORT
    all_points = prefix_points(hashes, counts, n, n - -(-percent * n // 100), short, frequent)
    with_longer = prefix_points(hashes, counts, n, n - -(-2 * percent * n // (100 + percent)), short, frequent)
    return all_points, np.isin(all_points, with_longer)


def profiles(texts: DataFrame, parts: int, size: int, percent: int, frequent: int) -> DataFrame:
    """For each distinct text its number of shingles and, if others share enough of them, where to look.

    ``texts``: ``node``, ``text``. Returns ``node``, ``n``, ``shared`` (the
    shingles that other texts hold too), ``points`` and ``leads`` (for each
    point, whether it holds for longer partners), ``bits`` (a summary of the
    set) and ``typical`` (how many texts hold a shingle of it on average); null
    for a text that cannot have a partner.
    """

    def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies in one task are sent once
        for batch in batches:
            nodes = batch.column("node").to_pylist()
            new = [i for i, node in enumerate(nodes) if not (node in seen or seen.add(node))]
            yield batch.take(pa.array(new, pa.int64()))

    blocks = texts.mapInArrow(once, "node long, text string").withColumn(
        "block", F.pmod("node", F.lit(parts)).cast("int"))

    def count(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        _, hashes = shingle_sets(first_of_each(table)["text"], size)
        return np.unique(hashes, return_counts=True)

    def look_up(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = first_of_each(table)
        owner, hashes = shingle_sets(table["text"], size)
        keys = np.unique(hashes)
        totals = in_key_order(answers)
        counts = totals[np.searchsorted(keys, hashes)] if len(hashes) else np.zeros(0, np.uint64)
        sizes = np.bincount(owner, minlength=len(table))
        starts = np.searchsorted(owner, np.arange(len(table) + 1))
        # odd or even number of shingles in each of BITS classes
        parity = lambda i: np.packbits(np.bincount(hashes_all[starts[i] : starts[i + 1]] % np.uint64(BITS), minlength=BITS) & 1).view(np.int64)
        hashes_all, common = hashes, counts > 1
        owner, hashes, counts = owner[common], hashes[common], counts[common]
        order = np.lexsort((hashes, counts, owner))
        owner, hashes, counts = owner[order], hashes[order], counts[order]
        cuts = np.searchsorted(owner, np.arange(len(table) + 1))
        shared, points, leads, bits, typical = [], [], [], [], []
        for i, n in enumerate(sizes.tolist()):
            part = slice(cuts[i], cuts[i + 1])
            enough = n and 100 * (cuts[i + 1] - cuts[i]) >= percent * n
            shared.append(squeeze(np.sort(hashes[part])) if enough else None)
            at, with_longer = meeting_points(hashes[part], counts[part], n, percent, frequent) if enough else (None, None)
            points.append(at.view(np.int64) if enough else None)
            leads.append(with_longer)
            bits.append(parity(i) if enough else None)
            typical.append(float(counts[part].sum()) / n if enough else None)
        return pa.table({"node": table["node"], "n": pa.array(sizes, pa.int64()), "shared": pa.array(shared, pa.binary()),
                         "points": pa.array(points, pa.list_(pa.int64())), "leads": pa.array(leads, pa.list_(pa.bool_())),
                         "bits": pa.array(bits, pa.list_(pa.int64())), "typical": pa.array(typical, pa.float64())})

    answers = total_counts(blocks, parts, count)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        look_up, "node long, n long, shared binary, points array<long>, leads array<boolean>, "
                 "bits array<long>, typical double")


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose shingle sets are similar."""

    @F.pandas_udf("boolean")
    def enough(left, n_left, right, n_right):
        import pandas as pd

        def one(a: bytes, n: int, b: bytes, m: int) -> bool:
            both = len(np.intersect1d(unsqueeze(a), unsqueeze(b), assume_unique=True))
            return 100 * both >= percent * (n + m - both)

        return pd.Series([one(*row) for row in zip(left, n_left, right, n_right)], dtype=bool)

    side = lambda x: sets.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("shared").alias(f"shared_{x}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(enough("shared_a", "n_a", "shared_b", "n_b")).select("a", "b"))


def possible_pairs(met: DataFrame, summaries: DataFrame, percent: int) -> DataFrame:
    """Texts of different groups that meet and, by their sizes and summaries, can be similar; each pair once.

    ``met``: ``point``, ``node``, ``n``, ``leads``, ``group``. ``summaries``:
    ``node``, ``bits``. A pair that meets at many points is taken at the first of
    them. Texts of a crowded point are dealt into blocks, and each two blocks
    are one group of work, so no task holds a whole point.
    """
    blocks = met.groupBy("point").agg(F.ceil(F.count("*") / TILE).alias("blocks"))
    places = met.groupBy("node").agg(F.collect_set("point").alias("points"), F.collect_set(F.when(F.col("leads"), F.col("point"))).alias("leading"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    tiles = (met.join(places.join(summaries, "node"), "node").join(blocks, "point").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("point", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own", "node", "n", "leads", "group", "bits", "points", "leading"))

    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("n")
        node, n, group, own, leads = (tile[name].to_numpy() for name in ("node", "n", "group", "own", "leads"))
        bits = tile["bits"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        points, leading = tile["points"], tile["leading"]
        within, point = tile["x"][0] == tile["y"][0], tile["point"][0].as_py()
        # a partner is as long or longer, up to the length at which all of the shorter text is just enough
        firsts, lasts = np.searchsorted(n, n), np.searchsorted(n, 100 * n // percent, "right")
        left, right = [], []
        for i in np.flatnonzero(leads):
            at = slice(firsts[i], lasts[i])
            apart = np.bitwise_count(bits[at] ^ bits[i]).sum(1, dtype=np.int64)
            fits = ((group[at] != group[i]) & ((n[at] > n[i]) | (node[at] > node[i])) & (within or own[at] != own[i])
                    & ((100 + percent) * apart <= (100 - percent) * (n[at] + n[i])))
            found = firsts[i] + np.flatnonzero(fits)
            if len(found):
                before = {p for p in leading[int(i)].as_py() if p < point}
                found = [j for j in found.tolist() if before.isdisjoint(points[j].as_py())]
                left += [node[i]] * len(found)
                right += node[found].tolist() if found else []
        return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})

    return tiles.groupBy("point", "x", "y").applyInArrow(compare, "a long, b long")


def similar_groups(rows: DataFrame, key: str, text: str, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT,
                   frequent: int = FREQUENT) -> DataFrame:
    """Group the texts that similar texts connect.

    Words are lower-cased (A-Z) runs without white space; a text's set has its
    distinct shingles of ``size`` words. Two texts are linked when their sets'
    intersection has at least ``percent`` of their union. No link between
    groups is missed: every text is first compared with the most typical ones
    it meets, then, where texts of different groups still meet, with all of
    those.

    ``key`` is a long column. Returns ``key``, ``n_shingles`` and
    ``component_id``, the smallest key of the group. Texts that are null or
    without words have an empty set and stay alone; equal texts, short ones
    too, are linked; a null key is never the smallest unless all are null;
    repeated rows come back each; an empty table gives no rows.
    """
    texts = in_small_batches(rows).select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"),
                        F.xxhash64(text).alias("node"))
    sets = stored(profiles(texts.where("text is not null").select("node", "text"), block_count(rows, text), size, percent, frequent),
                  "shingle-sets")
    linked = sets.where("shared is not null")
    points = linked.select("node", "n", "typical", F.explode(F.arrays_zip("points", "leads")).alias("at")).select(
        F.col("at.points").alias("point"), "node", "n", "typical", F.col("at.leads").alias("leads"))
    order = F.when(F.col("leads"), F.col("typical") + F.pmod("node", F.lit(1 << 20)) / (1 << 40))
    centres = points.groupBy("point").agg(F.max_by("node", order).alias("centre"), F.max(order).alias("rank"), F.count("*").alias("texts"))
    met = stored(points.drop("typical").join(centres.where("texts > 1 and centre is not null").drop("texts"), "point"), "meeting-points")

    # first each text with the most typical one it meets: copies differ less from their original than from each other
    least = met.where("centre <> node").groupBy("node").agg(F.max_by("centre", "rank").alias("centre"))
    links = stored(similar(least.select(F.col("centre").alias("a"), F.col("node").alias("b")), linked, percent), "similar-texts")
    groups = components(links)
    summaries = linked.select("node", "n", "bits").join(groups, "node", "left").select("node", "n", "bits", F.coalesce("component", "node").alias("group"))

    def possible() -> Column:
        """Similar sets differ in few shingles, and in at least as many as their summaries do."""
        apart = sum((F.bit_count(F.col("bits_a")[i].bitwiseXOR(F.col("bits_b")[i])) for i in range(1, BITS // 64)),
                    F.bit_count(F.col("bits_a")[0].bitwiseXOR(F.col("bits_b")[0])))
        return ((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
                & ((100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b"))))

    side = lambda rows, x: rows.select(*(F.col(name).alias(f"{name}_{x}") for name in rows.columns))
    # groups found so far are stars, which need fewer steps than their links did
    known = lambda groups: groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    # then with the typical one at every point, each pair once
    central = met.where("centre <> node").select(F.col("node").alias("node_a"), F.col("centre").alias("node_b")).distinct()
    central = central.join(side(summaries, "a"), "node_a").join(side(summaries, "b"), "node_b").where((F.col("group_a") != F.col("group_b")) & possible())
    more = stored(similar(central.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")), linked, percent), "similar-texts")
    if more.count():
        groups = components(more.unionAll(known(groups)))

    # last, where texts of different groups still meet, with all of those
    labelled = met.select("point", "node", "n", "leads").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    mixed = labelled.groupBy("point").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x < y").select("point")
    rest = stored(labelled.join(mixed, "point"), "mixed-points")
    more = stored(similar(possible_pairs(rest, summaries.select("node", "bits"), percent), linked, percent), "similar-texts")
    if more.count():
        groups = components(more.unionAll(known(groups)))

    sizes = sets.select("node", "n")
    owned = texts.select("key", "node").join(sizes, "node", "left").join(groups, "node", "left").select(
        "key", "node", F.coalesce("n", F.lit(0)).cast("long").alias("n_shingles"), F.coalesce("component", "node").alias("group"))
    filled = owned.where("n_shingles > 0")
    first = filled.groupBy("group").agg(F.min("key").alias("component_id"))
    found = filled.join(first, "group").select("key", "n_shingles", "component_id").unionAll(
        owned.where("n_shingles = 0").select("key", "n_shingles", F.col("key").alias("component_id")))
    return found.withColumnRenamed("key", key)


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest document that similar ones connect it to."""
    return similar_groups(read_table(spark, tables_dir, "documents"), "doc_id", "text")
