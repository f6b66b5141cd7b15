"""Exact similarity join of documents under the Jaccard distance of their word shingles.

Unrelated documents are all at distance 1 from one another, so documents make
poor first pivots. The first pivots are single shingles: a document lies in
the region of the rarest shingle that it shares with any other, and is also
put in the regions of the next ones, as many as a document within the
distance may lack. Regions that overlap are joined together, whole near-copy
groups at a time. Where that is too much for one task, documents stay together
only if they share one of the rarest shingles of their whole sets. What is
still too large is cut by a document as the pivot into rings as wide as the
distance; by the triangle inequality a document needs its own ring and the
next one only. Rings are cut again by other pivots until they are small, or
dealt out in blocks if no pivot makes them smaller.

Documents with equal shingles count as one until the end, so copies in any
number cost nothing but a row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listing_analytics.llm.repeats import LAST_ID
from listing_analytics.llm.text_hash import Spans, Texts, lists, long_array, slices
from listing_analytics.operators.graph import connected_components
from listing_analytics.session import checkpoint_dir

#: Shingles (with repeats counted once) that one task compares at a time.
REGION_SHINGLES = 4_000_000


def shingle_sets(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the different shingles of each row, and where each row begins.

    A text with fewer words than a shingle has one, all its words; one without words has none.
    """
    hashes, first = texts.lower_ascii().word_hashes()
    size = np.diff(first)
    starts = np.repeat(size >= words, size)
    row = np.repeat(np.arange(len(size)), size)
    at = np.arange(len(hashes))
    starts &= at + words <= first[1:][row] if len(row) else starts
    short = np.flatnonzero((size > 0) & (size < words))
    spans = Spans(hashes)
    begin = np.r_[at[starts], first[short]]
    end = np.r_[at[starts] + words, first[short + 1]]
    shingles, row = spans.hash(begin, end), np.r_[row[starts], short]
    order = np.lexsort((shingles, row))
    shingles, row = shingles[order], row[order]
    new = np.r_[True, (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])][: len(row)]
    return shingles[new], np.searchsorted(row[new], np.arange(len(size) + 1))


def _sets(words: int, share: int | None):
    """Rows with ``n_shingles``, a hash ``node`` of the set, and its shingles: all, or the least ones.

    With ``share``, the percentage that two linked sets have in common at least,
    a set gives twice as many of its shingles as a linked one may lack, and one more.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, first = shingle_sets(Texts(batch.column("text")), words)
            size = np.diff(first)
            node = Spans(shingles).hash(first[:-1], first[1:])
            if share is not None:
                given = np.minimum(size, 2 * ((100 - share) * size // 100) + 1)
                within = np.arange(len(shingles)) - np.repeat(first[:-1], size)
                shingles = shingles[within < np.repeat(given, size)]
                first = np.r_[0, np.cumsum(given)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size), long_array(node), lists(long_array(shingles), first)],
                ["doc_id", "n_shingles", "node", "shingles"])
    return run


SET_COLUMNS = "doc_id long, n_shingles long, node long, shingles array<long>"


def _regions(docs: DataFrame, words: int, share: int) -> DataFrame:
    """The nodes that may have a link, each with the ``region`` in which all its links lie.

    Of the shingles that two linked sets give, they share more than the smaller
    one may lack (``least``). So each need only be looked up under its rarest
    ones, all but ``least`` - 1 of those that it shares with any set.
    """
    given = docs.mapInArrow(_sets(words, share), SET_COLUMNS).filter("n_shingles > 0")
    rows = given.select("node", "n_shingles", F.explode("shingles").alias("shingle")).repartition("shingle")
    different = rows.groupBy("shingle", "node").agg(F.first("n_shingles").alias("n"))
    shared = different.withColumn("sets", F.count("*").over(Window.partitionBy("shingle"))).filter("sets > 1")
    node = Window.partitionBy("node")
    least = F.floor((100 - share) * F.ceil(share * F.col("n") / 100) / 100) + 1
    looked_up = (shared.withColumns({"place": F.row_number().over(node.orderBy("sets", "shingle")), "of": F.count("*").over(node)})
                 .filter(F.col("place") <= F.col("of") - least + 1).select("shingle", "node").checkpoint())
    edges = looked_up.join(looked_up.groupBy("shingle").agg(F.min("node").alias("dst")), "shingle").select(F.col("node").alias("src"), "dst")
    regions = connected_components(looked_up.select(F.col("node").alias("id")), edges)
    region = Window.partitionBy("label")
    return regions.withColumn("size", F.count("*").over(region)).filter("size > 1").select(F.col("id").alias("node"), F.col("label").alias("region"))


def _regroup(sets: DataFrame, share: int) -> DataFrame:
    """The same sets in smaller regions, without those that can't have a link.

    With its shingles ordered from rare to frequent, a set shares one of its
    first ones with every set linked to it, so a passage that many sets have
    in common doesn't join them if the rest of their texts differs.
    """
    shingle = ["region", "shingle"]
    rows = sets.select("region", "node", F.col("n_shingles").alias("n"), F.explode("shingles").alias("shingle"))
    often = rows.groupBy(*shingle).agg(F.count("*").alias("sets")).filter("sets > 1")
    ordered = (rows.join(often, shingle, "left").groupBy("region", "node", "n")
               .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("sets", F.lit(1)).alias("sets"), "shingle"))).alias("all")))
    as_larger, as_smaller = _looked_up(F.col("n"), share, F.floor)
    first = (ordered.select("region", "node", "n", as_smaller.alias("smaller"), F.posexplode(F.slice("all", F.lit(1), as_larger.cast("int"))).alias("place", "at"))
             .filter("at.sets > 1").select("region", "node", "n", "at.shingle", (F.col("place") < F.col("smaller")).alias("smaller")).checkpoint())
    hubs = first.filter("smaller").groupBy(*shingle).agg(F.min(F.struct("n", "node")).alias("hub"))
    edges = first.join(hubs, shingle).filter("hub.n <= n").select(F.col("node").alias("src"), F.col("hub.node").alias("dst"))
    groups = connected_components(first.select(F.col("node").alias("id")), edges)
    linked = groups.join(groups.groupBy("label").agg(F.count("*").alias("size")).filter("size > 1"), "label")
    return sets.drop("region").join(linked.select(F.col("id").alias("node"), F.col("label").alias("region")), "node").select(sets.columns)


def _looked_up(n, share: int, floor=lambda x: x):
    """Under how many of its rarest shingles a set of ``n`` is looked up, as the larger and as the smaller one of a pair.

    Linked sets have ``share`` percent of the larger one in common, and more of the smaller one.
    """
    return floor((100 - share) * n / 100 + 1e-9) + 1, floor((100 - share) * n / (100 + share) + 1e-9) + 1


def _in_blocks(sets: DataFrame) -> DataFrame:
    """Regions dealt out in parts, with a region for each two parts that may have links.

    Sets that are ``settled`` are linked with one another already, so their parts only meet those of the others.
    """
    parts = lambda size: F.ceil(2 * F.col(size) / REGION_SHINGLES).cast("int")
    up_to = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1))
    settled, others = parts("settled_size"), parts("other_size")
    part = F.pmod(F.xxhash64("node", F.lit("part")), F.when(F.col("settled"), settled).otherwise(others)).cast("int")
    met = F.explode(up_to(F.when(F.col("settled") | (settled == 0), others).otherwise(settled)))
    least, most = F.least("part", "met"), F.greatest("part", "met")
    block = (F.when(F.col("settled"), F.struct(F.col("part").alias("a"), F.col("met").alias("b")))
             .when(settled > 0, F.struct(F.col("met").alias("a"), F.col("part").alias("b"))).otherwise(F.struct(least.alias("a"), most.alias("b"))))
    return (sets.withColumn("part", part).withColumn("met", met).filter((settled > 0) | (F.col("part") != F.col("met")))
            .withColumn("region", F.xxhash64("region", block)))


def _cut_into_rings(sets: DataFrame, share: int) -> tuple[DataFrame, DataFrame | None]:
    """Regions small enough for one task, and links found on the way.

    A region that its pivots no longer make smaller is dealt out in blocks.
    """
    columns, sets = sets.columns, sets.checkpoint()
    weight = F.sum("n_shingles")
    large = [row.region for row in sets.groupBy("region").agg(weight.alias("size")).filter(F.col("size") > REGION_SHINGLES).collect()]
    if not large:
        return sets, None
    done, links = sets.filter(~F.col("region").isin(large)), None
    todo = _regroup(sets.filter(F.col("region").isin(large)), share).withColumns({"settled": F.lit(False), "was": F.lit(2**62)}).checkpoint()
    while True:
        sizes = todo.groupBy("region").agg(weight.alias("size"), F.sum(F.when(F.col("settled"), F.col("n_shingles")).otherwise(0)).alias("settled_size"))
        sizes = sizes.filter(F.col("size") > REGION_SHINGLES).withColumn("other_size", F.col("size") - F.col("settled_size")).checkpoint()
        done = done.unionByName(todo.join(F.broadcast(sizes), "region", "left_anti").select(columns))
        if sizes.isEmpty():
            return done, links
        sized = todo.join(F.broadcast(sizes), "region")
        cut = (F.col("settled_size") == 0) & (F.col("size") < 0.9 * F.col("was"))
        done = done.unionByName(_in_blocks(sized.filter(~cut)).select(columns))
        sized = sized.filter(cut)
        pivots = sized.groupBy("region").agg(F.min_by(F.struct("node", "shingles"), F.xxhash64("region", "node")).alias("pivot"))
        common = F.size(F.array_intersect("shingles", "pivot.shingles"))
        union = F.col("n_shingles") + F.size("pivot.shingles") - common
        near = sized.join(pivots, "region").withColumns({"common": common, "union": union}).checkpoint()
        found = near.filter(100 * F.col("common") >= share * F.col("union")).select("node", F.col("pivot.node").alias("leader"))
        links = found if links is None else links.unionByName(found)
        ring = F.floor(100 * (1 - F.col("common") / F.col("union")) / (100 - share) + 1e-9)
        todo = (near.withColumn("own", ring).withColumn("ring", F.explode(F.array("own", F.col("own") - 1))).filter("ring >= 0")
                .select("doc_id", "n_shingles", "node", "shingles", F.xxhash64("region", "ring").alias("region"),
                        (F.col("own") == 0).alias("settled"), F.col("size").alias("was")))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def join_region(sets: list[np.ndarray], share: int) -> np.ndarray:
    """For each set the place of one that stands for all sets linked to it, directly or through others.

    A set is compared with those that share one of its rarest shingles. Once
    most are linked, only the others are looked up.
    """
    size = np.array([len(s) for s in sets])
    values, at = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), size)
    first = np.r_[0, np.cumsum(size)]
    often = np.bincount(at)
    # Begin with the set whose shingles are the most widespread: in a group of edited copies, the original.
    order = np.argsort(-np.bincount(owner, often[at]) / size, kind="stable")
    at = at[np.lexsort((at, often[at], owner))]
    as_larger, as_smaller = (n.astype(np.int64) for n in _looked_up(size, share, np.floor))
    place = np.arange(len(at)) - first[owner]
    entry = np.flatnonzero(place < as_larger[owner])
    entry = entry[np.argsort(at[entry], kind="stable")]
    bounds = np.searchsorted(at[entry], np.arange(len(values) + 1))
    holder, smaller = owner[entry], place[entry] < as_smaller[owner[entry]]
    leader, marked, main = np.arange(len(sets)), np.zeros(len(values), bool), order[0]
    for i in order:
        if i != main and leader[i] == leader[main]:
            continue
        asked = at[first[i] : first[i] + as_larger[i]]
        counts = bounds[asked + 1] - bounds[asked]
        if counts.max() == 1:
            continue
        found = _ranges(bounds[asked], counts)
        other = holder[found]
        fits = (size[other] <= size[i]) & smaller[found] | (size[other] >= size[i]) & np.repeat(np.arange(len(asked)) < as_smaller[i], counts)
        other = np.unique(other[fits & (leader[other] != leader[i])])
        if not len(other):
            continue
        marked[at[first[i] : first[i + 1]]] = True
        common = np.add.reduceat(marked[at[_ranges(first[other], size[other])]], np.r_[0, np.cumsum(size[other])[:-1]], dtype=np.int64)
        marked[at[first[i] : first[i + 1]]] = False
        joined = np.unique(leader[other[100 * common >= share * (size[other] + size[i] - common)]])
        if len(joined):
            leader[np.isin(leader, joined)] = leader[i]
    return leader


def _join_regions(share: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column("members"):
                nodes = members.values.field("node").to_numpy()
                shingles = members.values.field("shingles")
                leader = join_region([s.values.to_numpy() for s in shingles], share)
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[leader])], ["node", "leader"])
    return run


def link_documents(docs: DataFrame, words: int = 4, share: int = 85) -> DataFrame:
    """The group of each document, linked by equal or similar sets of ``words``-word shingles.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Two
    documents are linked if their sets have at least ``share`` percent of their
    union in common; A to Z count as a to z. Returns ``doc_id``, ``n_shingles``
    and ``component_id``, the least id that links lead to, one row for each
    input row. Texts that are null or without words have no shingles and no
    links. A null id counts as the largest, and so do copies of a row as documents of their own.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    known = F.coalesce("doc_id", F.lit(LAST_ID))
    members = docs.mapInArrow(_sets(words, 100), SET_COLUMNS).select("doc_id", "n_shingles", "node").checkpoint()
    firsts = members.filter("n_shingles > 0").groupBy("node").agg(F.min(known).alias("first_id"))
    regions = firsts.join(_regions(docs, words, share), "node").select(F.col("first_id").alias("doc_id"), "region", F.col("node").alias("_node"))
    chosen = docs.withColumn("doc_id", known).join(regions, "doc_id")
    sets = (chosen.mapInArrow(_with_region(words), SET_COLUMNS + ", region long, _node long")
            .filter("node = _node").drop("_node").dropDuplicates(["node"]))
    small, links = _cut_into_rings(sets, share)
    joined = (small.groupBy("region").agg(F.collect_list(F.struct("node", "shingles")).alias("members"))
              .select("members").mapInArrow(_join_regions(share), "node long, leader long"))
    links = joined if links is None else joined.unionByName(links)
    groups = connected_components(firsts.select(F.col("node").alias("id")), links.select(F.col("node").alias("src"), F.col("leader").alias("dst")))
    labelled = firsts.join(groups, F.col("node") == F.col("id"))
    least = labelled.withColumn("component_id", F.min("first_id").over(Window.partitionBy("label"))).select("node", "component_id")
    out = members.join(least, "node", "left")
    alone = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", F.when(alone != LAST_ID, alone).alias("component_id"))


def _with_region(words: int):
    """The whole sets of rows that already have a region."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            (made,) = _sets(words, None)(iter([batch]))
            yield pa.RecordBatch.from_arrays([*made.columns, batch.column("region"), batch.column("_node")],
                                             [*made.schema.names, "region", "_node"])
    return run
