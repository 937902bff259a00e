"""Exact Jaccard join of documents on their word n-grams, by set relations.

Each document is the set of its distinct n-word shingles. Two documents link when
their sets' Jaccard similarity reaches the threshold. Work is skipped on two levels:

* Index lists. A set is indexed under its rarest shingles only (the prefix that any
  linked set must share). Entries of a list form blocks of equal set size and position;
  one comparison of sizes and positions admits or skips a whole block.
* Answers. Equal sets are one class. Every set is compared with a leader, the set of its lists
  that has the most common shingles, and keeps the difference. Sets with one leader are
  compared by these short differences alone: where a and b differ from the leader in X and Y,
  they differ from each other in X and Y less what both have. Differences are indexed like
  sets, their rarest elements first, so members of a large group that each changed other
  words never meet.

No step lists the pairs inside a group of copies, and no link between different
components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.graphs import components, saved
from ridelens.llm.text_blocks import mix, text_blocks

if TYPE_CHECKING:
    from pyspark import Broadcast

#: Counters of the shingle frequency table: its size is fixed, whatever the input.
COUNTERS = 1 << 21
SLICES = 64
#: Bits of the table of wanted sets.
NODE_BITS = 1 << 23
#: A set that is less similar to its leader than this percentage does without one.
LIKE = 60


def _name(shingles: np.ndarray) -> int:
    """A number that stands for the whole set."""
    return int(mix(shingles).sum(dtype=np.uint64).astype(np.int64))


def _shingles(block, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each text; a text with fewer words is one shingle."""
    found = block.lower().words
    at, hashes = found.sequences(words)
    cut = np.searchsorted(at, found.first)
    for i, n in enumerate(found.counts()):
        if n >= words or not n:
            yield np.unique(hashes[cut[i] : cut[i + 1]])
        else:
            short = found.hashes[found.first[i] : found.first[i + 1]]
            yield mix(np.array([np.sum(short * np.arange(3, 2 * n + 3, 2, dtype=np.uint64)) + np.uint64(n)]))


def shingle_weights(documents: DataFrame, words: int) -> np.ndarray:
    """A byte for each counter: how often the shingles that fall on it occur, on a log scale.

    Every task counts all its shingles into one fixed table; slices of the tables are
    added up in parallel.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for _, _, block in text_blocks(batch, "text"):
                _, hashes = block.lower().words.sequences(words)
                total += np.bincount((hashes >> np.uint64(43)).astype(np.int64), minlength=COUNTERS).astype(np.uint32)
        parts = np.minimum(total, 65535).astype("<u2").reshape(SLICES, -1)
        yield pa.record_batch({"slice": pa.array(range(SLICES), pa.int32()), "counts": [x.tobytes() for x in parts]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                total[i] = total.get(i, 0) + np.frombuffer(counts, "<u2").astype(np.float64)
        scaled = [np.minimum(np.log2(x + 1) * 7, 255).astype(np.uint8).tobytes() for x in total.values()]
        yield pa.record_batch({"slice": pa.array(total, pa.int32()), "counts": pa.array(scaled, pa.binary())})

    schema = "slice int, counts binary"
    table = documents.select("text").mapInArrow(count, schema).repartition(SLICES, "slice").mapInArrow(add, schema)
    out = np.zeros((SLICES, COUNTERS // SLICES), np.uint8)
    for row in table.collect():  # the table's fixed size: 2 MB
        out[row[0]] = np.frombuffer(row[1], np.uint8)
    return out.ravel()


def _prefixes(documents: DataFrame, weights: Broadcast, words: int, percent: int) -> DataFrame:
    """id, node (names the set), size and the rarest shingles of every document."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heavy = weights.value
        for batch in batches:
            for start, end, block in text_blocks(batch, "text"):
                nodes, sizes, prefixes = [], [], []
                for own in _shingles(block, words):
                    n = len(own)
                    nodes.append(_name(own))
                    sizes.append(n)
                    keys = (heavy[(own >> np.uint64(43)).astype(np.int64)].astype(np.uint64) << np.uint64(55)) | (own >> np.uint64(9))
                    prefixes.append(np.sort(keys)[: n + percent * n // -100 + 1 if n else 0].astype(np.int64))
                yield pa.record_batch(
                    {
                        "id": batch.column(0).slice(start, end - start),
                        "node": pa.array(nodes, pa.int64()),
                        "size": pa.array(sizes, pa.int64()),
                        "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                    }
                )

    return documents.mapInArrow(build, f"id {documents.schema['id'].dataType.simpleString()}, node long, size long, prefix array<long>")


def _texts(documents: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """node and one text for each of the sets among ``nodes``.

    Texts are sent and not their shingles, which are longer and don't compress. A table of
    bits (1 MB, whatever the input) tells tasks which sets are not wanted, so these aren't
    sent; the few others are dropped by the join.
    """
    bit = F.pmod("node", F.lit(NODE_BITS))
    parts = nodes.select(bit.alias("bit")).groupBy(F.expr("cast(bit div 32768 as int)").alias("part"))
    bits = np.zeros((NODE_BITS // 32768, 4096), np.uint8)
    for part, found in parts.agg(F.bitmap_construct_agg(F.col("bit") % 32768)).collect():
        bits[part] = np.frombuffer(found, np.uint8)
    shared = documents.sparkSession.sparkContext.broadcast(bits.ravel())

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            for _, _, block in text_blocks(batch, "text"):
                some = {}
                for i, own in enumerate(_shingles(block, words)):
                    node = _name(own)
                    at = node % NODE_BITS
                    if shared.value[at >> 3] >> (at & 7) & 1 and node not in sent:
                        some[node] = block.text(i)
                sent.update(some)
                yield pa.record_batch({"node": pa.array(some, pa.int64()), "text": pa.array(some.values(), pa.binary())})

    return documents.select("text").mapInArrow(pick, "node long, text binary").join(nodes, "node", "left_semi").dropDuplicates(["node"])


def _compared(pairs: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are at least this similar.

    ``size`` and ``other`` count both sets; ``more`` and ``less`` are the shingles that only a or only b has.
    """
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    met = _both(pairs, _texts(documents, nodes, words))  # both joins read one shuffle of the texts

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [(x for _, _, block in text_blocks(batch, name) for x in _shingles(block, words)) for name in ("left", "right")]
            rows = []
            for i, (own, other) in enumerate(zip(*sides, strict=True)):
                more, less = (np.setdiff1d(x, y, assume_unique=True).view(np.int64) for x, y in ((own, other), (other, own)))
                if _near(len(more) + len(less), len(own) + len(other), percent):
                    rows.append((i, len(own), len(other), more, less))
            at, *found = zip(*rows, strict=True) if rows else [[]] * 5
            keys = [batch.column(name).take(pa.array(at, pa.int64())) for name in ("a", "b")]
            types = [pa.int64()] * 2 + [pa.list_(pa.int64())] * 2
            found = [pa.array(x, t) for x, t in zip(found, types, strict=True)]
            yield pa.record_batch(keys + found, names=["a", "b", "size", "other", "more", "less"])

    texts = met.select("a", "b", F.col("left.text").alias("left"), F.col("right.text").alias("right"))
    return texts.mapInArrow(compare, "a long, b long, size long, other long, more array<long>, less array<long>")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Sets that link differ in few shingles, so each common one has about the same place in both."""
    at, size = (lambda side: F.col(f"{side}.position")), (lambda side: F.col(f"{side}.size"))
    apart = F.abs(at(a) - at(b)) + F.abs((size(a) - at(a)) - (size(b) - at(b)))
    return apart * (100 + percent) <= (100 - percent) * (size(a) + size(b))


def _meetings(
    entries: DataFrame, key: list[str], shape: list[str], may_link: Callable[[str, str], Column], least: Callable[[str, str], Column]
) -> DataFrame:
    """Entries of one list that may link and aren't of one ``family`` or ``label``: structs ``own`` and ``stray``.

    Entries of a list's largest family are only met by others. Those with one ``shape`` are
    a block, admitted or skipped as a whole. A set that is in fewer lists (``lists``) than
    it must share with another by ``least`` doesn't meet it.
    """
    # All windows read one shuffle by list, and lists of a single family leave first.
    in_list, in_family = Window.partitionBy(*key), Window.partitionBy(*key, "family")
    mixed = entries.withColumn("several", F.min("family").over(in_list) < F.max("family").over(in_list)).where("several").drop("several")
    mixed = mixed.withColumn("count", F.count("*").over(in_family))
    mixed = saved(mixed.withColumn("main", F.max(F.struct("count", "family")).over(in_list)["family"]).drop("count"))
    blocks = mixed.groupBy(*key, *shape).agg(F.max("lists").alias("most")).withColumn("b", F.struct(*shape, "most")).drop("most")
    strays = mixed.where("family <> main").select(*key, F.struct("node", "family", "label", "lists", *shape).alias("stray"))
    admitted = strays.join(blocks, key).where(may_link("stray", "b") & (F.least("stray.lists", "b.most") >= least("stray", "b")))
    other = (F.col("family") != F.col("stray.family")) & (F.col("label") != F.col("stray.label"))
    other &= F.col("lists") >= least("stray", "b")
    met = admitted.join(mixed, [*key, *shape]).where(other & ((F.col("family") == F.col("main")) | (F.col("stray.node") < F.col("node"))))
    return met.select(F.struct("node", "size").alias("own"), "stray")


def _pairs(met: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that met in enough lists, from a row for each list that both are in.

    Common shingles are either in both prefixes, and so met, or in the rest of one set.
    """
    first = F.col("own.node") < F.col("stray.node")
    sides = [F.when(first, F.struct(f"{x}.node", f"{x}.size")).otherwise(F.struct(f"{y}.node", f"{y}.size")) for x, y in (("own", "stray"), ("stray", "own"))]
    counted = met.select(sides[0].alias("x"), sides[1].alias("y")).groupBy("x", "y").count()
    return counted.where(F.col("count") >= _least_lists("x", "y", percent)).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def _least_lists(a: str, b: str, percent: int) -> Column:
    """How many lists two sets share at least if they link."""
    sizes = [F.col(f"{x}.size") for x in (a, b)]
    rest = F.ceil(F.greatest(*sizes) * percent / 100) - 1
    return F.greatest(F.lit(1), F.ceil((sizes[0] + sizes[1]) * percent / (100 + percent)) - rest)


def _near(apart: Column | int, sizes: Column | int, percent: int) -> Column | bool:
    """Whether sets that differ in ``apart`` shingles and have ``sizes`` together reach the threshold."""
    return apart * (100 + percent) <= (100 - percent) * sizes


def _both(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """The pairs (a, b) with the columns of ``values`` for each side, as structs ``left`` and ``right``."""
    side = values.select("node", F.struct(*[c for c in values.columns if c != "node"]).alias("value"))
    left, right = (side.select(F.col("node").alias(k), F.col("value").alias(name)) for k, name in (("a", "left"), ("b", "right")))
    return pairs.join(left, "a").join(right, "b")


def _differences(entries: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """For each set that is much like its leader: ``leader``, ``sizes`` of both, and the shingles that only one has."""
    # Worth a comparison are leaders that may be two links away and are in half as many common lists
    # as a link needs; of several, the one met most often.
    own = F.struct("node", "size", "position").alias("own")
    met = entries.where("node <> leader.node").select(own, "leader").where(_may_link("own", "leader", 2 * percent - 100))
    counted = met.groupBy(F.struct("own.node", "own.size").alias("own"), F.struct("leader.node", "leader.size").alias("leader")).count()
    counted = counted.where(F.col("count") * 2 >= _least_lists("own", "leader", percent))
    best = F.max_by("leader.node", F.struct("count", "leader.node"))
    pairs = saved(counted.groupBy(F.col("own.node").alias("a")).agg(best.alias("b")))
    found = _compared(pairs, documents, words, LIKE).withColumnsRenamed({"a": "node", "b": "leader"})
    found = found.withColumn("apart", (F.size("more") + F.size("less")).cast("long"))
    return saved(found.withColumn("sizes", F.col("size") + F.col("other")).drop("other"))


def _linked_by_differences(told: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets with one leader that reach the threshold, but for those with one label."""
    marked = F.concat("more", F.transform("less", lambda x: F.bitwise_not(x)))
    each = told.join(found, "node").select("node", "size", "leader", "apart", "label", F.explode(marked).alias("element"))
    each = each.withColumn("count", F.count("*").over(Window.partitionBy("leader", "element")))
    place = F.row_number().over(Window.partitionBy("node").orderBy("count", "element")) - 1
    each = each.withColumn("position", place.cast("long")).where("count > 1").withColumn("family", F.col("label"))

    def may_link(a: str, b: str) -> Column:
        at = lambda side, name: F.col(f"{side}.{name}")
        most = F.least(*[at(s, "apart") - at(s, "position") for s in (a, b)])  # they can have in common from here on
        return _near(at(a, "apart") + at(b, "apart") - 2 * most, at(a, "size") + at(b, "size"), percent)

    each = each.withColumn("lists", F.count("*").over(Window.partitionBy("node")))
    met = _meetings(each, ["leader", "element"], ["size", "apart", "position"], may_link, lambda a, b: F.lit(1))
    pairs = met.select(F.least("own.node", "stray.node").alias("a"), F.greatest("own.node", "stray.node").alias("b")).distinct()
    both = _both(pairs, told.select("node", "size", "apart", "more", "less"))
    common = F.size(F.array_intersect("left.more", "right.more")) + F.size(F.array_intersect("left.less", "right.less"))
    apart = F.col("left.apart") + F.col("right.apart") - 2 * common
    return both.where(_near(apart, F.col("left.size") + F.col("right.size"), percent)).select("a", "b")


def _labels(entries: DataFrame, found: DataFrame) -> DataFrame:
    """The component of every indexed set; a set without links is its own."""
    return entries.select("node").distinct().join(found, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def jaccard_components(
    documents: DataFrame, *, words: int = 3, percent: int = 90, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Component of each document under links of at least ``percent`` / 100 Jaccard similarity.

    Returns one row per input row: the id, ``n_shingles`` (size of its set) and
    ``component_id`` (smallest id reachable by links, its own included).

    Words are runs of bytes other than ASCII white space, with A-Z in lower case. A text
    with fewer than ``words`` words is one shingle. Null and empty texts have no shingle
    and link with nothing. Repeated rows link with each other; rows that repeat an id with
    another text are judged by their texts. A null id stays null and never names a
    component, unless no linked row has an id. Other columns are ignored.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    weights = spark.sparkContext.broadcast(shingle_weights(documents, words))
    members = saved(_prefixes(documents, weights, words, percent))

    # One document stands for all that have the same set.
    classes = members.where("size > 0").groupBy("node", "size").agg(F.min(F.struct("id", "prefix"))["prefix"].alias("prefix"))
    common = F.aggregate("prefix", F.lit(0).cast("long"), lambda a, x: a + F.shiftright(x, 55)) / F.size("prefix")
    entries = classes.select("node", "size", common.alias("common"), F.posexplode("prefix").alias("position", "token"))
    in_list = Window.partitionBy("token")
    leader = F.max(F.struct("common", F.xxhash64("node").alias("draw"), "node", "size", "position")).over(in_list)
    entries = entries.withColumn("leader", leader).withColumn("count", F.count("*").over(in_list))
    entries = saved(entries.where("count > 1").drop("count", "common"))

    told = _differences(entries, documents, words, percent)
    led = saved(told.where(_near(F.col("apart"), F.col("sizes"), percent)).select(F.col("node").alias("a"), F.col("leader").alias("b")))
    found = saved(_labels(entries, components(led)))
    alike = saved(_linked_by_differences(told, found, percent))

    # Sets with one leader have their answers. What is left are lists with several leaders.
    families = told.select("node", F.col("leader").alias("family")).unionAll(told.select(F.col("leader").alias("node"), F.col("leader").alias("family"))).distinct()
    families = families.groupBy("node").agg(F.max("family").alias("family"))
    lists = entries.drop("leader").join(found, "node").join(families, "node", "left").withColumn("family", F.coalesce("family", "node"))
    lists = lists.withColumn("lists", F.count("*").over(Window.partitionBy("node")))
    may_link, least = (lambda a, b: _may_link(a, b, percent)), (lambda a, b: _least_lists(a, b, percent))
    pairs = saved(_pairs(_meetings(lists, ["token"], ["size", "position"], may_link, least), percent))
    links = _compared(pairs, documents, words, percent).select("a", "b").unionAll(led).unionAll(alike)

    found = components(links)
    labelled = members.join(found, "node", "left").withColumn("label", F.coalesce("label", "node"))
    least = labelled.where("size > 0").groupBy("label").agg(F.min("id").alias("least"))
    return labelled.join(least, "label", "left").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id"),
    )
