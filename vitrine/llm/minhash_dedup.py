"""Group near-duplicate texts by MinHash.

Two texts are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold; a group is everything that links connect.

1. Every text becomes its set of shingle hashes and, by many universal hash
   functions, the set's minima.  Texts with equal sets count as one node.
2. Bands of minima put similar nodes into common buckets.  Each node of a
   bucket is paired with the bucket's hub: the central node that most of them
   meet most often, in this bucket or elsewhere.  So the copies of one text
   nearly all have one hub in common, whatever buckets they share.
3. Pairs are checked by their signatures first, which rules out nearly all
   chance meetings, then by the whole sets.
4. The nodes of a bucket that are not linked to its hub get a second hub.
5. Links join nodes into components by alternating stars.
6. Nodes that two hubs left apart may still be linked.  Such a pair must share
   differences from the hub, so only nodes that have one of their rarer
   differences in common are compared, not all pairs of a bucket.  Texts too
   far from the hub for that are compared if they share one of their rarer
   shingles.  A link found here joins its groups.

With 40 bands of 5 minima a pair at similarity 0.8 meets in no bucket about
once in eight million times, and more similar pairs still more seldom.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.rolling_hash import mix, word_hashes
from vitrine.llm.text_blocks import LOWER, row_key, utf8_views, word_bounds
from vitrine.session import cut_lineage, release

BANDS, BAND_ROWS = 40, 5
#: Standard deviations by which a signature may fall short of the threshold.
SLACK = 7
_SHINGLES_AT_ONCE = 1 << 15
_TASKS_OF_A_HUB = 32
#: Buckets of at most this many texts are compared pair by pair.
_FEW_TEXTS = 16
#: Slots in which shingles are counted, and the number of tables they are summed in.
_SLOTS, _SLOT_PARTS = 1 << 20, 16


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``width`` words.

    A-Z count as a-z.  A text with fewer words is one shingle, one without
    words has none.
    """
    data, offsets = utf8_views(texts)
    data = LOWER[data]
    begins, ends, first = word_bounds(data, offsets)
    words = word_hashes(data, begins, ends)
    joined = words[:max(0, len(words) - width + 1)].copy()
    for i in range(1, width):
        joined = mix(joined + np.uint64(i)) + words[i:len(joined) + i]
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(joined[a:b - width + 1]))
        else:
            few = words[a:b]
            out.append(np.array([blake2b(few.tobytes(), digest_size=8).digest()]).view(np.uint64) if b > a else few)
    return out


def _shingles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch["text"], width)]
            yield pa.record_batch([batch["node"], pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])
    return run


def _minima(sets: list[np.ndarray]) -> np.ndarray:
    """A row of minima for each set, which must not be empty."""
    random = np.random.default_rng(7)
    factors = random.integers(0, 2**63, BANDS * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
    terms = random.integers(0, 2**64, BANDS * BAND_ROWS, np.uint64)
    out = np.empty((BANDS * BAND_ROWS, len(sets)), np.uint64)
    i = 0
    while i < len(sets):
        j, size = i, 0
        while j < len(sets) and (j == i or size + len(sets[j]) <= _SHINGLES_AT_ONCE):
            size += len(sets[j])
            j += 1
        values = mix(np.concatenate(sets[i:j]))
        cuts = np.cumsum([0, *(len(s) for s in sets[i:j - 1])])
        hashed = np.empty_like(values)
        for k, (factor, term) in enumerate(zip(factors, terms)):
            np.multiply(values, factor, out=hashed)
            hashed += term
            out[k, i:j] = np.minimum.reduceat(hashed, cuts)
        i = j
    return out.T


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch["text"], width)
            full = [i for i, s in enumerate(sets) if len(s)]
            minima = _minima([sets[i] for i in full])
            bands = np.arange(BANDS, dtype=np.uint64)
            keys = np.tile(mix(bands + np.uint64(1)), (len(full), 1))
            for k in range(BAND_ROWS):
                keys = mix(keys + minima[:, k::BAND_ROWS])
            node = [None] * len(sets)
            signature, buckets = list(node), list(node)
            short = mix(minima).astype(np.uint8)
            for at, i in enumerate(full):
                node[i] = int.from_bytes(blake2b(sets[i].tobytes(), digest_size=8).digest(), "little", signed=True)
                signature[i], buckets[i] = short[at].tobytes(), keys[at].view(np.int64)
            yield pa.record_batch([batch["row"], batch["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(node, pa.int64()),
                                   pa.array(signature, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
                                  ["row", "id", "n_shingles", "node", "signature", "buckets"])
    return run


def _similar_signatures(percent: int):
    share = percent / 100
    least = share - SLACK * (share * (1 - share) / (BANDS * BAND_ROWS)) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (utf8_views(batch[c])[0].reshape(-1, BANDS * BAND_ROWS) for c in ("signature", "other_signature"))
            yield batch.select(["a", "b"]).filter(pa.array((one == other).mean(axis=1) >= least))
    return run


def _set_pairs(batch: pa.RecordBatch, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The two shingle sets of each row; ``a`` repeats, so its sets are made once."""
    nodes, first = np.unique(batch["a"].to_numpy(), return_index=True)
    sets = dict(zip(nodes.tolist(), shingle_sets(batch["text"].take(pa.array(first)), width)))
    return zip(map(sets.get, batch["a"].to_pylist()), shingle_sets(batch["other_text"], width))


def _similar_sets(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in _set_pairs(batch, width):
                both = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return run


def _differences(width: int, percent: int):
    """Whether each pair is linked, and by what shingles the second text differs from the first, its hub.

    Take linked texts x and y with differences Dx and Dy from hub h, and q =
    (100 - percent) / (100 + percent).  The sizes of the symmetric differences give

        2 * |Dx & Dy| >= |Dx| + |Dy| - q * (|x| + |y|).

    If x is not linked to h, |Dx| > q * (|x| + |h|), so that y shares more than
    (|Dy| + q * (|h| - |y|)) / 2 of its differences.  Whatever y is, x shares
    at least (|Dx| - q * (|x| + |h|)) / 2.  Two sets in one order that have n
    members in common also have one among those that leave out the last n - 1
    of each.  ``short`` counts these for partners that are not linked to h,
    ``long`` for any partner.

    ``odd`` has a bit for each of 256 buckets of shingles, set if an odd number
    of differences falls into it.  Each bit that two texts of a hub do not
    share stands for at least one shingle that only one of them has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, rest = 100 + percent, 100 - percent
        for batch in batches:
            linked, short, long, differs, odd, sizes = [], [], [], [], [], []
            for hub, own in _set_pairs(batch, width):
                differs.append(np.setxor1d(hub, own, assume_unique=True).view(np.int64))
                size, both = len(differs[-1]), len(hub) + len(own)
                sizes.append(len(own))
                odd.append(np.packbits(np.bincount(mix(differs[-1].view(np.uint64)).astype(np.uint8), minlength=256) & 1).view(np.int64))
                linked.append(whole * size <= rest * both)
                short.append(size - (whole * size + rest * (len(hub) - len(own))) // (2 * whole))
                long.append(size + 1 - max(1, -((rest * both - whole * size) // (2 * whole))))
            yield pa.record_batch([batch["a"], batch["b"], pa.array(linked, pa.bool_()), pa.array(short, pa.int32()), pa.array(long, pa.int32()),
                                   pa.array(differs, pa.list_(pa.int64())), pa.array(odd, pa.list_(pa.int64())), pa.array(sizes, pa.int64())],
                                  ["a", "b", "linked", "short", "long", "differs", "odd", "n"])
    return run


def _compare(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, percent: int, check: Callable, result: str) -> DataFrame:
    """Apply ``check`` to the texts of those pairs of nodes (``a``, ``b``) that may be ``percent`` similar."""
    one = nodes.select(F.col("node").alias("a"), F.col("n_shingles").alias("n"), "signature")
    other = nodes.select(F.col("node").alias("b"), F.col("n_shingles").alias("m"), F.col("signature").alias("other_signature"))
    like = (pairs.join(one, "a").join(other, "b")
            .filter(F.least("n", "m") * 100 >= F.greatest("n", "m") * percent)
            .select("a", "b", "signature", "other_signature").mapInArrow(_similar_signatures(percent), "a long, b long"))
    like = cut_lineage(like)
    needed = like.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "row"), "node")
    sets = cut_lineage(texts.join(needed, "row").select("node", "text"))
    checked = cut_lineage(like.join(sets.select(F.col("node").alias("b"), F.col("text").alias("other_text")), "b")
                          .join(sets.select(F.col("node").alias("a"), "text"), "a")
                          .select("a", "b", "text", "other_text").mapInArrow(check, result))
    release(like, sets)
    return checked


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles.view(np.uint64)) % np.uint64(_SLOTS)).astype(np.int64)


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles fall into each slot, without the empty ones."""
    counts = np.zeros(_SLOTS, np.int64)
    for batch in batches:
        counts += np.bincount(_slots(batch["shingles"].flatten().to_numpy()), minlength=_SLOTS)
    parts = [(part, np.flatnonzero(own), own[own > 0]) for part, own in enumerate(np.split(counts, _SLOT_PARTS)) if own.any()]
    yield pa.record_batch([pa.array([part for part, _, _ in parts], pa.int32()), pa.array([slots for _, slots, _ in parts], pa.list_(pa.int64())),
                           pa.array([own for *_, own in parts], pa.list_(pa.int64()))], ["part", "slots", "counts"])


def _add_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, slots, counts in zip(batch["part"].to_pylist(), batch["slots"], batch["counts"]):
            totals.setdefault(part, np.zeros(_SLOTS // _SLOT_PARTS, np.int64))[slots.values.to_numpy()] += counts.values.to_numpy()
    yield pa.record_batch([pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["part", "counts"])


def _first_shingles(counts: np.ndarray, percent: int):
    """The shingles in each set's beginning, rarest first, that another set may have as well.

    A slot's count is at least that of each shingle in it, so one that is alone in its slot is in no other set.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rarest = []
            for own in batch["shingles"]:
                own = own.values.to_numpy()
                texts = counts[_slots(own)]
                first = np.lexsort((own, texts))[:len(own) * (100 - percent) // 100 + 1]
                rarest.append(own[first[texts[first] > 1]])
            yield pa.record_batch([batch["node"], pa.array(rarest, pa.list_(pa.int64()))], ["node", "rarest"])
    return run


def _rarest_shingles(wanted: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The shingles of each ``wanted`` node by which it meets every text it is linked to, one to a row.

    Linked sets have at least ``percent`` of each in common.  So in any order,
    they also share one of those that are left when each set gives up its last
    ``percent``, less one.  Rarest first, a passage that many texts share comes
    last.  Counts by slot, a table of fixed size, are enough for such an order,
    so only shingles that two texts may share become rows.
    """
    wanted = cut_lineage(wanted.join(nodes.select("node", "row"), "node"))
    sets = cut_lineage(texts.join(wanted, "row").select("node", "text").mapInArrow(_shingles(width), "node long, shingles array<long>"))
    counts = np.zeros((_SLOT_PARTS, _SLOTS // _SLOT_PARTS), np.int64)
    for part, own in (sets.select("shingles").mapInArrow(_count_slots, "part int, slots array<long>, counts array<long>")
                      .repartition("part").mapInArrow(_add_slots, "part int, counts binary").collect()):
        counts[part] = np.frombuffer(own, np.int64)
    first = cut_lineage(sets.mapInArrow(_first_shingles(counts.reshape(-1), percent), "node long, rarest array<long>")
                        .select("node", F.explode("rarest").alias("shingle")))
    shared = first.groupBy("shingle").agg(F.count("*").alias("texts")).filter("texts > 1")
    rarest = cut_lineage(first.join(shared, "shingle").select("node", "shingle"))
    release(wanted, sets, first)
    return rarest


def _distant_pairs(apart: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (``x``, ``y``) of a bucket's texts that no links connect yet, and of which ``x`` is far from the hub.

    A common passage can put very many texts into a bucket that have nothing else in common.
    In such a bucket only texts that share a rarer shingle are paired.
    """
    sizes = apart.groupBy("bucket").agg(F.count("*").alias("size"), F.max("far").alias("open"), F.min("component").alias("least"),
                                        F.max("component").alias("most")).filter("open and least != most")
    members = cut_lineage(apart.join(sizes.select("bucket", "size"), "bucket"))
    crowded = members.filter(F.col("size") > _FEW_TEXTS)
    rarest = _rarest_shingles(crowded.select("node").distinct(), nodes, texts, width, percent)
    met = members.filter(F.col("size") <= _FEW_TEXTS).withColumn("shingle", F.lit(0).cast("long")).unionByName(crowded.join(rarest, "node"))
    met = cut_lineage(met.select("bucket", "shingle", "node", "far", "component", "n_shingles"))
    key = ["bucket", "shingle"]
    one = met.filter("far").select(*key, F.col("node").alias("x"), F.col("component").alias("x_group"), F.col("n_shingles").alias("n"))
    other = met.select(*key, F.col("node").alias("y"), F.col("component").alias("y_group"), F.col("n_shingles").alias("m"))
    # Groups are paired before their texts, so texts that are connected already cost nothing.
    groups = one.select(*key, "x_group").distinct().join(other.select(*key, "y_group").distinct(), key).filter("x_group != y_group")
    return groups.join(one, [*key, "x_group"]).join(other, [*key, "y_group"]).filter(
        F.least("n", "m") * 100 >= F.greatest("n", "m") * percent).select("x", "y")


def _open_pairs(near: DataFrame, apart: DataFrame, found: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs that may be linked although no links connect them yet.

    Both texts met the same hub, and at least one is not linked to it.  If
    both are near the hub, they must share differences from it.  These are
    taken rarest first, as one that most texts of a hub share tells nothing.
    One that is far from the hub can only be linked to another that the hub is not linked to.
    """
    group = found.select(F.col("node").alias("b"), "component")
    tasks = F.lit(_TASKS_OF_A_HUB)
    # Many texts share several hubs.  They are searched in the star of their main hub, and elsewhere only against others.
    stars = near.groupBy("a").agg(F.count("*").alias("size"))
    main = near.select("a", "b").join(stars, "a").groupBy("b").agg(F.max(F.struct("size", "a"))["a"].alias("main"))
    usual = (near.select("a", "b").join(main, "b").groupBy("a", "main").agg(F.count("*").alias("size"))
             .groupBy("a").agg(F.max(F.struct("size", "main"))["main"].alias("usual")).filter("a != usual"))
    members = near.select("a", "b", "linked", "odd", "n").join(main.join(group, "b", "left"), "b").join(usual, "a", "left").select(
        "a", "b", "linked", "odd", "n", F.coalesce("component", "b").alias("component"), F.col("main").eqNullSafe(F.col("usual")).alias("covered"))

    split = members.groupBy("a").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least != most")
    # A hub may hold a large part of all texts, so its rows are dealt out to several tasks.
    split = split.select("a", F.explode(F.sequence(F.lit(0), tasks - 1)).alias("task"))
    differs = near.withColumn("task", F.pmod("b", tasks).cast("int")).join(split, ["a", "task"], "left_semi").select("a", "b", "short", "long", F.explode("differs").alias("shingle"))
    texts_with = differs.groupBy("a", "shingle").agg(F.count("*").alias("texts"))
    rarest = differs.join(texts_with, ["a", "shingle"]).groupBy("a", "b", "short", "long").agg(
        F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("rarest"))
    rarest = cut_lineage(rarest.join(members, ["a", "b"]).select(
        "a", "b", "linked", "odd", "n", "component", "covered", "short", F.posexplode(F.expr("slice(rarest, 1, if(linked, short, greatest(short, long)))")))
        .filter("col.texts > 1").select("a", "b", "linked", "odd", "n", "component", "covered", (F.col("pos") < F.col("short")).alias("early"), "col.shingle"))
    one = rarest.filter("not linked").select("a", "shingle", F.col("b").alias("x"), F.col("component").alias("x_group"),
                                             F.col("covered").alias("x_covered"), F.col("early").alias("x_early"),
                                             F.col("odd").alias("x_odd"), F.col("n").alias("x_n"))
    other = rarest.filter("early").select("a", "shingle", F.col("b").alias("y"), F.col("component").alias("y_group"), "covered", "linked", "odd", "n")
    apart_by = sum((F.bit_count(F.col("x_odd")[i].bitwiseXOR(F.col("odd")[i])) for i in range(4)), F.lit(0))
    alike = one.join(other, ["a", "shingle"]).filter(
        "x_group != y_group and not (x_covered and covered) and (linked or x_early and x < y)").filter(
        apart_by * (100 + percent) <= (F.col("x_n") + F.col("n")) * (100 - percent)).select("x", "y")

    apart = apart.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    return alike.unionByName(_distant_pairs(apart, nodes, texts, width, percent)).select(
        F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()


def _with_hubs(members: DataFrame) -> DataFrame:
    """Give every bucket's members (``bucket``, ``node``) a ``hub``, which need not be in the bucket itself.

    The node that meets most others is likely the text that the others are
    copies of.  Where a copy differs from it, the two share no bucket, and each
    such bucket would have a hub of its own.  So every node first names the hub
    that it finds in most of its buckets, and a bucket takes the one that most
    of its members name.
    """
    central = cut_lineage(members.join(members.groupBy("node").agg(F.sum("size").alias("meets")), "node"))
    first = central.groupBy("bucket").agg(F.max(F.struct("meets", "node")).alias("hub"))
    named = (central.join(first, "bucket").groupBy("node", "hub").agg(F.count("*").alias("buckets"))
             .groupBy("node").agg(F.max(F.struct("buckets", "hub"))["hub"].alias("hub")))
    hubs = (central.join(named, "node").groupBy("bucket", "hub").agg(F.count("*").alias("nodes"))
            .groupBy("bucket").agg(F.max(F.struct("nodes", "hub"))["hub"]["node"].alias("hub")))
    return central.join(hubs, "bucket")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every text.

    Returns for each row ``id_col``, ``n_shingles`` (size of its set),
    ``component_id`` (least id of its group) and ``kept`` (whether that is
    its own).  Texts that are null or have no words form no groups.  Rows with
    equal texts are always in one group.  A row without an id is kept only if
    nothing in its group has one.  Other columns are neither read nor
    returned; an empty table gives an empty one.
    """
    texts = docs.select(row_key(id_col, text_col).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    sketches = cut_lineage(texts.mapInArrow(
        _sketch(width), f"row long, id {id_type}, n_shingles long, node long, signature binary, buckets array<long>"))
    nodes = cut_lineage(sketches.filter("node is not null").groupBy("node").agg(
        F.min("row").alias("row"), F.min("id").alias("least_id"), F.any_value("n_shingles").alias("n_shingles"),
        F.any_value("signature").alias("signature"), F.any_value("buckets").alias("buckets")))

    spread = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    shared = spread.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members = spread.join(shared, "bucket").select("bucket", "node", "n_shingles", "size")
    members = cut_lineage(_with_hubs(members).filter("node != hub").select("bucket", "node", "n_shingles", "meets", "hub"))
    pairs = members.select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    # Texts under this similarity to a hub are too far from it to be linked to one that the hub is linked to.
    near = _compare(pairs, nodes, texts, max(0, 2 * percent - 100), _differences(width, percent),
                    "a long, b long, linked boolean, short int, long int, differs array<long>, odd array<long>, n long")

    # Texts that are not linked to the hub of a bucket get a second hub from among them.
    met = near.select(F.col("a").alias("hub"), F.col("b").alias("node"), "linked")
    apart = cut_lineage(members.join(met, ["hub", "node"], "left").filter("linked is null or not linked")
                        .select("bucket", "node", "n_shingles", "meets", F.col("linked").isNull().alias("far")))
    second = apart.groupBy("bucket").agg(F.max(F.struct("meets", "node"))["node"].alias("a"))
    pairs = apart.join(second, "bucket").filter("node != a").select("a", F.col("node").alias("b")).distinct()
    check = _similar_sets(width, percent)
    links = _compare(pairs, nodes, texts, percent, check, "a long, b long")

    found = connected_components(near.filter("linked").select("a", "b").unionByName(links))
    links = _compare(_open_pairs(near, apart, found, nodes, texts, width, percent), nodes, texts, percent, check, "a long, b long")
    joined = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
    found = connected_components(joined.unionByName(links))

    grouped = nodes.join(found, "node", "left").select("node", "least_id", F.coalesce("component", "node").alias("component"))
    least = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    group_of = grouped.join(least, "component").select("node", "component_id")
    out = sketches.select("id", "n_shingles", "node").join(group_of, "node", "left")
    group = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", group.alias("component_id"), F.col("id").eqNullSafe(group).alias("kept"))


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their pairs of neighbouring words."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, width=2)
