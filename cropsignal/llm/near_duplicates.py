"""Groups of documents whose word shingles largely agree.

1. Each text becomes the set of its distinct runs of five words; texts with
   equal sets form one class, whose least id stands for it.
2. A SuperMinHash signature of each class is cut into bands. Classes with an
   equal band are candidates.
3. Links are confirmed on the full sets. For some rounds every class is held
   only against the class that its sketch finds most alike among the leaders
   of its buckets, one link per class and round, and linked groups merge. In
   the end every remaining pair of candidates from different groups whose
   sketches are not clearly too different is confirmed too. So a bucket of
   copies costs one link per copy, and no link between groups is left out.
   In crowded buckets, such as those of pages made from one template, a pair
   is looked at only if it shares one of its rarest shingles, as every pair
   that is similar enough does.
4. Union-find over the confirmed links gives the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropsignal.llm import superminhash, wordhash
from cropsignal.llm.components import components
from cropsignal.llm.stored import stored

WORDS = 5
PERCENT = 75
#: 51 bands of 5 slots: a pair at similarity 0.75 shares no band once in a million.
BANDS, ROWS, SLOTS = 51, 5, 256
SKETCH = SLOTS // 32
#: Pairs whose sketches estimate less than this lie 4.5 standard errors below 0.75.
LEAST_ESTIMATE = 0.6
ROUNDS = 3
#: Buckets of up to this many rows compare all of them; larger ones go by rare shingles.
CROWD = 64

_SIGNED = ("doc_id bigint, n_shingles bigint, class_a bigint, class_b bigint, "
           "keys array<bigint>, sketch array<bigint>")


def _lists(values: np.ndarray) -> pa.Array:
    """A two-dimensional array as an Arrow column of lists."""
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width,
                                    pa.array(values.reshape(-1).view(np.int64)))


def _block_sets(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    data, at = wordhash.utf8(batch.column("text"))
    start, end, first = wordhash.words(data, at)
    return wordhash.shingles(wordhash.word_hashes(data, start, end), first, width)


def _sign(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wordhash.blocks(batches, "text"):
            sets = _block_sets(batch, width)
            size = np.array([len(s) for s in sets], np.int64)
            flat = np.concatenate([*sets, np.zeros(0, np.uint64)])
            owner = np.repeat(np.arange(len(sets)), size)
            signature = superminhash.signatures(flat, owner, len(sets), SLOTS)
            total = np.zeros((2, len(sets) + 1), np.uint64)
            filled = size > 0
            if filled.any():
                at = (np.cumsum(size) - size)[filled]
                for k, salt in enumerate((0x5851F42D4C957F2D, 0x14057B7EF767814F)):
                    total[k, :-1][filled] = np.add.reduceat(wordhash.mix(flat ^ np.uint64(salt)), at)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size), pa.array(total[0, :-1].view(np.int64)),
                 pa.array(total[1, :-1].view(np.int64)),
                 _lists(superminhash.band_keys(signature, BANDS, ROWS)),
                 _lists(superminhash.sketches(signature))],
                ["doc_id", "n_shingles", "class_a", "class_b", "keys", "sketch"])
    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wordhash.blocks(batches, "text"):
            sets = _block_sets(batch, width)
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            flat = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(ends, pa.array(flat))],
                ["node", "members"])
    return run


def _estimate(a: str, b: str) -> Column:
    """Similarity estimated from two sketches: the share of equal two-bit slots, less chance hits."""
    unequal = F.lit(0)
    for k in range(SKETCH):
        x = F.col(a)[k].bitwiseXOR(F.col(b)[k])
        unequal = unequal + F.bit_count(
            x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    return 1 - unequal / F.lit(SLOTS * 0.75)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets agree in ``percent`` of their union."""
    return (pairs.join(sets.toDF("b", "right"), "b").join(sets.toDF("a", "left"), "a")
            .where(_alike("left", "right", percent)).select("a", "b"))


def _alike(left: str, right: str, percent: int) -> Column:
    """True if the shared members make up ``percent`` of the union of two sets."""
    shared = F.size(F.array_intersect(left, right)).cast("bigint")
    return (100 + percent) * shared >= percent * (F.size(left) + F.size(right))


def _links_between(live: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every link (a, b) between different groups of a bucket."""
    live = stored(live, "live")
    crowded = live.groupBy("key").agg(F.count("*").alias("rows")).where(F.col("rows") > CROWD).select("key")
    busy = live.join(crowded, "key", "left_semi").select("node", "grp", "sketch").dropDuplicates(["node"])
    return (_links_in_buckets(live.join(crowded, "key", "left_anti"), sets, percent)
            .unionByName(_links_by_rare_members(busy, sets, percent)))


def _links_in_buckets(live: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every link within small buckets, from all pairs of their rows.

    The full sets travel with the rows that have a candidate at all, and the
    join itself confirms, so that only links leave it.
    """
    live = stored(live, "quiet")
    near = (F.col("grp") != F.col("g")) & (_estimate("sketch", "s") >= LEAST_ESTIMATE)
    other = live.toDF("k", "n", "g", "s")
    rows = stored(live.join(other, (F.col("key") == F.col("k")) & near, "left_semi").join(sets, "node")
                  .select("key", "node", "grp", "sketch", "members"), "open")
    right = rows.toDF("k", "n", "g", "s", "set")
    return (rows.join(right, (F.col("key") == F.col("k")) & (F.col("grp") < F.col("g"))
                      & (_estimate("sketch", "s") >= LEAST_ESTIMATE) & _alike("members", "set", percent))
            .select(F.col("node").alias("a"), F.col("n").alias("b")).distinct())


def _links_by_rare_members(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every link between different groups of ``nodes`` (node, grp, sketch).

    The members of each set are put in one order, rarest first. Sets of n and
    m members that are similar enough share at least percent * (n + m) /
    (100 + percent) of them, so their first common member has that many places
    from its own to the end of either set. Members that only one group has are
    left out beforehand, and so are sets with too few others to be linked.
    """
    holders = nodes.join(sets, "node").select(
        F.spark_partition_id().alias("block"), "grp", F.explode("members").alias("member"),
        F.struct("node", F.xxhash64("members").alias("code"), F.size("members").cast("bigint").alias("n")).alias("holder"))
    # A template's members occur in every page: they travel once for each block of pages, with a list of their holders.
    held = stored(holders.groupBy("member", "block").agg(
        F.collect_list("holder").alias("holders"), F.min("grp").alias("lo"), F.max("grp").alias("hi")), "held")
    common = (held.groupBy("member")
              .agg(F.sum(F.size("holders")).alias("rows"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
              .where("lo < hi").select("member", "rows"))
    order = F.array_sort(F.collect_set(F.struct("rows", "member")))
    early = (held.join(common, "member").select("rows", "member", F.explode("holders").alias("holder"))
             .groupBy("holder.node", "holder.code", "holder.n").agg(order.alias("common"))
             .select("node", "n", F.posexplode("common").alias("at", "m"), F.size("common").alias("shared"))
             .select("node", F.col("m.member").alias("member"), "n",
                     (F.col("shared") - F.col("at")).cast("bigint").alias("rest"))
             .where(100 * F.col("rest") >= percent * F.col("n")))
    early = stored(early.join(nodes, "node").select("member", "node", "grp", "sketch", "n", "rest"), "early")
    # The smaller set of a pair has its first common member earlier than the larger may have.
    small = early.where((100 + percent) * F.col("rest") >= 2 * percent * F.col("n"))
    large = early.toDF("m", "b", "g", "s", "size", "left")
    least = percent * (F.col("n") + F.col("size"))
    pairs = small.join(large, (F.col("member") == F.col("m")) & (F.col("grp") != F.col("g"))
                       & (F.col("n") <= F.col("size")) & ((100 + percent) * F.col("rest") >= least)
                       & ((100 + percent) * F.col("left") >= least)
                       & (_estimate("sketch", "s") >= LEAST_ESTIMATE))
    return _confirmed(pairs.select(F.col("node").alias("a"), "b").distinct(), sets, percent)


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, grp) after joining the groups that ``links`` (a, b) connect."""
    across = (links.join(groups.toDF("a", "ga"), "a").join(groups.toDF("b", "gb"), "b")
              .select(F.col("ga").alias("a"), F.col("gb").alias("b")))
    roots = components(across).toDF("grp", "root")
    return stored(groups.join(roots, "grp", "left")
                  .select("node", F.coalesce("root", "grp").alias("grp")), "groups")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    width: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), one row per distinct id and shingle set.

    Two documents are linked if the shared shingles make up ``percent`` of
    their union; ``component_id`` is the least id that links lead to, and the
    document that bears it is kept. A text of fewer than ``width`` words is one
    shingle. A null or wordless text is linked with nothing. Rows that repeat
    an id with another text count as linked; a null id never stands for a
    group, and is kept only where its group has no id at all. Other columns
    are ignored, whatever their names.
    """
    texts = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    signed = stored(texts.mapInArrow(_sign(width), _SIGNED), "signed")
    kind = ["class_a", "class_b", "n_shingles"]
    classes = (signed.where("n_shingles > 0").groupBy(*kind).agg(F.min("doc_id").alias("node")))
    members = stored(
        signed.groupBy("doc_id", *kind).agg(F.lit(1).alias("one")).drop("one")
        .join(classes, kind, "left")
        .select("doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node")), "members")
    heads = (members.where("n_shingles > 0 and doc_id = node").select("node").distinct())
    signs = signed.where("n_shingles > 0").select(F.col("doc_id").alias("node"), "keys", "sketch")
    banded = signs.join(heads, "node", "left_semi").select("node", F.explode("keys").alias("key"))
    shared = (banded.groupBy("key").agg(F.min("node").alias("lo"), F.max("node").alias("hi"))
              .where("lo < hi").select("key"))
    buckets = stored(banded.join(shared, "key", "left_semi"), "buckets")
    groups = stored(buckets.select("node", F.col("node").alias("grp")).distinct(), "groups")
    sketch = stored(signs.select("node", "sketch").join(groups, "node", "left_semi"), "sketches")
    sets = stored(texts.join(groups.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
                  .mapInArrow(_sets(width), "node bigint, members array<bigint>"), "sets")

    for turn in range(ROUNDS):
        live = _live(buckets, groups, sketch)
        who = F.struct(F.xxhash64("key", "node", F.lit(turn)).alias("draw"), "node", "grp", "sketch")
        leaders = live.groupBy("key").agg(F.min(who).alias("lead"))
        best = (live.join(leaders, "key").where(F.col("grp") != F.col("lead.grp"))
                .select("node", F.struct(_estimate("sketch", "lead.sketch").alias("likeness"),
                                         F.col("lead.node").alias("node")).alias("lead"))
                .where(F.col("lead.likeness") >= LEAST_ESTIMATE)
                .groupBy("node").agg(F.max("lead.likeness").alias("likeness"),
                                     F.max_by("lead.node", "lead.likeness").alias("b")))
        groups = _merged(groups, _confirmed(best.select(F.col("node").alias("a"), "b"), sets, percent))

    groups = _merged(groups, _links_between(_live(buckets, groups, sketch), sets, percent))

    return (members.join(groups, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("grp", "node").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _live(buckets: DataFrame, groups: DataFrame, sketch: DataFrame) -> DataFrame:
    """(key, node, grp, sketch) of the buckets that still hold more than one group."""
    tagged = stored(buckets.join(groups, "node"), "tagged")
    mixed = (tagged.groupBy("key").agg(F.min("grp").alias("lo"), F.max("grp").alias("hi"))
             .where("lo < hi").select("key"))
    return tagged.join(mixed, "key", "left_semi").join(sketch, "node").select(
        "key", "node", "grp", "sketch")
