"""Near-duplicate documents by an inverted join over MinHash coordinates.

1. Each text becomes a set of word shingles and a signature of COORDINATES
   minima. Texts with equal sets form one class, which stands for them all.
2. Classes are posted under each (coordinate, value) pair of their signature.
   Two classes can only agree in MATCHES coordinates if they share one of the
   first COORDINATES - MATCHES + 1, in any order fixed for all. Ordered from
   rare to common, these prefixes leave out what many texts share, and a class
   with fewer than MATCHES shared values has no partner at all.
3. Each posting list has a hub, the class that shares most values. Every class
   is compared with the foremost hub of its lists. This links a group of near
   copies without comparing all its pairs. Only classes outside a hub's
   component are then compared with the other classes of its lists, in blocks
   of bounded size. Signatures come first, and what agrees in fewer than
   MATCHES coordinates needs no sets.
4. Every link is confirmed on the full shingle sets; connected classes make a
   component.

At a similarity of 0.8 a pair agrees in 51 of 64 coordinates on average, with
a standard deviation of 3.2, so fewer than one pair in a hundred thousand falls
below MATCHES.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm import words as W
from pedalflow.llm.components import connected_components
from pedalflow.llm.scratch import saved
from pedalflow.storage import read_input

COORDINATES = 64
MATCHES = 36

#: Signatures and shingles in one block of the block-by-block comparisons.
BLOCK_SIGNATURES, BLOCK_SHINGLES = 4_000, 200_000

#: Size of the bit map that tells tasks which classes need their sets; where it errs, a set is made in vain.
MAP_BITS = 1 << 23

_seeds = W.mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64))
_FACTORS, _SHIFTS = _seeds[:COORDINATES] | np.uint64(1), _seeds[COORDINATES:]


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed shingles of every text, ascending, and the offsets of the texts."""
    return W.distinct_per_row(*W.hash_windows(*W.hash_words(column), size))


def _signed(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                shingles, ends = shingle_sets(part.column("text"), size)
                counts = np.diff(ends)
                some = counts > 0
                starts = ends[:-1][some]
                keys = np.zeros((2, len(counts)), np.uint64)
                signature = np.zeros((len(counts), COORDINATES), np.int32)
                if len(starts):
                    keys[0, some] = np.add.reduceat(W.mix(shingles), starts)
                    keys[1, some] = np.add.reduceat(W.mix(~shingles), starts)
                    for k in range(COORDINATES):
                        least = np.minimum.reduceat(shingles * _FACTORS[k] + _SHIFTS[k], starts)
                        signature[some, k] = W.mix(least).astype(np.uint32).view(np.int32)
                lists = pa.ListArray.from_arrays(
                    np.arange(0, signature.size + 1, COORDINATES, dtype=np.int32), pa.array(signature.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(counts), *map(pa.array, keys.view(np.int64)), lists],
                    ["doc_id", "n_shingles", "key1", "key2", "signature"])
    return run


def _places(classes: np.ndarray) -> np.ndarray:
    return (W.mix(classes.view(np.uint64)) & np.uint64(MAP_BITS - 1)).astype(np.int64)


def _sets(size: int, wanted: np.ndarray):
    """Sets of the documents whose place in the bit map is set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _places(batch.column("doc_id").cast(pa.int64()).to_numpy())
            batch = batch.filter(pa.array(((wanted[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(bool)))
            for part in W.slices(batch, "text"):
                shingles, ends = shingle_sets(part.column("text"), size)
                lists = pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), lists], ["class", "shingles"])
    return run


def _class_sets(docs: DataFrame, classes: DataFrame, size: int) -> DataFrame:
    """The shingle sets of some classes: rows (class, shingles)."""
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(_places(batch.column("class").to_numpy())))], ["place"])

    places = classes.mapInArrow(mapped, "place long").distinct().toArrow()["place"].to_numpy()
    bits = np.zeros(MAP_BITS, bool)
    bits[places] = True
    wanted = np.packbits(bits, bitorder="little")
    return saved(docs.select("doc_id", "text").mapInArrow(_sets(size, wanted), "class long, shingles array<long>"), "shingle-sets")


def _postings(classes: DataFrame) -> DataFrame:
    """Each class under the rare values of its signature: rows (value, class, shared)."""
    value = F.expr("shiftleft(cast(pos as bigint), 32) | (cast(col as bigint) & 4294967295)")
    posted = classes.select("class", F.posexplode("signature")).select("class", value.alias("value"))
    # Values that one class has alone come first in its order and match nothing.
    common = posted.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    ordered = (posted.join(common, "value").groupBy("class")
               .agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("values"))
               .where(F.size("values") >= MATCHES))
    return ordered.select("class", F.size("values").alias("shared"),
                          F.explode(F.expr(f"slice(values, 1, size(values) - {MATCHES - 1})")).alias("v")) \
        .select(F.col("v.value").alias("value"), "class", "shared")


def _compared(percent: int):
    """Confirm pairs of (class, hub) on their sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for ours, theirs in zip(batch.column("shingles"), batch.column("hub_shingles"), strict=True):
                a, b = ours.values.to_numpy(), theirs.values.to_numpy()
                both = len(a) + len(b) - len(np.union1d(a, b))
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays(
                [batch.column("class"), batch.column("hub"), pa.array(linked, pa.bool_())], ["class", "hub", "linked"])
    return run


def _block_links(percent: int):
    """Link the classes of one block outside the hub's component with those of another block."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        classes, components = table["class"].to_numpy(), table["component"].to_numpy()
        lists = table["shingles"].combine_chunks()
        ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        sizes = np.diff(ends)
        outside = table["outside"].to_numpy(zero_copy_only=False)
        members = np.flatnonzero(~outside)
        flat = np.concatenate([values[ends[m]:ends[m + 1]] for m in members] or [values[:0]])
        starts = np.concatenate([[0], np.cumsum(sizes[members])])
        left, right = [], []
        for row in np.flatnonzero(outside):
            own = values[ends[row]:ends[row + 1]]
            at = np.minimum(np.searchsorted(own, flat), len(own) - 1)
            both = np.diff(W.running(own[at] == flat)[starts])
            found = ((100 * both >= percent * (sizes[row] + sizes[members] - both))
                     & (components[members] != components[row]))
            # One link to each other component is enough to connect them.
            _, first = np.unique(components[members][found], return_index=True)
            right.append(classes[members][found][first])
            left.append(np.full(len(first), classes[row]))
        return pa.table({"a": np.concatenate(left or [classes[:0]]), "b": np.concatenate(right or [classes[:0]])})
    return run


def _signature_matches(table: pa.Table) -> pa.Table:
    """The classes of two blocks that agree in MATCHES coordinates with one of another component."""
    table = table.combine_chunks()
    components = table["component"].to_numpy()
    signatures = table["signature"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
    outside = table["outside"].to_numpy(zero_copy_only=False)
    members, matched = np.flatnonzero(~outside), np.zeros(len(outside), bool)
    for row in np.flatnonzero(outside):
        found = (((signatures[members] == signatures[row]).sum(axis=1) >= MATCHES)
                 & (components[members] != components[row]))
        matched[members[found]] = True
        matched[row] = found.any()
    return table.select(["hub", "class"]).filter(pa.array(matched))


def _in_blocks(members: DataFrame, most: int) -> DataFrame:
    """Pair blocks of the classes outside a hub's component with blocks of all its classes.

    `members` has hub, class, component and size; a block holds about `most` in
    size. Returns rows (hub, x, y, class, component, outside).
    """
    of_hub = members.where("class = hub").select("hub", F.col("component").alias("hub_component")).distinct()
    members = members.join(of_hub, "hub").withColumn("outside", F.expr("component != hub_component"))
    blocks = (members.groupBy("hub").agg(
        F.ceil(F.sum("size") / most).cast("int").alias("member_blocks"),
        F.ceil(F.sum(F.when(F.col("outside"), F.col("size"))) / most).cast("int").alias("outside_blocks"))
        .where("outside_blocks > 0"))
    open_hubs = members.join(blocks, "hub")
    own = lambda n: F.pmod(F.xxhash64("class"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    rows = (open_hubs.where("outside").withColumn("x", own("outside_blocks")).withColumn("y", every("member_blocks"))
            .unionByName(open_hubs.withColumn("outside", F.lit(False))
                         .withColumn("y", own("member_blocks")).withColumn("x", every("outside_blocks"))))
    return rows.select("hub", "x", "y", "class", "component", "outside")


def _remaining_links(docs: DataFrame, pairs: DataFrame, labels: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between classes of one hub that the hub itself did not connect."""
    members = saved(pairs.select("hub", "class").union(pairs.select("hub", F.col("hub")).distinct())
                    .join(labels.withColumnRenamed("node", "class"), "class", "left")
                    .withColumn("component", F.coalesce("component", "class")), "hub-members")
    signatures = classes.select("class", "signature")
    found = saved(_in_blocks(members.withColumn("size", F.lit(1)), BLOCK_SIGNATURES).join(signatures, "class")
                  .groupBy("hub", "x", "y").applyInArrow(_signature_matches, "hub long, class long"), "matched")
    # The hub stays, as its component tells which classes are outside.
    matched = found.union(found.select("hub", F.col("hub"))).distinct()
    sets = _class_sets(docs, matched.select("class"), size)
    sized = members.join(matched, ["hub", "class"]).join(sets.select("class", F.size("shingles").alias("size")), "class")
    return (_in_blocks(sized, BLOCK_SHINGLES).join(sets, "class")
            .groupBy("hub", "x", "y").applyInArrow(_block_links(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The component of every document whose shingle sets overlap by `percent` or more.

    Needs doc_id (whole numbers) and text; other columns are ignored. Returns
    doc_id, n_shingles, component_id (the smallest doc_id that links reach) and
    kept (whether it is the document's own). Words are split at ASCII white
    space with A-Z in lower case. A text with fewer than `size` words is one
    shingle; one without words (null, empty, blank) has none and links with
    nothing. Rows that share a doc_id are one document, which links with all
    that any of them does. An empty table gives no rows.
    """
    signed = saved(docs.select("doc_id", "text").mapInArrow(
        _signed(size), "doc_id long, n_shingles long, key1 long, key2 long, signature array<int>"), "signatures")
    key = ["n_shingles", "key1", "key2"]
    classes = saved(signed.where("n_shingles > 0").groupBy(*key)
                    .agg(F.min("doc_id").alias("class"), F.min_by("signature", "doc_id").alias("signature")), "classes")
    postings = saved(_postings(classes), "postings")
    hubs = postings.groupBy("value").agg(F.max(F.struct("shared", -F.col("class"))).alias("top"))
    pairs = saved(postings.join(hubs, "value").select("class", (-F.col("top.col2")).alias("hub"), F.col("top.shared").alias("hub_shared"))
                  .where("class != hub").distinct(), "pairs")
    alike = F.aggregate(F.zip_with("signature", "hub_signature", lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, x: n + x)
    foremost = saved(
        pairs.groupBy("class").agg(F.max_by("hub", F.struct("hub_shared", -F.col("hub"))).alias("hub"))
        .join(classes.select("class", "signature"), "class")
        .join(classes.select(F.col("class").alias("hub"), F.col("signature").alias("hub_signature")), "hub")
        .where(alike >= MATCHES).select("class", "hub"), "candidates")
    sets = _class_sets(docs, foremost.select("class").union(foremost.select("hub")), size)
    both = (foremost.join(sets, "class")
            .join(sets.select(F.col("class").alias("hub"), F.col("shingles").alias("hub_shingles")), "hub"))
    links = saved(both.mapInArrow(_compared(percent), "class long, hub long, linked boolean")
                  .where("linked").select(F.col("class").alias("a"), F.col("hub").alias("b")), "links")
    first = saved(connected_components(links), "components")
    more = saved(_remaining_links(docs, pairs, first, classes, size, percent), "links")
    labels = connected_components(links.union(more)).withColumnsRenamed({"node": "class", "component": "least"})
    named = saved(classes.drop("signature").join(labels, "class", "left")
                  .select(*key, F.coalesce("least", "class").alias("component_id")), "class-components")
    return (signed.drop("signature").join(named, key, "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of `documents` on two-word shingles."""
    return near_duplicates(read_input(spark, data_dir, "documents"), size=2)
