"""Mix the sources of a corpus to target weights, in DataFrame operations alone.

1. Sources get shares of all words by weight. A share stops at MOST_PASSES
   times its source, and the excess goes to the others by weight.
2. A source is cut into blocks of about BLOCK_DOCUMENTS documents by a hash of
   their ids. Its share takes whole passes over all blocks, then blocks in a
   random order, and from the last block the documents that fill the rest.
3. The blocks that each source contributes are its quota. A splitting tree
   divides the quotas among the output shards: at every node a random half of
   the blocks goes to either side, so that the numbers per source follow the
   multivariate hypergeometric distribution and add up exactly.
4. Each shard shuffles its own documents.

All random choices are hashes of ids and a seed, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.llm.scratch import saved
from pedalflow.llm.words import WORD
from pedalflow.storage import read_input

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)

MOST_PASSES = 3
BLOCK_DOCUMENTS = 1000

#: Groups of blocks per source that the splitting tree moves as one, which bounds its input.
QUOTA_UNITS = 4096

#: Halvings from the root to the shards.
DEPTH = 3

SEED = 20


def _source_targets(sized: DataFrame) -> DataFrame:
    """Words each source contributes: rows (of_source, source_size, target, blocks)."""
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    ranked = sums.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighted = ranked.withColumns({
        "weight": F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("rank") % len(WEIGHTS) + 1).cast("int")),
        "most": MOST_PASSES * F.col("source_size")})
    # Sources reach their limit in the order of limit to weight. The level is what
    # one unit of weight receives once those below it have stopped at theirs.
    order = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("source_size").over(Window.partitionBy())
    levels = weighted.withColumn("level", (everything - before) / rest)
    return levels.select(
        F.col("source").alias("of_source"), "source_size",
        F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(Window.partitionBy())).alias("target"),
        F.ceil(F.col("n") / BLOCK_DOCUMENTS).alias("blocks"))


def _with_block(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the source's figures and the block of each document."""
    return (rows.join(sources, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
            .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(SEED)), "blocks")))


def _block_takes(placed: DataFrame) -> DataFrame:
    """Of each block: whole passes, whether one more pass takes it all, and the words still to fill from it."""
    sums = placed.groupBy("source", "block").agg(
        F.sum("size").alias("words"), F.first("target").alias("target"), F.first("source_size").alias("source_size"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    drawn = Window.partitionBy("source").orderBy(F.xxhash64("source", "block", F.lit(SEED + 1)), "block")
    upto = F.sum("words").over(drawn)
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    return (sums.withColumn("passes", passes.cast("int"))
            .withColumns({"upto": upto, "rest": rest})
            .select("source", "block", "passes", (F.col("upto") <= F.col("rest")).alias("whole"),
                    F.when((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("words") < F.col("rest")),
                           F.col("rest") - F.col("upto") + F.col("words")).alias("to_fill")))


def _fillers(placed: DataFrame, takes: DataFrame) -> DataFrame:
    """The documents, largest first, that fill the rest of a source's share from its last block."""
    last = takes.where("to_fill is not null").select(
        F.col("source").alias("of_source"), F.col("block").alias("of_block"), "to_fill")
    members = (placed.where("size > 0").join(last, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("block") == F.col("of_block")))
               .groupBy("of_source", "of_block", "to_fill")
               .agg(F.sort_array(F.collect_list(F.struct("size", "doc_id")), asc=False).alias("d")))
    # The smallest document is also taken when that comes nearer than leaving it.
    fits = "element_at(d, i).size <= if(i = size(d), 2, 1) * s.left"
    return members.select(F.explode(F.expr(f"""
        aggregate(sequence(1, size(d)), named_struct('left', to_fill, 'taken', cast(array() as array<bigint>)),
            (s, i) -> if({fits}, named_struct('left', s.left - element_at(d, i).size,
                'taken', array_append(s.taken, cast(element_at(d, i).doc_id as bigint))), s)).taken""")).alias("filler")).distinct()


def _shards(takes: DataFrame) -> DataFrame:
    """Split the quotas: rows (of_source, unit, shards), with one shard for each pass over the unit."""
    units = (takes.select("source", F.pmod("block", F.lit(QUOTA_UNITS)).alias("unit"), "passes").distinct()
             .withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("passes")))).withColumn("node", F.lit(0)))
    for level in range(DEPTH):
        at = Window.partitionBy("node")
        place = F.row_number().over(at.orderBy(F.xxhash64("source", "unit", "pass", F.lit(SEED + 2 + level)), "source", "unit", "pass"))
        units = units.withColumns({"place": place, "half": F.count("*").over(at) / 2}).withColumn(
            "node", 2 * F.col("node") + (F.col("place") > F.col("half")).cast("int"))
    return units.groupBy(F.col("source").alias("of_source"), "unit").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pass", "node"))), lambda x: x["node"]).alias("shards"))


def document_size(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _with_takes(rows: DataFrame, sized: DataFrame) -> DataFrame:
    """Add source_size, target and `copies`, an array with the shard of each copy in the mix, to `rows`.

    `sized` has doc_id, source and size of all documents, `rows` at least the first two.
    """
    sources = saved(_source_targets(sized), "mixing-targets")
    placed = _with_block(sized, sources)
    takes = saved(_block_takes(placed), "mixing-blocks")
    fillers = saved(_fillers(placed, takes), "mixing-fillers")
    blocks = saved(
        takes.withColumn("unit", F.pmod("block", F.lit(QUOTA_UNITS))).alias("t")
        .join(_shards(takes).alias("s"), F.expr("t.source <=> s.of_source and t.unit = s.unit"))
        .select("of_source", F.col("block").alias("of_block"), "passes", "whole", "shards"), "mixing-shards")
    copies = F.col("passes") + (F.col("whole") | F.col("filler").isNotNull()).cast("int")
    return (_with_block(rows, sources)
            .join(blocks, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("block") == F.col("of_block")))
            .join(fillers, F.col("doc_id") == F.col("filler"), "left")
            .withColumn("copies", F.slice("shards", F.lit(1), copies)))


def mix_report(docs: DataFrame) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target (its source's) and taken.

    Needs doc_id, text and source; other columns are ignored. Documents are
    taken whole, each at most MOST_PASSES times. Null is a source of its own,
    after all others. Documents without words have size 0 and add nothing. Each
    of several rows with one doc_id is counted. An empty table gives no rows.
    """
    sized = saved(docs.select("doc_id", "source", document_size(F.col("text")).alias("size")), "mixing-sizes")
    return _with_takes(sized, sized).select(
        "doc_id", "size", "source_size", "target", (F.size("copies") * F.col("size")).alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """The documents of the mix with all their columns, once for each copy, shuffled within output shards.

    Treats odd rows as `mix_report` does.
    """
    sized = saved(docs.select("doc_id", "source", document_size(F.col("text")).alias("size")), "mixing-sizes")
    rows = docs.select("doc_id", "source", F.struct("*").alias("document"))
    copies = _with_takes(rows, sized).select("document", F.posexplode("copies").alias("copy", "shard"))
    place = F.xxhash64("document.doc_id", "copy", F.lit(SEED))
    return (copies.withColumn("place", place).withColumn("part", F.pmod("place", F.lit(64)))
            .repartition("shard", "part").sortWithinPartitions("shard", "part", "place").select("document.*"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all `documents`."""
    return mix_report(read_input(spark, data_dir, "documents"))
