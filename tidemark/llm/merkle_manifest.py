"""A manifest of a table as a Merkle tree, with a proof for every row.

Rows are leaves, in key order within their group. Every ``width`` consecutive nodes become one
parent until one node is left, the root of the group; the roots of all groups, in order, do the
same and give the root of the table. An aligned block of leaves keeps each of its levels as one
long string of hex digests: a run of fixed width cut out of it is hashed into a parent, and the
parts of that run on either side of a node are its siblings. What is left of each block is a leaf
of the next, much smaller tree, so no task ever holds more than a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.text import column
from tidemark.session import checkpoint

WIDTH = 3
BLOCK_LEVELS = 6
HEX = 64  # characters of a digest
PATH = "array<struct<before:string,after:string>>"


def digest_of(*values: Column) -> Column:
    """SHA-256, in hex, of the values' texts: ``-`` for null, else byte count, colon and text."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that ``leaf`` leads to with its ``siblings``, level by level."""
    return F.aggregate(siblings, leaf, lambda node, side: F.sha2(
        F.concat(side["before"], node, side["after"]).cast("binary"), 256))


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` (grp, ...) with their place ``pos`` in their group and its number of rows ``total``.

    Rows are sorted across the cluster; a group may span any number of partitions. What is
    joined back is one row for each partition and group in it.
    """
    ranges = [F.col(c).asc_nulls_first() for c in ("grp", *order)]
    kept = checkpoint(rows.repartitionByRange(*ranges).sortWithinPartitions(*ranges)
                      .withColumn("row_no", F.monotonically_increasing_id())
                      .withColumn("part", F.spark_partition_id()))
    runs = kept.groupBy("part", "grp").agg(F.min("row_no").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("grp")
    earlier = F.sum("n").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(F.col("part").alias("_part"), F.col("grp").alias("_grp"), F.sum("n").over(group).alias("total"),
                       (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"))
    same = (F.col("part") == F.col("_part")) & F.col("grp").eqNullSafe(F.col("_grp"))
    return kept.join(runs, same).withColumn("pos", F.col("row_no") + F.col("shift")).drop(
        "_part", "_grp", "part", "row_no", "shift")


def _parents(level: Column, width: int) -> Column:
    """The next level: a digest for every run of ``width`` nodes, the last one maybe shorter."""
    run = HEX * width
    runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / run).cast("int"))
    digests = F.transform(runs, lambda i: F.sha2(F.substring(level, i * run + 1, F.lit(run)), 256))
    return F.array_join(digests, "").cast("binary")


def _blocks(nodes: DataFrame, width: int, depth: int) -> DataFrame:
    """(grp, total, block, leaves, levels): up to ``width ** depth`` neighbours of a group.

    A group of several blocks climbs the same number of levels in each; a group that fits in
    one block stops at its root.
    """
    size = width**depth
    blocks = nodes.groupBy("grp", "total", F.floor(F.col("pos") / size).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("pos", "digest", "row"))).alias("leaves"))
    leaves = F.array_join(F.transform("leaves", lambda x: x["digest"]), "").cast("binary")

    def climb(levels: Column, _: Column) -> Column:
        last = F.element_at(levels, -1)
        more = (F.octet_length(last) > HEX) | (F.col("total") > size)
        return F.when(more, F.concat(levels, F.array(_parents(last, width)))).otherwise(levels)

    levels = F.aggregate(F.sequence(F.lit(1), F.lit(depth)), F.array(leaves), climb)
    return checkpoint(blocks.withColumn("levels", levels))


def _tops(blocks: DataFrame, size: int) -> DataFrame:
    """What is left of each block, as nodes of the next tree."""
    return blocks.select("grp", F.ceil(F.col("total") / size).alias("total"), F.col("block").alias("pos"),
                         F.element_at("levels", -1).cast("string").alias("digest"), F.lit(0).alias("row"))


def _leaves(blocks: DataFrame, above: DataFrame, width: int, depth: int) -> DataFrame:
    """The nodes that went into ``blocks``, with their path: the siblings within the block,
    then those ``above`` it. Columns that ``above`` has besides are kept."""
    extra = [c for c in above.columns if c not in ("grp", "pos", "path")]
    above = above.select(F.col("grp").alias("_grp"), F.col("pos").alias("_pos"), F.col("path").alias("_path"), *extra)
    joined = blocks.join(above, (F.col("block") == F.col("_pos")) & F.col("grp").eqNullSafe(F.col("_grp")))
    size, powers = width**depth, F.array(*(F.lit(width**k) for k in range(depth + 1)))

    def sides(level: Column, height: Column) -> Column:
        own = F.floor(F.pmod(F.col("leaf.pos"), F.lit(size)) / F.element_at(powers, height + 1)).cast("int")
        start = own - own % width
        return F.struct(
            F.substring(level, start * HEX + 1, (own - start) * HEX).cast("string").alias("before"),
            F.substring(level, (own + 1) * HEX + 1, (start + width - 1 - own) * HEX).cast("string").alias("after"))

    flat = joined.select("grp", "levels", "_path", *extra, F.explode("leaves").alias("leaf"))
    below_top = F.slice("levels", F.lit(1), F.size("levels") - 1)
    return flat.select("grp", "leaf.pos", "leaf.digest", "leaf.row", *extra,
                       F.concat(F.transform(below_top, sides), "_path").alias("path"))


def _climb(nodes: DataFrame, width: int, depth: int) -> DataFrame:
    """``nodes`` with their ``path`` to the ``top`` of their group."""
    tops = _tops(blocks := _blocks(nodes, width, depth), width**depth)
    return _leaves(blocks, _above(tops, width, depth), width, depth)


def _above(tops: DataFrame, width: int, depth: int) -> DataFrame:
    """Path and top of each node of the next tree; one node is its own top."""
    if tops.where("total > 1").isEmpty():
        return tops.select("grp", "pos", F.array().cast(PATH).alias("path"), F.col("digest").alias("top"))
    return _climb(tops, width, depth).select("grp", "pos", "path", "top")


def build_manifest(df: DataFrame, leaf: Column, key: str = "doc_id", group: str = "source",
                   keep: dict[str, Column] | None = None, width: int = WIDTH,
                   block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """(key, group, leaf, subroot, root, siblings) of every row of ``df``, and what ``keep`` names.

    ``leaf`` is a digest in hex (see :func:`digest_of`). Leaves ascend by key within their
    group, groups by their value as bytes, a missing one first; rows that share a key are ordered
    by leaf, so the tree does not depend on the order of the input. ``siblings`` holds, for
    each level up to the root, the digests before and after the row's node, and ``fold`` takes a
    leaf and its siblings to the root. A single leaf is the root itself, without siblings. Short
    values that ``keep`` computes from a row travel with its leaf; other columns are left out.
    """
    keep = {key: column(key), group: column(group)} | (keep or {})
    rows = df.select(column(group).alias("grp"), column(key).alias("key"), leaf.alias("digest"),
                     F.struct(*(value.alias(name) for name, value in keep.items())).alias("row"))
    blocks = _blocks(numbered(checkpoint(rows), "key", "digest"), width, block_levels)
    above = _above(_tops(blocks, width**block_levels), width, block_levels)

    subroots = above.where("pos = 0").select(F.lit(0).alias("grp"), F.col("grp").alias("row"), F.col("top").alias("digest"))
    roots = _climb(numbered(subroots, "row"), width, block_levels).select(
        F.col("row").alias("_of"), F.col("path").alias("_on"), F.col("top").alias("root"))
    above = above.join(roots, F.col("grp").eqNullSafe(F.col("_of"))).select(
        "grp", "pos", F.concat("path", "_on").alias("path"), F.col("top").alias("subroot"), "root")
    return _leaves(blocks, above, width, block_levels).select(
        *(F.col("row")[name].alias(name) for name in keep), F.col("digest").alias("leaf"), "subroot", "root", F.col("path").alias("siblings"))
