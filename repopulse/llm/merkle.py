"""Merkle manifest of a dataset: one digest that pins every row, and proofs that climb to it.

The rows of each group (a source, say) are the leaves of one tree, and the groups' top digests are
the leaves of another, whose top pins the whole dataset.  Every node covers up to sixteen
consecutive nodes below it.  Nodes are stored as rows with their children's digests and a link to
their parent, so a recursive query can climb from the leaves to the top.  At every step it appends
the siblings that a proof needs, and folds in the digest that the row has now: a row is unchanged
if its climb ends at the stored top.

Leaves under one node share all siblings above it, so they climb together, as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.operators.ranking import number_rows
from repopulse.session import cut_lineage

FAN_OUT = 16
BROADCAST_NODES = 100_000  # at most 60 MB; larger manifests join their nodes by shuffling
GROUPS = 0  # the tree over all groups; the groups' own trees are numbered from 1
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"
BYTES = 32  # of a digest; ``children`` holds those of a node one after another
NODE_SCHEMA = ("tree long, level int, run long, nodes long, children binary, digest binary, "
               "up_tree long, up_level int, up_run long, place int")

#: The children of a node before and after the one at ``place`` (from 0), and the node's digest with
#: ``digest`` in that place.  Digests are hashed as hexadecimal text.
_LEFT = f"substring(n.children, 1, {BYTES} * {{place}})"
_RIGHT = f"substring(n.children, {BYTES} * ({{place}} + 1) + 1)"
_FOLD = f"unhex(sha2(lower(hex(concat({_LEFT}, {{digest}}, {_RIGHT}))), 256))"

CLIMB = f"""
WITH RECURSIVE climb AS (
  SELECT transform(rows, r -> r.row_id) AS row_ids, children AS leaves, up_tree, up_level, up_run, place, digest,
         CAST(NULL AS BINARY) AS subroot, CAST('' AS BINARY) AS siblings,
         transform(rows, (r, i) -> if(nodes = 1 AND size(rows) = 1, r.found, {_FOLD.format(place="i", digest="r.found")}))
           AS folded
  FROM {{blocks}} n
  UNION ALL
  SELECT c.row_ids, c.leaves, n.up_tree, n.up_level, n.up_run, n.place, n.digest,
         coalesce(c.subroot, if(n.tree = {GROUPS}, c.digest, NULL)),
         concat(c.siblings, {_LEFT.format(place="c.place")}, {_RIGHT.format(place="c.place")}),
         transform(c.folded, f -> {_FOLD.format(place="c.place", digest="f")})
  FROM climb c JOIN {{nodes}} n ON n.tree = c.up_tree AND n.level = c.up_level AND n.run = c.up_run
)
SELECT row_ids, leaves, folded, siblings, coalesce(subroot, digest) AS subroot, digest AS root
FROM climb WHERE up_tree IS NULL
"""


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values in order, each as its length in bytes, a colon and its text; null as a dash."""
    texts = [v.cast("string") for v in values]
    return F.unhex(F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def as_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _nodes_above(below: DataFrame, level: int, groups: int, *more: Column) -> DataFrame:
    """Nodes over ``below`` (tree, position, nodes, digest), where ``nodes`` counts those of the tree.

    A group's top node hangs in the tree over all groups, if there is more than one.
    """
    children = F.array_sort(F.collect_list(F.struct("position", "digest", *more)))
    top, over = F.col("nodes") == 1, (F.col("nodes") == 1) & (F.col("tree") != GROUPS) & F.lit(groups > 1)
    at = F.when(over, F.col("tree") - 1).when(~top, F.col("run"))
    return (below.groupBy("tree", F.floor(F.col("position") / FAN_OUT).alias("run"),
                          F.ceil(F.col("nodes") / FAN_OUT).alias("nodes"))
            .agg(children.alias("below"))
            .withColumn("children", F.unhex(F.array_join(F.transform("below", lambda c: F.hex(c["digest"])), "")))
            .withColumn("digest", F.unhex(F.sha2(as_text(F.col("children")), 256)))
            .withColumns({"level": F.lit(level), "up_tree": F.when(over, GROUPS).when(~top, F.col("tree")).cast("long"),
                          "up_level": F.when(over, 1).when(~top, level + 1).cast("int"),
                          "up_run": F.floor(at / FAN_OUT), "place": (at % FAN_OUT).cast("int")}))


def _store_nodes(below: DataFrame, largest: int, level: int, groups: int, path: str) -> None:
    """Store the nodes above ``below`` in one folder a level; ``largest`` is the most nodes a tree has there."""
    columns = [c.split()[0] for c in NODE_SCHEMA.split(", ")]
    while largest > 1:
        folder = f"{path}/level={level}"
        _nodes_above(below.where("nodes > 1"), level, groups).select(columns).write.parquet(folder)
        below = below.sparkSession.read.parquet(folder).withColumnRenamed("run", "position")
        largest, level = -(-largest // FAN_OUT), level + 1


def build_manifest(rows: DataFrame, path: str) -> None:
    """Store the manifest of ``rows`` (group, row_id, leaf, found) in new folders below ``path``.

    ``leaf`` is the digest to pin and ``found`` the one to verify later; pass the same column twice
    for a plain manifest.  Groups are in ascending order, and so are the rows of each by row_id, ties
    by leaf; missing values come first and are values like any other.  No group is gathered: rows are
    numbered over range partitions, and each level needs one grouping by sixteen.
    """
    spark = rows.sparkSession
    groups = cut_lineage(number_rows(rows.groupBy("group").agg(F.count("*").alias("nodes")).withColumn("all", F.lit(0)),
                                     "all", [F.col("group").asc_nulls_first()], "tree"))
    count, largest = groups.agg(F.count("*"), F.coalesce(F.max("nodes"), F.lit(0))).first()
    own = groups.select(F.col("group").alias("of"), "tree", "nodes")
    leaves = number_rows(rows.join(own, F.col("group").eqNullSafe(F.col("of"))).drop("group", "of"), "tree",
                         [F.col("row_id").asc_nulls_first(), F.col("leaf").asc()], "position")
    leaves = leaves.withColumn("position", F.col("position") - 1).withColumnRenamed("leaf", "digest")
    alone = (F.col("nodes") == 1) & (F.size("below") == 1)
    (_nodes_above(leaves, 1, count, "row_id", "found")
     .withColumn("digest", F.when(alone, F.col("children")).otherwise(F.col("digest")))
     .withColumn("rows", F.transform("below", lambda r: F.struct(r["row_id"].alias("row_id"), r["found"].alias("found"))))
     .drop("below").write.parquet(f"{path}/blocks"))
    blocks = spark.read.parquet(f"{path}/blocks").withColumnRenamed("run", "position")
    spark.createDataFrame([], NODE_SCHEMA).write.parquet(f"{path}/nodes/level=0")  # for a dataset of one block
    _store_nodes(blocks, -(-largest // FAN_OUT), 2, count, f"{path}/nodes/of=rows")
    tops = read_nodes(spark, path).unionByName(blocks.withColumnRenamed("position", "run"), True).where("nodes = 1")
    tops = tops.select(F.lit(GROUPS).cast("long").alias("tree"), (F.col("tree") - 1).alias("position"),
                       F.lit(count).cast("long").alias("nodes"), "digest")
    _store_nodes(tops, count, 1, count, f"{path}/nodes/of=groups")


def read_nodes(spark: SparkSession, path: str) -> DataFrame:
    """All nodes of a stored manifest but those right above the rows."""
    return spark.read.schema(NODE_SCHEMA).option("recursiveFileLookup", True).parquet(f"{path}/nodes")


def climb_to_root(spark: SparkSession, path: str) -> DataFrame:
    """What every row of a stored manifest finds at the top.

    Columns: row_id, leaf, subroot (top of the row's group), root, proof (all sibling digests on the
    way, from left to right and bottom to top) and folded_root, which equals root if ``found`` was
    the pinned digest.  Rows that occur more than once have a proof each.
    """
    nodes = read_nodes(spark, path)
    if nodes.count() <= BROADCAST_NODES:
        nodes = F.broadcast(nodes)
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")  # the climb has as many rows as the manifest, whatever its size
    try:
        tops = cut_lineage(spark.sql(CLIMB, blocks=spark.read.parquet(f"{path}/blocks"), nodes=nodes))
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    each = tops.select("*", F.posexplode(F.arrays_zip("row_ids", "folded")).alias("at", "one"))
    piece = lambda first, *length: F.substring("leaves", first, *length)
    leaf = piece(BYTES * F.col("at") + 1, F.lit(BYTES))
    own = F.concat(piece(F.lit(1), BYTES * F.col("at")), piece(BYTES * (F.col("at") + 1) + 1, F.length("leaves")))
    return each.select("one.row_ids", *[as_text(value).alias(name) for name, value in {
        "leaf": leaf, "subroot": F.col("subroot"), "root": F.col("root"), "proof": F.concat(own, "siblings"),
        "folded_root": F.col("one.folded")}.items()]).withColumnRenamed("row_ids", "row_id")
