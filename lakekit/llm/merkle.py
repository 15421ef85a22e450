"""Merkle trees over datasets, with a proof for every row, by butterfly exchange.

Every row is a leaf. Per group, rows in order form a tree: each run of ``fanout`` consecutive nodes becomes their
hash until one node is left. The groups' roots form one more tree above them.

Rows are dealt into aligned blocks of a fixed number of leaves, each hashed in one task. Then the blocks exchange
roots round by round, like a butterfly network: in round ``r``, blocks whose numbers differ only in digit ``r``
(base ``fanout``) meet, and all of them hash the common ancestor. After the last round each block knows the root
and the siblings on its way there, so nothing has to be handed down again. The exchange moves one small row per
block and round, however many leaves there are.

A proof is a list of steps from the leaf to the root, each with the digests ``before`` and ``after`` the node in
its run, joined. :func:`fold` recomputes the root from a leaf and its proof.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from lakekit.sources.sinks import stored

_PROOF = "array<struct<before: string, after: string>>"


def digest_of(*values: Column) -> Column:
    """SHA-256 (lowercase hex) of a row's values: ``-`` for a null, else its length in bytes, ``:`` and itself."""
    piece = lambda v: F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
    return F.sha2(F.concat(*[piece(v.cast("string")) for v in values]), 256)


def fold(leaf: str, proof: str) -> Column:
    """The root that a leaf leads to by its proof."""
    return F.aggregate(proof, F.col(leaf), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: str) -> Column:
    """All digests of a proof, joined from the leaf's level to the root's."""
    return F.concat_ws("", F.transform(proof, lambda step: F.concat(step["before"], step["after"])))


def levels_above(nodes: int, fanout: int) -> int:
    """Levels until a single node is left."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // fanout), levels + 1
    return levels


def _climb(nodes: list[str], levels: int, fanout: int) -> tuple[str, list[tuple[list[str], list[str]]]]:
    """The root of consecutive nodes, and for every level what stands before and after each leaf's ancestor."""
    steps, leaves, width = [], len(nodes), 1
    for _ in range(levels):
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        before = ["".join(run[:k]) for run in runs for k in range(len(run))]
        after = ["".join(run[k + 1 :]) for run in runs for k in range(len(run))]
        steps.append(([before[i // width] for i in range(leaves)], [after[i // width] for i in range(leaves)]))
        nodes = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
        width *= fanout
    return nodes[0], steps


def _as_proofs(steps: list[tuple[list[str], list[str]]], leaves: int) -> pa.Array:
    before, after = ([step[side][i] for i in range(leaves) for step in steps] for side in (0, 1))
    pairs = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], names=["before", "after"])
    return pa.ListArray.from_arrays(pa.array(range(0, len(steps) * leaves + 1, len(steps)) if steps else [0] * (leaves + 1), pa.int32()), pairs)


def _positions(rows: DataFrame) -> DataFrame:
    """Adds ``_at``, the place from 0 of each row in its ``_group``, ordered by ``_order`` and ``_leaf``.

    Rows are range-partitioned, so that a large group spreads over many tasks, and numbered within each part;
    then the group's rows in earlier parts are added.
    """
    ranged = stored(rows, "leaves").repartitionByRange("_group", "_order", "_leaf")
    parts = stored(ranged.withColumn("_part", F.spark_partition_id()), "ordered-leaves")
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.groupBy("_group", "_part").agg(F.count(F.lit(1)).alias("_rows")).select(
        F.col("_group").alias("_in"), F.col("_part").alias("_of"), F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_group", "_part").orderBy("_order", "_leaf")) - 1
    same = F.col("_group").eqNullSafe(F.col("_in")) & (F.col("_part") == F.col("_of"))
    return parts.withColumn("_within", within).join(before, same).select(
        *rows.columns, (F.col("_before") + F.col("_within")).alias("_at"))


def _exchange(roots: DataFrame, rounds: int, fanout: int) -> DataFrame:
    """Root and proof of every block: ``_group``, ``_block``, ``_top``, ``_upper``.

    ``roots`` has ``_group``, ``_block`` and ``_node``. Every group is filled up with empty blocks to a power of
    ``fanout``, so that each block has a partner that knows the neighbouring subtree, even at a ragged end.
    """
    counts = roots.groupBy("_group").agg(F.count(F.lit(1)).alias("_blocks"))
    needed = F.lit(0)
    for r in range(rounds):
        needed = needed + (F.col("_blocks") > fanout**r).cast("int")
    slots = counts.withColumn("_rounds", needed).select(
        "_group", "_rounds", F.explode(F.sequence(F.lit(0), F.pow(F.lit(fanout), "_rounds").cast("long") - 1)).alias("_block"))
    filled = roots.select(F.col("_group").alias("_in"), F.col("_block").alias("_of"), "_node")
    same = F.col("_group").eqNullSafe(F.col("_in")) & (F.col("_block") == F.col("_of"))
    state = slots.join(filled, same, "left").select(
        "_group", "_rounds", "_block", "_node", F.array().cast(_PROOF).alias("_upper"))
    for r in range(rounds):
        step = fanout**r
        partners = Window.partitionBy("_group", F.floor(F.col("_block") / (step * fanout)), F.col("_block") % step)
        met = F.array_sort(F.collect_list(F.when(F.col("_node").isNotNull(), F.struct("_block", "_node"))).over(partners))
        state = state.withColumn("_met", met)
        joined = lambda keep: F.concat_ws("", F.transform(F.filter("_met", keep), lambda m: m["_node"]))
        proof = F.struct(joined(lambda m: m["_block"] < F.col("_block")).alias("before"),
                         joined(lambda m: m["_block"] > F.col("_block")).alias("after"))
        takes_part = F.col("_rounds") > r
        state = state.select(
            "_group", "_rounds", "_block",
            F.when(~takes_part, F.col("_node")).when(F.size("_met") > 0, F.sha2(joined(lambda m: F.lit(True)), 256)).alias("_node"),
            F.when(takes_part, F.concat("_upper", F.array(proof))).otherwise(F.col("_upper")).alias("_upper"))
    return state.select(F.col("_group").alias("_in"), F.col("_block").alias("_of"), F.col("_node").alias("_top"), "_upper")


def _trees(rows: DataFrame, fanout: int, block_levels: int) -> tuple[DataFrame, DataFrame]:
    """The trees of all groups of rows with ``_group``, ``_order`` and ``_leaf``.

    Returns the rows with ``_top``, the root of their group, and ``_proof``; and a table of ``_group`` and ``_top``.
    """
    size = fanout**block_levels
    placed = _positions(rows).withColumn("_block", F.floor(F.col("_at") / size))
    leaves = placed.groupBy("_group").agg(F.count(F.lit(1)).alias("_leaves")).select(F.col("_group").alias("_in"), "_leaves")
    placed = stored(placed.join(leaves, F.col("_group").eqNullSafe(F.col("_in"))).drop("_in"), "placed-leaves")
    blocks = placed.groupBy("_group", "_block")

    def climbed(table: pa.Table) -> tuple[pa.Table, str, list]:
        table = table.sort_by("_at")
        levels = min(block_levels, levels_above(table.column("_leaves")[0].as_py(), fanout))
        return table, *_climb(table.column("_leaf").to_pylist(), levels, fanout)

    def root(table: pa.Table) -> pa.Table:
        table, node, _ = climbed(table)
        return table.slice(0, 1).select(["_group", "_block"]).append_column("_node", pa.array([node], pa.string()))

    kept = StructType([f for f in placed.schema if f.name not in ("_at", "_leaves")])
    with_lower = StructType([*kept, StructField("_lower", placed.select(F.array().cast(_PROOF)).schema[0].dataType)])
    arrow = to_arrow_schema(with_lower)

    def prove(table: pa.Table) -> pa.Table:
        table, _, steps = climbed(table)
        return table.select(kept.names).append_column("_lower", _as_proofs(steps, table.num_rows)).cast(arrow)

    group_type = placed.schema["_group"].dataType.simpleString()
    roots = blocks.applyInArrow(root, f"_group {group_type}, _block long, _node string")
    last = placed.agg(F.max("_block")).first()[0] or 0
    uppers = stored(_exchange(roots, levels_above(last + 1, fanout), fanout), "upper-proofs")
    same = F.col("_group").eqNullSafe(F.col("_in")) & (F.col("_block") == F.col("_of"))
    proven = blocks.applyInArrow(prove, with_lower).join(uppers, same).select(
        *rows.columns, "_top", F.concat("_lower", "_upper").alias("_proof"))
    return proven, uppers.where("_of = 0").select(F.col("_in").alias("_group"), "_top")


def with_proofs(rows: DataFrame, group: str, order: str, leaf: str, fanout: int = 3, block_levels: int = 8) -> DataFrame:
    """``rows`` with ``subroot``, the root of their group's tree, ``root``, that of all groups, and ``proof``.

    Rows of a group ascend by ``order``, nulls first, equal ones by ``leaf`` (a digest in hex); groups ascend by
    their value, a null group first. A group of one row has its leaf as subroot, and a single group's subroot is the
    root. A block has ``fanout ** block_levels`` leaves. Columns of ``rows`` named like the three results are
    replaced. An empty table gives no rows.
    """
    own = F.struct(*[c for c in rows.columns if c not in ("subroot", "root", "proof")])
    rows = rows.select(own.alias("_row"), F.col(group).alias("_group"), F.col(order).alias("_order"), F.col(leaf).alias("_leaf"))
    proven, subroots = _trees(rows, fanout, block_levels)
    above, _ = _trees(subroots.select(F.lit(0).alias("_group"), F.col("_group").alias("_order"), F.col("_top").alias("_leaf")),
                      fanout, block_levels)
    above = above.select(F.col("_order").alias("_of"), F.col("_top").alias("root"), F.col("_proof").alias("_above"))
    return proven.join(above, F.col("_group").eqNullSafe(F.col("_of"))).select(
        "_row.*", F.col("_top").alias("subroot"), "root", F.concat("_proof", "_above").alias("proof"))
