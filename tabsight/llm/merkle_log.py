"""Merkle manifest of a table: proves that single records are unchanged.

Records become leaves of one hash tree per group, the groups' roots become the
leaves of a last tree.  Every node is the SHA-256 of up to ``FAN`` consecutive
nodes below it.  Trees are stored as append logs: a builder takes an aligned
span of leaves and writes each node as soon as the nodes below it are complete,
which is postorder.  Where a node lies in its log then follows from the sizes
of the subtrees before it, so proofs read siblings by position and search
nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabsight.llm.ordering import in_global_order, starts_of_parts
from tabsight.llm.texts import without
from tabsight.session import materialize

FAN = 8
SPAN_HEIGHT = 3
SPAN = FAN ** SPAN_HEIGHT       # leaves per log
DIGEST = 64                     # characters of a hexadecimal SHA-256

PROOF = "array<struct<left: string, right: string>>"


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 of a record: every value as its UTF-8 length, a colon and the
    value, or ``-`` for NULL, so that no two records are written alike."""
    def field(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


def node_digest(children: list[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves of a span."""
    return next(h for h in range(SPAN_HEIGHT + 1) if FAN ** h >= leaves or h == SPAN_HEIGHT)


def append_log(leaves: list[str], top: int) -> list[str]:
    """All nodes of a span up to level ``top``, in the order of completion."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(top + 1)]

    def complete(level: int, digest: str) -> None:
        log.append(digest)
        waiting[level].append(digest)
        if level < top and len(waiting[level]) == FAN:
            close(level)

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        complete(level + 1, node_digest(run))

    for leaf in leaves:
        complete(0, leaf)
    for level in range(top):        # the last runs may be short
        if waiting[level]:
            close(level)
    return log


def position(level: int, index: int, leaves: int) -> int:
    """Place in the log of a level's ``index``-th node.  It follows its last
    leaf and the ``level - 1`` nodes completed with it; before a leaf lie the
    earlier leaves and, for each height, all subtrees that they fill."""
    last = min((index + 1) * FAN ** level, leaves) - 1
    return sum(last // FAN ** h for h in range(SPAN_HEIGHT)) + level


def siblings(log: str, leaves: int, top: int) -> list[list[tuple[str, str]]]:
    """For each level below ``top`` and each of its nodes, the digests left and
    right of it in its run."""
    levels = []
    for level in range(top):
        count = -(-leaves // FAN ** level)
        places = [DIGEST * position(level, i, leaves) for i in range(count)]
        nodes = [log[p:p + DIGEST] for p in places]
        levels.append([("".join(nodes[i - i % FAN:i]), "".join(nodes[i + 1:i - i % FAN + FAN]))
                       for i in range(count)])
    return levels


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to along its proof."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(
        F.concat(run["left"], node, run["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["left"], run["right"])),
                               ""), 256)


def _numbered(records: DataFrame) -> DataFrame:
    """Records (group, key, leaf, row) with their ``tree`` (a number that
    ascends with the group, NULL first), ``index`` in it and its ``size``.
    Only row counts per partition and group are added up, so a group of any
    size stays spread out."""
    place = F.monotonically_increasing_id()     # partition number and row in it
    table = materialize(
        in_global_order(records, ["group", "key"]).drop("key")
        .withColumn("part", F.shiftright(place, 33))
        .withColumn("at", place.bitwiseAND(F.lit((1 << 33) - 1))), "leaves")
    runs = table.groupBy("part", "group").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    totals = runs.groupBy("part").agg(F.sum("rows").alias("rows"))
    tree = Window.partitionBy("group")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (runs.join(starts_of_parts(totals, "part", "rows", "before"), "part")
            .select(F.col("part").alias("in_part"), F.col("group").alias("in_group"),
                    F.min(F.col("before") + F.col("first")).over(tree).alias("tree"),
                    F.sum("rows").over(tree).alias("size"),
                    (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    return (table.join(runs, (table["part"] == runs["in_part"]) & table["group"].eqNullSafe(runs["in_group"]))
            .select("tree", (F.col("at") + F.col("shift")).alias("index"), "size", "leaf", "row"))


def _write_logs(nodes: DataFrame) -> DataFrame:
    """One row per span of nodes: its leaves in order and its log.  ``nodes``
    has the columns tree, index, size, leaf and row."""
    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = ["".join(append_log(leaves, height(size))) for size, leaves in
                    zip(batch.column("size").to_pylist(), batch.column("leaves").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("tree", "span", "size", "rows")), pa.array(logs, pa.string())],
                ["tree", "span", "size", "rows", "log"])

    spans = (nodes.groupBy("tree", F.expr(f"index div {SPAN}").alias("span"))
             .agg(F.first("size").alias("size"),
                  F.sort_array(F.collect_list(F.struct("index", "leaf", "row"))).alias("rows"))
             .select("tree", "span", "size", "rows.row", "rows.leaf")
             .toDF("tree", "span", "size", "rows", "leaves"))
    kind = spans.schema["rows"].dataType.simpleString()
    return materialize(spans.mapInArrow(
        built, f"tree long, span long, size long, rows {kind}, log string"), "log")


def _write_trees(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """Logs of all trees, lowest spans first.  The roots of a tree's spans are
    the leaves of its next spans, until one span is left."""
    logs = [_write_logs(nodes)]
    while largest > SPAN:
        largest = -(-largest // SPAN)
        logs.append(_write_logs(
            logs[-1].filter(F.col("size") > SPAN)
            .select("tree", F.col("span").alias("index"), F.expr(f"(size + {SPAN - 1}) div {SPAN}").alias("size"),
                    F.right("log", F.lit(DIGEST)).alias("leaf"), F.lit(None).cast("int").alias("row"))))
    return logs


def _read_proofs(logs: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf's ``row`` with its proof.  ``above`` has each tree's own
    proof in the tree over it, and its ``subroot``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, span, size, log, subroot, proof, rows in zip(
                    *(batch.column(c).to_pylist() for c in ("tree", "span", "size", "log", "subroot", "proof")),
                    batch.column("rows")):
                n, top = len(rows), height(size)
                levels = siblings(log, n, top)
                upper = [(run["left"], run["right"]) for run in proof]
                runs = [pair for i in range(n)
                        for pair in [*(levels[h][i // FAN ** h] for h in range(top)), *upper]]
                pairs = pa.StructArray.from_arrays(
                    [pa.array([p[side] for p in runs], pa.string()) for side in (0, 1)], ["left", "right"])
                depth = top + len(upper)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree] * n, pa.int64()), pa.array(range(span * SPAN, span * SPAN + n), pa.int64()),
                     rows.values, pa.array([subroot] * n, pa.string()),
                     pa.ListArray.from_arrays(pa.array(range(0, n * depth + 1, depth) if depth else [0] * (n + 1),
                                                       pa.int32()), pairs)],
                    ["tree", "index", "row", "subroot", "proof"])

    proofs = None
    for logs_of_level in reversed(logs):
        # A tree's last span hangs from the tree above, the others from a leaf of the next spans.
        spans = (logs_of_level.filter(F.col("size") <= SPAN).join(above, "tree"))
        if proofs is not None:
            spans = spans.unionByName(logs_of_level.filter(F.col("size") > SPAN).join(
                proofs.select("tree", F.col("index").alias("span"), "subroot", "proof"), ["tree", "span"]))
        kind = logs_of_level.schema["rows"].dataType.elementType.simpleString()
        proofs = spans.mapInArrow(
            read, f"tree long, index long, row {kind}, subroot string, proof {PROOF}")
    return proofs


@dataclass
class Manifest:
    """The hash trees of a table: logs of the groups' trees, logs of the tree
    over the groups, and its root (None for an empty table)."""
    logs: list[DataFrame]
    group_logs: list[DataFrame]
    root: str | None

    def proofs(self) -> DataFrame:
        """Every record with ``subroot``, the root of its group, ``root`` and
        ``proof``: for each level up to the root, the digests left and right
        of the record's node."""
        spark = self.logs[0].sparkSession
        nothing = spark.createDataFrame([(0, None, [])], f"tree long, subroot string, proof {PROOF}")
        groups = _read_proofs(self.group_logs, nothing)
        above = groups.select("row.tree", F.col("row.leaf").alias("subroot"), "proof")
        return _read_proofs(self.logs, above).select(
            "row.*", "subroot", F.lit(self.root).alias("root"), "proof")


def build_manifest(rows: DataFrame, leaf: str, group: str, order: list[str]) -> Manifest:
    """Build the hash trees of ``rows``.

    ``leaf`` names the column with each record's digest.  Leaves of a group
    ascend by ``order`` and then by digest, so repeated rows and repeated keys
    have a place too.  A NULL group is a group of its own and comes first;
    NULL keys come first in their group.  A group of one record has that
    record's digest as its root.  All other columns stay with the record,
    whatever their names, but for subroot, root and proof, which are replaced;
    carry small ones only, they are stored in the manifest.
    """
    rows = without(rows, "subroot", "root", "proof")
    leaves = _numbered(materialize(rows.select(
        F.col(group).alias("group"), F.struct(*order, leaf).alias("key"), F.col(leaf).alias("leaf"),
        F.struct(*rows.columns).alias("row")), "records"))
    logs = _write_trees(leaves, leaves.agg(F.max("size")).first()[0] or 0)
    roots = reduce(DataFrame.unionByName, [
        log.filter(F.col("size") <= SPAN).select("tree", F.right("log", F.lit(DIGEST)).alias("leaf"))
        for log in logs])
    groups = _numbered(roots.select(
        F.lit(0).alias("group"), F.col("tree").alias("key"), "leaf", F.struct("tree", "leaf").alias("row")))
    group_logs = _write_trees(groups, groups.count())
    last = group_logs[-1].select(F.right("log", F.lit(DIGEST))).first()
    return Manifest(logs, group_logs, last and last[0])
