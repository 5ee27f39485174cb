"""The Merkle manifest against trees built level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from tabsight.llm.merkle_log import (append_log, build_manifest, folded_root, height, position,
                                     record_digest)


def digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(out[-1][i:i + 8]) for i in range(0, len(out[-1]), 8)])
    return out


def test_nodes_lie_where_subtree_sizes_say():
    for n in (1, 2, 7, 8, 9, 63, 64, 65, 100, 511, 512):
        tree = levels([digest([str(i)]) for i in range(n)])
        log = append_log(tree[0], height(n))
        assert len(log) == sum(map(len, tree)) and log[-1] == tree[-1][0]
        for level, nodes in enumerate(tree):
            assert [log[position(level, i, n)] for i in range(len(nodes))] == nodes


def test_manifest_matches_plain_trees(spark):
    # Made-up records: a large group, a group of one, NULLs, repeated rows and names that the code uses itself.
    rows = ([(i, "a", f"text {i}", 1, 2) for i in range(1100)] + [(5, None, None, 1, 2), (None, "b", "x", 1, 2)]
            + [(7, "é", "same", 1, 2)] * 3 + [(None, "é", "y", 1, 2)])
    df = spark.createDataFrame(rows, "id long, kind string, text string, tree int, root int").repartition(5)
    df = df.withColumn("part", record_digest("id", "kind", "text"))
    manifest = build_manifest(df, "part", "kind", ["id"])
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(row[1], []).append(digest([field(v) for v in row[:3]]))
    roots = {g: levels(groups[g])[-1][0] for g in (None, "a", "b", "é")}
    got = manifest.proofs().withColumn("folded", folded_root(F.col("part"), F.col("proof"))).collect()
    assert manifest.root == digest(list(roots.values())) and len(got) == len(rows)
    assert all(r.subroot == roots[r.kind] and r.root == r.folded == manifest.root and r.tree == 1 for r in got)
    wrong = manifest.proofs().filter(folded_root(F.upper("part"), F.col("proof")) == F.col("root"))
    assert wrong.isEmpty()


def test_manifest_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "id long, kind string, leaf string")
    manifest = build_manifest(empty, "leaf", "kind", ["id"])
    assert manifest.root is None and manifest.proofs().isEmpty()
