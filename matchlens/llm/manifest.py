"""A Merkle manifest of a table, and proofs that single rows belong to it.

Rows are hashed to leaves. The leaves of each group (say, a source) form a tree in
the order of their keys, and the roots of the groups form another tree, whose root
stands for the whole table. A proof leads from one leaf to that root: per level, the
hashes of its siblings around a ``*`` that marks its own place. ``fold`` recomputes the
root from a row and its proof, so a copy can be checked without the rest of the table.

Proofs are made in bulk. Leaves lie in ranges of neighbours. Each range lists the nodes
that it cannot compute itself, every one once; they are looked up in one join; then the
range computes the inner nodes that its leaves share and writes out the proofs. A large
group is spread over many ranges, and a range holds many small groups.

NULL groups come first and count as one group, NULL keys come first, and rows with equal
keys are ordered by their hash. An empty table has an empty manifest and no proofs.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.workspace import materialize

#: Nodes hashed into one, and the levels that one task computes at a time.
ARITY = 3
STEP_LEVELS = 6
#: The number of the tree over the roots of the groups.
TOP = -1
SLOT = "*"
_ROWS_OUT = 2_000
_NODE = "tree long, width long, level int, position long, digest string"


def record_hash(*values: Column) -> Column:
    """SHA-256 of values as text, each led by its length in bytes, so that no two rows read alike; NULL is ``-``."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*map(field, values)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.replace(level, F.lit(SLOT), node), 256))


def siblings_hash(proof: Column) -> Column:
    """One hash over all siblings of a proof, from the leaf upwards."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit(SLOT), F.lit("")), 256)


def _hash(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


@dataclass
class Manifest:
    """``leaves(range, tree, width, trees, position, digest, row)`` and all ``nodes(tree, width, level, position, digest)``.

    ``width`` counts the nodes of a tree at a level, ``trees`` the groups.
    """

    leaves: DataFrame
    nodes: DataFrame


def _placed(records: DataFrame) -> DataFrame:
    """Number the leaves of ``records(group, key, digest, row)`` within their groups, and the groups."""
    hashed = materialize(records, "leaf-hashes")
    ranged = materialize(hashed.repartitionByRange("group", "key", "digest").withColumn("range", F.spark_partition_id()), "leaf-ranges")
    runs = materialize(ranged.groupBy("range", "group").agg(F.count("*").alias("rows")), "leaf-runs")
    of_group, so_far = Window.partitionBy("group"), Window.partitionBy("group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        runs.withColumn("first", F.coalesce(F.sum("rows").over(so_far), F.lit(0))).withColumn("width", F.sum("rows").over(of_group))
        .withColumn("opens", (F.col("first") == 0).cast("long"))
        .withColumn("nth", F.sum("opens").over(Window.partitionBy("range").orderBy("group")))
    )
    # One row for each range meets here, never one for each group.
    opened = runs.groupBy("range").agg(F.sum("opens").alias("opened")).select(
        "range", F.sum("opened").over(Window.partitionBy()).alias("trees"),
        (F.sum("opened").over(Window.orderBy("range")) - F.col("opened")).alias("before"))
    runs = runs.join(opened, "range").withColumn("tree", F.max(F.when(F.col("opens") == 1, F.col("before") + F.col("nth") - 1)).over(of_group))
    runs = runs.select(F.col("range").alias("of_range"), F.col("group").alias("of_group"), "tree", "width", "trees", "first")
    joined = ranged.join(runs, (F.col("range") == F.col("of_range")) & F.col("group").eqNullSafe(F.col("of_group")))
    nth = F.row_number().over(Window.partitionBy("range", "tree").orderBy("key", "digest")) - 1
    return materialize(joined.select("range", "tree", "width", "trees", (F.col("first") + nth).alias("position"), "digest", "row"), "leaves")


def _climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of the next levels over one run of neighbouring nodes of one tree."""
    table = pa.Table.from_batches(list(batches)).sort_by("position")
    tree, width, level, position = (table[c][0].as_py() for c in ("tree", "width", "level", "position"))
    nodes, out = table["digest"].to_pylist(), []
    for _ in range(STEP_LEVELS):
        if width == 1:
            break
        nodes = [_hash(nodes[i : i + ARITY]) for i in range(0, len(nodes), ARITY)]
        width, level, position = -(-width // ARITY), level + 1, position // ARITY
        out += [(tree, width, level, position + i, x) for i, x in enumerate(nodes)]
    names = [x.split()[0] for x in _NODE.split(", ")]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string()]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)


def _trees(leaves: DataFrame, widest: int) -> DataFrame:
    """``leaves`` that are trees by themselves and all nodes above the others; the largest tree has ``widest`` leaves."""
    at, level, parts = leaves, 0, [leaves.where("width = 1")]
    while widest > 1:
        runs = at.where("width > 1").withColumn("run", F.floor(F.col("position") / ARITY**STEP_LEVELS))
        parts.append(materialize(runs.groupBy("tree", "run").applyInArrow(_climb, _NODE), "nodes"))
        level, widest = level + STEP_LEVELS, -(-widest // ARITY**STEP_LEVELS)
        at = parts[-1].where(F.col("level") == level)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def build_manifest(records: DataFrame) -> Manifest:
    """The manifest of ``records(group, key, digest, row)``; ``row`` is a struct that proofs carry along."""
    leaves = _placed(records)
    nodes = leaves.select("tree", "width", F.lit(0).alias("level"), "position", "digest")
    widest, trees = (n or 0 for n in leaves.agg(F.max("width"), F.max("trees")).first())
    inner = _trees(nodes, widest)
    roots = materialize(inner.where("width = 1").select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(trees).cast("long").alias("width"), F.lit(0).alias("level"),
        F.col("tree").alias("position"), "digest"), "group-roots")
    above = [x.where("level > 0") for x in (inner, _trees(roots, trees))]
    return Manifest(leaves, nodes.unionByName(roots).unionByName(above[0]).unionByName(above[1]))


def missing_nodes(known: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per level, the nodes needed beside ``known`` leaves to compute the root of ``width`` leaves: none can be left out."""
    level = 0
    while width > 1:
        parents = np.unique(known // ARITY)
        children = (parents[:, None] * ARITY + np.arange(ARITY)).ravel()
        yield level, np.setdiff1d(children[children < width], known, assume_unique=True)
        known, width, level = parents, -(-width // ARITY), level + 1


def _by_tree(table: pa.Table) -> Iterator[tuple[int, int, pa.Table]]:
    """Number, width and rows of each tree of a table sorted by tree."""
    trees = table["tree"].to_numpy()
    borders = np.flatnonzero(np.diff(trees, prepend=TOP - 1, append=TOP - 1))
    for start, end in zip(borders[:-1].tolist(), borders[1:].tolist()):
        yield int(trees[start]), table["width"][start].as_py(), table.slice(start, end - start)


def _wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that the proofs of one range need and its leaves do not give."""
    table = pa.Table.from_batches(list(batches)).sort_by([("tree", "ascending"), ("position", "ascending")])
    known = [(tree, width, rows["position"].to_numpy()) for tree, width, rows in _by_tree(table)]
    known.append((TOP, table["trees"][0].as_py(), np.array([tree for tree, _, _ in known])))
    for tree, width, positions in known:
        for level, needed in missing_nodes(positions, width):
            if n := len(needed):
                columns = [pa.repeat(table["range"][0], n), pa.array(np.full(n, tree)), pa.array(np.full(n, level, np.int32)), pa.array(needed)]
                yield pa.RecordBatch.from_arrays(columns, names=["range", "tree", "level", "position"])


def _paths(positions: np.ndarray, nodes: list[str], width: int, fetched: dict[int, dict[int, str]]) -> tuple[list[tuple[list[str], np.ndarray]], str]:
    """Per level the proof steps of the known nodes and which of them each leaf takes; and the root."""
    steps, of_leaf, level = [], np.arange(len(positions)), 0
    while width > 1:
        have = fetched.get(level, {}) | dict(zip(positions.tolist(), nodes))
        parents, up = np.unique(positions // ARITY, return_inverse=True)
        families = [[have[c] for c in range(p * ARITY, min(p * ARITY + ARITY, width))] for p in parents.tolist()]
        own = [(families[f], p % ARITY) for f, p in zip(up.tolist(), positions.tolist())]
        steps.append((["".join(family[:slot]) + SLOT + "".join(family[slot + 1 :]) for family, slot in own], of_leaf))
        nodes, positions, of_leaf = [_hash(x) for x in families], parents, up[of_leaf]
        width, level = -(-width // ARITY), level + 1
    return steps, nodes[0]


def _expanded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The proofs of one range from its leaves and the fetched nodes."""
    table = pa.Table.from_batches(list(batches)).sort_by([("tree", "ascending"), ("position", "ascending")])
    own, fetched = table.filter(table["row"].is_valid()), defaultdict(lambda: defaultdict(dict))
    others = table.filter(table["row"].is_null())
    for tree, level, position, digest in zip(*(others[c].to_pylist() for c in ("tree", "level", "position", "digest"))):
        fetched[tree][level][position] = digest
    groups = []
    for tree, width, rows in _by_tree(own):
        groups.append((tree, rows, *_paths(rows["position"].to_numpy(), rows["digest"].to_pylist(), width, fetched[tree])))
    top, root = _paths(np.array([g[0] for g in groups]), [g[3] for g in groups], own["trees"][0].as_py(), fetched[TOP])
    for k, (_, rows, steps, group_root) in enumerate(groups):
        above = [names[of_leaf[k]] for names, of_leaf in top]
        for i in range(0, len(rows), _ROWS_OUT):
            part = rows.slice(i, _ROWS_OUT).combine_chunks()
            columns = [[names[j] for j in of_leaf[i : i + _ROWS_OUT].tolist()] for names, of_leaf in steps]
            proofs = [[*own_steps, *above] for own_steps in zip(*columns)] if columns else [above] * len(part)
            arrays = [part["row"].combine_chunks(), part["digest"].combine_chunks(), pa.array([group_root] * len(part)), pa.array([root] * len(part)), pa.array(proofs, pa.list_(pa.string()))]
            arrays = [x.chunk(0) if isinstance(x, pa.ChunkedArray) else x for x in arrays]
            yield pa.RecordBatch.from_arrays(arrays, names=["row", "leaf", "group_root", "root", "proof"])


def prove(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """``(row, leaf, group_root, root, proof)`` for rows of ``manifest.leaves``, by default for all."""
    leaves = manifest.leaves if leaves is None else leaves
    wanted = leaves.select("range", "tree", "width", "trees", "position").groupBy("range").applyInArrow(_wanted, "range int, tree long, level int, position long")
    found = wanted.join(manifest.nodes.drop("width"), ["tree", "level", "position"])
    row = leaves.schema["row"].dataType
    both = leaves.withColumn("level", F.lit(0)).unionByName(found, allowMissingColumns=True)
    fields = [T.StructField("row", row), *[T.StructField(c, T.StringType()) for c in ("leaf", "group_root", "root")], T.StructField("proof", T.ArrayType(T.StringType()))]
    return both.groupBy("range").applyInArrow(_expanded, T.StructType(fields))


def check_copies(docs: DataFrame, copied_text: Column) -> DataFrame:
    """Prove every document against the manifest of ``docs`` and check a copy of its text with the proof.

    ``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)``; groups are sources.
    """
    hashed = lambda text: record_hash(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    records = docs.select(
        F.col("source").alias("group"), F.col("doc_id").alias("key"), hashed(F.col("text")).alias("digest"),
        F.struct("doc_id", hashed(copied_text).alias("copy")).alias("row"))
    proofs = prove(build_manifest(records)).withColumn("folded_root", fold(F.col("row.copy"), F.col("proof")))
    return proofs.select(
        "row.doc_id", "leaf", F.col("group_root").alias("subroot"), "root", siblings_hash(F.col("proof")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
