"""Near duplicates by SimHash: fingerprints, exact tiled comparison, groups.

Fingerprints are compared exactly, without approximate buckets. They are dealt
into tiles by the population counts of their four 16-bit quarters. The counts of
two fingerprints differ in total by at most their number of differing bits, so
tiles whose counts differ by more than the radius are never compared. The rest
is compared with numpy exclusive-or and bit counts, a block at a time.

Defined cases: NULL, empty and blank texts have fingerprint 0 and are linked like
any other. Equal fingerprints collapse before the comparison, so a group of any
number of copies costs one row. A NULL id takes part and never names a group,
unless all ids of the group are NULL.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.llm.components import connected_components
from matchlens.llm.text_stats import words
from matchlens.workspace import materialize

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
TILE_ROWS = 8192
_HASH_BLOCK = 1 << 16
_COMPARE_BLOCK = 1024


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text: a bit is set if over half of its shingle hashes set it."""
    tokens = words(text.translate(_LOWER)) if text else []
    if not tokens:
        return 0
    shingles = list(map(b" ".join, zip(*(tokens[i:] for i in range(shingle_words))))) or [b" ".join(tokens)]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(shingles), _HASH_BLOCK):
        hashes = b"".join(map(xxhash.xxh64_digest, shingles[i : i + _HASH_BLOCK], repeat(SEED)))
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), "big", signed=True)


_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a long."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x, shingle_words) for x in texts.to_pylist()], pa.int64())

    return hashed(text)


def _bits_per_count(radius: int) -> int:
    return (16 + 2 * radius).bit_length()


def _tile(fp: Column, radius: int) -> Column:
    """The four population counts in one number, with room for steps of up to the radius."""
    width = _bits_per_count(radius)
    counts = [F.bit_count(F.shiftrightunsigned(fp, 16 * i).bitwiseAND(F.lit(0xFFFF))) + radius for i in range(4)]
    return sum(F.shiftleft(c.cast("long"), width * i) for i, c in enumerate(counts))


def _steps(radius: int) -> list[int]:
    """Steps from a tile to each tile within the radius, one of each pair of opposite steps; 0 is first."""
    near = [d for d in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, d)) <= radius and d >= (0, 0, 0, 0)]
    return [sum(x << _bits_per_count(radius) * i for i, x in enumerate(d)) for d in sorted(near)]


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give all members of each group that the pairs (a, b) join the least root among them."""
    while True:
        ra, rb = root[a], root[b]
        if (differ := ra != rb).any():
            a, b, ra, rb = a[differ], b[differ], ra[differ], rb[differ]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (up := root[root]).tobytes() != root.tobytes():
                root = up
        else:
            return root


def _linked(home: np.ndarray, other: np.ndarray, radius: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what the close pairs of two sets connect; at most one per fingerprint and block."""
    for i in range(0, len(home), _COMPARE_BLOCK):
        for j in range(i if same else 0, len(other), _COMPARE_BLOCK):
            a, b = home[i : i + _COMPARE_BLOCK], other[j : j + _COMPARE_BLOCK]
            # Unsigned, as numpy counts the bits of the absolute value.
            x, y = np.nonzero(np.bitwise_count((a[:, None] ^ b[None, :]).view(np.uint64)) <= radius)
            if len(x):
                both = np.concatenate([a, b])
                root = _merge(np.arange(len(both)), x, y + len(a))
                moved = np.flatnonzero(root != np.arange(len(both)))
                u, v = both[moved], both[root[moved]]
                yield u[u != v], v[u != v]


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each tile; they arrive in order, a tile's own fingerprints before its visitors."""
    key, homes = None, np.zeros(0, np.int64)
    for batch in batches:
        tile, part, visitor, fp = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
        starts = np.flatnonzero(np.r_[True, (np.diff(tile) != 0) | (np.diff(part) != 0)]) if len(tile) else []
        out: list[tuple[np.ndarray, np.ndarray]] = []
        for start, end in zip(starts, [*starts[1:], len(tile)]):
            if key != (tile[start], part[start]):
                key, homes = (tile[start], part[start]), np.zeros(0, np.int64)
            own = start + int(np.count_nonzero(~visitor[start:end]))
            out += _linked(homes, fp[start:own], radius, same=False)
            out += _linked(fp[start:own], fp[start:own], radius, same=True)
            homes = np.concatenate([homes, fp[start:own]])
            out += _linked(homes, fp[own:end], radius, same=False)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], names=["u", "v"])


def links(fingerprints: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``(u, v)`` that connect distinct fingerprints ``fp`` exactly as all pairs within the radius do.

    A tile with more than about ``tile_rows`` fingerprints is cut into parts,
    each compared with the later parts and the neighbouring tiles on its own, so
    no task holds more than one part in memory. Inside a dense group the links
    form a tree rather than all pairs.
    """
    tiled = fingerprints.select("fp", _tile(F.col("fp"), radius).alias("tile"))
    # Four counts from 0 to 16: at most 83,521 tiles, whatever the input.
    parts = F.broadcast(tiled.groupBy("tile").agg(F.ceil(F.count("*") / tile_rows).alias("parts")))
    own = F.pmod(F.xxhash64("fp"), F.col("parts"))
    steps = F.array(*[F.lit(x).cast("long") for x in _steps(radius)])
    sent = (
        tiled.select("fp", F.posexplode(steps).alias("step", "move"), "tile")
        .select("fp", "step", (F.col("tile") + F.col("move")).alias("tile"))
        .join(parts, "tile")
        # To its own part and, as a visitor, to the earlier parts of its tile and to all parts of the others.
        .select("tile", "step", "fp", F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("step") == 0, own).otherwise(F.col("parts") - 1))).alias("part"), own.alias("own"))
        .select("tile", "part", ((F.col("step") > 0) | (F.col("part") < F.col("own"))).alias("visitor"), "fp")
    )
    ordered = sent.repartition("tile", "part").sortWithinPartitions("tile", "part", "visitor")
    return ordered.mapInArrow(lambda batches: _compare(batches, radius), "u long, v long")


def _groups(hashed: DataFrame, radius: int) -> DataFrame:
    """``(fp, component, component_id)`` of each distinct fingerprint in ``hashed(doc_id, fp)``."""
    first = materialize(hashed.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(links(first, radius))
    joined = first.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    named = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return joined.join(named, "component").select("fp", "component", "component_id")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the least id that can be reached over links.
    """
    hashed = materialize(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    return hashed.join(_groups(hashed, radius), "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of ``docs`` for each group, with all its columns: that of the least id.

    A row without an id stays only where its whole group has none. Rows that
    share an id but not their text are told apart by a hash of the text.
    """
    text_hash = F.xxhash64("text")
    hashed = materialize(docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fp"), text_hash.alias("text_hash")), "fingerprints")
    least = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash"))
    chosen = hashed.join(_groups(hashed, radius), "fp").groupBy("component").agg(least.alias("least")).select("least.*")
    # Longer than any name in use, so it cannot clash.
    hash_name = "_".join(["text_hash", *docs.columns])
    marked = docs.withColumn(hash_name, text_hash)
    kept = marked.join(chosen, marked["doc_id"].eqNullSafe(chosen["doc_id"]) & (marked[hash_name] == chosen["text_hash"]), "left_semi")
    return kept.dropDuplicates(["doc_id", hash_name]).select(docs.columns)
