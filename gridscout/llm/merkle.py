"""A manifest of a dataset as a tree of SHA-256 digests, against which any record can be checked.

Records are leaves, ordered within their source. Every three consecutive nodes
become one, up to a root for each source, and the sources' roots likewise up to
one root of the dataset. Each parent keeps a copy of its hash state from before
every child. To check a record, folding resumes that state with the digest at
hand and the siblings to its right; those to its left are never hashed again.

The tree is cut into parts of bounded size, so that no task holds a whole
source: one pass upwards finds the top of each part, one downwards hands every
part the siblings above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridscout.scratch import Scratch
from gridscout.operators.stats import global_positions

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WIDTH = 3
PART_LEVELS = 6  # levels of the tree that one part spans
PART = WIDTH ** PART_LEVELS


class MidstateTree:
    """The nodes of one part, with the hash state of each parent before every child."""

    def __init__(self, digests: list[str], levels: int | None = None):
        """``levels`` above the digests, or as many as it takes to have a single node."""
        self.levels = []
        while len(self.levels) < levels if levels is not None else len(digests) > 1:
            states, parents = [], []
            for k in range(0, len(digests), WIDTH):
                state = hashlib.sha256()
                for digest in digests[k:k + WIDTH]:
                    states.append(state.copy())
                    state.update(digest.encode())
                parents.append(state.hexdigest())
            self.levels.append((digests, states))
            digests = parents
        self.top = digests[0]

    def siblings(self, k: int) -> Iterator[tuple[str, str]]:
        """The digests left and right of leaf ``k`` and of each of its parents in the part."""
        for digests, _ in self.levels:
            run = k - k % WIDTH
            yield "".join(digests[run:k]), "".join(digests[k + 1:run + WIDTH])
            k //= WIDTH

    def fold(self, k: int, digest: str) -> str:
        """The top as it would be if leaf ``k`` had this digest."""
        for digests, states in self.levels:
            digest = _resume(states[k], digest, "".join(digests[k + 1:k - k % WIDTH + WIDTH]))
            k //= WIDTH
        return digest


def _resume(state, digest: str, right: str) -> str:
    state = state.copy()
    state.update((digest + right).encode())
    return state.hexdigest()


def record_digest(columns: list[Column]) -> Column:
    """SHA-256 of all values: ``-`` for null, else the length in UTF-8 bytes, a colon and the value."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _parts(nodes: DataFrame) -> DataFrame:
    """(part_of, part, n, nodes): the nodes of each part of a tree in order; ``n`` is the size of the whole level."""
    others = [c for c in nodes.columns if c not in ("tree", "place", "n")]
    return nodes.groupBy(F.col("tree").alias("part_of"), F.floor(F.col("place") / PART).alias("part")).agg(
        F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("place", *others))).alias("nodes"))


def _tree(n: int, digests: list[str]) -> MidstateTree:
    return MidstateTree(digests, PART_LEVELS if n > PART else None)


def _tops(nodes: DataFrame) -> DataFrame:
    """The level of the parts' tops: (tree, place, n, digest)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = [_tree(n, [x["digest"] for x in part]).top
                    for n, part in zip(batch.column("n").to_pylist(), batch.column("nodes").to_pylist())]
            yield pa.RecordBatch.from_arrays([*map(batch.column, ("part_of", "part", "n")), pa.array(tops, pa.string())],
                                             names=["tree", "place", "n", "digest"])

    found = _parts(nodes.select("tree", "place", "n", "digest")).mapInArrow(run, "tree string, place long, n long, digest string")
    return found.withColumn("n", F.ceil(F.col("n") / PART))


ABOVE = "left array<string>, right array<string>"


def _siblings_above(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """(tree, place, left, right): the siblings of every node and of all nodes over it, lowest first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tree = _tree(row["n"], [x["digest"] for x in row["nodes"]])
                left, right = [], []
                for k in range(len(row["nodes"])):
                    own = list(tree.siblings(k))
                    left.append([a for a, _ in own] + row["left"])
                    right.append([b for _, b in own] + row["right"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part_of"]] * len(left), pa.string()), pa.array([x["place"] for x in row["nodes"]], pa.int64()),
                     pa.array(left, pa.list_(pa.string())), pa.array(right, pa.list_(pa.string()))],
                    names=["tree", "place", "left", "right"])

    return _with_above(nodes.select("tree", "place", "n", "digest"), above).mapInArrow(run, f"tree string, place long, {ABOVE}")


def _with_above(nodes: DataFrame, above: DataFrame) -> DataFrame:
    return _parts(nodes).join(above, (F.col("part_of") == F.col("tree")) & (F.col("part") == F.col("place"))).drop("tree", "place")


def _levels(nodes: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """The levels at which parts meet, from the given nodes up to a single node for each tree."""
    levels = [nodes]
    while (levels[-1].agg(F.max("n")).first()[0] or 0) > 1:
        levels.append(scratch.keep(_tops(levels[-1])))
    return levels


def manifest(records: DataFrame, fields: tuple[str, ...] = FIELDS, received: dict[str, str] | None = None,
             id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """One row per record: its id, leaf, subroot (of its source), root, proof_sha256, folded_root and verified.

    A leaf is the digest of ``fields``. proof_sha256 is the digest of all siblings
    on the way to the root, lowest first and left to right. ``received`` names, for
    fields that came back from elsewhere, the columns that hold them as received:
    folded_root is the root with the leaf of those values, and ``verified`` says
    whether it is still the root.

    A null source is a source of its own and comes first; records without an id
    come first in their source, and records that share an id are ordered by their
    digest. An empty table has no rows. Columns not named are not read.
    """
    scratch = Scratch(records.sparkSession, "manifest")
    received = received or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))  # in the order of sources, null first
    leaves = records.select(tree.alias("tree"), F.col(id_col).alias("id"), record_digest([F.col(c) for c in fields]).alias("digest"),
                            record_digest([F.col(received.get(c, c)) for c in fields]).alias("now"))
    placed = scratch.keep(global_positions(leaves, [F.col("tree"), F.col("id").asc_nulls_first(), F.col("digest")]))
    trees = placed.groupBy("tree").agg(F.min("pos").alias("first"), F.count("*").alias("n"))
    leaves = scratch.keep(placed.join(trees, "tree").withColumn("place", F.col("pos") - F.col("first")).drop("pos", "first"))
    levels = _levels(leaves, scratch)
    # the sources' roots are the leaves of one more tree
    subroots = scratch.keep(global_positions(levels[-1].select(F.col("tree").alias("source"), "digest"), [F.col("source")]))
    top = subroots.select(F.lit("").alias("tree"), F.col("pos").alias("place"), F.lit(subroots.count()).cast("long").alias("n"), "digest")
    top_levels = _levels(top, scratch)
    root = top_levels[-1].first()
    above = records.sparkSession.createDataFrame([("", 0, [], [])], f"tree string, place long, {ABOVE}")
    for level in reversed(top_levels[:-1]):
        above = scratch.keep(_siblings_above(level, above))
    above = scratch.keep(subroots.join(above, F.col("pos") == F.col("place"))
                         .select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), "left", "right"))
    for level in reversed(levels[1:-1]):
        # trees that had a single node further down have no parts here; their siblings stay as they are
        above = scratch.keep(_siblings_above(level, above))
    root = root["digest"] if root else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "tree", "leaf", "proof_sha256", "folded_root"]
        for batch in batches:
            for at in range(len(batch)):
                nodes, n, left, right, source = (batch.column(c)[at] for c in ("nodes", "n", "left", "right", "part_of"))
                nodes = nodes.values
                digests, now = nodes.field("digest").to_pylist(), nodes.field("now").to_pylist()
                tree, left, right = _tree(n.as_py(), digests), left.as_py(), right.as_py()
                states = [hashlib.sha256(x.encode()) for x in left]  # of the parents above this part, before its own slot
                higher = "".join(a + b for a, b in zip(left, right))
                proofs, roots = [], []
                for k, digest in enumerate(now):
                    proofs.append(hashlib.sha256(("".join(a + b for a, b in tree.siblings(k)) + higher).encode()).hexdigest())
                    folded = tree.fold(k, digest)
                    for state, after in zip(states, right):
                        folded = _resume(state, folded, after)
                    roots.append(folded)
                yield pa.RecordBatch.from_arrays([nodes.field("id"), pa.array([source.as_py()] * len(now), pa.string()),
                                                  nodes.field("digest"), pa.array(proofs), pa.array(roots)], names=names)

    id_type = leaves.schema["id"].dataType.simpleString()
    checked = _with_above(leaves, above).mapInArrow(
        run, f"id {id_type}, tree string, leaf string, proof_sha256 string, folded_root string")
    return (checked.join(subroots.select(F.col("source").alias("tree"), F.col("digest").alias("subroot")), "tree")
            .select(F.col("id").alias(id_col), "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof_sha256", "folded_root",
                    (F.col("folded_root") == F.lit(root)).alias("verified")))
