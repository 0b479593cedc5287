"""A Merkle manifest: one digest for each row, each group of rows and the whole table, with a proof for every row.

The digests of a group's rows are the leaves of its tree. Each two neighbours become one parent, a last
one without a neighbour becomes a parent of its own, and so on up to the group's root. These roots are
the leaves of one more tree, whose root stands for the table. A row's proof lists what has to be hashed
with its digest on the way up, so anyone who knows the root can check the row without the others.

Trees are built by time-forward processing. Nodes are labelled by tree and place, every node sends its
digest to its parent, and messages are taken in the order of their receivers' labels. Spark's shuffle,
sorted by label, is the queue: it spills to disk, so no task holds more than one block of a tree. Each
round climbs `LEVELS` levels at once, and ten billion rows take three rounds. The rounds are then run in
reverse: each node gets its way to the root from above and sends its children theirs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.scratch import Scratch, few

#: Levels that one round climbs. A block of a tree has two to the power of this many nodes.
LEVELS = 12
STEPS = "array<struct<left string, right string>>"
_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row's values, each with its length before it, so that no two rows read alike. Null is `-`."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: str | Column, proof: str | Column) -> Column:
    """The root that follows from a leaf and a proof. A row is what it was if this is the known root."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of rows with the same tree and block; rows come sorted by both."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = (pa.concat_tables([rest, table]) if rest else table).combine_chunks()
        tree, block = (table.column(c).to_numpy() for c in ("tree", "block"))
        cuts = np.flatnonzero((tree[1:] != tree[:-1]) | (block[1:] != block[:-1])) + 1
        start = 0
        for end in cuts.tolist():
            yield table.slice(start, end - start)
            start = end
        rest = table.slice(start)
    if rest:
        yield rest


def _nodes_above(digests: list[str], levels: int | None) -> list[list[str]]:
    """The nodes of a block, level by level: so many levels up, or up to a single node."""
    found = [digests]
    while len(found[-1]) > 1 if levels is None else len(found) <= levels:
        below = found[-1]
        found.append([sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return found


def _climb(nodes: DataFrame, levels: int) -> DataFrame:
    """The tops of all blocks, which are the nodes of the next round."""
    span = 1 << levels

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            tree, size, place = (block.column(c)[0].as_py() for c in ("tree", "size", "block"))
            top = _nodes_above(block.column("digest").to_pylist(), levels if size > span else None)[-1]
            yield pa.record_batch({"tree": [tree], "size": [-(-size // span)], "place": [place], "digest": top})

    blocks = nodes.select("tree", "size", F.shiftright("place", levels).alias("block"), "place", "digest")
    return blocks.repartition("tree", "block").sortWithinPartitions("tree", "block", "place").mapInArrow(tops, "tree long, size long, place long, digest string")


def _steps(levels: list[list[str]], above: pa.Array) -> pa.Array:
    """For each node of a block, its steps to the top of the block and then those from there to the root."""
    digests = pa.array([d for level in levels for d in level] + [""], pa.string())
    place, start, picked = np.arange(len(levels[0])), 0, []
    for level in levels[:-1]:
        left = np.where(place & 1, start + place - 1, len(digests) - 1)
        right = np.where((place & 1 == 0) & (place + 1 < len(level)), start + place + 1, len(digests) - 1)
        picked.append((left, right))
        place, start = place >> 1, start + len(level)
    n, inner = len(levels[0]), len(picked)
    steps = np.arange(inner, inner + len(above))
    rows = np.hstack([np.arange(n * inner).reshape(n, inner), np.broadcast_to(steps - inner + n * inner, (n, len(above)))])
    left, right = (digests.take(pa.array(np.stack([p[side] for p in picked], axis=1).ravel() if inner else np.empty(0, np.int64))) for side in (0, 1))
    values = pa.concat_arrays([pa.StructArray.from_arrays([left, right], fields=list(_STEP)), above]).take(pa.array(rows.ravel()))
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * (inner + len(above)), pa.int32()), values)


def _descend(nodes: DataFrame, ways: DataFrame, levels: int) -> DataFrame:
    """Nodes with `subroot` and their `proof`, from the same for the tops of their blocks."""
    span = 1 << levels
    kept = [c for c in nodes.columns if c not in ("tree", "size", "place", "digest")]
    own = nodes.withColumn("block", F.shiftright("place", levels))
    sent = ways.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), "subroot", "proof")
    rows = own.unionByName(sent, allowMissingColumns=True)
    rows = rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")

    def ways_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            above, below = block.slice(0, 1), block.slice(1)  # the message from above has the lowest place
            digests, size = below.column("digest").to_pylist(), below.column("size")[0].as_py()
            way = above.column("proof").combine_chunks().flatten().cast(_STEP)
            columns = {c: below.column(c).combine_chunks() for c in ["tree", "place", "digest", *kept]}
            columns["subroot"] = pa.array([above.column("subroot")[0].as_py()] * len(digests), pa.string())
            columns["proof"] = _steps(_nodes_above(digests, levels if size > span else None), way)
            yield pa.record_batch(columns)

    return rows.mapInArrow(ways_down, rows.select("tree", "place", "digest", *kept, "subroot", "proof").schema)


def _numbered(rows: DataFrame, order: Sequence[str], scratch: Scratch, name: str) -> DataFrame:
    """Add `place`, each row's position in the order of all rows. Every task counts its own range of them."""
    at = F.monotonically_increasing_id()  # the partition's number, and 33 bits for the row in it
    stored = scratch.store(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", at), name)
    stored = stored.withColumn("_part", F.shiftright("_at", 33))
    sizes = {r["_part"]: r["count"] for r in stored.groupBy("_part").count().collect()}  # one row for each partition
    starts, total = [], 0
    for part in sorted(sizes):
        starts.append((part, total))
        total += sizes[part]
    starts = rows.sparkSession.createDataFrame(starts, "_part long, _start long")
    place = F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return stored.join(F.broadcast(starts), "_part").withColumn("place", place).drop("_part", "_at", "_start")


def _rounds(leaves: DataFrame, levels: int, scratch: Scratch, name: str) -> list[DataFrame]:
    """The leaves of all trees, then the nodes after each round; the last has one node for each tree."""
    rounds, largest = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        rounds.append(scratch.store(_climb(rounds[-1].select("tree", "size", "place", "digest"), levels), f"{name}-{len(rounds)}"))
        largest = -(-largest // (1 << levels))
    return rounds


def _ways(rounds: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    for nodes in reversed(rounds[:-1]):
        tops = _descend(nodes, tops, levels)
    return tops


def prove(leaves: DataFrame, group: str, order: Sequence[str], leaf: str = "leaf", levels: int = LEVELS) -> DataFrame:
    """Add `subroot`, `root` and `proof` to a table of digests; columns so named are replaced.

    Rows with the same `group` make a tree, in the order of the columns `order` (nulls first, then by
    digest, so that equal keys have a defined order). Trees are ordered by group: null first, then by
    bytes. A proof is an array of steps with the digests `left` and `right` of the node, either or both
    of them empty, for `fold`. An empty table has no root and gives no rows.
    """
    scratch = Scratch(leaves.sparkSession, "merkle")
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    rows = leaves.select(F.col(group).alias("group"), F.struct(*order).alias("key"), F.col(leaf).alias("digest"), F.struct(*kept).alias("row"))
    placed = _numbered(scratch.store(rows, "leaves"), ["group", "key", "digest"], scratch, "sorted").drop("key")
    groups = scratch.store(placed.groupBy("group").agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("size")), "groups")
    own = placed.alias("p").join(few(groups).alias("g"), F.col("p.group").eqNullSafe(F.col("g.group")))
    trees = _rounds(own.select("tree", "size", (F.col("place") - F.col("tree")).alias("place"), "digest", "row"), levels, scratch, "tree")

    # Trees are numbered by the place of their first leaf, which is the order of their groups.
    subroots = _numbered(trees[-1].select(F.col("tree").alias("below"), "digest"), ["below"], scratch, "subroots")
    size = F.lit(groups.count()).cast("long")
    top = _rounds(subroots.select(F.lit(0).cast("long").alias("tree"), size.alias("size"), "place", "digest", "below"), levels, scratch, "top")
    found = top[-1].select("digest").first()
    if found is None:
        return leaves.select(*kept, *[F.lit(None).cast(t).alias(c) for c, t in (("subroot", "string"), ("root", "string"), ("proof", STEPS))]).limit(0)
    start = top[-1].select("*", F.lit(None).cast("string").alias("subroot"), F.array().cast(STEPS).alias("proof"))
    above = _ways(top, start, levels).select(F.col("below").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "proof")
    above = scratch.store(above, "ways")
    if len(trees) == 1:  # every group has a single row, which is its subroot
        proved = trees[0].join(above.drop("place"), "tree")
    else:
        proved = _ways(trees, above, levels)
    return proved.select("row.*", "subroot", F.lit(found.digest).alias("root"), "proof")


def proof_digests(documents: DataFrame) -> DataFrame:
    """Per document: its digest, its language's and the table's root, a digest of its proof, and whether it is verified.

    To show that a changed row is found out, `n_chars` is raised by one in the seventh of all documents
    whose id has a checksum that 7 divides. These give another root than the table's, unless `n_chars` is null.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    more = (F.col("n_chars").cast("decimal(20,0)") + 1).alias("n_chars")
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, row_digest([more if c == "n_chars" else c for c in columns]))
    leaves = documents.select("doc_id", "lang", row_digest(columns).alias("leaf"), changed.alias("changed"))
    proved = prove(leaves, "lang", ["doc_id"])
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    return proved.select(
        F.col("doc_id").cast("long").alias("doc_id"), "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), fold(F.coalesce("changed", "leaf"), "proof").alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
