"""The trie of conversation prefixes: what conversations share, by an Euler tour of the tree."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journey_credit.llm.batches import ship_library
from journey_credit.llm.running import distances_to_end, running_sums
from journey_credit.session import materialize

PATH = ["path_1", "path_2"]
# Ids that are joined to one text before they are hashed.
IDS_PER_TEXT = 50_000


class Trie(NamedTuple):
    """``nodes``, one per distinct prefix, and ``ends``: the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def hash_halves(text: Column) -> list[Column]:
    """Two independent 60-bit numbers of a text."""
    digest = F.sha2(text, 256)
    return [F.conv(F.substring(digest, start, 15), 16, 10).cast("long") for start in (1, 16)]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, tokens: Column | None = None) -> Trie:
    """Every distinct sequence of first turns as a node, with what its conversations would save by sharing it.

    ``turns``: ``conv_id`` (whole numbers), ``turn``, ``role`` and ``text``.
    ``conversations`` may list further ``conv_id`` that have no turns.
    ``tokens`` is the length of a turn, by default the characters of its text.

    ``nodes``: ``conv_id`` (the smallest conversation that begins so) and
    ``depth`` (turns, 0 at the root), which name a node together;
    ``parent_conv_id``; ``n_convs`` that begin so; ``n_children``; ``n_leaves`` below
    it, or 1 if it has no children; ``saved_tokens``, which the subtree's turns take beyond their first copy.
    ``ends``: ``conv_id`` and the node's ``path_1`` and ``path_2``, which ``nodes`` has too.

    Turns order by turn (null first), then role and text; null roles and texts
    count as empty, and repeated rows as turns of their own.  Rows without a
    ``conv_id`` are left out.  Without conversations there are no nodes.

    A prefix is known by the sum of its turns' hashes, each taken together with
    its position, so running sums give all prefixes of a conversation of any length.  The tour enters
    and leaves every node once, children by ``conv_id``.  Its arcs form a linked
    list; their distances from the end put them in order, and what lies between
    entering and leaving a node is its subtree.
    """
    content = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    said = F.sha2(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text"), 256)
    length = (tokens if tokens is not None else F.length("text")).cast("long")
    placed = running_sums(content, ["conv_id"], ["turn", "role", "text"], keep=["conv_id", said.alias("said"), length.alias("tokens")])
    at_place = hash_halves(F.concat_ws(" ", F.col("place").cast("string"), "said"))
    prefixes = running_sums(
        placed.select("conv_id", F.col("place").alias("depth"), "tokens", *[h.alias(p) for h, p in zip(at_place, PATH)]),
        ["conv_id"], ["depth"], PATH, keep=["conv_id", "depth", "tokens", *PATH],
    ).select("conv_id", "depth", "tokens", *[F.col(f"{p}_{x}").alias(f"{p}_{x}") for p in PATH for x in ("before", "sum")])
    prefixes = materialize(prefixes, "trie-prefixes")

    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", *[F.col(f"{p}_sum").alias(p) for p in PATH])).alias("end"))
    ends = ends.select("conv_id", *[F.col(f"end.{p}") for p in PATH])
    if conversations is not None:
        ids = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")).distinct()
        ends = ids.join(ends, "conv_id", "full").select("conv_id", *[F.coalesce(p, F.lit(0)).alias(p) for p in PATH])
    ends = materialize(ends, "trie-ends")

    nodes = prefixes.groupBy(*[F.col(f"{p}_sum").alias(p) for p in PATH]).agg(
        F.min("conv_id").alias("conv_id"),
        F.min("depth").alias("depth"),
        F.count(F.lit(1)).alias("n_convs"),
        F.min("tokens").alias("tokens"),
        *[F.min(f"{p}_before").alias(f"parent_{p}") for p in PATH],
    )
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    constants = {"depth": 0, "tokens": 0, **dict.fromkeys(PATH, 0)}
    root = root.select("*", *[F.lit(v).cast("long").alias(c) for c, v in constants.items()])
    root = root.withColumns({f"parent_{p}": F.lit(None).cast("long") for p in PATH})
    if root.isEmpty():
        return Trie(with_subtrees(nodes.unionByName(root), None), ends)
    return Trie(with_subtrees(nodes, root), ends)


def with_subtrees(nodes: DataFrame, root: DataFrame | None) -> DataFrame:
    """``nodes`` with their children, leaves and savings."""
    above = [f"parent_{p}" for p in PATH]
    wanted = [*PATH, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    if root is None:
        missing = [c for c in wanted if c not in nodes.columns]
        return nodes.select("*", *[F.lit(None).cast("long").alias(c) for c in missing]).select(wanted)

    # Ids count nodes from 1 by parent, then conversation, so that a node's next sibling has the next id; 0 is the root.
    numbered = running_sums(nodes, above, ["conv_id"]).withColumn("id", F.col("row") + 1).drop("row")
    numbered = numbered.unionByName(root.withColumns({"id": F.lit(0).cast("long"), "place": F.lit(1).cast("long")}))
    numbered = materialize(numbered, "trie-numbered")
    children = numbered.where(F.col(above[0]).isNotNull()).groupBy(*[F.col(a).alias(p) for a, p in zip(above, PATH)])
    tree = numbered.join(children.agg(F.count(F.lit(1)).alias("n_children")), PATH, "left")
    tree = materialize(tree.fillna(0, ["n_children"]), "trie-nodes")

    # Every node finds its parent's facts as sums over a group that the parent heads.
    facts = {"parent_id": "id", "parent_conv_id": "conv_id", "siblings": "n_children"}
    heads = tree.where("n_children > 0").select(
        *[F.col(p).alias(a) for a, p in zip(above, PATH)], F.lit(0).alias("id"), *[F.col(c).alias(f) for f, c in facts.items()]
    )
    below = tree.where("id > 0").select(*above, "id", *[F.lit(0).cast("long").alias(f) for f in facts])
    parents = running_sums(heads.unionByName(below), above, ["id"], list(facts)).where("id > 0")
    parents = parents.select("id", *[F.col(f"{f}_sum").alias(f) for f in facts])
    tree = materialize(tree.join(parents, "id", "left"), "trie-nodes")

    enter, leave = lambda c: F.col(c) * 2, lambda c: F.col(c) * 2 + 1
    arc = lambda item, following: F.struct(item.alias("item"), following.alias("next"), F.lit(1).cast("long").alias("steps"))
    links = tree.select(
        F.inline(
            F.filter(
                F.array(
                    F.when(F.col("n_children") == 0, arc(enter("id"), leave("id"))),
                    F.when((F.col("id") > 0) & (F.col("place") == 1), arc(enter("parent_id"), enter("id"))),
                    F.when(F.col("place") < F.col("siblings"), arc(leave("id"), enter("id") + 2)),
                    F.when(F.col("place") == F.col("siblings"), arc(leave("id"), leave("parent_id"))),
                ),
                lambda x: x.isNotNull(),
            )
        )
    )
    arcs = distances_to_end(links, end=1).select(
        F.floor(F.col("item") / 2).alias("id"), (F.col("item") % 2 == 0).alias("entering"), (-F.col("steps")).alias("position")
    )
    own = tree.select(
        "id",
        (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("tokens")).alias("saved"),
    )
    once = lambda c: F.when(F.col("entering"), F.col(c)).otherwise(0).alias(c)
    toured = running_sums(
        arcs.join(own, "id").select("id", "entering", "position", once("leaves"), once("saved")),
        [], ["position"], ["leaves", "saved"],
    )
    between = lambda c: F.sum(F.when(F.col("entering"), -F.col(f"{c}_before")).otherwise(F.col(f"{c}_sum")))
    subtrees = toured.groupBy("id").agg(between("leaves").alias("n_leaves"), between("saved").alias("saved_tokens"))
    return materialize(tree.join(subtrees, "id").select(wanted), "trie")


def id_list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` of every path in ``ends``.

    Texts of many ids are joined in parallel; hashing them in turn, the one step that
    can't be divided, holds one text at a time.
    """
    ship_library(ends.sparkSession)

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = []
        for batch in batches:
            for *path, conv in zip(*(batch.column(c).to_pylist() for c in (*PATH, "conv_id"))):
                if not texts or texts[-1][0] != path or len(texts[-1][2]) >= IDS_PER_TEXT:
                    texts.append((path, conv, []))
                texts[-1][2].append(str(conv))
            yield rows_of(texts[:-1])
            texts = texts[-1:]
        yield rows_of(texts)

    def rows_of(texts: list) -> pa.RecordBatch:
        columns = [*([path[i] for path, _, _ in texts] for i in range(len(PATH))), [first for _, first, _ in texts]]
        joined = pa.array([",".join(ids) for _, _, ids in texts], pa.string())
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), joined], [*PATH, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, sha = None, None
        for batch in batches:
            done = []
            for *at, ids in zip(*(batch.column(c).to_pylist() for c in (*PATH, "ids"))):
                if at == path:
                    sha.update(b"," + ids.encode())
                    continue
                if path:
                    done.append((*path, sha.hexdigest()))
                path, sha = at, hashlib.sha256(ids.encode())
            yield digests(done)
        yield digests([(*path, sha.hexdigest())] if path else [])

    def digests(done: list) -> pa.RecordBatch:
        schema = pa.schema([*((p, pa.int64()) for p in PATH), ("ends_sha256", pa.string())])
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)

    paths = ", ".join(f"{p} long" for p in PATH)
    joined = ends.repartitionByRange(*PATH, "conv_id").sortWithinPartitions(*PATH, "conv_id").select(*PATH, "conv_id")
    texts = joined.mapInArrow(join_ids, f"{paths}, first long, ids string")
    return texts.repartition(*PATH).sortWithinPartitions(*PATH, "first").mapInArrow(digest, f"{paths}, ends_sha256 string")


def trie_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the prefix trie, each with a digest of the conversations that end there."""
    trie = prefix_trie(turns, conversations)
    nodes = trie.nodes.join(id_list_digests(trie.ends), PATH, "left").drop(*PATH)
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
