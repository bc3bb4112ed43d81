"""Near-duplicate documents: fast similarity sketches, banding, and exact verification on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journey_credit.llm.batches import blocks, ship_library, texts_of
from journey_credit.llm.components import connected_components
from journey_credit.session import materialize

# Documents at a similarity of 0.8 agree in all ROWS places of some band with
# probability 1 - (1 - 0.8**5)**30, over 0.99999.
BANDS, ROWS = 30, 5
NOTHING = np.uint64(2**64 - 1)


def mixed(x: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of 64-bit numbers."""
    x = x + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``words``-word shingles; a shorter text is one shingle."""
    split = [t.encode().lower().split() for t in texts]  # of bytes: lowers A-Z, splits at ASCII white space
    codes, distinct = pd.factorize(np.array([w for ws in split for w in ws], dtype=object))
    hashes = pd.util.hash_array(distinct, categorize=False)[codes] if len(codes) else np.zeros(0, np.uint64)
    found, at = [], 0
    for ws in split:
        own, size = hashes[at : at + len(ws)], min(words, len(ws))
        at += len(ws)
        if not size:
            found.append(own)
            continue
        shingles = np.full(len(own) - size + 1, size, np.uint64)
        for i in range(size):
            shingles = mixed(shingles ^ own[i : len(own) - size + 1 + i], i + 1)
        found.append(np.unique(shingles))
    return found


def sketches(sets: list[np.ndarray], places: int) -> np.ndarray:
    """A fast similarity sketch of each set: ``places`` values that two sets share as often as elements.

    In each round every element falls into one hashed place with a hashed
    value, and a place keeps the smallest value of the first round that
    reached it.  From round ``places`` on, round by round, all elements go to
    one place after another, so every place fills after twice as many rounds; most sets are
    full after a few.
    """
    doc = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    sketch = np.full(len(sets) * places, NOTHING)
    for round_ in range(2 * places):
        if not len(items):
            break
        value = mixed(items, round_ + 101)
        place = (value % np.uint64(places)).astype(np.int64) if round_ < places else round_ - places
        value = (mixed(value, 7) >> np.uint64(10)) | np.uint64(round_ << 54)
        np.minimum.at(sketch, doc * places + place, value)
        open_ = (sketch.reshape(-1, places) == NOTHING).any(axis=1)[doc]
        items, doc = items[open_], doc[open_]
    return sketch.reshape(-1, places)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``percent``.

    Compares sets of ``shingle_words``-word shingles of whole texts, with A-Z
    lowered and words split at ASCII white space.  Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id reachable over links) and ``kept``.

    Equal sets are one node.  Nodes that agree in a band of their sketches
    share a bucket.  A bucket compares its members with one centre, the member
    with the fewest shingles that no other candidate has; in a group of near
    copies that is the text the others were made from.  Where a bucket still
    holds several components, an exact prefix filter finds the pairs that may
    link its smaller ones to others: two sets as similar as asked share one of
    their rarest shingles.  So a large group costs comparisons in proportion
    to its size, and no link between components is left out.  Every link is
    confirmed on the full sets.

    A text of fewer words is one shingle; null texts and texts without words
    have none and are linked with nothing.  Rows with one ``doc_id`` are one
    document; rows without are linked with nothing.  Other columns are ignored.
    """
    ship_library(docs.sparkSession)
    rows = docs.select("doc_id", F.col("text").cast("string"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    sketched = materialize(
        rows.mapInArrow(
            _sketcher(shingle_words), f"doc_id {id_type}, n_shingles long, key_a long, key_b long, bands array<long>"
        ),
        "near-sketches",
    )
    same_set = ["n_shingles", "key_a", "key_b"]
    nodes = materialize(
        sketched.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set).agg(F.min("doc_id").alias("node")),
        "near-nodes",
    )
    buckets = (
        sketched.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
        .select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), F.posexplode("bands"))
        .select("node", "n", F.xxhash64("pos", "col").alias("bucket"))
    )
    crowded = buckets.groupBy("bucket").count().where("count > 1").select("bucket")
    members = materialize(buckets.join(crowded, "bucket", "left_semi"), "near-members")
    suspects = materialize(members.select(F.col("node").alias("doc_id")).distinct(), "near-suspects")
    sets = materialize(
        rows.join(suspects, "doc_id", "left_semi").mapInArrow(
            _set_maker(shingle_words), f"node {id_type}, shingles array<long>"
        ),
        "near-sets",
    )

    members = materialize(_bounded(members, sets), "near-members")

    links = materialize(_confirmed(_with_centre(members, percent), sets, percent), "near-links")
    components = materialize(connected_components(links), "near-components")
    more = materialize(_confirmed(_across_components(members, components, sets, percent), sets, percent), "near-links")
    if not more.isEmpty():
        components = connected_components(links.unionByName(more))
    components = components.withColumnRenamed("id", "node")
    component_id = F.coalesce("component", "node", "doc_id")
    return (
        sketched.drop("bands")
        .join(nodes.join(components, "node", "left"), same_set, "left")
        .select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
    )


def _sketcher(words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sets = shingle_sets(texts_of(block), words)
            values = sketches(sets, BANDS * ROWS).reshape(-1, BANDS, ROWS)
            bands = np.zeros(values.shape[:2], np.uint64)
            for i in range(ROWS):
                bands = mixed(bands ^ values[:, :, i], i + 1)
            keys = [np.array([mixed(s, seed).sum(dtype=np.uint64) for s in sets], np.uint64) for seed in (11, 12)]
            offsets = np.arange(0, bands.size + 1, BANDS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column(0),
                    pa.array(np.array([len(s) for s in sets], np.int64)),
                    *(pa.array(k.view(np.int64)) for k in keys),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.reshape(-1).view(np.int64))),
                ],
                ["doc_id", "n_shingles", "key_a", "key_b", "bands"],
            )

    return sketch


def _set_maker(words: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sets = shingle_sets(texts_of(block), words)
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            items = pa.array(np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.ListArray.from_arrays(pa.array(offsets), items)], ["node", "shingles"]
            )

    return make


def _bounded(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Members with ``own``, how many of their shingles no other candidate has."""
    own = (
        sets.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle").agg(F.count(F.lit(1)).alias("n_nodes"), F.min("node").alias("node"))
        .where("n_nodes = 1")
        .groupBy("node").agg(F.count(F.lit(1)).alias("own"))
    )
    return members.join(own, "node", "left").withColumn("own", F.coalesce("own", F.lit(0)))


def _with_centre(members: DataFrame, percent: int) -> DataFrame:
    """Each member with its bucket's centre, unless their sizes or own shingles rule a link out."""
    centres = members.groupBy("bucket").agg(F.min(F.struct("own", "node", "n")).alias("centre"))
    a, b, n, m = F.col("node"), F.col("centre.node"), F.col("n"), F.col("centre.n")
    most_shared = F.least(n - F.col("own"), m - F.col("centre.own"))
    return (
        members.join(centres, "bucket")
        .where((a != b) & ((100 + percent) * most_shared >= percent * (n + m)))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .distinct()
    )


def _across_components(members: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that may link components which share a bucket.

    Orders each set by how rare its shingles are.  Of two sets that need k
    shingles in common, the first common one has at most size - k before it
    in either set.  For the smaller set that is a ninth of it at 80 percent, for the larger a fifth.
    So pages of one template that differ in a little more than is allowed hardly ever meet.
    """
    named = members.join(components.withColumnRenamed("id", "node"), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    largest = (
        named.groupBy("bucket", "component").count()
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n_components"), F.max(F.struct("count", "component")).alias("largest"))
        .where("n_components > 1")
        .select("bucket", F.col("largest.component").alias("largest"))
    )
    split = (
        named.join(largest, "bucket")
        .groupBy("node", "n", "component")
        .agg(F.max((F.col("component") != F.col("largest"))).alias("outside"))
    )
    shingles = materialize(
        sets.join(split, "node").select("node", "n", "component", "outside", F.explode("shingles").alias("shingle")),
        "near-shingles",
    )
    common = shingles.groupBy("shingle").count()
    before = F.row_number().over(Window.partitionBy("node").orderBy("count", "shingle")) - 1
    prefixes = materialize(
        shingles.join(common, "shingle")
        .withColumn("before", before)
        .where((100 * F.col("before") <= (100 - percent) * F.col("n")) & (F.col("count") > 1))
        .drop("count"),
        "near-prefixes",
    )
    smaller = prefixes.where((100 + percent) * F.col("before") <= (100 - percent) * F.col("n"))
    pairs = _sharing(smaller.where("outside"), prefixes, percent).unionByName(_sharing(smaller, prefixes.where("outside"), percent))
    return pairs.distinct()


def _sharing(smaller: DataFrame, larger: DataFrame, percent: int) -> DataFrame:
    """Pairs from different components, the first not larger, that share a shingle early enough in both."""
    x, y = smaller.alias("x"), larger.alias("y")
    needed = percent * (F.col("x.n") + F.col("y.n"))
    room = lambda side: (100 + percent) * (F.col(f"{side}.n") - F.col(f"{side}.before")) >= needed
    met = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
    return x.join(y, met & (F.col("x.n") <= F.col("y.n")) & room("x") & room("y")).select(
        F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets are similar enough."""
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(second, "b").join(first, "a")
        .select("a", "b", shared.alias("shared"), (F.size("x") + F.size("y")).alias("sizes"))
        .where(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared")))
        .select("a", "b")
    )
