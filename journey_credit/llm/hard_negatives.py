"""Hard negatives: for anchors and their nearest rows of the same label, close rows of other labels, by an inverted multi-index."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journey_credit.llm.batches import ship_library
from journey_credit.session import materialize

# Vectors that the codebooks are fitted to, codes for each half, and rounds of fitting.
SAMPLE_ROWS = 4096
CODES = 16
FIT_ROUNDS = 8
# Vector components that one task indexes at a time.
SHARD_COMPONENTS = 2_000_000
ANY_SCORE = (-(1 << 62), 1 << 62)


class MultiIndex:
    """Vectors in cells, one for each pair of a code for the first half and one for the second.

    A code's radius is the distance of its furthest vector, so no inner
    product in a cell exceeds the sum over both halves of the code's product
    with the query plus the radius times the query's length.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: Sequence[np.ndarray]):
        self.books, self.half = books, books[0].shape[1]
        halves = vectors[:, : self.half], vectors[:, self.half :]
        codes = [nearest_code(x, book) for x, book in zip(halves, books)]
        self.used = [np.unique(c) for c in codes]
        self.radii = [np.zeros(len(book)) for book in books]
        for x, code, book, radius in zip(halves, codes, books, self.radii):
            np.maximum.at(radius, code, np.linalg.norm(x - book[code], axis=1))
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))

    def search(self, query: np.ndarray, allowed: np.ndarray, windows: Sequence[tuple[int, int]], k: int):
        """For each window of scores, the ``k`` best allowed rows in it as (score, id); equal scores by smaller id.

        Cells come off a heap by falling bound.  A window is certain once its
        last place, or its lower end, is above the bound of all cells to come.
        """
        sides = []
        for part, book, radius, used in zip((query[: self.half], query[self.half :]), self.books, self.radii, self.used):
            bound = book[used] @ part + np.linalg.norm(part) * radius[used]
            best_first = np.argsort(-bound)
            sides.append((bound[best_first], used[best_first]))
        (first, codes), (second, other_codes) = sides
        found = [[] for _ in windows]
        least = [low for low, _ in windows]
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            slack = 1e-3 - bound  # scores are whole numbers, bounds may be off in the last digits
            if all(low > slack for low in least):
                break
            if j + 1 < len(second):
                heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            cell = codes[i] * len(self.books[1]) + other_codes[j]
            rows = slice(self.starts[cell], self.starts[cell + 1])
            if rows.start == rows.stop:
                continue
            scores = np.where(allowed[rows], self.vectors[rows] @ query, -np.inf)
            top = scores.max()
            for w, (_, high) in enumerate(windows):
                if top < least[w]:
                    continue
                hits = np.flatnonzero((scores >= least[w]) & (scores <= high))
                if len(hits):
                    hits = hits[np.lexsort((self.ids[rows][hits], -scores[hits]))[:k]]
                    new = zip((-scores[hits]).astype(np.int64).tolist(), self.ids[rows][hits].tolist())
                    found[w] = sorted([*found[w], *new])[:k]
                    if len(found[w]) == k:
                        least[w] = -found[w][-1][0]
        return [[(-score, row) for score, row in rows] for rows in found]


def nearest_code(vectors: np.ndarray, book: np.ndarray) -> np.ndarray:
    return np.argmin((book**2).sum(1) - 2 * vectors @ book.T, axis=1)


def fit_codebook(vectors: np.ndarray, codes: int = CODES) -> np.ndarray:
    """Centres of ``vectors`` by k-means, begun at vectors spread over the sample."""
    if not len(vectors):
        return np.zeros((1, vectors.shape[1]))
    book = np.unique(vectors[np.linspace(0, len(vectors) - 1, codes).astype(int)], axis=0)
    for _ in range(FIT_ROUNDS):
        nearest = nearest_code(vectors, book)
        book = np.array([vectors[nearest == c].mean(0) if (nearest == c).any() else book[c] for c in range(len(book))])
    return book


def whole_vectors(lists: pa.Array, dims: int, scale: int) -> np.ndarray:
    """Rows of ``floor(scale * x)`` for lists of numbers, with zeros where a list is short."""
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    vectors = np.zeros((len(lists), dims))
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors[np.arange(dims) < lengths[:, None]] = np.floor(scale * values)
    return vectors


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``embedding`` of rows that have all three, with finite numbers only."""
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    return vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding"
    ).where("vec_id is not null and label is not null and embedding is not null").where(F.forall("embedding", finite))


def search_windows(
    vectors: DataFrame, queries: DataFrame, books: Sequence[np.ndarray], shards: int, k: int, same_label: bool, scale: int
) -> DataFrame:
    """``query_id``, ``window``, ``found_id``, ``score`` and ``rank`` of the ``k`` best rows in each score window of each query.

    ``queries`` are vectors with ``windows``, arrays of ``low`` and ``high``.  Rows are
    dealt into shards by id.  A task indexes one shard, then lets all queries
    pass by, so it holds one shard and a batch of queries however many there are.
    """
    ship_library(vectors.sparkSession)
    dims = sum(book.shape[1] for book in books)
    no_windows = F.lit(None).cast(queries.schema["windows"].dataType)
    rows = vectors.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("long").alias("shard"), "vec_id", "label", "embedding", no_windows.alias("windows")
    )
    asked = queries.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), "vec_id", "label", "embedding", "windows"
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, pieces, index = None, [], None
        for batch in batches:
            shards_, asks = batch.column("shard").to_numpy(), batch.column("windows").is_valid().to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(shards_) != 0) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *edges], [*edges, batch.num_rows]):
                if start == end:
                    continue
                if shards_[start] != shard:
                    shard, pieces, index = shards_[start], [], None
                piece = batch.slice(start, end - start)
                if not asks[start]:
                    pieces.append(columns_of(piece))
                elif pieces:
                    index = index or MultiIndex(*first_of_ids(*map(np.concatenate, zip(*pieces))), books)
                    yield answers(index, piece)

    def columns_of(piece: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        ids, labels = (piece.column(c).to_numpy() for c in ("vec_id", "label"))
        return first_of_ids(ids, labels, whole_vectors(piece.column("embedding"), dims, scale))

    def answers(index: MultiIndex, piece: pa.RecordBatch) -> pa.RecordBatch:
        results = []
        for query_id, label, vector, windows in zip(*columns_of(piece), piece.column("windows").to_pylist()):
            allowed = (index.labels == label) == same_label
            if same_label:
                allowed &= index.ids != query_id
            found = index.search(vector, allowed, [(w["low"], w["high"]) for w in windows], k)
            results += [(query_id, w, row, score) for w, rows in enumerate(found) for score, row in rows]
        columns = np.array(results, np.int64).reshape(-1, 4).T
        return pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["query_id", "window", "found_id", "score"])

    together = rows.unionByName(asked).repartition("shard").sortWithinPartitions("shard", F.col("windows").isNotNull(), "vec_id", "label", "embedding")
    best = Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "found_id")
    found = together.mapInArrow(search, "query_id long, window long, found_id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def first_of_ids(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
    """The first row of each id, for rows in the order of their ids."""
    first = np.concatenate([[True], ids[1:] != ids[:-1]])
    return ids[first], labels[first], vectors[first]


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """The best-scored rows of other labels for every anchor and each of its nearest rows of the same label.

    ``vectors``: ``vec_id``, ``label`` and ``embedding``.  Components are rounded down
    to whole numbers of ``1 / scale``, so scores (inner products with the anchor) are exact
    whole numbers.  Of other labels, only rows with a score between the two
    ``percent`` of the positive's count: closer ones may be mislabelled, others are easy.
    Equal scores order by id.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.  An anchor without positives, or a positive without such negatives, has no row.

    Rows with a null id, label or vector, or with a null or non-finite
    component, take no part.  Rows that share an id count once, as the one with
    the lowest label, then vector.  Short vectors are filled up with zeros.  The codebooks are
    fitted to ``SAMPLE_ROWS`` rows; all rows are indexed, and the bounds make every result exact.
    """
    rows = usable(vectors)
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.max(F.size("embedding")), F.lit(0)).alias("dims")).first()
    shards = max(1, -(-size.rows * size.dims // SHARD_COMPONENTS))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").limit(SAMPLE_ROWS).toArrow()["embedding"]
    sample = whole_vectors(sample.combine_chunks(), size.dims, scale)
    half = size.dims // 2
    books = [fit_codebook(sample[:, :half]), fit_codebook(sample[:, half:])]

    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    anchors = materialize(anchors.select("vec_id", "row.*"), "anchors")
    window = lambda low, high: F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))
    everything = F.array(window(*map(F.lit, ANY_SCORE)))
    near = materialize(search_windows(rows, anchors.withColumn("windows", everything), books, shards, positives, True, scale), "positives")

    # Whole scores s with low * p <= 100 * s <= high * p, for the positive's score p.
    low, high = (F.col("score") * p for p in percent)
    bounds = window(-floor_hundredth(-low), floor_hundredth(high))
    listed = near.groupBy(F.col("query_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", bounds.alias("window")))).alias("w"))
    asked = anchors.join(listed.select("vec_id", F.col("w.window").alias("windows")), "vec_id")
    far = search_windows(rows, asked, books, shards, negatives, False, scale)
    pairs = near.select("query_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(pairs, ["query_id", "window"]).select(
        F.col("query_id").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def floor_hundredth(x: Column) -> Column:
    """``x / 100`` rounded down, in whole numbers."""
    return ((x - F.pmod(x, F.lit(100))) / 100).cast("long")
