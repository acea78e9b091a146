"""Top-k scoring of users (or items) against a catalogue of any size.

A top-k over every (user, item) pair must not be planned as a join of single
rows.  Instead users are dealt into batches and items into blocks of bounded row
counts.  One task takes a batch and all blocks of the catalogue, one after the other, and
keeps each user's k best items so far.  So only final lists leave a task, and what is
sent grows with the number of batches, not with lists for every block.  Where there are
fewer batches than cores, several tasks share the catalogue for a batch.  Nothing
passes through the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap import session as S
from tastemap.operators.ranking import top_k_per_group

#: Users of a batch at most and, while cores are idle, at least; items of a block.  All on average.
BATCH_ROWS, LEAST_BATCH_ROWS, BLOCK_ROWS = 50_000, 1000, 4000
#: Users whose scores for a block are held at a time.
CHUNK_USERS = 64
#: Cells of the score matrix that a task holds at a time.
CHUNK_CELLS = 500_000

LISTS_SCHEMA = "user_id BIGINT, pos INT, item_id BIGINT, score DOUBLE"


def best_cells(scores: np.ndarray, k: int, descending: bool):
    """Flat (row, column) arrays of each row's k best cells; ties go to the smaller column.

    Non-finite scores (removed items) never qualify.
    """
    key = -scores if descending else scores.copy()
    key[~np.isfinite(key)] = np.inf
    if key.shape[1] > k:
        kth = np.partition(key, k - 1, axis=1)[:, k - 1]
        mask = (key <= kth[:, None]) & np.isfinite(key)
    else:
        mask = np.isfinite(key)
    rows, cols = np.nonzero(mask)
    order = np.lexsort((cols, key[rows, cols], rows))
    rows, cols = rows[order], cols[order]
    first = np.searchsorted(rows, np.arange(len(scores)))
    keep = np.arange(len(rows)) - first[rows] < k
    return rows[keep], cols[keep]


def pair_scores(left: np.ndarray, right: np.ndarray, metric: str) -> np.ndarray:
    """Score matrix, summed dimension by dimension: equal vectors get equal scores wherever they stand."""
    total = np.zeros((len(left), len(right)))
    for d in range(left.shape[1]):
        a, b = left[:, d, None], right[None, :, d]
        total += a * b if metric == "dot" else (a - b) ** 2
    return total if metric == "dot" else np.sqrt(total)


def _unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors, from one packed group."""
    ids = packed.field("id").to_numpy(zero_copy_only=False)
    vectors = packed.field("features").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    order = np.argsort(ids, kind="stable")
    return ids[order], vectors.reshape(len(ids), -1)[order]


def _factors(left: np.ndarray, right: np.ndarray, metric: str) -> tuple[np.ndarray, np.ndarray]:
    """Vectors whose matrix product ranks pairs like the metric, greatest first, but for rounding."""
    if metric == "dot":
        return left, right
    one, squares = np.ones((len(left), 1)), (left**2).sum(axis=1, keepdims=True)
    return (np.hstack([2 * left, -squares, -one]),
            np.hstack([right, np.ones((len(right), 1)), (right**2).sum(axis=1, keepdims=True)]))


class _Chunk:
    """A few users, and the best items found for them so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, metric: str):
        self.ids, self.vectors, self.k, self.metric = ids, vectors, k, metric
        self.user, self.item, self.value = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.waiting, self.n_waiting = [], 0
        #: Value that an item must reach to be among the user's k best.
        self.least = np.full(len(ids), -np.inf)

    def offer(self, items: np.ndarray, vectors: np.ndarray, gone: tuple[np.ndarray, np.ndarray]) -> None:
        """Look for better items in a block; ``gone`` are (user, item) positions to leave out.

        A matrix product finds the pairs that may qualify, with room for its rounding.  Only these
        are scored dimension by dimension.
        """
        left, right = _factors(self.vectors, vectors, self.metric)
        with np.errstate(all="ignore"):
            near = left @ right.T
            room = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1).max() * (left.shape[1] + 8) * 1e-15
            near[gone] = -np.inf
            limit = (self.least if self.metric == "dot" else -(self.least**2)) - room
            if np.isneginf(self.least).any():
                near[~np.isfinite(near)] = -np.inf
                if len(items) > self.k:
                    limit = np.fmax(limit, np.partition(near, -self.k, axis=1)[:, -self.k] - room)
            limit = np.fmax(limit, np.finfo(np.float64).min)
            row, col = np.divmod(np.flatnonzero(near >= limit[:, None]), len(items))
            value = np.zeros(len(row))
            for d in range(vectors.shape[1]):
                a, b = self.vectors[row, d], vectors[col, d]
                value += a * b if self.metric == "dot" else (a - b) ** 2
            if self.metric != "dot":
                value = -np.sqrt(value)
            keep = np.isfinite(value) & (value >= self.least[row])
        self.waiting.append((row[keep], items[col[keep]], value[keep]))
        self.n_waiting += int(keep.sum())
        if self.n_waiting > self.k * len(self.ids) or np.isneginf(self.least).any():
            self.cut()

    def cut(self) -> None:
        """Keep each user's k best; equal values go by item id."""
        user, item, value = map(np.concatenate, zip((self.user, self.item, self.value), *self.waiting, strict=True))
        order = np.lexsort((item, -value, user))
        user, item, value = user[order], item[order], value[order]
        pos = np.arange(len(user)) - np.searchsorted(user, user) + 1
        self.least[user[pos == self.k]] = value[pos == self.k]
        keep = pos <= self.k
        self.user, self.item, self.value = user[keep], item[keep], value[keep]
        self.waiting, self.n_waiting = [], 0

    def lists(self) -> pa.RecordBatch:
        self.cut()
        score = self.value if self.metric == "dot" else np.abs(self.value)
        pos = np.arange(len(self.user)) - np.searchsorted(self.user, self.user) + 1
        return pa.RecordBatch.from_pydict({"user_id": self.ids[self.user], "pos": pos.astype(np.int32), "item_id": self.item, "score": score})


class _Batch:
    """Users who meet the catalogue together."""

    def __init__(self, users: pa.Array, k: int, metric: str, exclude_self: bool):
        self.ids, vectors = _unpack(users)
        self.exclude_self = exclude_self
        self.starts = np.arange(0, len(self.ids), CHUNK_USERS)
        self.chunks = [_Chunk(self.ids[lo : lo + CHUNK_USERS], vectors[lo : lo + CHUNK_USERS], k, metric) for lo in self.starts]

    def meet(self, packed: pa.Array, removed: pa.Array | None) -> None:
        items, vectors = _unpack(packed)
        who, what = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if removed is not None:
            who, what = (removed.field(n).to_numpy(zero_copy_only=False) for n in ("user", "item"))
        if self.exclude_self:
            both = np.intersect1d(self.ids, items)
            who, what = np.concatenate([who, both]), np.concatenate([what, both])
        known = np.isin(who, self.ids) & np.isin(what, items)
        row, col = np.searchsorted(self.ids, who[known]), np.searchsorted(items, what[known])
        order = np.argsort(row, kind="stable")
        row, col = row[order], col[order]
        ends = np.searchsorted(row, np.append(self.starts, len(self.ids)))
        for chunk, start, lo, hi in zip(self.chunks, self.starts, ends[:-1], ends[1:], strict=True):
            chunk.offer(items, vectors, (row[lo:hi] - start, col[lo:hi]))


def score_batches(k: int, metric: str, exclude_self: bool):
    """Rows come sorted: a batch of users, then for every block the pairs to remove, if any, and its items."""

    def run(batches):
        now, removed = None, None
        for part in batches:
            for row in range(part.num_rows):
                users, items, pairs = (part.column(c)[row].values for c in ("users", "items", "removed"))
                if users is not None:
                    now = _Batch(users, k, metric, exclude_self)
                elif pairs is not None:
                    removed = pairs
                elif now is not None:
                    now.meet(items, removed)
                    removed = None
        if now is not None:
            yield from (chunk.lists() for chunk in now.chunks)

    return run


def top_k_scores(
    queries: DataFrame,
    catalogue: DataFrame,
    k: int,
    query_id: str = "user_id",
    catalogue_id: str = "item_id",
    seen: DataFrame | None = None,
    metric: str = "dot",
    exclude_self: bool = False,
    batch_rows: int = BATCH_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Per query row, the k best catalogue rows.

    ``metric='dot'`` ranks by dot product descending; ``metric='l2'`` by
    Euclidean distance ascending.  Ties go to the smaller catalogue id.  With
    ``seen`` (query_id, item_id) rows, those items are removed before the cut;
    ``exclude_self`` removes the catalogue row whose id equals the query id.
    Ids must be unique; rows without an id or a vector are left out.
    Output: (user_id, pos, item_id, score), ``user_id`` being the query id.
    """
    spark = queries.sparkSession
    S.ship_package(spark)
    left = queries.select(F.col(query_id).cast("bigint").alias("id"), "features").dropna()
    right = catalogue.select(F.col(catalogue_id).cast("bigint").alias("id"), "features").dropna()
    n_users, cores = left.count(), spark.sparkContext.defaultParallelism
    n_batches = max(1, -(-n_users // batch_rows), min(cores, -(-n_users // LEAST_BATCH_ROWS)))
    n_blocks = max(1, -(-right.count() // block_rows))
    shares = max(1, min(n_blocks, cores // n_batches))

    def part_of(col, parts):
        return F.pmod(F.xxhash64(col), F.lit(parts)).cast("int")

    def each(parts):
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    def packed(rows, parts, own, name):
        return rows.groupBy(part_of("id", parts).alias(own)).agg(F.collect_list(F.struct("id", "features")).alias(name))

    met = packed(left, n_batches, "batch", "users").select("batch", each(shares).alias("share"), F.lit(-1).alias("block"), "users")
    blocks = packed(right, n_blocks, "block", "items").withColumn("share", F.pmod("block", F.lit(shares)))
    met = met.unionByName(blocks.withColumn("batch", each(n_batches)), allowMissingColumns=True)
    if seen is None:
        met = met.withColumn("removed", F.lit(None).cast("array<struct<user:bigint,item:bigint>>"))
    else:
        gone = seen.select(F.col(query_id).cast("bigint").alias("user"), F.col("item_id").cast("bigint").alias("item")).dropna()
        gone = gone.groupBy(part_of("user", n_batches).alias("batch"), part_of("item", n_blocks).alias("block"))
        gone = gone.agg(F.collect_list(F.struct("user", "item")).alias("removed")).withColumn("share", F.pmod("block", F.lit(shares)))
        met = met.unionByName(gone, allowMissingColumns=True)
    met = met.repartitionById(n_batches * shares, (F.col("batch") * shares + F.col("share")).cast("int"))
    met = met.sortWithinPartitions("block", F.col("items").isNotNull())
    lists = met.select("users", "items", "removed").mapInArrow(score_batches(k, metric, exclude_self), LISTS_SCHEMA)
    if shares == 1:
        return lists
    order = [F.desc("score") if metric == "dot" else F.asc("score"), F.asc("item_id")]
    return top_k_per_group(lists.drop("pos"), ["user_id"], order, k).select("user_id", F.col("pos").cast("int"), "item_id", "score")
