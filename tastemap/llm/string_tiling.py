"""Benchmark passages in texts, found by greedy string tiling.

Texts and benchmark items that share a run of words are paired.  In each pair the
longest common run is marked, then the longest among what is left, and so on;
the share of the item under such tiles also finds passages put in another order.
"""

from __future__ import annotations

import heapq
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tastemap import session as S
from tastemap.llm.common import slices, stored, text_rows

#: Words of the shortest tile; share of an item's words under tiles that counts as a leak.
TILE, COVERAGE = 5, 0.8
#: Bits of the filter that sorts out texts without a shared run: 2 MB whatever the benchmark's size.
FILTER_BITS = 24
_BASE = np.uint64(0x9E3779B97F4A7C15)
WORD = re.compile(r"\w+")


def word_hashes(text: str) -> np.ndarray:
    words = [w.encode("utf-8", "surrogatepass") for w in WORD.findall(text.lower())]
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def running_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``size`` words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * _BASE + words[i : n + i]
    return out ^ (out >> np.uint64(29))


def tile(item: np.ndarray, text: np.ndarray, least: int = TILE) -> list[tuple[int, int, int]]:
    """Tiles (start in item, start in text, words), longest first; ties by position."""
    least = min(least, len(item))
    if not least:
        return []
    places: dict[int, list[int]] = {}
    for i, h in enumerate(running_hashes(item, least).tolist()):
        places.setdefault(h, []).append(i)
    ours = running_hashes(text, least)
    hits = np.flatnonzero(np.isin(ours, np.fromiter(places, np.uint64, len(places))))
    seeds = sorted((j - i, i) for j in hits.tolist() for i in places[int(ours[j])])
    runs: list[list[int]] = []  # maximal matches: diagonal, start in item, words
    for diagonal, i in seeds:
        if runs and runs[-1][0] == diagonal and runs[-1][1] + runs[-1][2] - least + 1 == i:
            runs[-1][2] += 1
        else:
            runs.append([diagonal, i, least])
    heap = [(-n, i, d + i) for d, i, n in runs]
    heapq.heapify(heap)
    used_item, used_text, found = np.zeros(len(item), bool), np.zeros(len(text), bool), []
    while heap:
        n, i, j = heapq.heappop(heap)
        taken = used_item[i : i - n] | used_text[j : j - n]
        if not taken.any():
            used_item[i : i - n] = used_text[j : j - n] = True
            found.append((i, j, -n))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[True], taken, [True]]).astype(np.int8)))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if b - a >= least:
                heapq.heappush(heap, (a - b, i + a, j + a))
    return found


def benchmark_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", coverage: float = COVERAGE) -> DataFrame:
    """One row per text and item it holds: id, item, coverage, n_tiles, longest_tile.

    Null and wordless texts or items match nothing; an item of fewer than five
    words must occur whole.  Repeated rows of the benchmark count once.
    """
    spark = docs.sparkSession
    S.ship_package(spark)
    kind, item_kind = docs.schema[id_col].dataType.simpleString(), items.schema[item_col].dataType.simpleString()

    def item_seeds(batches):
        for part, texts in slices(batches):
            words = [word_hashes(t) for t in texts]
            yield pa.RecordBatch.from_pydict({"item": part.column("id"), "item_text": texts, "least": [min(TILE, len(w)) for w in words], "seeds": pa.array([np.unique(running_hashes(w, min(TILE, len(w)))).view(np.int64) if len(w) else [] for w in words], pa.list_(pa.int64()))})

    seeded = stored(text_rows(items, item_col, item_text_col).distinct().mapInArrow(item_seeds, f"item {item_kind}, item_text string, least bigint, seeds array<bigint>"), "benchmark-seeds")
    seeds = seeded.select("item", "item_text", "least", F.explode("seeds").alias("seed"))
    slots = np.zeros(1 << FILTER_BITS, bool)
    chosen = seeds.select(F.shiftrightunsigned("seed", 64 - FILTER_BITS).alias("slot")).distinct().toPandas()
    slots[chosen.slot.to_numpy(np.int64)] = True
    sizes = [r.least for r in seeds.select("least").distinct().collect()]
    shared = spark.sparkContext.broadcast(np.packbits(slots))

    def text_seeds(batches):
        slots = np.unpackbits(shared.value).astype(bool)
        for part, texts in slices(batches):
            found = []
            for text in texts:
                words = word_hashes(text)
                runs = np.concatenate([np.zeros(0, np.uint64), *(running_hashes(words, n) for n in sizes)])
                found.append(np.unique(runs[slots[(runs >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]]).view(np.int64))
            keep = pa.array([len(x) > 0 for x in found], pa.bool_())
            yield pa.RecordBatch.from_pydict({"id": part.column("id"), "text": texts, "seeds": pa.array(found, pa.list_(pa.int64()))}).filter(keep)

    near = stored(text_rows(docs, id_col, text_col).mapInArrow(text_seeds, f"id {kind}, text string, seeds array<bigint>"), "seeded-texts")
    pairs = near.select("id", F.explode("seeds").alias("seed")).join(seeds.select("seed", "item"), "seed").select("id", "item").distinct()

    def tiles(batches):
        for part, texts in slices(batches):
            rows = []
            for text, item in zip(texts, part.column("item_text").to_pylist(), strict=True):
                words = word_hashes(item)
                found = tile(words, word_hashes(text))
                rows.append((sum(n for *_, n in found) / max(len(words), 1), len(found), max((n for *_, n in found), default=0)))
            share, count, longest = map(list, zip(*rows, strict=True))
            yield pa.RecordBatch.from_pydict({"id": part.column("id"), "item": part.column("item"), "coverage": share, "n_tiles": count, "longest_tile": longest})

    both = pairs.join(near.select("id", "text"), "id").join(seeded.select("item", "item_text"), "item").select("id", "item", "text", "item_text")
    found = both.mapInArrow(tiles, f"id {kind}, item {item_kind}, coverage double, n_tiles bigint, longest_tile bigint").where(F.col("coverage") >= coverage)
    return found.groupBy("id", "item").agg(F.max("coverage").alias("coverage"), F.max("n_tiles").alias("n_tiles"), F.max("longest_tile").alias("longest_tile")).withColumnsRenamed({"id": id_col, "item": item_col})
