"""Near-duplicate groups by MinHash with tensored banding.

Two small collections of hash tuples are computed per text; every pair of one
tuple from each is a table key, so 32 hash values serve 64 tables.  Texts that
share a key are compared on their full shingle sets, and confirmed links are
joined into components.

Sharing a key is likely for texts that are alike, but not certain.  So the shingles of each
set are also put in order, rare ones first.  Two sets alike enough must share one of their
first few.  Texts that do and are not in one component yet are compared too.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tastemap import session as S
from tastemap.llm.common import slices, stored, text_rows

SHINGLE = 5
#: Tuples in each of the two collections, hash values in a tuple.
TUPLES, WIDTH = 8, 2
HASHES = 2 * TUPLES * WIDTH
#: Members picked at random in each bucket that all others are compared with first.
OTHERS = 5
#: Members of a bucket that a later comparison takes at a time.
BLOCK = 500
#: Odds of passing over a link in the last comparison: about those of two equal hashes.
RARE = 1e-12
#: Words of the bit map that picks the texts to compare; a word has 64 bits.
SIEVE = 1 << 20
#: Texts in which common shingles are looked for, about.
SAMPLE = 20_000
#: Smallest shingle hashes that two texts are compared on before their full sets are.
HEAD = 64
#: One byte of every hash value, eight to a column: enough to count the shared ones.
SKETCH = [f"sketch_{i}" for i in range(HASHES // 8)]
_RANDOM = np.random.default_rng(20)
_XOR = _RANDOM.integers(1, 2**63, HASHES, dtype=np.uint64)
_MULTIPLY = _RANDOM.integers(1, 2**63, HASHES, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str, size: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of the distinct word shingles; a shorter text is one shingle, no words none.

    Words are parted by ASCII white space and lower-cased in A-Z only.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(size, len(h))
    out = np.full(len(h) - n + 1, np.uint64(n))
    for i in range(n):
        out = out * _BASE + _mix(h[i : len(h) - n + 1 + i] + np.uint64(i))
    return np.unique(_mix(out))


def _signatures(batches):
    for part, texts in slices(batches):
        sets = [shingle_set(t) for t in texts]
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        full = np.flatnonzero(sizes)
        least = np.zeros((len(sets), HASHES), np.int64)
        check = np.zeros((len(sets), 2), np.int64)
        if len(full):
            flat = np.concatenate(sets)
            starts = (np.cumsum(sizes) - sizes)[full]
            for i in range(HASHES):
                least[full, i] = np.minimum.reduceat((flat ^ _XOR[i]) * _MULTIPLY[i], starts).view(np.int64)
            check[full, 0] = np.add.reduceat(flat, starts).view(np.int64)
            check[full, 1] = np.add.reduceat(_mix(flat + _BASE), starts).view(np.int64)
        yield pa.RecordBatch.from_pydict({
            "id": part.column("id"), "n": sizes, "set_a": check[:, 0], "set_b": check[:, 1],
            "least": pa.FixedSizeListArray.from_arrays(pa.array(least.ravel()), HASHES).cast(pa.list_(pa.int64())),
            **dict(zip(SKETCH, (least >> 16).astype(np.uint8).view(np.int64).T.copy(), strict=True)),
        })


def _sets(batches):
    for part, texts in slices(batches):
        sets = [shingle_set(t) for t in texts]
        # The highest bits keep the order, so that the first hashes are a sample that both texts draw alike.
        heads = [(x[:HEAD] >> np.uint64(33)).astype(np.int32) for x in sets]
        yield pa.RecordBatch.from_pydict({
            "id": part.column("id"), "head": pa.array(heads, pa.list_(pa.int32())),
            "shingles": pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))})


def first_shingles(shingles: np.ndarray, percent: int, common: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, int]:
    """A set's first shingles, those in ``common`` (sorted, with ``counts``) last, and how many a smaller set needs.

    A link shares ``percent`` of the larger set, so it can't lack all of that set's shingles
    but for the rest and one more.  Of the smaller set it shares still more.  This holds for
    any order that all sets follow; with rare shingles first, few other sets share one.
    """
    n = len(shingles)
    if not n:
        return shingles, 0
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        shingles = shingles[np.argsort(np.where(common[at] == shingles, counts[at], 0), kind="stable")]
    return shingles[: n * (100 - percent) // 100 + 1], n * (100 - percent) // (100 + percent) + 1


def _common_shingles(rows: DataFrame, sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several of about ``SAMPLE`` texts have, sorted, and in how many.

    They only decide which shingles come last, not which texts are linked.
    """
    one_in = max(1, sets.count() // SAMPLE)
    chosen = _picked(rows, sets.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(one_in)) == 0).select("id"))

    def run(batches):
        for _, texts in slices(batches):
            yield pa.RecordBatch.from_pydict({"shingle": np.concatenate([shingle_set(t) for t in texts]).view(np.int64)})

    found = chosen.mapInArrow(run, "shingle bigint").groupBy("shingle").agg(F.count("*").alias("n")).where(F.col("n") > 2).toPandas()
    shingles = found["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], found["n"].to_numpy(np.int64)[order]


def _first_rows(percent: int, common):
    def run(batches):
        for part, texts in slices(batches):
            found = [first_shingles(shingle_set(t), percent, *common.value) for t in texts]
            sizes = np.fromiter((len(keys) for keys, _ in found), np.int64, len(found))
            early = [np.arange(len(keys)) < few for keys, few in found]
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id").take(pa.array(np.repeat(np.arange(len(found)), sizes))),
                "key": np.concatenate([keys for keys, _ in found]).view(np.int64), "early": np.concatenate(early)})

    return run


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest id reachable over undirected edges (a, b).

    Every round takes the smallest label among the neighbours, then the label of
    that label; each is a written table, so rounds don't pile up.
    """
    both = stored(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
        step = labels.join(near, labels.node == near.a).select("node", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("far"))
        new = stored(step.join(jump, "next", "left").select("node", F.least("next", F.coalesce("far", "next")).alias("component"), (F.least("next", F.coalesce("far", "next")) != F.col("component")).alias("moved")), "labels")
        moved = new.where("moved").limit(1).count()
        labels = new.select("node", "component")
        if not moved:
            return labels


def least_shared(percent: int, hashes: int = HASHES, odds: float = 1e-6) -> int:
    """Hash values that two sets with this Jaccard share, but for a case with these odds."""
    share, fewer, below = percent / 100, 0, 0.0
    while fewer < hashes:
        below += comb(hashes, fewer) * share**fewer * (1 - share) ** (hashes - fewer)
        if below > odds:
            break
        fewer += 1
    return fewer


def _may_link(percent: int, odds: float = 1e-6) -> Column:
    """Whether sizes and hash values of a pair (a, b) leave room for a link."""
    other = F.lit(0)
    for name in SKETCH:
        bits = F.col(f"{name}_a").bitwiseXOR(F.col(f"{name}_b"))
        for step in (4, 2, 1):  # gather each byte's bits in its lowest one
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, step))
        other = other + F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))
    return (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent) & (other <= HASHES - least_shared(percent, odds=odds))


def _side(rows: DataFrame, name: str, *more: Column | str) -> DataFrame:
    """Id, size and sketch of the member called ``name`` in a pair."""
    return rows.select(F.col("id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ["n", *SKETCH]), *more)


def _picked(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows with a wanted id, and a few others, without shuffling their texts.

    The ids' hashes set bits in a map of at most ``SIEVE`` words, which is broadcast.
    """
    spot = F.xxhash64("id")
    word, bit = F.pmod(spot, F.lit(SIEVE)).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(spot, 58).cast("int"))
    sieve = wanted.groupBy(word).agg(F.bit_or(bit).alias("bits"))
    return rows.withColumn("word", word).join(F.broadcast(sieve), "word").where(F.col("bits").bitwiseAND(bit) != 0).select("id", "text")


def _confirmed(rows: DataFrame, pairs: DataFrame, kind: str, percent: int, odds: float = 1e-6) -> DataFrame:
    """The pairs whose full shingle sets are alike enough.

    Of the smallest hashes in either set, a pair shares about as large a part as of all.
    Full sets are sent only for pairs that this leaves.
    """
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    full = stored(_picked(rows, wanted).mapInArrow(_sets, f"id {kind}, head array<int>, shingles array<bigint>"), "shingles")
    heads = pairs.join(full.select(F.col("id").alias("a"), F.col("head").alias("ha")), "a").join(full.select(F.col("id").alias("b"), F.col("head").alias("hb")), "b")
    least = F.slice(F.array_sort(F.array_union("ha", "hb")), 1, HEAD)
    shared = F.size(F.array_intersect(F.array_intersect("ha", "hb"), least))
    pairs = heads.where(shared * HEAD >= F.size(least) * least_shared(percent, HEAD, odds)).select("a", "b")
    both = pairs.join(full.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a").join(full.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b")
    common = F.size(F.array_intersect("sa", "sb"))
    return stored(both.where(common * 100 >= (F.size("sa") + F.size("sb") - common) * percent).select("a", "b"), "confirmed")


def _split_buckets(placed: DataFrame) -> DataFrame:
    """Buckets with several components: the largest one, members outside it, and blocks for all."""
    parts = placed.groupBy("key", "component").agg(F.count("*").alias("m"))
    most = F.max(F.struct("m", "component"))
    split = parts.groupBy("key").agg(F.sum("m").alias("m"), F.count("*").alias("parts"), most.alias("most")).where("parts > 1")
    return split.select("key", F.col("most.component").alias("main"), (F.col("m") - F.col("most.m")).alias("apart"), F.ceil(F.col("m") / BLOCK).cast("int").alias("blocks"))


def _unmet_pairs(members: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that share a bucket, may be linked and lie in different components so far.

    In each bucket, whoever is outside its largest component is held against all
    members, in blocks; the join itself keeps only pairs that may be linked.  The smaller
    set of a pair must have the bucket's shingle ``early``.
    """
    placed = members.select("key", "id", "early").join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = placed.join(_split_buckets(placed), "key").join(sets.select("id", "n", *SKETCH), "id")
    still = stored(placed, "members-apart")
    held = _side(still, "a", F.col("component").alias("of_a"), F.col("early").alias("early_a"), "key", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"))
    asking = still.where("component <> main").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    asking = _side(asking, "b", F.col("component").alias("of_b"), F.col("early").alias("early_b"), "key", "block", "main")
    once = (F.col("of_a") == F.col("main")) | (F.col("a") < F.col("b"))
    same = (held.key == asking.key) & (held.block == asking.block)
    early = (F.col("early_a") & (F.col("n_a") <= F.col("n_b"))) | (F.col("early_b") & (F.col("n_b") <= F.col("n_a")))
    return held.join(asking, same & (F.col("of_a") != F.col("of_b")) & once & early & _may_link(percent, RARE)).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """One row per text: id, n_shingles, component_id (smallest id reachable) and kept.

    Two texts are linked if 100 x shared shingles >= ``percent`` x all their
    shingles, confirmed on full sets.  Null and empty texts link to nothing.
    Equal sets are one candidate.  In each bucket a text first meets the most
    connected member and a few picked at random, which joins groups of copies
    without pairing them out; then only members still apart are compared.

    Those are looked for among texts that share one of their rarest shingles, which no link lacks.
    """
    spark = docs.sparkSession
    S.ship_package(spark)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = text_rows(docs, id_col, text_col)
    marks = stored(rows.mapInArrow(_signatures, f"id {kind}, n bigint, set_a bigint, set_b bigint, least array<bigint>, {', '.join(f'{c} bigint' for c in SKETCH)}"), "signatures")
    sets = stored(marks.where("n > 0").groupBy("n", "set_a", "set_b").agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in ["least", *SKETCH])), "distinct-sets")

    def tuples(first):
        return F.array(*(F.xxhash64(F.lit(i), *(F.col("least")[first + i * WIDTH + j] for j in range(WIDTH))) for i in range(TUPLES)))

    keys = sets.select("id", tuples(0).alias("xs"), tuples(TUPLES * WIDTH).alias("ys")).select("id", "ys", F.explode("xs").alias("x"))
    keys = keys.select("id", "x", F.explode("ys").alias("y")).select("id", F.xxhash64("x", "y").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(keys.join(shared, "key"), "buckets")
    central = members.groupBy("id").agg(F.sum("members").alias("reach"))
    ranked = members.join(central, "id")
    hubs = ranked.groupBy("key").agg(F.max(F.struct("reach", "id")).id.alias("hub"), *(F.max(F.struct(F.xxhash64("id", "key" if i % 2 else F.lit(0), F.lit(i)), "id")).id.alias(f"other_{i}") for i in range(OTHERS)))
    met = members.join(hubs, "key").select("id", F.explode(F.array("hub", *(f"other_{i}" for i in range(OTHERS)))).alias("hub")).where("id <> hub")
    met = met.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()

    pairs = stored(met.join(_side(sets, "a"), "a").join(_side(sets, "b"), "b").where(_may_link(percent)).select("a", "b"), "candidates")
    groups = connected_components(_confirmed(rows, pairs, kind, percent))
    common = spark.sparkContext.broadcast(_common_shingles(rows, sets))
    firsts = _picked(rows, sets.select("id")).mapInArrow(_first_rows(percent, common), f"id {kind}, key bigint, early boolean")
    firsts = firsts.withColumn("m", F.count("*").over(Window.partitionBy("key")))
    rest = stored(_unmet_pairs(firsts.where("m > 1"), sets, groups, percent), "unmet-candidates")
    late = _confirmed(rows, rest, kind, percent, RARE)
    if not late.isEmpty():
        label = lambda s: groups.select(F.col("node").alias(s), F.col("component").alias(f"of_{s}"))
        joined = late.join(label("a"), "a", "left").join(label("b"), "b", "left").select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))
        merged = connected_components(joined).select(F.col("node").alias("component"), F.col("component").alias("whole"))
        known = groups.unionByName(merged.select(F.col("component").alias("node"), "component")).distinct()
        groups = stored(known.join(merged, "component", "left").select("node", F.coalesce("whole", "component").alias("component")), "labels")

    owner = sets.select("n", "set_a", "set_b", F.col("id").alias("node")).join(groups, "node", "left").select("n", "set_a", "set_b", F.coalesce("component", "node").alias("component_id"))
    out = marks.join(owner, ["n", "set_a", "set_b"], "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
