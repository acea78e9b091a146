"""Shards of nearly equal bytes by histogram sort, in DataFrame operations only.

Rows are ordered by a hash of their text and then by id.  Probing rounds count the
exact bytes below evenly spaced keys and close in on the keys where the shards
must part; then all rows are exchanged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.llm.common import stored

#: Probes per open splitter and round; ranges that a shard is sorted in; allowed error in ranges.
PROBES, RANGES, TOLERANCE = 1024, 4, 0.002
#: Bytes counted for each row besides its text.
ROW_BYTES = 16


def _probe(marks: DataFrame, key: str, targets: dict[int, float], low: int, high: int, below: int, error: float):
    """Find, for each target, the key below which the bytes come nearest to it.

    Returns ({target: key}, {target: (key, bytes below it)}): the second part lists
    targets that fall inside the rows of one single key.
    """
    done, inside = {}, {}
    spans = {i: (low, high, below) for i in targets}
    while spans:
        intervals = sorted(set(spans.values()))
        col = F.col(key)
        known = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(a).cast("long").alias("a"), F.lit(b).cast("long").alias("b"), F.lit(-(-(b - a + 1) // PROBES)).cast("long").alias("step")) for i, (a, b, _) in enumerate(intervals)))
        own = marks.select("size", key, F.get(F.filter(known, lambda x: F.col(key).between(x.a, x.b)), F.lit(0)).alias("own")).where("own is not null")
        cell = F.struct(F.col("own.i").alias("i"), F.expr(f"({key} - own.a) div own.step").alias("cell"))
        counts: dict[int, list] = {}
        for r in own.select(cell.alias("c"), "size").groupBy("c").agg(F.sum("size").alias("n")).collect():
            counts.setdefault(r.c.i, []).append((r.c.cell, r.n))
        following = {}
        for target, span in spans.items():
            i, (a, b, total) = intervals.index(span), span
            step = -(-(b - a + 1) // PROBES)
            for at, n in sorted(counts.get(i, [])):
                if total + n >= targets[target]:
                    start, end = a + at * step, a + (at + 1) * step
                    if min(targets[target] - total, total + n - targets[target]) <= error:
                        done[target] = start if targets[target] - total <= total + n - targets[target] else end
                    elif step == 1:
                        inside[target] = (start, total)
                    else:
                        following[target] = (start, min(end - 1, b), total)
                    break
                total += n
            else:
                done[target] = b + 1
        spans = following
    return done, inside


def _splitters(marks: DataFrame, parts: int) -> list[tuple[int, int | None]]:
    """Keys (hash, id) at which each part but the first begins; no id means before all of that hash."""
    whole = marks.agg(F.sum("size").alias("bytes")).first()
    if not whole.bytes:
        return []
    targets = {i: whole.bytes * i / parts for i in range(1, parts)}
    error = TOLERANCE * whole.bytes / parts
    done, inside = _probe(marks, "hash", targets, 0, (1 << 62) - 1, 0, error)
    found = {i: (key, None) for i, key in done.items()}
    values = sorted({value for value, _ in inside.values()})
    groups = marks.where(F.col("hash").isin(values)).groupBy("hash").agg(F.count("*").alias("rows"), F.sum("size").alias("size"), F.min("id").alias("low"), F.max("id").alias("high"))
    for group in groups.collect() if values else []:
        own = {i: targets[i] for i, (value, _) in inside.items() if value == group.hash}
        below = next(total for value, total in inside.values() if value == group.hash)
        if group.rows == 1:  # the part begins on the nearer side of this row
            found |= {i: (group.hash + (2 * (target - below) > group.size), None) for i, target in own.items()}
            continue
        cuts, single = _probe(marks.where(F.col("hash") == group.hash), "id", own, group.low, group.high, below, error)
        found |= {i: (group.hash, key) for i, key in cuts.items()} | {i: (group.hash, key) for i, (key, _) in single.items()}
    return [found[i] for i in sorted(found)]


def shard_by_bytes(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns, with size, shard and slot (gapless from 0 in each shard).

    Shards differ by no more than a small share of their bytes, or by one row
    where a single row is larger.  Equal texts stay together unless their group is
    too large for that.  ``id_col`` must be a whole number; a null text has no bytes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = (F.octet_length(text) + ROW_BYTES).cast("long")
    hashed = F.shiftrightunsigned(F.xxhash64(text), 2)
    marks = stored(docs.select(hashed.alias("hash"), F.col(id_col).cast("long").alias("id"), size.alias("size")), "shard-keys")
    cuts = _splitters(marks, shards * RANGES)

    def part(hash_col: Column, id_: Column) -> Column:
        if not cuts:
            return F.lit(0)
        starts = F.array(*(F.struct(F.lit(h).cast("long").alias("h"), F.lit(i if i is not None else -(1 << 63)).cast("long").alias("i")) for h, i in cuts))
        return F.size(F.filter(starts, lambda s: (s.h < hash_col) | ((s.h == hash_col) & (s.i <= id_))))

    counts = marks.groupBy(part(F.col("hash"), F.col("id")).alias("part")).agg(F.count("*").alias("n")).collect()
    first, seen = {}, {}
    for r in sorted(counts, key=lambda r: r.part):
        first[r.part] = seen.get(r.part // RANGES, 0)
        seen[r.part // RANGES] = first[r.part] + r.n
    offset = F.coalesce(F.get(F.array(*(F.lit(first.get(p, 0)).cast("long") for p in range(len(cuts) + 1))), F.col("_part")), F.lit(0).cast("long"))
    placed = docs.withColumns({"size": size, "_hash": hashed, "_part": part(hashed, F.col(id_col).cast("long"))})
    row = F.row_number().over(Window.partitionBy("_part").orderBy("_hash", id_col)) - 1
    out = placed.withColumn("slot", row + offset).withColumn("shard", F.floor(F.col("_part") / RANGES).cast("int"))
    return out.drop("_hash", "_part")
