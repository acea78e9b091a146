"""Document fingerprints from spot signatures.

A signature is an anchor and the next content words after it.  Common words are
anchors, so running text counts more than page furniture; so is the content word
with the least hash in every short run, so lists, tables and texts in any language
are covered from end to end.  Fingerprints are sets of signature hashes, compared by
Jaccard once their lengths allow any likeness.
"""

from __future__ import annotations

import base64
import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from tastemap import session as S
from tastemap.llm.common import text_rows

#: Common words of English, German, French and Spanish that anchor a signature.
ANCHORS = frozenset("a an and are at by for in is of on or that the this to was with als am auf das dem den der die ein eine für im ist mit und von zu au aux de des dans du en est et la le les pour que un une con del el es las los no para por se su y".split())
#: Content words in a row of which one is an anchor at least.
RUN = 8
#: Content words that follow an anchor in its signature; texts gathered per range.
CHAIN, RANGE_BYTES = 2, 24_000_000
#: Most id ranges; beyond them ranges grow, which a task reads in order and never holds whole.
MAX_RANGES = 20_000
WORD = re.compile(r"\w+")


def _chains_of_runs(words: list[str]) -> np.ndarray:
    """Signatures that start at the word with the least hash among any ``RUN`` in a row."""
    hashes = np.fromiter(map(xxh32_intdigest, "\n".join(words).encode("utf-8", "surrogatepass").split(b"\n")), np.uint64, len(words))
    placed = hashes << np.uint64(32) | np.arange(len(words), dtype=np.uint64)
    runs = max(1, len(words) - RUN + 1)
    least = placed[:runs].copy()
    for i in range(1, min(RUN, len(words))):
        np.minimum(least, placed[i : i + runs], out=least)
    at = (least[np.append(True, least[1:] != least[:-1])] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    padded, chain = np.append(hashes, np.zeros(CHAIN, np.uint64)), np.zeros(len(at), np.uint64)
    for i in range(CHAIN + 1):
        chain = (chain ^ padded[at + i]) * np.uint64(0x9E3779B97F4A7C15)
        chain ^= chain >> np.uint64(32)
    return chain.astype(np.uint32)


def spot_signatures(text: str) -> np.ndarray:
    """Sorted distinct signature hashes; the start of the text is an anchor too.

    A text with characters but no word is one signature, an empty text none.
    """
    if not text:
        return np.zeros(0, np.uint32)
    words = WORD.findall(text.lower())
    content, anchors = [], [("^", 0)]
    for w in words:
        if w in ANCHORS:
            anchors.append((w, len(content)))
        else:
            content.append(w)
    if not content:
        return np.array([xxh32_intdigest(text.encode("utf-8", "surrogatepass"))], np.uint32)
    chains = {f"{a} {' '.join(content[i : i + CHAIN])}" for a, i in anchors if i < len(content)}
    common = np.fromiter((xxh32_intdigest(c.encode("utf-8", "surrogatepass")) for c in chains), np.uint32, len(chains))
    return np.unique(np.concatenate([common, _chains_of_runs(content)]))


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard of two signature sets; 0 without a comparison if their lengths keep it below ``least``."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def written(signatures: np.ndarray) -> str:
    return base64.b64encode(signatures.astype("<u4").tobytes()).decode()


def _ranges_of(ids: pa.Array, cuts: np.ndarray) -> np.ndarray:
    """Number of the id range that each id falls in; a null id is in the first."""
    found = np.zeros(len(ids), np.int64)
    found[np.asarray(ids.is_valid())] = np.searchsorted(cuts, ids.drop_null().to_numpy(zero_copy_only=False))
    return found


def fingerprints_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text, its half-replaced version and how alike they are.

    The edited text ends in the beginning of the next text by ascending id (after
    the last: the first).  Texts are dealt into id ranges, and each range also
    gets the text that follows its last one.
    """
    spark = docs.sparkSession
    S.ship_package(spark)
    rows = text_rows(docs, id_col, text_col)
    total = rows.agg(F.sum(F.octet_length("text")).alias("n")).first().n or 0
    ranges = int(min(MAX_RANGES, max(1, total // RANGE_BYTES)))
    cuts = rows.agg(F.percentile_approx("id", [i / ranges for i in range(1, ranges)], 100_000).alias("c")).first().c if ranges > 1 else []
    shared_cuts = spark.sparkContext.broadcast(np.array(sorted(set(cuts or []))))

    def place(batches):
        for part in batches:
            yield pa.RecordBatch.from_pydict({"range": _ranges_of(part.column("id"), shared_cuts.value), "id": part.column("id")})

    kind = docs.schema[id_col].dataType.simpleString()
    firsts = rows.select("id").where("id is not null").mapInArrow(place, f"range bigint, id {kind}").groupBy("range").agg(F.min("id").alias("id")).toPandas().sort_values("range")
    shared_firsts = spark.sparkContext.broadcast((firsts.range.to_numpy(np.int64), firsts.id.to_numpy()))

    def deal(batches):
        """Every text to its own range, and the first text of each range also to the range before."""
        numbers, heads = shared_firsts.value
        for part in batches:
            ids, own = part.column("id"), _ranges_of(part.column("id"), shared_cuts.value)
            yield pa.RecordBatch.from_arrays([ids, part.column("text"), pa.array(own), pa.array(np.zeros(len(own), bool))], names=["id", "text", "range", "borrowed"])
            at = np.searchsorted(numbers, own)
            lead = np.flatnonzero([x is not None and x == heads[i] for x, i in zip(ids.to_pylist(), at.tolist(), strict=True)])
            if len(lead):
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(lead)), part.column("text").take(pa.array(lead)), pa.array(numbers[at[lead] - 1]), pa.array(np.ones(len(lead), bool))], names=["id", "text", "range", "borrowed"])

    dealt = rows.mapInArrow(deal, f"id {kind}, text string, range bigint, borrowed boolean")

    def run(batches):
        held, last = None, None

        def pair(now, text):
            name, _, own, signs = held
            half = len(own) // 2
            edited = own[: len(own) - half] + text[:half]
            signs_edited, signs_next = spot_signatures(edited), now
            return {"id": name, "n_chars": len(own), "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), "fingerprint": written(signs), "edited_fingerprint": written(signs_edited), "near_edited": likeness(signs, signs_edited), "near_next": likeness(signs, signs_next), "n_signatures": len(signs)}

        for whole in batches:
            for lo in range(0, whole.num_rows, 500):
                out = []
                for r in whole.slice(lo, 500).to_pylist():
                    signs = spot_signatures(r["text"])
                    if held is not None and last == r["range"]:
                        out.append(pair(signs, r["text"]))
                    held = None if r["borrowed"] else (r["id"], None, r["text"], signs)
                    last = r["range"]
                if out:
                    yield pa.RecordBatch.from_pylist(out)

    schema = f"id {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, n_signatures bigint"
    return dealt.repartition(ranges, "range").sortWithinPartitions("range", "borrowed", "id").mapInArrow(run, schema).withColumnRenamed("id", id_col)
