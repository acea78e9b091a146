"""Packing texts into fixed token windows beside their lexical neighbours.

Texts are tokenized once and spread over shards by their most telling tokens.
Each shard holds a BM25 inverted index; the text that ends first in a window is
followed there by its best unused neighbours.  The text that overflows a window
opens the next one, so only the last window of a shard can stay short.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap import session as S
from tastemap.llm.common import WORD_CACHE, WordRows, slices, stored, text_rows

WINDOW = 2048
#: Tokens a shard holds on average, tokens of a seed that query the index, neighbours per query.
SHARD_TOKENS, QUERY_TERMS, NEIGHBOURS = 3_000_000, 24, 16
#: BM25's saturation and length parameters.
K1, B = 1.2, 0.75
#: Runs of letters, perhaps with one mark behind, that the tokenizer's model can take directly.
LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha() and c not in "ªµº")
PLAIN_WORD = re.compile(rf"([{LETTERS}]+)([.,;:!?]?)")
PIECES = "id {}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class Encoder:
    """Token ids of whole texts; each distinct run between blanks is encoded once.

    This needs a tokenizer that drops white space, never joins what it parts, keeps
    a run of letters together and parts it from a mark behind it.  Plain words skip
    its normaliser and splitter, which take most of its time: both treat a letter
    alike wherever it stands, so a table of letters does their work.
    """

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer, self._end = Tokenizer.from_file(path), end_id
        self._words = WordRows(self._encode, WORD_CACHE)
        normal, split = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        self._letters = {ord(c): split.pre_tokenize_str(normal.normalize_str(c))[0][0] for c in LETTERS}
        self._marks = {m: self._tokenizer.encode(m, add_special_tokens=False).ids for m in ["", *".,;:!?"]}

    def _encode(self, words: list[str]) -> np.ndarray:
        """Rows (start, length) into the flat id array."""
        if self._words.rows is None:
            self._flat = np.zeros(0, np.uint32)
        tokenize, flat, rest = self._tokenizer.model.tokenize, [], []
        rows = np.zeros((len(words), 2), np.int64)
        for i, word in enumerate(words):
            plain, start = PLAIN_WORD.fullmatch(word), len(flat)
            if plain:
                flat += [t.id for t in tokenize(plain[1].translate(self._letters))]
                flat += self._marks[plain[2]]
                rows[i] = start, len(flat) - start
            else:
                rest.append(i)
        others = iter(rest)
        while part := list(islice(others, 5000)):
            for i, e in zip(part, self._tokenizer.encode_batch_fast([words[i] for i in part], add_special_tokens=False), strict=True):
                rows[i] = len(flat), len(e.ids)
                flat += e.ids
        rows[:, 0] += len(self._flat)
        self._flat = np.concatenate([self._flat, np.array(flat, np.uint32)])
        return rows

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        numbers, starts = self._words.number([t.replace("\n", " ").split(" ") for t in texts])
        rows = self._words.rows[numbers]
        sizes = rows[:, 1]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        flat = self._flat[np.repeat(rows[:, 0] - ends[:-1], sizes) + np.arange(ends[-1])]
        return [np.append(flat[ends[a] : ends[b]], np.uint32(self._end)).astype(np.uint32) for a, b in zip(starts, starts[1:], strict=False)]


@lru_cache(maxsize=1)
def shared_encoder(path: str, end_id: int) -> Encoder:
    """The encoder of this Python process: later tasks find the words of earlier ones."""
    return Encoder(path, end_id)


def _shard_pieces(ids: list[np.ndarray], idf: np.ndarray):
    """Yield (document, start, length, sequence, offset) for one shard."""
    n, sizes = len(ids), np.fromiter(map(len, ids), np.int64, len(ids))
    owner = np.repeat(np.arange(n), sizes)
    keys, tf = np.unique(np.concatenate(ids).astype(np.int64) * n + owner, return_counts=True)
    terms, docs = keys // n, keys % n
    weight = (idf[terms] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * sizes[docs] / sizes.mean()))).astype(np.float32)
    first = np.searchsorted(terms, np.arange(len(idf) + 1))
    by_doc = np.lexsort((terms, -weight, docs))
    doc_first = np.searchsorted(docs[by_doc], np.arange(n + 1))
    used = np.zeros(n, bool)

    def neighbours(seed: int) -> list[int]:
        query = terms[by_doc[doc_first[seed] : min(doc_first[seed + 1], doc_first[seed] + QUERY_TERMS)]]
        at = np.concatenate([np.arange(first[t], first[t + 1]) for t in query])
        score = np.bincount(docs[at], weight[at], n)
        score[used] = 0
        best = np.argpartition(-score, min(NEIGHBOURS, n - 1))[:NEIGHBOURS]
        best = best[score[best] > 0]
        return best[np.lexsort((best, -score[best]))].tolist()

    sequence, offset, following = 0, 0, 0
    current, done, queue = None, 0, []
    while True:
        if current is None:
            queue = [d for d in queue if not used[d]]
            if queue:
                current = queue.pop(0)
            else:
                while following < n and used[following]:
                    following += 1
                if following == n:
                    return
                current = following
            used[current], done = True, 0
        take = int(min(WINDOW - offset, sizes[current] - done))
        yield current, done, take, sequence, offset
        done, offset = done + take, offset + take
        if offset == WINDOW:
            sequence, offset, queue = sequence + 1, 0, []
        if done == sizes[current]:
            if offset and not queue:
                queue = neighbours(current)
            current = None


def pack_windows(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 1) -> DataFrame:
    """Every text's token ids, cut into pieces that fill windows of 2048 tokens.

    One row per piece: id, start, length, doc_tokens, sequence_id, offset and the
    piece's ids (little-endian 32-bit).  A null or empty text is its end id alone.
    ``tokenizer_path`` must be readable on every executor.
    """
    spark = docs.sparkSession
    S.ship_package(spark)
    kind = docs.schema[id_col].dataType.simpleString()

    def tokenize(batches):
        encoder = shared_encoder(tokenizer_path, end_id)
        for part, texts in slices(batches):
            ids = encoder.encode(texts)
            small = [x.astype(np.uint16) if len(x) and x.max() < 65536 else x for x in ids]
            yield pa.RecordBatch.from_pydict({"id": part.column("id"), "n": [len(x) for x in ids], "ids": [x.tobytes() for x in small]})

    def unpack(part):
        return [np.frombuffer(x, np.uint16 if len(x) == 2 * n else np.uint32).astype(np.uint32) for x, n in zip(part.column("ids").to_pylist(), part.column("n").to_pylist(), strict=True)]

    tokens = stored(text_rows(docs, id_col, text_col).mapInArrow(tokenize, f"id {kind}, n bigint, ids binary"), "tokens")

    def frequencies(batches):
        total = np.zeros(0, np.int64)
        for part in batches:
            for ids in unpack(part):
                distinct = np.unique(ids)
                if distinct[-1] >= len(total):
                    total = np.concatenate([total, np.zeros(int(distinct[-1]) + 1 - len(total), np.int64)])
                total[distinct] += 1
        yield pa.RecordBatch.from_pydict({"token": np.flatnonzero(total), "df": total[total > 0]})

    stats = tokens.agg(F.count("*").alias("docs"), F.sum("n").alias("tokens")).first()
    df = tokens.select("n", "ids").mapInArrow(frequencies, "token bigint, df bigint").groupBy("token").agg(F.sum("df").alias("df")).toPandas()
    idf = np.zeros(int(df.token.max()) + 1 if len(df) else 1)
    idf[df.token.to_numpy(int)] = np.log1p((stats.docs - df.df + 0.5) / (df.df + 0.5))
    shared = spark.sparkContext.broadcast(idf)

    def place(batches):
        idf = shared.value
        for part in batches:
            top = []
            for ids in unpack(part):
                distinct, tf = np.unique(ids, return_counts=True)
                best = np.lexsort((distinct, -idf[distinct] * tf / (tf + K1)))[:2]
                top.append((int(distinct[best[0]]), int(distinct[best[-1]])))
            yield pa.RecordBatch.from_pydict({"a": [x for x, _ in top], "b": [x for _, x in top], "id": part.column("id"), "n": part.column("n"), "ids": part.column("ids")})

    def pack(batches):
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts).sort_by([("a", "ascending"), ("b", "ascending"), ("id", "ascending")]).combine_chunks()
        ids, names, base = unpack(table), table.column("id").to_pylist(), TaskContext.get().partitionId() << 32
        rows = []
        for row in _shard_pieces(ids, shared.value):
            rows.append(row)
            if len(rows) == 2000:
                yield piece_batch(rows, ids, names, base)
                rows = []
        if rows:
            yield piece_batch(rows, ids, names, base)

    def piece_batch(rows, ids, names, base):
        doc, start, length, sequence, offset = map(list, zip(*rows, strict=True))
        return pa.RecordBatch.from_arrays([
            pa.array([names[d] for d in doc], pa.from_numpy_dtype("int64") if kind == "bigint" else None), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array([len(ids[d]) for d in doc], pa.int64()),
            pa.array([base + s for s in sequence], pa.int64()), pa.array(offset, pa.int64()), pa.array([ids[d][s : s + n].astype("<u4").tobytes() for d, s, n in zip(doc, start, length, strict=True)], pa.binary()),
        ], names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    shards = max(1, -(-(stats.tokens or 0) // SHARD_TOKENS))
    placed = tokens.mapInArrow(place, f"a bigint, b bigint, id {kind}, n bigint, ids binary")
    return placed.repartitionByRange(int(shards), "a", "b", "id").mapInArrow(pack, PIECES.format(kind)).withColumnRenamed("id", id_col)
