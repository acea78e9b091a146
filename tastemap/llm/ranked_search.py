"""Ranked lexical search: the best documents for each of many queries, by BM25 in whole numbers.

Documents are searched where they are read.  A task indexes a shard of them in memory
(for every query term, the documents that hold it) and answers all queries on it;
only the k best of each shard leave the task.  A query's short posting lists are
summed term at a time.  The sums are then one more list, in document order and with a
known maximum, beside the query's long lists: these are walked document at a time,
and skip to the documents that can still reach the k best.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap import session as S
from tastemap.llm.common import slices
from tastemap.operators.ranking import top_k_per_group

#: Bytes that separate terms become blanks, A to Z become lower case, all others stay.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
#: Bytes of query text that are searched for at a time; postings that a shard's index holds.
QUERY_BYTES, SHARD_POSTINGS = 8_000_000, 4_000_000
#: Posting lists are short while together they hold at most this share of the shard's documents.
SHORT_SHARE = 0.25
#: Documents that the walk over the long lists takes at a time.
RUN = 4096


def terms(text: str | None) -> list[bytes]:
    """Letters and digits in a row, with every character beyond ASCII taken as a letter."""
    return (text or "").encode("utf-8", "surrogatepass").translate(LETTERS).split()


def _postings(part: pa.RecordBatch, texts: list[str], numbers: dict[bytes, int]):
    """Terms per document, and (document, term, occurrences) of every query term in it."""
    split = [terms(t) for t in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    found = np.fromiter(map(numbers.get, chain.from_iterable(split), repeat(-1)), np.int64, int(sizes.sum()))
    places = np.repeat(np.arange(len(split)), sizes) * len(numbers) + found
    keys, times = np.unique(places[found >= 0], return_counts=True)
    return sizes, keys // len(numbers), keys % len(numbers), times


def _count_terms(numbers: dict[bytes, int]):
    """Documents per term; under -1 those with any term, under -2 all terms with repeats."""

    def run(batches):
        held = np.zeros(len(numbers), np.int64)
        filled = total = 0
        for part, texts in slices(batches):
            sizes, _, term, _ = _postings(part, texts, numbers)
            held += np.bincount(term, minlength=len(numbers))
            filled, total = filled + int((sizes > 0).sum()), total + int(sizes.sum())
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"term": np.concatenate([seen, [-1, -2]]), "n": np.concatenate([held[seen], [filled, total]])})

    return run


def _best(scores: np.ndarray, docs: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, equal ones by document."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((docs[at], -scores[at]))][:k]


class Shard:
    """An index over some documents, numbered by ascending id: posting lists with their weights."""

    def __init__(self, n_docs: int, doc: np.ndarray, term: np.ndarray, value: np.ndarray, n_terms: int):
        order = np.lexsort((doc, term))
        self.n_docs, self.doc, self.value = n_docs, doc[order], value[order]
        self.start = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.most = np.zeros(n_terms, np.int64)
        held = np.flatnonzero(np.diff(self.start))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.value, self.start[held])

    def _list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.start[term], self.start[term + 1])
        return self.doc[span], self.value[span]

    def _sums(self, short, times) -> tuple[np.ndarray, np.ndarray]:
        """Term at a time: the short lists added up, in document order."""
        lists = [self._list(t) for t in short]
        if not lists:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        docs = np.concatenate([d for d, _ in lists])
        values = np.concatenate([v * n for (_, v), n in zip(lists, times, strict=True)])
        order = np.argsort(docs, kind="stable")
        docs, first = np.unique(docs[order], return_index=True)
        return docs, np.add.reduceat(values[order], first)

    def search(self, query: np.ndarray, times: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(document, score) of the k best documents above 0 for terms and how often the query has them."""
        sizes = self.start[query + 1] - self.start[query]
        order = np.argsort(sizes, kind="stable")
        order = order[sizes[order] > 0]
        n_short = int((np.cumsum(sizes[order]) <= SHORT_SHARE * self.n_docs).sum())
        short, long = order[:n_short], order[n_short:]
        docs, sums = self._sums(query[short], times[short])
        at = _best(sums, docs, k)
        at = at[sums[at] > 0]
        best, scores = docs[at], sums[at]
        least = scores[-1] if len(at) == k else 1

        # Long lists in ascending order of what they can add. Those that cannot reach the
        # k best together name no candidates; the others and the summed list do.
        bound = self.most[query[long]] * times[long]
        rise = np.argsort(bound, kind="stable")
        long, bound = long[rise], bound[rise]
        reach = np.cumsum(bound)
        named = [self._list(t)[0] for t in query[long[reach >= least]]]
        walk = np.unique(np.concatenate([docs, *named])) if named else docs
        if not len(long) or not len(walk):
            return best, scores
        best, scores = best[:0], scores[:0]
        for lo in range(0, len(walk), RUN):
            now = walk[lo : lo + RUN]
            total = np.zeros(len(now), np.int64)
            span = slice(*np.searchsorted(docs, [now[0], now[-1] + 1]))
            total[np.searchsorted(now, docs[span])] = sums[span]
            for j in range(len(long) - 1, -1, -1):
                alive = total + reach[j] >= least
                if not alive.all():
                    now, total = now[alive], total[alive]
                if not len(now):
                    break
                held, value = self._list(query[long[j]])
                to = np.minimum(np.searchsorted(held, now), len(held) - 1)
                total += np.where(held[to] == now, value[to] * times[long[j]], 0)
            best, scores = np.concatenate([best, now[total > 0]]), np.concatenate([scores, total[total > 0]])
            at = _best(scores, best, k)
            best, scores = best[at], scores[at]
            if len(at) == k:
                least = max(least, scores[-1])
        return best, scores


def _search(queries: list[tuple[np.ndarray, np.ndarray]], ids: pa.Array, numbers: dict[bytes, int], weight: np.ndarray, n_docs: int, n_terms: int, k: int):
    def answers(held: list[tuple]) -> pa.RecordBatch:
        """The k best documents of every query over some documents' postings."""
        doc_ids = np.concatenate([h[0] for h in held])
        order = np.argsort(doc_ids, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        before = np.cumsum([0, *(len(h[0]) for h in held)])
        sizes = np.concatenate([h[1] for h in held])
        doc = np.concatenate([h[2] + b for h, b in zip(held, before, strict=False)])
        term, times = np.concatenate([h[3] for h in held]), np.concatenate([h[4] for h in held])
        length = 100 - 75 + (75 * sizes[doc] * n_docs) // n_terms
        value = weight[term] * ((1_000_000_000 * times) // (1000 * times + 8 * length))
        shard = Shard(len(doc_ids), place[doc], term, value, len(numbers))
        found = [shard.search(*query, k) for query in queries]
        of = np.repeat(np.arange(len(queries)), [len(d) for d, _ in found])
        docs = doc_ids[order[np.concatenate([d for d, _ in found])]]
        return pa.RecordBatch.from_pydict({"item_id": ids.take(pa.array(of)), "doc_id": docs, "score": np.concatenate([s for _, s in found])})

    def run(batches):
        held, n = [], 0
        for part, texts in slices(batches):
            sizes, *found = _postings(part, texts, numbers)
            held.append((part.column("id").to_numpy(zero_copy_only=False), sizes, *found))
            n += len(found[0])
            if n > SHARD_POSTINGS:
                yield answers(held)
                held, n = [], 0
        if held:
            yield answers(held)

    return run


def ranked_search(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
    query_id: str = "item_id", query_text: str = "text", query_bytes: int = QUERY_BYTES,
) -> DataFrame:
    """The k best documents of each query: query id, rank, document id, score.

    The score is BM25 (k1 0.8, b 0.75) in whole numbers: a term's weight is the logarithm
    of its rarity in thousandths, rounded down, and repeated query terms count again.
    Equal scores go by ascending document id, which must be a whole number.  Documents
    without an id are not ranked, nor counted.  Null and empty texts match nothing, and
    a query without a match has no row.  Repeated rows of ``docs`` are ranked one by one;
    repeated rows of ``queries`` are one query.

    The texts are read twice for every ``query_bytes`` of queries: once to count in how
    many documents each query term occurs, once to search.  The driver and the tasks hold
    that much of the queries, whatever their number, and nothing that grows with ``docs``.
    """
    spark = docs.sparkSession
    S.ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("id is not null")
    asked = queries.select(F.col(query_id).alias("id"), F.coalesce(F.col(query_text), F.lit("")).alias("text")).distinct()
    id_type = asked.schema["id"].dataType.simpleString()
    blocks = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // query_bytes) or 1
    found_type = f"item_id {id_type}, doc_id long, score long"
    best = spark.createDataFrame([], found_type)
    for block in range(blocks):
        now = asked.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        counted = [Counter(terms(t)) for t in now.column("text").to_pylist()]
        numbers = {t: i for i, t in enumerate(sorted(set(chain.from_iterable(counted))))}
        if not numbers:
            continue
        sums = texts.mapInArrow(_count_terms(numbers), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        seen = {r.term: r.n for r in sums.collect()}
        n_docs, n_terms = seen.get(-1, 0), seen.get(-2, 0)
        held = np.array([seen.get(i, 0) for i in range(len(numbers))], np.int64)
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        wanted = [(np.array([numbers[t] for t in c], np.int64), np.array(list(c.values()), np.int64)) for c in counted]
        ids = now.column("id").combine_chunks()
        run = _search(wanted, ids, numbers, weight, n_docs, max(n_terms, 1), k)
        best = best.unionByName(texts.mapInArrow(run, found_type))
    order = [F.desc("score"), F.asc("doc_id")]
    # Shards send k rows each: a first cut in parts keeps any one query's rows out of a single task.
    best = top_k_per_group(best.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64))), ["item_id", "part"], order, k, "near")
    best = top_k_per_group(best, ["item_id"], order, k, "rank")
    return best.select(F.col("item_id").alias(query_id), F.col("rank").cast("int"), F.col("doc_id").alias(id_col), "score")
