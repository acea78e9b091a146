import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemap.llm import exact_duplicates, filter_audit, jobs, ranked_search

# All texts and labels here are made up for the tests.
DOCS = "doc_id long, text string, source string, keep_id int, salt int, part int, n int"


def rows_of(spark, texts, sources=None):
    sources = sources or [None] * len(texts)
    return spark.createDataFrame([(i, t, s, 1, 1, 1, 1) for i, (t, s) in enumerate(zip(texts, sources, strict=True))], DOCS)


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def folded(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def copies(rows):
    """Plain version: (id, keep_id, size, kept, digest) of each row."""
    groups = defaultdict(list)
    for i, text in rows:
        groups[folded(text)].append(i)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, keep, len(ids), i is not None and i == keep, digest) for i in ids]
    return sorted(out, key=repr)


TEXTS = ["same", "SAME", "Same", None, "", " ", "Äpfel", "äpfel", "ÄPFEL", "x" * 300_000, "X" * 300_000, "other"] + ["common"] * 60


def test_exact_duplicates_match_a_plain_version(spark):
    found = exact_duplicates.exact_duplicates(rows_of(spark, TEXTS).repartition(7))
    assert sorted(map(tuple, found.collect()), key=repr) == copies(enumerate(TEXTS))


def test_texts_are_compared_even_where_digests_agree(spark):
    """With a digest of one character nearly all texts collide; groups must not change."""
    found = exact_duplicates.exact_duplicates(rows_of(spark, TEXTS), digest=lambda t: F.substring(F.md5(t.cast("binary")), 1, 1))
    assert sorted((r[:4] for r in map(tuple, found.collect())), key=repr) == sorted((r[:4] for r in copies(enumerate(TEXTS))), key=repr)


def test_exact_duplicates_of_odd_tables(spark):
    some = [(None, "a"), (None, "b"), (3, "a"), (3, "a"), (4, "c"), (4, "c")]
    found = exact_duplicates.exact_duplicates(spark.createDataFrame(some, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=repr) == copies(some)
    assert exact_duplicates.exact_duplicates(rows_of(spark, [])).count() == 0


def test_document_copies_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    found = jobs.document_copies_table(spark, odd_dir)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect()), key=repr) == copies(map(tuple, docs))


def fails(text, first):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    tests = {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": not first,
    }
    return {name for name, failed in tests.items() if failed}


def audit(docs, labels):
    """Plain version: apply the filters one after the other, in each of the 120 orders."""
    seen, failed = set(), []
    for i, text, source in sorted(docs):
        failed.append((i, source or "", fails(text or "", (text or "") not in seen)))
        seen.add(text or "")
    rows, removed = {}, Counter()
    for part in {source for _, source, _ in failed}:
        for order in permutations("ABCDE"):
            left = [(i, f) for i, s, f in failed if s == part]
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                all_failing = [f for _, s, f in failed if s == part and name in f]
                removed[part, name] += len(gone)
                rows[part, "".join(order), step] = (
                    len(left), len(gone), len(all_failing) - len(gone), all_failing.count({name}),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone))
    return sorted((*key, *row, removed[key[0], key[1][key[2] - 1]]) for key, row in rows.items())


def random_documents(n, seed):
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        words = [rng.choice(["the", "river", "Runs", "FAST", "#tag"]) if rng.random() < 0.5 else f"w{rng.randrange(200)}" for _ in range(rng.choice([0, 3, 49, 50, 90]))]
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    return [rng.choice(texts) if rng.random() < 0.3 else t for t in texts] + [None, "", "A|" * 40_000]


def test_filter_audit_matches_filters_applied_in_every_order(spark):
    texts = random_documents(150, 1)
    sources = [(None, "", "web", "books")[i % 4] for i in range(len(texts))]
    docs = rows_of(spark, texts, sources)
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, len(texts), 3)} | {9999: (1, 1)}
    table = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    found = sorted(map(tuple, filter_audit.audit_filters(docs, table).collect()))
    assert found == audit(list(zip(range(len(texts)), texts, sources, strict=True)), labels)
    assert filter_audit.audit_filters(docs.limit(0), table).count() == 0


def test_filter_interactions_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text", "source").collect()
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{odd_dir}/labels.parquet").collect()}
    assert sorted(map(tuple, jobs.filter_interactions_table(spark, odd_dir).collect())) == audit(list(map(tuple, docs)), labels)


def test_potentials_share_out_the_whole_worth():
    worth = np.array([[0, 3, 5, 6, 2, 5, 7, 8]])
    found = filter_audit.potentials(worth)[0]
    shares = [found[7] - found[7 ^ bit] for bit in (1, 2, 4)]
    assert sum(shares) == 6 * 8


def ranked(docs, items, k=10):
    """Plain version: score every document for every item."""
    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = {i: Counter(word.findall(folded(t))) for i, t in docs if i is not None}
    held = {i: c for i, c in held.items() if c}
    total, df = sum(sum(c.values()) for c in held.values()), Counter(w for c in held.values() for w in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held.items():
            m = 100 - 75 + (75 * sum(c.values()) * len(held)) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[w] + 1))) * ((10**9 * c[w]) // (1000 * c[w] + 8 * m))
                        for w in word.findall(folded(text)) if w in c)
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_ranked_search_matches_a_plain_version(spark):
    rng = random.Random(3)
    zipf = [f"W{int(rng.paretovariate(0.6))}" for _ in range(5000)]
    texts = [" ".join(rng.sample(zipf, rng.choice([1, 20, 200]))) for _ in range(300)]
    texts += [None, "", "!?", "Ünï cödé-w1", "w1 " * 50_000] + texts[:40]
    items = [(i, " ".join(rng.sample(zipf, 12)) + " w1 w1 w2") for i in range(20)] + [(50, None), (51, "nowhere"), (52, "CÖDÉ cöDé"), (None, "w1 w3")]
    queries = spark.createDataFrame([(i, t, 0) for i, t in items + items[:2]], "item_id long, text string, score int")
    docs = rows_of(spark, texts).repartition(5)
    want = sorted(ranked(list(enumerate(texts)), items[:-1]) + [(-1, *r[1:]) for r in ranked(list(enumerate(texts)), [(-1, "w1 w3")])])
    found = ranked_search.ranked_search(docs, queries).fillna(-1, ["item_id"])
    assert sorted(map(tuple, found.collect())) == want
    by_block = ranked_search.ranked_search(docs, queries, query_bytes=400).fillna(-1, ["item_id"])
    assert sorted(map(tuple, by_block.collect())) == want
    assert ranked_search.ranked_search(docs.limit(0), queries).count() == 0
    assert ranked_search.ranked_search(docs, queries.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_a_shard_skips_no_better_document(seed):
    """Long lists over several runs of documents; every score is also summed plainly."""
    rng = np.random.default_rng(seed)
    n, shares = 20_000, [0.9, 0.7, 0.4, 0.05, 0.001, 0.0]
    lists = [np.flatnonzero(rng.random(n) < s) for s in shares]
    doc, term = np.concatenate(lists), np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    value = rng.integers(0, [1, 5, 50, 100, 900, 1][seed % 6] + 1, len(doc)) * (term + 1)
    mixed = rng.permutation(len(doc))
    shard = ranked_search.Shard(n, doc[mixed], term[mixed], value[mixed], len(lists))
    times = rng.integers(1, 4, len(lists))
    scores = np.zeros(n, np.int64)
    np.add.at(scores, doc, value * times[term])
    want = [d for d in np.lexsort((np.arange(n), -scores))[:10] if scores[d] > 0]
    docs, found = shard.search(np.arange(len(lists)), times, 10)
    assert docs.tolist() == want and found.tolist() == scores[want].tolist()


def test_benchmark_neighbours_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{odd_dir}/benchmark.parquet").select("item_id", "text").collect()
    assert sorted(map(tuple, jobs.benchmark_neighbours_table(spark, odd_dir).collect())) == ranked(list(map(tuple, docs)), list(map(tuple, items)))
