import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tastemap.llm import (
    credential_formats,
    histogram_sharding,
    jobs,
    language_models,
    license_templates,
    near_duplicates,
    spot_signatures,
    string_tiling,
    toxic_passages,
    warc_index,
    window_packing,
)

# All texts, labels and credentials here are made up for the tests.
WORDS = [f"w{i}" for i in range(400)]
DOCS = "doc_id long, text string, size int"


def passage(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows (null, empty, blank, one word, very long, copies) and a column that operators also use."""
    base = passage(1, 200)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "word"), (5, base), (6, base), (7, base + " tail"), (8, passage(2, 30_000)), (9, passage(3, 50)), (10, passage(4, 120))]
    return spark.createDataFrame([(i, t, 7) for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_link_copies_and_leave_others(docs, empty):
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert {i: r.component_id for i, r in found.items()} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5, 7: 5, 8: 8, 9: 9, 10: 10}
    assert [found[i].n_shingles for i in (1, 2, 3, 4, 5)] == [0, 0, 0, 1, 196]
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_near_duplicates_inside_shared_buckets_match_brute_force(spark, monkeypatch):
    """Half of the links are withheld from the first round; comparing what is still apart must find them."""
    confirmed, rounds = near_duplicates._confirmed, []

    def withhold(*args):
        rounds.append(confirmed(*args))
        return rounds[0].where("a % 2 = 0") if len(rounds) == 1 else rounds[-1]

    monkeypatch.setattr(near_duplicates, "_confirmed", withhold)
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    shared = passage(50, 900)
    texts = {}
    for i in range(60):
        own = f"{shared} {passage(100 + i, 100)}"
        texts[i], texts[100 + i] = own, f"{own} {passage(200 + i, 5)}"
    sets = {i: set(near_duplicates.shingle_set(t).tolist()) for i, t in texts.items()}
    component = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    assert len(set(component.values())) == 60
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == component
    assert rounds[1].count() >= 30


def test_near_duplicates_without_a_shared_bucket_are_linked(spark):
    """These pairs are just alike enough, but differ in the hash values that the first comparison needs."""
    texts = []
    for name in (1759, 5321, 6624):
        words = [f"w{name}x{i}" for i in range(104)]
        texts += [" ".join(words), " ".join(words[:82])]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), percent=78)
    assert {r.doc_id: r.component_id for r in found.collect()} == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 4}


def test_near_duplicates_share_an_early_shingle():
    rng = np.random.default_rng(5)
    for size in (1, 2, 7, 40, 300):
        for _ in range(50):
            one = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
            other = np.unique(np.concatenate([one[rng.random(len(one)) < 0.93], rng.integers(0, 2**63, size // 20, dtype=np.uint64)]))
            common = np.sort(rng.choice(one, len(one) // 2, replace=False))
            small, large = sorted((one, other), key=len)
            if 100 * len(np.intersect1d(one, other)) >= 85 * len(np.union1d(one, other)):
                (a, early), (b, _) = (near_duplicates.first_shingles(x, 85, common, np.arange(1, len(common) + 1)) for x in (small, large))
                assert len(np.intersect1d(a[:early], b))


def test_near_duplicates_do_not_pair_out_texts_that_share_a_long_passage(spark, monkeypatch):
    confirmed, compared = near_duplicates._confirmed, []
    monkeypatch.setattr(near_duplicates, "_confirmed", lambda rows, pairs, *more: compared.append(pairs.count()) or confirmed(rows, pairs, *more))
    texts = [(i, f"{passage(50, 900)} {passage(100 + i, 250)}") for i in range(60)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"))
    assert found.where("kept").count() == 60
    assert compared[1] < 10  # of 1770 pairs


def test_pipeline_keeps_one_of_two_texts_that_are_just_alike_enough(spark):
    base = passage(60, 200)
    texts = [base, f"{base} {passage(61, 40)}", f"{base} {passage(62, 70)}"]
    sets = [set(near_duplicates.shingle_set(t).tolist()) for t in texts]
    assert 0.8 <= len(sets[0] & sets[1]) / len(sets[0] | sets[1]) < 0.85 and len(sets[0] & sets[2]) / len(sets[0] | sets[2]) < 0.8
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], DOCS)
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, rows, "").collect()) == [0, 2]
    assert [near_duplicates.least_shared(p) for p in (80, 85)] == [13, 16]


def test_shards_hold_every_row_once_and_equal_bytes(spark, docs, empty):
    many = spark.createDataFrame([(i, passage(i % 300 if i % 3 else 0, 40), 1) for i in range(3000)], DOCS)
    rows = histogram_sharding.shard_by_bytes(many, 10).collect()
    assert sorted(r.doc_id for r in rows) == list(range(3000))
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(10)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    for s in range(10):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert histogram_sharding.shard_by_bytes(docs, 3).count() == 10
    assert histogram_sharding.shard_by_bytes(empty, 3).count() == 0


def test_packing_is_an_exact_round_trip(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    pieces = window_packing.pack_windows(docs, path).collect()
    for r in docs.collect():
        own = sorted((p for p in pieces if p.doc_id == r.doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*plain.encode(r.text or "", add_special_tokens=False).ids, 1]
    windows = {}
    for p in pieces:
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for spans in windows.values():
        ends = np.cumsum([n for _, n in sorted(spans)]).tolist()
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert window_packing.pack_windows(empty, path).count() == 0


def test_packing_goes_on_with_neighbours_of_a_text_that_ends_in_a_later_window():
    long, other, near = np.arange(10).repeat(300), np.arange(20, 30).repeat(30), np.arange(10).repeat(30)
    order = [d for d, start, *_ in window_packing._shard_pieces([long, other, near], np.ones(30)) if not start]
    assert order == [0, 2, 1]


def test_archives_return_every_page(spark):
    page = "<p>" + "x" * 200
    rows = [(3, "http://b.example/x", page), (1, "http://a.example/", page), (2, None, None), (4, "http://[bad", "small"), (5, "http://a.example/", "small")]
    got = {r.page_id: r for r in warc_index.archive_round_trip(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: (r.payload_bytes, r.record_type, r.refers_to) for i, r in got.items()} == {1: (203, "response", None), 2: (0, "response", None), 3: (203, "revisit", 1), 4: (5, "response", None), 5: (5, "response", None)}
    assert warc_index.url_key("http://www.Example.org/A?b") == "org,example,www)/a?b"


def test_tiling_finds_a_reordered_passage(spark, docs):
    item = passage(50, 40).split()
    moved = " ".join([passage(51, 30), *item[20:], passage(52, 10), *item[:20]])
    texts = docs.unionByName(spark.createDataFrame([(20, moved, 1), (21, " ".join(item[:15]), 1)], DOCS))
    items = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, ""), (9, None)], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in string_tiling.benchmark_leaks(texts, items).collect()] == [(20, 7, 1.0, 2)]


def test_spot_signatures_and_edited_texts(docs):
    rows = {r.doc_id: r for r in spot_signatures.fingerprints_with_edits(docs).collect()}
    assert len(rows) == 10 and rows[5].fingerprint == rows[6].fingerprint and rows[5].near_next == 1.0
    assert rows[1].fingerprint == "" and rows[1].near_next == 1.0
    assert spot_signatures.likeness(np.arange(2), np.arange(10), 0.8) == 0.0


def test_spot_signatures_cover_texts_without_common_words():
    words = [f"w{i}" for i in range(250)]
    whole = spot_signatures.spot_signatures(" ".join(words))
    for i in range(0, 250, 25):
        changed = spot_signatures.spot_signatures(" ".join([*words[:i], *(f"x{k}" for k in range(25)), *words[i + 25 :]]))
        assert 0.6 < spot_signatures.likeness(whole, changed) < 1


def test_secrets_by_pattern_and_learned_format(spark):
    rng = random.Random(5)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(20))
    rows = [(i, f"some text password={key()} ends", 1) for i in range(200)] + [(i, f"order {rng.randrange(10**17, 10**18)} came", 1) for i in range(200, 400)]
    rows += [(500, f"left here: {key()} by mistake", 1), (501, None, 1), (502, 'Token: "abc" then é secret=abcdef', 1)]
    texts = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r for r in credential_formats.find_secrets(texts).collect()}
    assert [s.kind for s in found[500].spans] == ["format"] and not found[501].spans
    assert [(s.start, s.end) for s in found[502].base] == [(20, 33)]
    assert not any(found[i].spans for i in range(200, 400))


@pytest.mark.parametrize("hidden", [1, 20, 131])
def test_many_unlabelled_secrets_are_found_like_few(spark, hidden):
    rng = random.Random(hidden)
    key = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    rows = [(i, f"password={key(40)} ends", 1) for i in range(131)]
    rows += [(1000 + i, f"left here: {key(20)} by mistake", 1) for i in range(hidden)]
    rows += [(2000 + i, f"card {rng.randrange(10**15, 10**16)} was read", 1) for i in range(286)]
    found = credential_formats.find_secrets(spark.createDataFrame(rows, DOCS)).where("size(spans) > size(base)").select("doc_id").collect()
    assert len([r for r in found if 1000 <= r.doc_id < 2000]) >= 0.9 * hidden
    assert all(1000 <= r.doc_id < 2000 for r in found)


def test_masking_keeps_every_row(spark):
    rows = [(1, "password=abcdef12 x", 7), (1, "password=abcdef12 x", 7), (None, "token: zyxwvu98", 7), (2, None, 7), (3, "plain", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    found = corpus_pipeline.mask_secrets(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(
        [(1, "[secret] x", 10)] * 2 + [(None, "[secret]", 8), (2, None, 7), (3, "plain", 7)], key=repr)


def test_licences(spark, docs):
    rows = [(1, "Released UNDER the MIT License.", 1), (2, "under mit", 1), (3, "x cc by nc cc by nc", 1), (4, passage(1, 90) + " Released, under MIT: license the", 1)]
    found = {r.doc_id: r for r in license_templates.find_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    assert [p.start for p in found[1].places] == [1] and found[1].labels == ["mit"]
    assert found[2].labels == [] and [p.start for p in found[3].places] == [1, 4]
    assert not found[4].places and found[4].labels == ["mit"]
    assert license_templates.find_licenses(docs).count() == 10


def test_licences_need_the_words_that_name_them(spark):
    texts = {
        "released under the BSD license": [],
        "licensed under CC BY 4.0": [],
        "licensed under the GNU General Public License version 2": [],
        "licensed under the GNU General Public License version 3": ["gpl-3"],
        "permission is hereby granted, free of charge, to any person obtaining a copy of this software": ["mit"],
        "licensed under the GNU General Public License version 2 see section 3 below": [],
        "licensed under the apache license version 1 0 with 2 changes": [],
        "this is not released under the apache license mit students wrote it": [],
    }
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r.labels for r in license_templates.find_licenses(rows).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_licences_match_a_plain_containment_search(spark):
    """Notices given by the caller, one of them longer than the usual block, against every block of every text."""
    long, short = [f"l{i}" for i in range(70)], [f"s{i}" for i in range(8)]
    notices, naming = {" ".join(long): "long", " ".join(short): "short"}, {"short": "s2 s3"}
    rng, texts = random.Random(12), []
    for i in range(120):
        notice = rng.choice([long, short])
        kept = [w for w in notice if rng.random() < rng.choice([0.75, 0.85, 1])]
        texts.append(" ".join([*passage(i, rng.randrange(90)).split(), *kept, *passage(i + 500, rng.randrange(60)).split()]))
    found = license_templates.find_licenses(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], DOCS), notices=notices, naming=naming)
    step, want = 70, []
    for text in texts:
        words, labels = text.split(), set()
        for lo in range(0, len(words), step):
            block = words[lo : lo + 2 * step]
            for notice, label in notices.items():
                shared = len(set(block) & set(notice.split()))
                if shared >= math.ceil(0.8 * len(set(notice.split()))) and f" {naming.get(label, '')} ".strip() in " ".join(block):
                    labels.add(label)
        want.append(sorted(labels))
    assert [r.labels for r in found.orderBy("doc_id").collect()] == want and {"long", "short"} == {x for w in want for x in w}


def test_languages_held_out(spark, docs):
    a, b = ["lorem", "ipsum", "dolor", "amet"], ["kava", "zuvik", "wokka", "yazz"]
    rows = [(i, " ".join(random.Random(i).choices(a if i % 2 else b, k=12)), "aa" if i % 2 else "bb") for i in range(80)]
    models = language_models.fit_language_models(spark.createDataFrame(rows[:60], "doc_id long, text string, lang string"))
    found = language_models.identify_language(spark.createDataFrame(rows[60:], "doc_id long, text string, lang string"), models).collect()
    assert all(r.lang_pred == ("aa" if r.doc_id % 2 else "bb") for r in found)
    assert {r.lang_pred for r in language_models.identify_language(docs, models).where("doc_id < 4").collect()} == {"und"}
    every = np.array([k for k in range(ord("a"), ord("z"))], np.uint64)
    assert models.models[0].probability(every).sum() < 1.0 + 1e-9


def test_large_language_models_keep_every_ngram_and_decide_alike(spark, docs, monkeypatch):
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "\u4e00\u4e01\ua000\uffdaxyz"}
    rows = [(i, " ".join("".join(random.Random(f"{i} {k}").choices(own, k=5)) for k in range(20)), lang) for i in range(20) for lang, own in letters.items()]
    train = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    texts = docs.select("doc_id", "text").unionByName(train.select(F.col("doc_id") + 100, "text").toDF("doc_id", "text"))
    small = language_models.fit_language_models(train)
    monkeypatch.setattr(language_models, "SHARED_CELLS", 0)
    large = language_models.fit_language_models(train)
    assert isinstance(large, language_models.TabledModels)
    assert large.levels[-1][0].count() == len(small.keys)
    results = []
    for models in (small, large):
        models = language_models.calibrate_rejection(models, train)
        found = language_models.identify_language(texts, models)
        results.append(sorted((r.doc_id, r.lang_pred, r.n_chars_coded, round(r.score, 6), round(r.bits_per_char, 6)) for r in found.collect()))
    assert results[0] == results[1] and len(results[0]) == 70
    assert np.allclose(small.limits, large.limits)


def test_rejection_limits_come_from_all_training_texts(spark, tmp_path):
    """No id of the training texts is a multiple of 64 by its hash, so a thinned-out sample would be empty."""
    ids = [i for i in range(80) if zlib.crc32(str(i).encode()) % 64]
    odd = next(i for i in ids if zlib.crc32(str(i).encode()) % 4 == 2)
    rows = [(i, "qxzj vwkq zzxv" if i == odd else " ".join(random.Random(i).choices(["lorem", "ipsum", "dolor", "amet"], k=12)), "aa") for i in ids]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r.rejected for r in jobs.document_languages_table(spark, str(tmp_path)).collect()}
    assert found[odd] and sum(found.values()) < 10


def test_toxic_segments_match_the_definition():
    rng = random.Random(3)
    for _ in range(50):
        scores = [(i, rng.uniform(0.1, 3)) for i in range(30) if rng.random() < 0.3]
        line = [-0.5] * 30
        for i, s in scores:
            line[i] = s
        best = max((sum(line[i:j]) for i in range(30) for j in range(i + 1, 31)), default=0)
        runs = toxic_passages.maximal_segments(scores, 0.5)
        assert not scores or math.isclose(max(s for *_, s in runs), best)


def test_toxicity_learns_from_labels(spark, docs):
    rows = [(i, passage(i, 60) + (" vilefoo nastybar vilefoo" if i % 4 == 0 else ""), 1) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)], "doc_id long, toxic int")
    texts = spark.createDataFrame(rows, DOCS)
    model = toxic_passages.fit_toxicity(texts, labels)
    assert {r.doc_id for r in toxic_passages.toxic_passages(texts, model).where("score >= 0.7").collect()} == set(range(0, 200, 4))
    assert toxic_passages.toxic_passages(docs, model).where("score >= 0.7").count() == 0


def test_pipeline_drops_a_near_copy_that_shares_no_bucket(spark):
    words = [f"w5321x{i}" for i in range(104)]
    rows = spark.createDataFrame([(0, " ".join(words), 1), (1, " ".join(words[:84]), 1)], DOCS)
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, rows, "").collect()] == [0]
