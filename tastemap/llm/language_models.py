"""Language identification with interpolated Kneser-Ney character models.

Every language gets a character 4-gram model.  An n-gram is packed into one
64-bit key (16 bits a character), so a model is a few sorted key arrays with
counts beside them and a lookup is a binary search.  A text goes to the language
with the lowest cross-entropy per character.  Models that fit in one task's memory
are sent to all tasks; larger ones stay tables, which the texts' n-grams are joined with.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap import session as S
from tastemap.llm.common import WordRows, slices, stored, sum_by_text, text_rows

ORDER = 4
#: N-grams times languages up to which models are sent to all tasks.
SHARED_CELLS = 8_000_000
#: Share of a language's own training texts that the rejection limit turns away.
REJECT_SHARE = 0.005
UNKNOWN = "und"


def letters_of(word: str) -> str:
    """The word's letters in lower case; anything else separates nothing and is dropped."""
    return word.lower() if word.isalpha() else "".join(filter(str.isalpha, word)).lower()


def _ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams of the words, each padded with blanks, and the word number of each.

    A word of n letters has n + 1 predicted characters (its end included).
    Characters above 16 bits share keys by their low bits.
    """
    pad = " " * (ORDER - 1)
    text = "".join(f"{pad}{w} " for w in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) & np.uint64(0xFFFF)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys = np.zeros(len(codes) - ORDER + 1, np.uint64)
    for i in range(ORDER):
        keys = (keys << np.uint64(16)) | codes[i : len(codes) - ORDER + 1 + i]
    starts = np.concatenate([[0], np.cumsum(sizes + ORDER)[:-1]])
    owner = np.repeat(np.arange(len(words)), sizes + 1)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes + 1) - (sizes + 1), sizes + 1)
    return keys[starts[owner] + within], owner


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Binary search in a sorted key array; 0 where a key is absent."""
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0.0)


class KneserNey:
    """Interpolated Kneser-Ney model over packed character n-grams."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, alphabet: int):
        """``keys`` are distinct n-grams of the highest order; lower orders follow from them."""
        self.uniform = 1.0 / (alphabet + 1)
        self.levels = []
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order].astype(np.float64)
        for n in range(ORDER, 0, -1):
            once, twice = np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, first = np.unique(keys >> np.uint64(16), return_index=True)
            totals = np.add.reduceat(counts, first) if len(keys) else counts
            kinds = np.diff(np.append(first, len(keys))).astype(np.float64)
            self.levels.insert(0, (keys, counts, discount, contexts, totals, kinds))
            if n > 1:  # below the top, what counts is how many different characters come before
                keys, left = np.unique(keys & np.uint64((1 << (16 * (n - 1))) - 1), return_counts=True)
                counts = left.astype(np.float64)

    def probability(self, ngrams: np.ndarray) -> np.ndarray:
        p = np.full(len(ngrams), self.uniform)
        for n, (keys, counts, discount, contexts, totals, kinds) in enumerate(self.levels, 1):
            gram = ngrams if n == ORDER else ngrams & np.uint64((1 << (16 * n)) - 1)
            total = _find(contexts, totals, gram >> np.uint64(16))
            seen = np.maximum(_find(keys, counts, gram) - discount, 0)
            mass = discount * _find(contexts, kinds, gram >> np.uint64(16))
            p = np.where(total > 0, (seen + mass * p) / np.maximum(total, 1), p)
        return p


class LanguageModels:
    """The models of all languages, scored together from one merged, sorted n-gram array."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        alphabet = len(np.unique(np.concatenate([k & np.uint64(0xFFFF) for k, _ in counts.values()]))) if counts else 1
        self.models = [KneserNey(*counts[name], alphabet) for name in self.languages]
        self.keys = np.unique(np.concatenate([k for k, _ in counts.values()])) if counts else np.zeros(0, np.uint64)
        self.bits = self._bits(self.keys)
        self.limits = np.full(len(self.languages), np.inf)

    def _bits(self, ngrams: np.ndarray) -> np.ndarray:
        return np.stack([-np.log2(m.probability(ngrams)) for m in self.models], axis=1) if self.models else np.zeros((len(ngrams), 0))

    def word_rows(self, words: list[str]) -> np.ndarray:
        """Bits each language needs for each word, and in the last column the characters coded."""
        words = [letters_of(w) for w in words]
        out = np.zeros((len(words), len(self.languages) + 1))
        full = np.array([i for i, w in enumerate(words) if w], np.int64)
        if not len(full) or not self.languages:
            out[full, -1] = [len(words[i]) + 1 for i in full]
            return out
        ngrams, owner = _ngrams([words[i] for i in full])
        at = np.minimum(np.searchsorted(self.keys, ngrams), len(self.keys) - 1)
        bits = self.bits[at]
        absent = np.flatnonzero(self.keys[at] != ngrams)
        bits[absent] = self._bits(ngrams[absent])
        first = np.concatenate([[0], np.flatnonzero(np.diff(owner)) + 1])
        out[full, :-1] = np.add.reduceat(bits, first, axis=0)
        out[full, -1] = np.diff(np.append(first, len(owner)))
        return out


def _count_ngrams(batches):
    """Per task: n-gram counts of each language, from distinct words and how often they occur."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def emit(lang):
        keys, n = totals.pop(lang)
        return pa.RecordBatch.from_pydict({"lang": [lang] * len(keys), "ngram": keys.view(np.int64), "n": n})

    for part, texts in slices(batches):
        words: dict[str, Counter] = {}
        for lang, text in zip(part.column("lang").to_pylist(), texts, strict=True):
            words.setdefault(lang, Counter()).update(text.split())
        for lang, seen in words.items():
            merged: Counter = Counter()
            for w, n in seen.items():
                merged[letters_of(w)] += n
            merged.pop("", None)
            if not merged:
                continue
            keys, owner = _ngrams(list(merged))
            n = np.fromiter(merged.values(), np.int64, len(merged))[owner]
            old = totals.get(lang, (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
            keys, inverse = np.unique(np.concatenate([old[0], keys]), return_inverse=True)
            totals[lang] = keys, np.bincount(inverse, np.concatenate([old[1], n])).astype(np.int64)
            if len(keys) > 2_000_000:
                yield emit(lang)
    for lang in list(totals):
        yield emit(lang)


class TabledModels:
    """The same models as tables of n-grams, whatever their size; only sums per language reach the driver."""

    def __init__(self, counts: DataFrame, languages: list[str]):
        """``counts`` has distinct (lang, ngram) of the highest order and how often each occurs (n)."""
        self.languages = sorted(languages)
        self.limits = np.full(len(self.languages), np.inf)
        self.uniform = 1.0 / (counts.select(F.col("ngram").bitwiseAND(F.lit(0xFFFF))).distinct().count() + 1)
        names = counts.sparkSession.createDataFrame(list(enumerate(self.languages)), "of int, lang string")
        grams, self.levels = counts.join(F.broadcast(names), "lang").select("of", F.col("ngram").alias("gram"), "n"), []
        for n in range(ORDER, 0, -1):
            grams = stored(grams, f"grams-{n}")
            sums = grams.groupBy("of").agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).collect()
            discounts = dict.fromkeys(range(len(self.languages)), 0.5) | {r.of: r.once / (r.once + 2 * r.twice) for r in sums if r.once and r.twice}
            context = F.shiftrightunsigned("gram", 16).alias("context")
            contexts = grams.groupBy("of", context).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
            seen = grams.groupBy("gram").agg(F.collect_list(F.struct("of", "n")).alias("seen"))
            known = contexts.groupBy("context").agg(F.collect_list(F.struct("of", "total", "kinds")).alias("known"))
            self.levels.insert(0, (stored(seen, f"seen-{n}"), stored(known, f"known-{n}"), np.array([discounts[i] for i in range(len(self.languages))])))
            if n > 1:
                grams = grams.groupBy("of", _tail(F.col("gram"), n - 1).alias("gram")).agg(F.count("*").alias("n"))

    def bits(self, wanted: DataFrame) -> DataFrame:
        """(gram, bits): for each distinct n-gram of the highest order, the bits each language needs."""
        size, uniform, p = len(self.languages), self.uniform, None
        for n, (seen, known, discount) in enumerate(self.levels, 1):

            def raise_order(batches, discount=discount):
                for part in batches:
                    rows = part.to_pydict()
                    lower = np.array(rows["p"], np.float64).reshape(-1, size) if "p" in rows else np.full((part.num_rows, size), uniform)
                    counts, totals, kinds = np.zeros((3, part.num_rows, size))
                    for i, (own, around) in enumerate(zip(rows["seen"], rows["known"], strict=True)):
                        for x in own or ():
                            counts[i, x["of"]] = x["n"]
                        for x in around or ():
                            totals[i, x["of"]], kinds[i, x["of"]] = x["total"], x["kinds"]
                    p = np.where(totals > 0, (np.maximum(counts - discount, 0) + discount * kinds * lower) / np.maximum(totals, 1), lower)
                    yield pa.RecordBatch.from_pydict({"gram": part.column("gram"), "p": pa.array(list(p), pa.list_(pa.float64()))})

            grams = wanted.select(_tail(F.col("gram"), n).alias("gram")).distinct()
            grams = grams.withColumns({"context": F.shiftrightunsigned("gram", 16), "tail": _tail(F.col("gram"), n - 1)})
            grams = grams.join(seen, "gram", "left").join(known, "context", "left")
            if p is not None:
                grams = grams.join(p.withColumnRenamed("gram", "tail"), "tail")
            p = stored(grams.drop("context", "tail").mapInArrow(raise_order, "gram bigint, p array<double>"), f"probabilities-{n}")
        return p.select("gram", F.transform("p", lambda x: -F.log2(x)).alias("bits"))

    def text_bits(self, rows: DataFrame, kind: str) -> DataFrame:
        """(id, chars, sums) of every row (id, text): characters coded and the bits each language needs for them."""

        def count(batches):
            for part, texts in slices(batches):
                found = []
                for text in texts:
                    keys, n = np.unique(_ngrams([w for w in map(letters_of, text.split()) if w])[0], return_counts=True)
                    found.append([{"gram": g, "n": c} for g, c in zip(keys.view(np.int64).tolist(), n.tolist(), strict=True)])
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, pa.list_(pa.struct({"gram": pa.int64(), "n": pa.int64()})))], names=["id", "grams"])

        texts = stored(rows.mapInArrow(count, f"id {kind}, grams array<struct<gram:bigint,n:bigint>>").withColumn("row", F.monotonically_increasing_id()), "text-ngrams")
        grams = texts.select("row", F.inline("grams"))
        each = grams.join(self.bits(grams), "gram").select("row", "n", F.posexplode("bits").alias("of", "bits"))
        sums = each.groupBy("row", "of").agg(F.sum(F.col("n") * F.col("bits")).alias("bits"))
        sums = sums.groupBy("row").agg(F.transform(F.array_sort(F.collect_list(F.struct("of", "bits"))), lambda x: x.bits).alias("sums"))
        chars = F.aggregate("grams", F.lit(0).cast("bigint"), lambda total, x: total + x.n)
        return texts.select("row", "id", chars.alias("chars")).join(sums, "row", "left").select("id", "chars", "sums")


def _tail(gram: Column, n: int) -> Column:
    """The last ``n`` characters of a packed n-gram."""
    return gram if n == ORDER else gram.bitwiseAND(F.lit((1 << (16 * n)) - 1))


def fit_language_models(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModels | TabledModels:
    """Count character n-grams of every labelled text and build one model per language.

    Rows without a language are left out.  The models hold every n-gram of all other rows.
    """
    S.ship_package(docs.sparkSession)
    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    counts = stored(rows.mapInArrow(_count_ngrams, "lang string, ngram bigint, n bigint").groupBy("lang", "ngram").agg(F.sum("n").alias("n")), "ngrams")
    languages = [r.lang for r in counts.select("lang").distinct().collect()]
    if counts.count() * len(languages) > SHARED_CELLS:
        return TabledModels(counts, languages)
    found = counts.toPandas()
    return LanguageModels({str(k): (g.ngram.to_numpy(np.int64).view(np.uint64), g.n.to_numpy(np.int64)) for k, g in found.groupby("lang")})


def _verdicts(ids: pa.Array, sums: np.ndarray, chars: np.ndarray, languages: list[str], limits: np.ndarray) -> pa.RecordBatch:
    """What ``identify_language`` says of texts, from the bits each language needs and the characters coded."""
    names = np.array([*languages, UNKNOWN], dtype=object)
    entropy = sums / np.maximum(chars, 1)[:, None]
    best = entropy.argmin(axis=1) if len(languages) else np.zeros(len(ids), np.int64)
    known = (chars > 0) & (len(languages) > 0)
    low = entropy.min(axis=1) if len(languages) else np.zeros(len(ids))
    weight = np.exp2(-(entropy - low[:, None]) * np.minimum(chars, 10)[:, None]).sum(axis=1)
    limit = limits[best] if len(languages) else low
    return pa.RecordBatch.from_pydict({
        "id": ids, "lang_pred": names[np.where(known, best, len(names) - 1)].tolist(),
        "score": np.where(known, 1 / np.maximum(weight, 1), 0.0), "bits_per_char": np.where(known, low, 0.0),
        "n_chars_coded": chars.astype(np.int64), "rejected": ~known | (low > limit),
    })


def identify_language(docs: DataFrame, models: LanguageModels | TabledModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: id, lang_pred, score, bits_per_char, n_letters, rejected.

    ``score`` is the chosen language's share of the evidence, the probability of
    its text against all models for a passage of up to ten characters.  A text
    that is null or has no letter gets ``und`` and score 0; so does every text if there are no
    models.  Equal entropies go to the language first in name order.
    ``rejected`` marks texts that cost more bits than the language's own texts do.
    """
    spark = docs.sparkSession
    S.ship_package(spark)
    kind = docs.schema[id_col].dataType.simpleString()
    rows = text_rows(docs, id_col, text_col)
    schema = f"id {kind}, lang_pred string, score double, bits_per_char double, n_chars_coded bigint, rejected boolean"
    if isinstance(models, TabledModels):
        languages, limits = models.languages, models.limits

        def decide(batches):
            for part in batches:
                sums = np.array([x or [0.0] * len(languages) for x in part.column("sums").to_pylist()]).reshape(-1, len(languages))
                yield _verdicts(part.column("id"), sums, part.column("chars").to_numpy(), languages, limits)

        return models.text_bits(rows, kind).mapInArrow(decide, schema).withColumnRenamed("id", id_col)
    shared = spark.sparkContext.broadcast(models)

    def run(batches):
        models = shared.value
        words = WordRows(models.word_rows)
        for part, texts in slices(batches):
            numbers, starts = words.number([t.split() for t in texts])
            sums = sum_by_text(words.rows[numbers], starts)
            yield _verdicts(part.column("id"), sums[:, :-1], np.round(sums[:, -1]), models.languages, models.limits)

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def calibrate_rejection(models: LanguageModels | TabledModels, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LanguageModels | TabledModels:
    """Set each language's limit of bits per character from training texts that chose it."""
    share = F.percentile_approx("bits_per_char", 1 - REJECT_SHARE, 1000).alias("limit")
    own = identify_language(docs, models, id_col, text_col).where(f"lang_pred <> '{UNKNOWN}'").groupBy("lang_pred").agg(share)
    limits = {r.lang_pred: r.limit for r in own.collect()}
    models.limits = np.array([limits.get(name, np.inf) for name in models.languages])
    return models
