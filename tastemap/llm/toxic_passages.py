"""Toxic passages: maximal-scoring runs of words, judged by extreme-value statistics.

A lexicon holds the log-odds of words and word beginnings between toxic and clean
training texts, shrunk by Dirichlet priors.  One linear scan per text finds every
maximal-scoring run of words; Karlin-Altschul statistics say how unlikely each run
is in a clean text of that length, and a logistic curve turns the sum into a score.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap import session as S
from tastemap.llm.common import WordRows, slices, stored, text_rows

#: Labelled texts the model is fitted on, lowest hash of the id first.
MAX_TRAINING_TEXTS = 20_000
#: Entries of the lexicon, strongest evidence first.
MAX_LEXICON = 50_000
#: Weight of the prior, in texts; word beginnings used when a word itself is unknown.
PRIOR, STEMS = 60.0, (6, 5, 4)
#: Standard errors by which a log-odds must exceed 0 to enter the lexicon; its score is the odds less two of them.
MIN_Z = 2.5
#: Least score of a term: it doubles the odds. Common words fall below, though toxic texts may be longer.
MIN_ODDS = 0.7
WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def terms_of(word: str) -> list[str]:
    """The word and its beginnings, most specific first."""
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) >= n)]


def maximal_segments(scores: list[tuple[int, float]], gap: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs in linear time: (first word, last word + 1, score).

    ``scores`` lists the positive words by position; every word between two of
    them costs ``gap``.
    """
    runs: list[list] = []  # start, end, score before, score through
    total, last = 0.0, -1
    for at, score in scores:
        total -= gap * (at - last - 1)
        run = [at, at + 1, total, total + score]
        total, last = total + score, at
        while True:
            j = len(runs) - 1
            while j >= 0 and runs[j][2] >= run[2]:
                j -= 1
            if j < 0 or runs[j][3] >= run[3]:
                break
            run = [runs[j][0], run[1], runs[j][2], run[3]]
            del runs[j:]
        runs.append(run)
    return [(a, b, high - low) for a, b, low, high in runs]


class ToxicityModel:
    """Lexicon, scan cost and calibration; scores whole texts."""

    def __init__(self, lexicon: dict[str, float], gap: float = 0.25):
        self.lexicon, self.gap = lexicon, gap
        self.decay, self.scale = 1.0, 0.01  # lambda and K of the extreme-value law
        self.slope, self.middle = 1.0, 0.0

    def word_rows(self, words: list[str]) -> np.ndarray:
        get = self.lexicon.get
        return np.array([next((s for t in terms_of(w) if (s := get(t)) is not None), 0.0) for w in words], dtype=np.float64)

    def scan(self, scores: np.ndarray) -> tuple[float, list[tuple[int, int, float]]]:
        """Sum of the runs' normalised scores above chance, and those runs."""
        hits = np.flatnonzero(scores > 0)
        if not len(hits):
            return 0.0, []
        chance = np.log(self.scale * max(len(scores), 1))
        runs = [(a, b, self.decay * s - chance) for a, b, s in maximal_segments(list(zip(hits.tolist(), scores[hits].tolist(), strict=True)), self.gap)]
        runs = [r for r in runs if r[2] > 0]
        return sum(r[2] for r in runs), runs

    def probability(self, total):
        return 1 / (1 + np.exp(-np.clip(self.slope * (total - self.middle), -50, 50)))


def _scan_rows(shared):
    def run(batches):
        model = shared.value
        rows = WordRows(model.word_rows)
        for part, texts in slices(batches):
            numbers, starts = rows.number([words_of(t) for t in texts])
            values = rows.rows[numbers]
            found = [model.scan(values[a:b]) for a, b in zip(starts, starts[1:], strict=False)]
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id"), "evidence": [x for x, _ in found],
                "score": model.probability(np.array([x for x, _ in found])),
                "passages": pa.array([[{"first_word": a, "end_word": b, "excess": s} for a, b, s in r] for _, r in found], pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("excess", pa.float64())]))),
            })
    return run


def toxic_passages(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text: id, evidence, score (0 to 1) and every significant passage by word position.

    Null and empty texts have no passage and the score of a text without evidence.
    """
    S.ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = f"id {kind}, evidence double, score double, passages array<struct<first_word:bigint,end_word:bigint,excess:double>>"
    return text_rows(docs, id_col, text_col).mapInArrow(_scan_rows(shared), schema).withColumnRenamed("id", id_col)


def _text_terms(batches):
    for part, texts in slices(batches):
        toxic = part.column("toxic").to_pylist()
        terms = [sorted({t for w in set(words_of(text)) for t in terms_of(w)}) for text in texts]
        yield pa.RecordBatch.from_pydict({"toxic": pa.array(toxic, pa.int32()), "terms": pa.array(terms, pa.list_(pa.string()))})


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn lexicon and calibration from labelled texts, at most ``MAX_TRAINING_TEXTS``.

    Null labels are left out.  Without texts of both classes the model finds nothing.
    """
    spark = docs.sparkSession
    S.ship_package(spark)
    chosen = labels.where(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64(id_col), id_col).limit(MAX_TRAINING_TEXTS)
    # Copies say nothing new, and their chance words would look like evidence.
    texts = stored(docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).dropDuplicates([text_col]), "toxicity-training")
    sizes = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n1, n0 = sizes.get(1, 0), sizes.get(0, 0)
    if not n1 or not n0:
        return ToxicityModel({})
    terms = text_rows(texts, id_col, text_col, F.col("toxic")).mapInArrow(_text_terms, "toxic int, terms array<string>")
    counts = terms.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    share = (F.col("a") + F.col("b")) / F.lit(n1 + n0) * PRIOR
    a, b = F.col("a") + share, F.col("b") + share
    odds = F.log(a / (n1 + PRIOR + 1 - a)) - F.log(b / (n0 + PRIOR + 1 - b))
    error = F.sqrt(1 / a + 1 / b)
    found = counts.where("a > 1").select("term", (odds - 2 * error).alias("odds"), (odds / error).alias("z"))
    found = found.where((F.col("z") > MIN_Z) & (F.col("odds") > MIN_ODDS)).orderBy(F.desc("z"), "term").limit(MAX_LEXICON)
    model = ToxicityModel({r.term: r.odds for r in found.collect()})
    return _calibrate(model, texts, id_col, text_col)


def _calibrate(model: ToxicityModel, texts: DataFrame, id_col: str, text_col: str) -> ToxicityModel:
    """Fit the extreme-value law to clean texts, then the logistic curve to all of them."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def best_runs(batches):
        model = shared.value
        for part, rows in slices(batches):
            values = [model.word_rows(words_of(t)) for t in rows]
            runs = [maximal_segments([(i, v[i]) for i in np.flatnonzero(v > 0).tolist()], model.gap) for v in values]
            yield pa.RecordBatch.from_pydict({"toxic": part.column("toxic"), "n": [len(v) for v in values], "best": [max((r[2] for r in x), default=0.0) for x in runs]})

    sample = text_rows(texts, id_col, text_col, F.col("toxic")).mapInArrow(best_runs, "toxic int, n bigint, best double").toPandas()
    clean = sample[(sample.toxic == 0) & (sample.n > 0)]
    # Gumbel law of the best run: mean = (ln(K n) + 0.5772) / lambda, deviation = 1.2825 / lambda.
    spread = max(float(clean.best.std() or 0), 0.5) if len(clean) > 1 else 1.0
    model.decay = 1.2825 / spread
    model.scale = float(np.exp(min(model.decay * clean.best.mean() - 0.5772, 20)) / max(clean.n.mean(), 1)) if len(clean) else 0.01
    evidence = toxic_passages(texts, model, id_col, text_col).select(id_col, "evidence").join(texts.select(id_col, "toxic"), id_col).toPandas()
    x, y = evidence.evidence.to_numpy(float), evidence.toxic.to_numpy(float)
    # The cut with the fewest training errors gets score 0.7.
    order = np.argsort(x, kind="stable")
    x, y = x[order], y[order]
    errors = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([np.cumsum((1 - y)[::-1])[::-1], [0]])
    possible = np.concatenate([[True], np.diff(x) > 0, [True]])
    at = int(np.where(possible, errors, np.inf).argmin())
    low, high = (x[at - 1] if at else 0.0), (x[at] if at < len(x) else x[-1] + 1)
    cut = max((low + high) / 2, 1e-6)
    model.slope = 4.0 / cut
    model.middle = cut - np.log(0.7 / 0.3) / model.slope
    return model
