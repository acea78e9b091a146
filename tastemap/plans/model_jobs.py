"""Model fitting, recommendation, tuning and test scoring jobs.

Tuning runs one trial per (rank, reg) cell of a grid.  Each finished trial is
recorded below ``<out_dir>``, so a stopped job resumes where it left off, and every
job that needs a cell (grid search, tuning report, final test score) reads the recorded
result instead of refitting.  Records belong to the input files, k and the number of
iterations they were made with: other inputs or settings start new ones.  Train and
truth are prepared once and persisted across trials.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemap import session as S
from tastemap.operators import factors as FA
from tastemap.operators import metrics as M
from tastemap.operators import models as MO
from tastemap.plans.splitting import prepared_split_path, read_split, split_name
from tastemap.sources.releases import Releases
from tastemap.sources.tables import read_table

#: Grid of the tuning jobs: ranks and regularisation values, run in this order.
RANKS = [5, 10, 20, 50]
REGS = [1e-06, 1e-05, 1e-04, 1e-03, 1e-02]
K = 100
EXPLICIT_ITERATIONS = 30
IMPLICIT_ITERATIONS = 10

TRIAL_SCHEMA = "rank INT, reg DOUBLE, n_users BIGINT, precision DOUBLE, map DOUBLE, ndcg DOUBLE, fit_seconds DOUBLE"


def _read_part(spark: SparkSession, path: str, split: str) -> DataFrame:
    return spark.read.parquet(path).select("user_id", "item_id", "rating", "ts").withColumn("split", F.lit(split))


def _records(spark: SparkSession, out_dir: str, paths, *settings) -> str:
    """Folder below ``out_dir`` for results that depend on these inputs and settings."""
    made_from = [S.input_fingerprint(spark, p) for p in paths] + [str(x) for x in settings]
    return f"{out_dir.rstrip('/')}/{hashlib.sha1(' '.join(made_from).encode()).hexdigest()[:16]}"


def run_trials(spark: SparkSession, cells, run, parallel: int) -> None:
    """Call ``run(rank, reg)`` for every cell, up to ``parallel`` at a time.

    Fits that run together share the executors.  With the fair scheduler each has a pool
    of its own; with the default one their stages still fill cores that others leave idle.
    """
    def one(cell):
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", f"trial-{cells.index(cell) % parallel}")
        run(*cell)

    if parallel <= 1:
        for rank, reg in cells:
            run(rank, reg)
        return
    with ThreadPoolExecutor(parallel) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(one), cell) for cell in cells]:
            done.result()


class TrialLog:
    """Finished trials of one tuning job, one folder per (rank, reg) cell."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, rank: int, reg: float) -> str:
        return f"{self.root}/trial-r{rank}-g{float(reg)!r}"

    def done(self, rank: int, reg: float) -> bool:
        return S.path_exists(self.spark, self.path(rank, reg) + "/metrics/_SUCCESS")

    def record(self, rank: int, reg: float, metrics: dict, factors: DataFrame | None = None) -> None:
        if factors is not None:
            factors.write.mode("overwrite").parquet(self.path(rank, reg) + "/factors")
        row = [(rank, reg, metrics.get("n_users", 0), metrics.get("precision"), metrics.get("map"),
                metrics.get("ndcg"), metrics.get("fit_seconds"))]
        self.spark.createDataFrame(row, TRIAL_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            self.path(rank, reg) + "/metrics"
        )

    def metrics(self, cells) -> DataFrame:
        paths = [self.path(r, g) + "/metrics" for r, g in cells]
        return self.spark.read.schema(TRIAL_SCHEMA).parquet(*paths)

    def factors(self, rank: int, reg: float) -> DataFrame:
        return self.spark.read.parquet(self.path(rank, reg) + "/factors")


def _first_row(df: DataFrame) -> dict:
    row = df.first()
    return {} if row is None else row.asDict()


def _mark_best(grid: DataFrame, score: str) -> DataFrame:
    """is_best on the highest score; ties to the earliest cell in rank-then-reg order (grid-sized)."""
    w = Window.orderBy(F.desc_nulls_last(score), F.asc("rank"), F.asc("reg"))
    return grid.withColumn("_o", F.row_number().over(w)).withColumn(
        "is_best", (F.col("_o") == 1) & F.col(score).isNotNull()
    ).drop("_o")


# ---------------------------------------------------------------- explicit model

class ExplicitTuning:
    """Explicit ALS tuned on validation by (MAP + precision + NDCG) / 3.

    With ``parallel`` above 1, several trials run at once.  The grid then ends sooner,
    but ``fit_seconds`` includes the time that a fit waits for others.
    """

    def __init__(self, spark, train_path, val_path, test_path, out_dir, ranks=RANKS, regs=REGS,
                 iterations=EXPLICIT_ITERATIONS, k=K, parallel=1):
        S.ensure_checkpoint_dir(spark)
        self.spark, self.out_dir, self.k = spark, out_dir.rstrip("/"), k
        self.cells = [(r, g) for r in ranks for g in regs]
        self.iterations, self.parallel = iterations, parallel
        self.records = _records(spark, out_dir, (train_path, val_path, test_path), iterations, k)
        self.train = _read_part(spark, train_path, "train").persist()
        self.val = M.user_top_k(_read_part(spark, val_path, "validation"), k).persist()
        self.test = M.user_top_k(_read_part(spark, test_path, "test"), k).persist()
        self.index = FA.id_index(self.train).persist()
        self.indexed = MO.indexed_ratings(self.train, self.index).persist()
        self.log = TrialLog(spark, f"{self.records}/trials")

    def close(self) -> None:
        """Release the inputs persisted for the trials."""
        for df in (self.train, self.val, self.test, self.index, self.indexed):
            df.unpersist()

    def score(self, model: MO.FactorModel, truth: DataFrame) -> dict:
        """Precision, MAP and NDCG at k of the model's lists against top-k truth rows."""
        recs = MO.recommend(model, truth.select("user_id").distinct(), self.k)
        per_user = M.score_lists(recs, truth, model.users(), self.k)
        return _first_row(M.mean_scores(per_user, ["split"]))

    def fit(self, rank: int, reg: float) -> MO.FactorModel:
        return MO.fit_explicit(self.train, rank, reg, self.iterations, index=self.index, indexed=self.indexed)

    def trial(self, rank: int, reg: float) -> dict:
        model = self.fit(rank, reg)
        out = self.score(model, self.val)
        out["fit_seconds"] = model.fit_seconds
        model.factors.unpersist()
        return out

    def grid(self) -> DataFrame:
        left = [cell for cell in self.cells if not self.log.done(*cell)]
        run_trials(self.spark, left, lambda rank, reg: self.log.record(rank, reg, self.trial(rank, reg)), self.parallel)
        g = self.log.metrics(self.cells).withColumn(
            "objective", (F.col("map") + F.col("precision") + F.col("ndcg")) / F.lit(3.0)
        )
        return _mark_best(g, "objective")

    def best(self):
        row = self.grid().where("is_best").first()
        return None if row is None else (row["rank"], row["reg"])

    def test_score(self) -> dict:
        """Refit the best cell on train and score it on test truth sets (recorded once)."""
        best = self.best()
        if best is None:
            return {}
        rank, reg = best
        path = f"{self.records}/test-r{rank}-g{float(reg)!r}"
        if not S.path_exists(self.spark, path + "/_SUCCESS"):
            model = self.fit(rank, reg)
            out = self.score(model, self.test)
            row = [(rank, reg, out.get("n_users", 0), out.get("precision"), out.get("map"), out.get("ndcg"),
                    model.fit_seconds)]
            self.spark.createDataFrame(row, TRIAL_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path).first().asDict()

    def report(self) -> DataFrame:
        """Grid rows (split 'validation') plus the chosen cell scored on test; released below ``out_dir/report``."""
        grid = self.grid().withColumn("split", F.lit("validation"))
        t = self.test_score()
        cols = ["split", "rank", "reg", "n_users", "precision", "map", "ndcg", "fit_seconds", "objective", "is_best"]
        out = grid.select(*cols)
        if t:
            test = self.spark.createDataFrame([(t["rank"], t["reg"], t["n_users"], t["precision"], t["map"], t["ndcg"],
                                                t["fit_seconds"])], TRIAL_SCHEMA)
            test = test.withColumn("objective", (F.col("map") + F.col("precision") + F.col("ndcg")) / F.lit(3.0))
            out = out.unionByName(test.withColumn("split", F.lit("test")).withColumn("is_best", F.lit(True)).select(*cols))
        return self.spark.read.parquet(Releases(self.spark, f"{self.out_dir}/report").publish(out.write.parquet))


# ---------------------------------------------------------------- implicit model

class ImplicitTuning:
    """Implicit ALS tuned on validation by precision at k with training items excluded.

    ``parallel`` is that of :class:`ExplicitTuning`.
    """

    def __init__(self, spark, train_path, val_path, test_path, out_dir, ranks=RANKS, regs=REGS,
                 iterations=IMPLICIT_ITERATIONS, k=K, parallel=1):
        S.ensure_checkpoint_dir(spark)
        self.spark, self.out_dir, self.k = spark, out_dir.rstrip("/"), k
        self.cells = [(r, g) for r in ranks for g in regs]
        self.iterations, self.parallel = iterations, parallel
        self.records = _records(spark, out_dir, (train_path, val_path, test_path), iterations, k)
        self.train = _read_part(spark, train_path, "train").persist()
        heldout = _read_part(spark, val_path, "validation").unionByName(_read_part(spark, test_path, "test"))
        self.index = FA.id_index(self.train).persist()
        self.interactions = FA.implicit_interactions(self.train, self.index).persist()
        self.relevant = FA.relevant_items(FA.relevant_interactions(heldout, self.index), self.index).persist()
        self.log = TrialLog(spark, f"{self.records}/trials")

    def close(self) -> None:
        """Release the inputs persisted for the trials."""
        for df in (self.train, self.index, self.interactions, self.relevant):
            df.unpersist()

    def score(self, model: MO.FactorModel, split: str) -> dict:
        rel = self.relevant.where(F.col("split") == split)
        lists = MO.recommend(model, rel.select("user_id").distinct(), self.k, exclude=self.train)
        out = _first_row(FA.precision_unseen(lists, rel, model.users(), self.k))
        out.pop("split", None)
        return out

    def trial(self, rank: int, reg: float):
        model = MO.fit_implicit(self.interactions, self.index, rank, reg, self.iterations)
        out = self.score(model, "validation")
        out["fit_seconds"] = model.fit_seconds
        return out, model

    def grid(self) -> DataFrame:
        def run(rank: int, reg: float) -> None:
            out, model = self.trial(rank, reg)
            self.log.record(rank, reg, out, factors=model.factors)
            model.factors.unpersist()

        run_trials(self.spark, [cell for cell in self.cells if not self.log.done(*cell)], run, self.parallel)
        g = self.log.metrics(self.cells).select("rank", "reg", "n_users", "precision", "fit_seconds")
        return _mark_best(g, "precision")

    def best_model(self):
        row = self.grid().where("is_best").first()
        if row is None:
            return None
        factors = self.log.factors(row["rank"], row["reg"])
        return MO.FactorModel(factors, row["rank"], row["reg"], row["fit_seconds"])

    def test_score(self) -> dict:
        model = self.best_model()
        if model is None:
            return {}
        out = self.score(model, "test")
        out.update(rank=model.rank, reg=model.reg, fit_seconds=model.fit_seconds)
        return out

    def report(self) -> DataFrame:
        cols = ["split", "rank", "reg", "n_users", "precision", "fit_seconds", "is_best"]
        out = self.grid().withColumn("split", F.lit("validation")).select(*cols)
        t = self.test_score()
        if t:
            test = self.spark.createDataFrame(
                [("test", t["rank"], t["reg"], t.get("n_users", 0), t.get("precision"), t["fit_seconds"], True)],
                "split STRING, rank INT, reg DOUBLE, n_users BIGINT, precision DOUBLE, fit_seconds DOUBLE, is_best BOOLEAN",
            )
            out = out.unionByName(test)
        return self.spark.read.parquet(Releases(self.spark, f"{self.out_dir}/report").publish(out.write.parquet))


# ---------------------------------------------------------------- queries over a data folder

def _split_paths(spark, data_dir):
    root = prepared_split_path(spark, data_dir)
    return root, f"{root}/split=train", f"{root}/split=validation", f"{root}/split=test"


def _explicit(spark, data_dir) -> ExplicitTuning:
    root, tr, va, te = _split_paths(spark, data_dir)
    return ExplicitTuning(spark, tr, va, te, S.work_dir(spark, "als_tuning", split_name(root)))


def _implicit(spark, data_dir) -> ImplicitTuning:
    root, tr, va, te = _split_paths(spark, data_dir)
    return ImplicitTuning(spark, tr, va, te, S.work_dir(spark, "implicit_tuning", split_name(root)))


def _train(spark, data_dir):
    return read_split(spark, prepared_split_path(spark, data_dir), "train")


def _saved(spark: SparkSession, split_path: str, name: str) -> Releases:
    return Releases(spark, S.work_dir(spark, "models", name, split_name(split_path)))


def fit_explicit_on(spark: SparkSession, split_path: str) -> MO.FactorModel:
    """Fit the explicit model (rank 10, reg 0.01, 30 iterations) on a split and save its factors."""
    S.ensure_checkpoint_dir(spark)
    model = MO.fit_explicit(read_split(spark, split_path, "train"), 10, 0.01, EXPLICIT_ITERATIONS)
    path = _saved(spark, split_path, "als").publish(model.factors.write.parquet)
    model.factors.unpersist()
    return MO.FactorModel(spark.read.parquet(path), 10, 0.01, model.fit_seconds)


def fit_implicit_on(spark: SparkSession, split_path: str) -> MO.FactorModel:
    """Fit the implicit model (rank 10, reg 0.01, 10 passes, seed 1004) on a split and save its factors."""
    S.ensure_checkpoint_dir(spark)
    train = read_split(spark, split_path, "train")
    index = FA.id_index(train).persist()
    model = MO.fit_implicit(FA.implicit_interactions(train, index), index, 10, 0.01, IMPLICIT_ITERATIONS)
    path = _saved(spark, split_path, "implicit").publish(model.factors.write.parquet)
    for df in (model.factors, index):
        df.unpersist()
    return MO.FactorModel(spark.read.parquet(path), 10, 0.01, model.fit_seconds)


def fitted_model(spark: SparkSession, split_path: str, name: str) -> MO.FactorModel:
    """The saved 'als' or 'implicit' model of a split, fitted first if there is none."""
    path = _saved(spark, split_path, name).current()
    if path is None:
        return {"als": fit_explicit_on, "implicit": fit_implicit_on}[name](spark, split_path)
    return MO.FactorModel(spark.read.parquet(path), 10, 0.01, 0.0)


def als_fit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors of a new explicit fit."""
    return fit_explicit_on(spark, prepared_split_path(spark, data_dir)).factors


def _saved_explicit(spark, data_dir) -> MO.FactorModel:
    return fitted_model(spark, prepared_split_path(spark, data_dir), "als")


def als_item_factors_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _saved_explicit(spark, data_dir).items()


def als_recommend_table(spark: SparkSession, data_dir: str) -> DataFrame:
    users = read_split(spark, prepared_split_path(spark, data_dir), "validation").select("user_id").distinct()
    return MO.recommend(_saved_explicit(spark, data_dir), users, K)


def implicit_fit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors of a new implicit fit."""
    return fit_implicit_on(spark, prepared_split_path(spark, data_dir)).factors


def implicit_recommend_table(spark: SparkSession, data_dir: str) -> DataFrame:
    root = prepared_split_path(spark, data_dir)
    model, train = fitted_model(spark, root, "implicit"), read_split(spark, root, "train")
    heldout = read_split(spark, root).where(F.col("split") != "train")
    index = FA.id_index(train)
    users = FA.relevant_items(FA.relevant_interactions(heldout, index), index).select("user_id").distinct()
    return MO.recommend(model, users, K, exclude=train)


def _closing(job, work):
    try:
        return work(job)
    finally:
        job.close()


def als_trial_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One explicit trial (rank 10, reg 0.01) scored on validation."""
    def work(t):
        if not t.log.done(10, 0.01):
            t.log.record(10, 0.01, t.trial(10, 0.01))
        return t.log.metrics([(10, 0.01)]).select("rank", "reg", "n_users", "precision", "map", "ndcg", "fit_seconds")

    return _closing(_explicit(spark, data_dir), work)


def als_grid_search_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _closing(_explicit(spark, data_dir), lambda t: t.grid().select(
        "rank", "reg", "n_users", "precision", "map", "ndcg", "fit_seconds", "objective", "is_best"
    ))


def implicit_grid_search_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _closing(_implicit(spark, data_dir), lambda t: t.grid())


def final_test_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    e = _closing(_explicit(spark, data_dir), lambda t: t.test_score())
    i = _closing(_implicit(spark, data_dir), lambda t: t.test_score())
    rows = []
    if e:
        rows.append(("als", e["rank"], e["reg"], e["n_users"], e["precision"], e["map"], e["ndcg"]))
    if i:
        rows.append(("implicit", i["rank"], i["reg"], i.get("n_users", 0), i.get("precision"), None, None))
    return spark.createDataFrame(
        rows, "model STRING, rank INT, reg DOUBLE, n_users BIGINT, precision DOUBLE, map DOUBLE, ndcg DOUBLE"
    )


def als_tuning_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _closing(_explicit(spark, data_dir), lambda t: t.report())


def implicit_tuning_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _closing(_implicit(spark, data_dir), lambda t: t.report())


def fit_timing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit seconds of every explicit and implicit grid trial, beside its metrics.

    The implicit grid is judged by precision alone, so its map and ndcg are null.
    """
    e = _closing(_explicit(spark, data_dir), lambda t: t.grid()).select(
        F.lit("als").alias("model"), "rank", "reg", "fit_seconds", "n_users", "precision", "map", "ndcg"
    )
    i = _closing(_implicit(spark, data_dir), lambda t: t.grid()).select(
        F.lit("implicit").alias("model"), "rank", "reg", "fit_seconds", "n_users", "precision",
        *[F.lit(None).cast("double").alias(name) for name in ("map", "ndcg")]
    )
    return e.unionByName(i)


def als_fit_from_start_table(spark: SparkSession, data_dir: str) -> DataFrame:
    S.ensure_checkpoint_dir(spark)
    return MO.als_from_start(_train(spark, data_dir), read_table(spark, data_dir, "item_vectors"), 0.01, 5)


