"""How document filters interact: what each removes in every order, and its fair share.

Every set of filters is a coalition whose worth is the number of documents that it
removes.  The game's potential follows recursively, from small coalitions to large
ones; a filter's share (its Shapley value) is the potential of all filters minus the
potential without it.  What a filter removes at a step of some order is the worth of
the coalition up to that step minus the worth of the one before.  So the documents are
read once, to count which filters each one fails.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap import session as S
from tastemap.llm.common import stored

BLANKS = r"[\x20\x09-\x0D]+"
#: Counts that are games of their own: documents, good documents, toxic documents.
GAMES = ("n", "good", "toxic")
STEP_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_filters(text: Column) -> dict[str, Column]:
    """When a text fails: A few words, B repeated words, C capitals, D symbols."""
    words = F.array_remove(F.split(text, BLANKS), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 50,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        "C": capitals * 100 > F.length(text) * 5,
        "D": text.rlike(r"[#$%&*|]"),
    }


def potentials(worth: np.ndarray) -> np.ndarray:
    """Potential of every coalition, times k! for k filters, so that it is whole.

    ``worth`` has one column per coalition, numbered by its members' bits.
    """
    k = worth.shape[1].bit_length() - 1
    found = np.zeros_like(worth)
    for members in range(1, worth.shape[1]):
        without = [members ^ (1 << i) for i in range(k) if members >> i & 1]
        found[:, members] = (factorial(k) * worth[:, members] + found[:, without].sum(axis=1)) // len(without)
    return found


def _play(names: str):
    """Rows of every order and step, from each part's counts per set of failed filters."""
    k = len(names)
    sets = np.arange(1 << k)
    removes = (sets[:, None] & sets[None, :]) != 0
    steps = [(order, step) for order in permutations(range(k)) for step in range(k)]
    orders = ["".join(names[i] for i in order) for order, _ in steps]
    own = np.array([order[step] for order, step in steps])
    before = np.array([sum(1 << i for i in order[:step]) for order, step in steps])
    after = before | 1 << own

    def run(batches):
        for pdf in batches:
            for part, counted in zip(pdf["part"], pdf["counted"], strict=True):
                fails = np.zeros((len(GAMES), 1 << k), np.int64)
                for cell in counted:
                    fails[:, cell["failed"]] = [cell[game] for game in GAMES]
                worth = fails @ removes.T.astype(np.int64)
                gone = worth[:, after] - worth[:, before]
                potential = potentials(worth[:1])[0]
                yield pd.DataFrame({
                    "part": part, "filter_order": orders, "step": [step + 1 for _, step in steps],
                    "kept": fails[0].sum() - worth[0, after], "removed": gone[0],
                    "redundant": worth[0, 1 << own] - gone[0], "unique_fails": fails[0, 1 << own],
                    "good_lost": gone[1], "toxic_lost": gone[2],
                    "shapley": potential[-1] - potential[sets[-1] ^ (1 << own)],
                })

    return run


def audit_filters(
    docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per part, order of the filters and step: what the step's filter removes there.

    The filters are those of :func:`text_filters` and E, which fails a text that another
    row with a smaller id already holds, in any part of the table.  ``shapley`` sums what
    the filter removes over all orders.  Null texts are empty, and a null part is the
    empty string.  Of rows with equal text and equal id, one alone passes E; a null id is
    the smallest.  ``labels`` (id, quality, toxic) may lack documents and repeat ids: a
    label counts where any row gives it.  An empty table gives no rows.
    """
    S.ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    filters = text_filters(F.col("text"))
    copy_bit = 1 << len(filters)
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    rows = rows.select("id", "part", failed.alias("failed"), F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"))
    known = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    rows = rows.join(known, "id", "left").fillna(0, ["good", "toxic"])
    rows = stored(rows, "failed-filters")

    # Every row counts as a copy at first; the first row of each text is then moved to those that are none.
    fields = ["id", "part", "failed", "good", "toxic"]
    first = rows.groupBy("digest").agg(F.min(F.struct(*fields)).alias("first")).select("first.*")
    sums = [F.sum(game).alias(game) for game in GAMES]

    def counted(some: DataFrame, sign: int, bit: int) -> DataFrame:
        cells = some.groupBy("part", (F.col("failed") + bit).alias("failed"))
        return cells.agg((F.count("*") * sign).alias("n"), *((F.sum(g) * sign).alias(g) for g in GAMES[1:]))

    cells = counted(rows, 1, copy_bit).unionByName(counted(first, -1, copy_bit)).unionByName(counted(first, 1, 0))
    cells = cells.groupBy("part", "failed").agg(*sums)
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failed", *GAMES)).alias("counted"))
    return parts.mapInPandas(_play("".join(filters) + "E"), STEP_SCHEMA)
