"""Helpers shared by the corpus operators: stored tables, text slices, per-word work."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap import session as S

#: Characters of text that a task splits into words at a time.
SLICE_CHARS = 3_000_000
#: Distinct words a task remembers before it starts afresh.
WORD_CACHE = 400_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = S.fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_rows(df: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """The two columns an operator reads, under fixed names; a null text becomes empty."""
    return df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *more)


def fold(id_col: Column | str, folds: int) -> Column:
    """Remainder of crc32 of the id written as text: a split that depends on the id alone."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.pmod(F.crc32(col.cast("string").cast("binary")), F.lit(folds))


def slices(batches: Iterator[pa.RecordBatch], chars: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut Arrow batches with a ``text`` column into runs of about ``chars`` bytes of whole texts."""
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch.column("text")).fill_null(0), dtype=np.int64)
        run = np.cumsum(sizes) // chars
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:], strict=False):
            if hi > lo:
                part = batch.slice(lo, hi - lo)
                yield part, part.column("text").to_pylist()


class WordRows:
    """Computes something once per distinct word instead of once per occurrence.

    ``compute`` takes a list of new words and returns one row (or value) of a
    NumPy array for each.  After ``limit`` words the memory starts afresh, so it
    stays bounded whatever the corpus holds.
    """

    def __init__(self, compute: Callable[[list[str]], np.ndarray], limit: int = WORD_CACHE):
        self._compute, self._limit = compute, limit
        self._forget()

    def _forget(self) -> None:
        self._numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.rows: np.ndarray | None = None

    def number(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Row number of every word of every text, and where each text starts (plus the end)."""
        if len(self._numbers) > self._limit:
            self._forget()
        known = len(self._numbers)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        starts = np.concatenate([[0], np.cumsum(sizes)])
        numbers = np.fromiter(map(self._numbers.__getitem__, chain.from_iterable(texts)), np.int64, int(starts[-1]))
        if len(self._numbers) > known or self.rows is None:
            new = self._compute(list(islice(self._numbers, known, None)))
            self.rows = new if self.rows is None else np.concatenate([self.rows, new])
        return numbers, starts


def sum_by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum the rows of each text; 0 for texts without words."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]
