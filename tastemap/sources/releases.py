"""Derived tables that are replaced as a whole while others read them.

A release is a numbered folder with one or more tables.  It counts once its marker
file exists, which is written last.  Readers take the newest release that counts, so
they see all of a run's tables or none, and a run that stops half-way changes nothing.
Earlier releases stay: a table read before a rerun can still be read after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tastemap import session as S

MARKER = "_RELEASED"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new shared work folder and read it back, which cuts its lineage."""
    path = S.fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Releases:
    """The releases below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _folders(self) -> list[str]:
        names = [n for n in S.folder_names(self.spark, self.root) if n.startswith("release-")]
        return [f"{self.root}/{n}" for n in sorted(names, key=lambda n: int(n.split("-")[1]))]

    def current(self, inputs: str | None = None) -> str | None:
        """Folder of the newest release, or None; with ``inputs``, only if it was made from these."""
        done = [f for f in self._folders() if S.path_exists(self.spark, f"{f}/{MARKER}")]
        if not done or (inputs is not None and S.read_marker(self.spark, f"{done[-1]}/{MARKER}") != inputs):
            return None
        return done[-1]

    def publish(self, write: Callable[[str], None], inputs: str = "") -> str:
        """Call ``write`` with a new folder, then release the folder; returns it.

        ``inputs`` says what the tables were made from, for :meth:`current`.
        """
        taken = self._folders()
        number = int(taken[-1].rsplit("-", 1)[1]) + 1 if taken else 1
        folder = f"{self.root}/release-{number:06d}"
        write(folder)
        S.write_marker(self.spark, f"{folder}/{MARKER}", inputs)
        return folder

    def publish_tables(self, tables: dict[str, DataFrame], inputs: str = "") -> str:
        """Release several tables together, each in the subfolder of its name."""
        def write(folder: str) -> None:
            for name, table in tables.items():
                table.write.parquet(f"{folder}/{name}")

        return self.publish(write, inputs)
