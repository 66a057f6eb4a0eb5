"""Persisted endpoint dictionaries. Models are trained on their indices, so these must persist across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.operators.entities import build_index
from wireloom.sources.storage import VersionedTable


class Dictionary:
    """A lookup table at ``<folder>/<kind>`` mapping each name to a dense index and the load that added it.

    ``kind`` is ``entity`` for local hosts or ``peer`` for external endpoints; it also determines the column names.
    """

    def __init__(self, spark: SparkSession, folder: str, kind: str) -> None:
        self._kind = kind
        self._table = VersionedTable(
            spark, f"{folder}/{kind}", f"{kind} string, {kind}_index int, load_no int"
        )

    def load(self) -> DataFrame:
        """Read the saved dictionary without scanning the flows."""
        if not self._table.exists():
            raise FileNotFoundError(f"no {self._kind} dictionary has been saved yet")
        return self._table.read()

    def rebuild(self, names: DataFrame) -> DataFrame:
        """Index the given distinct names from scratch and overwrite any existing dictionary."""
        self._table.replace_parts(build_index(names).withColumn("load_no", F.lit(1)))
        return self.load()

    def extend(self, names: DataFrame, load_no: int) -> DataFrame:
        """Append new entries from the given distinct names, keeping indices stable and contiguous."""
        existing_entries = self._table.read()
        new_entries = build_index(
            names.join(existing_entries, self._kind, "left_anti"),
            first=existing_entries.count(),
        )
        self._table.replace_parts(
            existing_entries.unionByName(
                new_entries.withColumn("load_no", F.lit(load_no))
            )
        )
        return self.load()
