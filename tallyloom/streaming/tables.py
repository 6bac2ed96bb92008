"""Parquet tables that commit each micro-batch exactly once, even when it is replayed."""

from __future__ import annotations

import re
from collections.abc import Callable
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from tallyloom.filesystem import ManagedDirectory, exists, list_names, touch
from tallyloom.operators.skew import lookup_join

PARTS_PER_MERGE = 8
SUCCESS_MARKER = "_SUCCESS"


class TablePart(NamedTuple):
    """A directory holding the rows of batch ids ``first`` to ``last``, inclusive."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"batches-{self.first:010}-{self.last:010}"


class StreamTable:
    """A table written as one directory per batch. Readers see only committed directories.

    ``merge`` reduces rows from multiple batches to the table's current state, for example the sum
    or the latest row per key. A table has a single writer at a time, so the writer can cache its
    list of parts instead of listing the directory again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge
        self._made: dict[TablePart, ManagedDirectory] = {}
        self._after_write: list[TablePart] = []

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the table as of its latest committed batch, optionally filtered to ``keys_df``.

        The keys must be distinct. Filtering happens before the merge, and matching is null-safe.
        """
        parts = self._current_parts()
        df = self._scan(parts)
        if keys_df is not None:
            join_key = struct(*keys_df.columns).alias("_key")
            df = lookup_join(
                df.select("*", join_key), keys_df.select(join_key), "_key", "left_semi"
            )
            df = df.drop("_key")
        return self._merge(df) if self._merge and len(parts) > 1 else df

    def finish(self) -> DataFrame:
        """Delete the superseded parts created by this run, then ``read`` the table."""
        self._remove_all_but(self._current_parts())
        return self.read()

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, TablePart(0, batch_id), self._current_parts())

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append one batch, whose rows must already be merged within the batch.

        Every 8th batch is compacted with the previous 7, every 64th with the previous 63, and so
        on. This tiered compaction keeps the part count low while rewriting rows only a few times.
        """
        span, current_parts = 1, self._current_parts()
        while (batch_id + 1) % (span * PARTS_PER_MERGE) == 0:
            span *= PARTS_PER_MERGE
        parts_to_compact = [
            part for part in current_parts if part.last > batch_id - span
        ]
        if parts_to_compact:
            df = df.unionByName(self._scan(parts_to_compact))
            df = self._merge(df) if self._merge else df
        first_batch_id = min([batch_id, *(part.first for part in parts_to_compact)])
        self._write(df, TablePart(first_batch_id, batch_id), current_parts)

    def _write(
        self, df: DataFrame, part: TablePart, current_parts: list[TablePart]
    ) -> None:
        if current_parts and current_parts[0].last > part.last:
            raise RuntimeError(
                f"{self._path} is ahead of its stream; was the checkpoint lost?"
            )
        if current_parts and current_parts[0].last == part.last:
            # A replayed batch must still be computed so that the stream commits its state.
            df.write.save(format="noop", mode="overwrite")
            return
        # Delete parts one batch after they are superseded so that in-flight reads can finish.
        self._remove_all_but([part, *current_parts])
        part_dir = self._folder(part)
        with suppress(FileExistsError):
            self._made[part] = ManagedDirectory(self._spark, part_dir)
        df.write.parquet(part_dir, "overwrite")
        touch(self._spark, f"{part_dir}/{SUCCESS_MARKER}")
        self._after_write = [
            part,
            *(older for older in current_parts if older.last < part.first),
        ]

    def _remove_all_but(self, retained_parts: list[TablePart]) -> None:
        for stale_part in self._made.keys() - set(retained_parts):
            self._made.pop(stale_part).remove()

    def _current_parts(self) -> list[TablePart]:
        """Return the committed parts that have not been superseded, newest first."""
        if self._after_write:
            return self._after_write
        parts: list[TablePart] = []
        names = list_names(self._spark, self._path)
        matches = filter(
            None, (re.fullmatch(r"batches-(\d+)-(\d+)", name) for name in names)
        )
        all_parts = [TablePart(*map(int, match.groups())) for match in matches]
        for part in sorted(all_parts, key=lambda part: -part.last):
            is_current = not parts or part.last < parts[-1].first
            if is_current and exists(
                self._spark, f"{self._folder(part)}/{SUCCESS_MARKER}"
            ):
                parts.append(part)
        return parts

    def _folder(self, part: TablePart) -> str:
        return f"{self._path}/{part.name}"

    def _scan(self, parts: list[TablePart]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*map(self._folder, parts))
