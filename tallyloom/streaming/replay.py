"""Restore archived exports to a landing directory so that a stream can replay them."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    concat,
    lit,
    lpad,
    regexp_replace,
    row_number,
)

from tallyloom import filesystem, limits
from tallyloom.functions.arithmetic import integer_divide
from tallyloom.operators.ranking import with_row_number
from tallyloom.operators.relational import count_by, union_by_name
from tallyloom.sources.memory import from_rows
from tallyloom.sources.schemas import POST_EXPORT_SCHEMA
from tallyloom.workspace import scratch_path


def export_name(file_name: Column | str) -> Column:
    """Return a file's export name by stripping any ``.partN`` suffix."""
    return regexp_replace(file_name, r"\.part[0-9]+\z", "")


@dataclass(frozen=True)
class Replay:
    """A ``folder`` of restored exports, with mappings to their original ``names`` and ``lines``.

    Archived names may not be valid file names, and archived line numbers may have gaps. Restored
    files are therefore numbered in order of archived name, and their lines are renumbered.
    """

    folder: str
    names: DataFrame
    lines: DataFrame

    def with_archived_names(self, df: DataFrame) -> DataFrame:
        """Map each restored export's ``file_name`` back to its archived name."""
        renamed_df = df.withColumnRenamed("file_name", "export")
        return renamed_df.join(self.names, "export").select(*df.columns)

    def with_archived_places(self, df: DataFrame) -> DataFrame:
        """Map each restored line's ``file_name`` and ``line_no`` back to their archived values."""
        restored_line_no = 1 + row_number().over(
            Window.partitionBy("part").orderBy("line_no")
        )
        lookup_df = (
            self.lines.filter("line_no != 1")
            .withColumn("place", restored_line_no)
            .drop("line_text")
        )
        renamed_df = df.withColumnsRenamed({"file_name": "part", "line_no": "place"})
        return renamed_df.join(lookup_df, ["part", "place"]).select(*df.columns)


def restore_exports(lines: DataFrame) -> Replay:
    """Restore raw lines as CSV files with headers, with modification times in file name order.

    Large exports are split into parts so that no single task has to write a whole export.
    """
    spark = lines.sparkSession
    lines_per_part = limits.LINES_PER_PART.of(lines)
    # Safe to collect: the driver also holds one entry per file to monitor the directory.
    line_counts = sorted(count_by(lines, ["file_name"]).collect())
    name_pairs = [
        (name, f"{index:010}.csv") for index, (name, _) in enumerate(line_counts)
    ]
    names_df = from_rows(spark, name_pairs, "file_name string, export string")

    part_no = lit(0)
    if any(line_count > lines_per_part for _, line_count in line_counts):
        lines = with_row_number(lines, ["file_name", "line_no"], "position")
        part_no = integer_divide(col("position"), lines_per_part)
    part_name = concat("export", lit(".part"), lpad(part_no.cast("string"), 10, "0"))
    part_lines_df = lines.join(broadcast(names_df), "file_name").withColumn(
        "part", part_name
    )
    headers_df = part_lines_df.select(
        "part", lit(",".join(POST_EXPORT_SCHEMA.names)).alias("line_text")
    )

    staging_dir = scratch_path(spark, "staging")
    landing_dir = scratch_path(spark, "drop")
    output_df = union_by_name(
        [headers_df.distinct(), part_lines_df.filter("line_no != 1")]
    ).repartition("part")
    sorted_df = output_df.sortWithinPartitions("part", asc_nulls_first("line_no"))
    sorted_df.select("part", "line_text").write.partitionBy("part").text(staging_dir)

    filesystem.ManagedDirectory(spark, landing_dir)
    partition_dirs = sorted(
        name for name in filesystem.list_names(spark, staging_dir) if "=" in name
    )
    for mtime, name in enumerate(
        partition_dirs, start=int(time.time()) - len(partition_dirs)
    ):
        (file,) = (
            n
            for n in filesystem.list_names(spark, f"{staging_dir}/{name}")
            if n[0] != "."
        )
        target = f"{landing_dir}/{name.removeprefix('part=')}"
        filesystem.rename(spark, f"{staging_dir}/{name}/{file}", target)
        filesystem.set_modification_time(spark, target, mtime)
    return Replay(landing_dir, names_df, part_lines_df)
