"""Size limits that control how work is partitioned. Each can be overridden by a Spark setting.

No limit drops or samples rows: above it, an operator splits the work or switches strategy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with a default value."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the Spark session of ``df``."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Tables up to these sizes on disk and in memory may be broadcast, and skip hot key detection.
SMALL_INPUT_BYTES = IntSetting("spark.tallyloom.smallInputBytes", 4 * 2**20)
SMALL_UNPACKED_BYTES = IntSetting("spark.tallyloom.smallUnpackedBytes", 16 * 2**20)
# A key with more rows than this is hot, and its rows are distributed across several tasks.
ROWS_PER_SLICE = IntSetting("spark.tallyloom.rowsPerSlice", 100_000)
# Hot key threshold for many-to-many joins, where duplicate keys multiply the output rows.
JOIN_ROWS_PER_SLICE = IntSetting("spark.tallyloom.joinRowsPerSlice", 2_000)
# When most keys are rare, those with more rows than this aren't shuffled.
ROWS_PER_RARE_KEY = IntSetting("spark.tallyloom.rowsPerRareKey", 1_000)
# Maximum number of sorted pairs that one task outputs.
SORTED_PAIRS_PER_TASK = IntSetting("spark.tallyloom.sortedPairsPerTask", 4_000_000)
# Maximum number of lines of an archived export that one task writes back to a part file.
LINES_PER_PART = IntSetting("spark.tallyloom.linesPerPart", 5_000_000)
# Maximum average number of edges per task in an iterative graph algorithm.
EDGES_PER_TASK = IntSetting("spark.tallyloom.edgesPerTask", 2_000_000)
# Maximum number of edges in a remaining subgraph that one task may process locally.
PIECE_EDGES = IntSetting("spark.tallyloom.pieceEdges", 200_000)
# Maximum number of candidate itemsets broadcast for one pass over the baskets.
CANDIDATES_PER_PASS = IntSetting("spark.tallyloom.candidatesPerPass", 1_000_000)
# Larger sets of association rules are joined to the baskets instead of being broadcast.
BROADCAST_RULES = IntSetting("spark.tallyloom.broadcastRules", 100_000)
# Maximum number of clusters to compute distances to in one pass over the points.
CLUSTERS_PER_PASS = IntSetting("spark.tallyloom.clustersPerPass", 2_000)
# Maximum average number of ratings per block in a matrix factorisation.
RATINGS_PER_BLOCK = IntSetting("spark.tallyloom.ratingsPerBlock", 500_000)
# Maximum number of normal equation terms that one factorisation task accumulates for one side.
SUMS_PER_TASK = IntSetting("spark.tallyloom.sumsPerTask", 32_000_000)
# Maximum number of tasks those terms are split across, which also bounds that side's broadcast.
SUM_PARTS = IntSetting("spark.tallyloom.sumParts", 3)
# Maximum number of factor vectors that are broadcast, or scanned by one task, in a top-k search.
TARGETS_PER_SHARD = IntSetting("spark.tallyloom.targetsPerShard", 200_000)
# Maximum number of consecutive time series points that one task processes as a block.
POINTS_PER_BLOCK = IntSetting("spark.tallyloom.pointsPerBlock", 5_000)
