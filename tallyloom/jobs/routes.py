"""Jobs that report frequent lanes: origin-destination airport pairs with many routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from tallyloom.operators.graph import Graph
from tallyloom.operators.relational import count_by, get_latest_records
from tallyloom.sources.readers import read_table
from tallyloom.sources.schemas import AIRLINE_ROUTES
from tallyloom.sources.sinks import Outputs, publish_tables, write_single_csv
from tallyloom.streaming.counts import summed_counts
from tallyloom.streaming.runner import FILE_BY_FILE, TriggerConfig, run_stream
from tallyloom.streaming.sources import read_table_stream
from tallyloom.streaming.tables import StreamTable
from tallyloom.workspace import run_concurrently, frees_scratch, materialize

EDGE_COLUMN_MAPPING = {"source_airport": "src", "destination_airport": "dst"}
# Dashboard colours for a lane's source and destination airports.
LANE_COLORS = {"source_color": "#3358FF", "destination_color": "#FF3F33"}


@frees_scratch
def export_lanes(
    spark: SparkSession,
    routes_path: str,
    output_dir: str,
    *,
    input_format: str | None = None,
    more_than: int = 5,
    replace: bool = False,
) -> Outputs:
    """Export frequent lanes with dashboard colours as one CSV file, sorted by descending count.

    Appends the file to ``lanes``, or overwrites the directory if ``replace`` is set. Also outputs
    ``graph_size``, which counts the routes with non-null endpoints and their airports.
    """
    routes = read_table(
        spark, routes_path, AIRLINE_ROUTES, input_format, list(EDGE_COLUMN_MAPPING)
    )
    lanes = materialize(
        count_by(routes.withColumnsRenamed(EDGE_COLUMN_MAPPING), ["src", "dst"])
    )
    colors = {name: lit(color) for name, color in LANE_COLORS.items()}
    frequent_lanes = lanes.filter(col("count") > more_than).withColumns(colors)
    order_by = [desc("count"), "src", "dst"]
    mode = "overwrite" if replace else "append"
    outputs, _ = run_concurrently(
        spark,
        lambda: publish_tables(
            output_dir, graph_size=Graph.from_edges(lanes).size(weight="count")
        ),
        lambda: write_single_csv(
            frequent_lanes, f"{output_dir}/lanes", order_by, mode=mode
        ),
    )
    return {"lanes": frequent_lanes} | outputs


@frees_scratch
def track_lanes(
    spark: SparkSession,
    source: str,
    output_dir: str,
    *,
    source_format: str = "csv",
    more_than: int = 5,
    pace: TriggerConfig = FILE_BY_FILE,
) -> Outputs:
    """Incrementally update frequent lanes and their airline counts from a stream of routes.

    Outputs ``lanes``. Counts per lane and airline are stored in a table, so the query is
    stateless and each micro-batch recomputes and writes only the affected lanes.
    """
    routes = read_table_stream(spark, source, AIRLINE_ROUTES, source_format, pace)

    def count_routes(df: DataFrame) -> DataFrame:
        return count_by(
            df.withColumnsRenamed(EDGE_COLUMN_MAPPING), ["src", "dst", "airline"]
        )

    def get_frequent_lanes(route_counts: DataFrame) -> DataFrame:
        return (
            route_counts.groupBy("src", "dst")
            .agg(
                F.sum("count").alias("route_count"),
                count("airline").alias("airline_count"),
            )
            .filter(col("route_count") > more_than)
        )

    def deduplicate_lanes(updates: DataFrame) -> DataFrame:
        return get_latest_records(updates, ["src", "dst"], ["route_count"])

    services = StreamTable(
        spark, f"{output_dir}/services", count_routes(routes).schema, summed_counts
    )
    lanes = StreamTable(
        spark,
        f"{output_dir}/lanes",
        get_frequent_lanes(services.read()).schema,
        deduplicate_lanes,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_counts = materialize(count_routes(batch))
        services.add(batch_counts, batch_id)
        lanes.add(
            get_frequent_lanes(
                services.read(batch_counts.select("src", "dst").distinct())
            ),
            batch_id,
        )

    run_stream(routes, output_dir, process_batch, pace)
    services.finish()
    return {"lanes": lanes.finish()}
