"""End-to-end taxi analysis job. Trips are aggregated by area pair once and reused by all graph algorithms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from millrace.operators.summary import build_section, union_sections
from millrace.plans.taxi import areas, fare_job
from millrace.session import run_concurrently
from millrace.sources.csv_files import ReportFile
from millrace.sources.tables import TAXI_TRIPS
from millrace.sources.workspace import materialize, resolve_output_path, save_table

TOP_BY_TRIPS_FILE = ReportFile(
    "top_areas_by_trips", ascending=("place",), columns=("id", "pagerank")
)
TOP_BY_CONNECTIONS_FILE = ReportFile(
    "top_areas_by_connections", ascending=("place",), columns=("id", "pagerank")
)
TOP_BY_FARES_FILE = ReportFile(
    "top_areas_by_fares", ascending=("place",), columns=("id", "pagerank")
)


def taxi_analysis_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the graph's vertices and flows, the top areas by trips and by fares, and all fare job outputs.

    Returns the graph's size, the distances to the landmark, both rankings and the mean fare by hour as
    (report, label, measure).
    """
    trips = TAXI_TRIPS.read(spark, data_dir)
    flows = save_table(
        areas.aggregate_flows(trips),
        resolve_output_path(spark, output_dir, "area_flows"),
    )
    top_by_trips, top_by_fares, distances, vertices, fare_reports = run_concurrently(
        spark,
        lambda: TOP_BY_TRIPS_FILE.save(
            areas.get_top_five(areas.compute_pagerank_by_trips(flows)), output_dir
        ),
        lambda: TOP_BY_FARES_FILE.save(
            areas.get_top_five(areas.compute_pagerank_by_fares(flows)), output_dir
        ),
        lambda: materialize(areas.compute_landmark_distances(flows)),
        lambda: save_table(
            areas.vertices(trips),
            resolve_output_path(spark, output_dir, "area_vertices"),
        ),
        lambda: fare_job.save_reports(
            fare_job.save_metrics(trips, output_dir), output_dir
        ),
    )
    return union_sections(
        build_section(
            "count", vertices.groupBy().count(), lit("areas"), measure="count"
        ),
        build_section("count", _count_trips(flows), "counted", measure="count"),
        build_section("distance", distances, "id", measure="distance"),
        build_section("rank_trips", top_by_trips, "id", measure="pagerank"),
        build_section("rank_fares", top_by_fares, "id", measure="pagerank"),
        build_section(
            "fare_by_hour",
            fare_reports.mean_fare_by("hour_of_day"),
            "hour_of_day",
            measure="avg_fare",
        ),
    )


def _count_trips(flows: DataFrame) -> DataFrame:
    trip_count = col("trip_count")
    counts = flows.agg(
        F.sum(trip_count).alias("trips"),
        F.sum(when(areas.is_edge(), trip_count)).alias("edges"),
        count_if(areas.is_edge()).alias("pairs"),
        F.sum(when(col("src") == col("dst"), trip_count)).alias("same_area"),
    )
    return counts.fillna(0).unpivot([], counts.columns, "counted", "count")
