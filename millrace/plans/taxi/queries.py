"""Entry points for the taxi reports, run on the tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, dayofmonth, expr, lit

from millrace.functions import clock
from millrace.models.demand import forecast_pickups
from millrace.models.fares import predict_fares
from millrace.operators import graph
from millrace.plans.taxi import areas, demand, fare_job, fares, job
from millrace.session import run_concurrently
from millrace.sources.csv_files import ReportFile
from millrace.sources.tables import TAXI_TRIPS
from millrace.sources.workspace import materialize, resolve_output_path
from millrace.streaming.outputs import StreamOutput, build_upsert_output
from millrace.streaming.runner import run_and_read
from millrace.streaming.state import deduplicate

_FIRST_HELD_OUT_DAY = 25


def _load_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.aggregate_flows(TAXI_TRIPS.read(spark, data_dir))


def _load_fare_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.fare_metrics(TAXI_TRIPS.read(spark, data_dir))


def _save_and_flag_top_five(
    ranks: DataFrame, report_file: ReportFile, output_dir: str | None
) -> DataFrame:
    return areas.flag_top_five(
        ranks, report_file.save(areas.get_top_five(ranks), output_dir)
    )


def area_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per community area, with coordinates and a census tract."""
    return areas.vertices(TAXI_TRIPS.read(spark, data_dir))


def trip_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one directed edge per trip with non-null pickup and dropoff areas."""
    return areas.edges(TAXI_TRIPS.read(spark, data_dir))


def enriched_area_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each connected area pair with its longest trip and the attributes of both areas."""
    return areas.build_enriched_pairs(TAXI_TRIPS.read(spark, data_dir))


def same_area_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips that start and end in the same area, per area and in total."""
    return areas.count_same_area_trips(TAXI_TRIPS.read(spark, data_dir))


def same_area_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance, duration and fare of every trip that starts and ends in the same area."""
    return areas.build_trip_graph(TAXI_TRIPS.read(spark, data_dir)).self_loops()


def area_pair_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count per area pair, with the total fare as the edge weight."""
    return (
        _load_flows(spark, data_dir)
        .filter(areas.is_edge())
        .withColumnRenamed("total_fare", "weight")
    )


def area_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's inbound and outbound trip counts, connection counts and outbound fares."""
    return areas.compute_flow_balance(_load_flows(spark, data_dir))


def area_search_first_hits(
    spark: SparkSession,
    data_dir: str,
    start: str = f"id != {areas.LANDMARK}",
    target: str = f"id = {areas.LANDMARK}",
    max_trips: int = areas.MAX_HOPS,
) -> DataFrame:
    """Find the start areas with the fewest hops to a target area.

    ``start`` and ``target`` are SQL predicates on the vertices.
    """
    trip_graph = areas.build_trip_graph(TAXI_TRIPS.read(spark, data_dir))
    matches = graph.nearest_starts(trip_graph, expr(start), expr(target), max_trips)
    return matches.select("id", col("target").alias("landmark"), "distance")


def landmark_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's hop count to the landmark, up to ten trips."""
    return areas.compute_landmark_distances(_load_flows(spark, data_dir))


def landmark_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shortest path of at most ten trips from each area to the landmark."""
    return graph.shortest_paths(
        _load_flows(spark, data_dir), areas.LANDMARK, areas.MAX_HOPS
    )


def area_cheapest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's minimum cost to reach the landmark in at most ten trips, using mean fares as weights."""
    return areas.cheapest_routes(TAXI_TRIPS.read(spark, data_dir))


def area_pagerank_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank areas by trip-weighted PageRank and save the top five as a single CSV file."""
    return _save_and_flag_top_five(
        areas.compute_pagerank_by_trips(_load_flows(spark, data_dir)),
        job.TOP_BY_TRIPS_FILE,
        output_dir,
    )


def area_pagerank_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank areas by unweighted PageRank over distinct connections and save the top five as a single CSV file."""
    ranks = areas.compute_pagerank_by_connections(_load_flows(spark, data_dir))
    return _save_and_flag_top_five(ranks, job.TOP_BY_CONNECTIONS_FILE, output_dir)


def area_pagerank_fares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank areas by fare-weighted PageRank and save the top five as a single CSV file."""
    return _save_and_flag_top_five(
        areas.compute_pagerank_by_fares(_load_flows(spark, data_dir)),
        job.TOP_BY_FARES_FILE,
        output_dir,
    )


def area_rank_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip-weighted and fare-weighted PageRank to identify areas with few but expensive inbound trips."""
    flows = materialize(_load_flows(spark, data_dir))
    rankings = run_concurrently(
        spark,
        lambda: areas.compute_pagerank_by_trips(flows),
        lambda: areas.compute_pagerank_by_fares(flows),
    )
    return areas.compare_ranks(*rankings)


def area_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the trip graph to identify areas isolated from the main network."""
    return graph.connected_components(_load_flows(spark, data_dir))


def area_round_trip_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected zones and their inbound and outbound trip counts to show where taxis get stranded."""
    return areas.find_strongly_connected_zones(_load_flows(spark, data_dir))


def area_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles containing each area to distinguish densely connected districts from hubs."""
    return graph.triangle_counts(_load_flows(spark, data_dir))


def trip_area_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the nearest known area for each trip endpoint that has coordinates but no area."""
    return areas.impute_missing_areas(TAXI_TRIPS.read(spark, data_dir))


def area_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of areas using ten iterations of label propagation weighted by trip count."""
    return graph.label_propagation(
        _load_flows(spark, data_dir), col("trip_count"), areas.ITERATIONS
    )


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count started, ended and still active trips per 15-minute interval, for fleet sizing."""
    return demand.count_active_trips(TAXI_TRIPS.read(spark, data_dir))


def area_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 12, 1),
    days: int = 28,
) -> DataFrame:
    """Return actual and forecast daily pickups per area for ``days`` days, training on trips before ``first_day``."""
    daily_pickups = materialize(
        demand.count_daily_pickups(TAXI_TRIPS.read(spark, data_dir))
    )
    forecast = forecast_pickups(
        daily_pickups.filter(col("trip_date") < first_day), first_day, days
    )
    with_actuals = forecast.join(
        daily_pickups.filter(col("trip_date") >= first_day),
        ["area", "trip_date"],
        "left",
    )
    return with_actuals.select(
        "area", "trip_date", coalesce("pickups", lit(0)).alias("pickups"), "forecast"
    )


def fare_metrics_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each complete trip's fare, distance, duration and start hour as CSV and read them back."""
    return fare_job.save_metrics(TAXI_TRIPS.read(spark, data_dir), output_dir)


def fare_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for fare, distance and duration."""
    return fares.describe(_load_fare_metrics(spark, data_dir))


def avg_fare_by_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean fare for each recorded distance, sorted by ascending distance."""
    return fares.mean_fare_by(
        _load_fare_metrics(spark, data_dir), "trip_miles"
    ).orderBy("trip_miles")


def avg_fare_by_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean fare for each recorded duration, sorted by ascending duration."""
    return fares.mean_fare_by(
        _load_fare_metrics(spark, data_dir), "trip_seconds"
    ).orderBy("trip_seconds")


def avg_fare_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean fare for each start hour, sorted by ascending hour."""
    return fares.mean_fare_by(
        _load_fare_metrics(spark, data_dir), "hour_of_day"
    ).orderBy("hour_of_day")


def fare_bin_report(
    spark: SparkSession, data_dir: str, metrics_csv: str | None = None
) -> DataFrame:
    """Return the mean fare per 10-mile and 15-minute bin, from ``metrics_csv`` if set, otherwise from the trips."""
    metrics = (
        fares.read_fare_metrics(spark, metrics_csv)
        if metrics_csv
        else _load_fare_metrics(spark, data_dir)
    )
    return fares.aggregate_fares_by_bin(metrics)


def fare_outlier_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare exceeds four times the median fare for their area pair."""
    return fares.find_outliers(TAXI_TRIPS.read(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile fares for each start hour."""
    return fares.estimate_hourly_percentiles(_load_fare_metrics(spark, data_dir))


def fare_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted fares for trips on or after the 25th of each month, training on days 1 to 24."""
    complete_trips = fares.select_complete_trips(
        TAXI_TRIPS.read(spark, data_dir), "trip_id"
    )
    trips = materialize(
        complete_trips.filter(
            "fare > 0 AND trip_miles >= 0 AND trip_seconds >= 0"
        ).distinct()
    )
    is_held_out = (
        dayofmonth(clock.calendar_date(col("start_seconds"))) >= _FIRST_HELD_OUT_DAY
    )
    return predict_fares(trips.filter(~is_held_out), trips.filter(is_held_out)).select(
        "trip_id", "fare", "prediction"
    )


def stream_pair_totals(trips: DataFrame, output_path: str) -> StreamOutput:
    """Build a streaming output that upserts the running trip count and total fare per area pair.

    A duplicate trip can arrive arbitrarily late, so trip ids are never evicted from the deduplication state.
    """
    edges = (
        areas.add_edge_endpoints(trips)
        .filter(areas.is_edge())
        .select("trip_id", "src", "dst", "fare")
    )
    return build_upsert_output(
        areas.aggregate_by_pair(deduplicate(edges, ["trip_id"])),
        output_path,
        ["src", "dst"],
    )


def stream_area_pair_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all stored trips and return the resulting trip count and total fare per area pair."""
    output_path = resolve_output_path(spark, output_dir, "area_pair_totals")
    return run_and_read(
        stream_pair_totals(TAXI_TRIPS.stream(spark, data_dir), output_path)
    )
