"""The graph of community areas, with trips as edges from pickup to dropoff."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructType

from millrace.functions.parsing import nan_to_null
from millrace.operators import graph
from millrace.operators.joins import Lookup, lookup_join
from millrace.operators.nearest import with_nearest_site
from millrace.operators.ordered import with_rank
from millrace.operators.ranking import greatest_per_key, top_k, with_global_aggregate
from millrace.sources.tables import conform_to_schema
from millrace.sources.workspace import materialize

LANDMARK = 49
MAX_HOPS = 10
ITERATIONS = 10
RANK_TOLERANCE = 0.01

VERTEX_SCHEMA = (
    StructType()
    .add("id", "long")
    .add("latitude", "double")
    .add("longitude", "double")
    .add("census_tract", "string")
)
EDGE_SCHEMA = (
    StructType()
    .add("src", "long")
    .add("dst", "long")
    .add("trip_miles", "double")
    .add("trip_seconds", "integer")
    .add("fare", "double")
)


def is_edge() -> Column:
    """Return a predicate that is true when both ``src`` and ``dst`` are non-null."""
    return isnotnull("src") & isnotnull("dst")


def vertices(trips: DataFrame) -> DataFrame:
    """Return one row per pickup or dropoff area.

    The coordinates and census tract come from a single trip endpoint, preferring non-null values.
    """
    endpoints = [
        struct(
            col(f"{endpoint}_area").alias("id"),
            col(f"{endpoint}_latitude").alias("latitude"),
            col(f"{endpoint}_longitude").alias("longitude"),
            col(f"{endpoint}_tract").alias("census_tract"),
        )
        for endpoint in ("pickup", "dropoff")
    ]
    # Selecting the greatest row per key requires a sort, so drop the many duplicate endpoints first.
    locations = (
        trips.select(inline(array(*endpoints))).filter(isnotnull("id")).distinct()
    )
    return conform_to_schema(
        greatest_per_key(locations, ["id"], ["latitude", "longitude", "census_tract"]),
        VERTEX_SCHEMA,
    )


def add_edge_endpoints(trips: DataFrame) -> DataFrame:
    """Rename ``pickup_area`` to ``src`` and ``dropoff_area`` to ``dst``."""
    return trips.withColumnsRenamed({"pickup_area": "src", "dropoff_area": "dst"})


def edges(trips: DataFrame) -> DataFrame:
    """Return one edge per trip with non-null pickup and dropoff areas."""
    return conform_to_schema(add_edge_endpoints(trips), EDGE_SCHEMA).filter(is_edge())


def build_trip_graph(trips: DataFrame) -> graph.Graph:
    """Build a graph with areas as vertices and trips as edges."""
    return graph.Graph(vertices(trips), edges(trips))


def build_enriched_pairs(trips: DataFrame) -> DataFrame:
    """Return the longest trip per connected area pair, with the coordinates and census tract of both areas."""
    longest_trips = greatest_per_key(
        edges(trips), ["src", "dst"], ["trip_miles", "trip_seconds", "fare"]
    )
    return graph.Graph(vertices(trips), longest_trips).enriched_edges()


def count_same_area_trips(trips: DataFrame) -> DataFrame:
    """Count trips that start and end in the same area, per area and in total."""
    counts = (
        build_trip_graph(trips)
        .self_loops()
        .groupBy(col("src").alias("area"))
        .agg(count("*").alias("trip_count"))
    )
    return with_global_aggregate(counts, "total_trips", F.sum("trip_count"))


def aggregate_by_pair(edges: DataFrame) -> DataFrame:
    """Compute ``trip_count`` and ``total_fare`` per ``src`` and ``dst``. The total is null if all fares are missing."""
    aggregates = count("*").alias("trip_count"), F.sum(nan_to_null("fare")).alias(
        "total_fare"
    )
    return edges.groupBy("src", "dst").agg(*aggregates)


def aggregate_flows(trips: DataFrame) -> DataFrame:
    """Aggregate all trips by area pair to produce the input for the graph algorithms.

    Trips with one null endpoint are kept because the other endpoint is still a vertex.
    """
    return aggregate_by_pair(conform_to_schema(add_edge_endpoints(trips), EDGE_SCHEMA))


def compute_flow_balance(flows: DataFrame) -> DataFrame:
    """Compute each area's outbound and inbound trips, distinct destination and origin counts, and outbound fares."""
    is_outbound = (col("end") == 0) & is_edge()
    is_inbound = (col("end") == 1) & is_edge()
    trips_out, trips_in = (
        F.sum(when(cond, col("trip_count")).otherwise(0))
        for cond in (is_outbound, is_inbound)
    )
    return (
        flows.select("*", posexplode(array("src", "dst")).alias("end", "id"))
        .filter(isnotnull("id"))
        .groupBy("id")
        .agg(
            trips_out.alias("trips_out"),
            trips_in.alias("trips_in"),
            (trips_in - trips_out).alias("net_in"),
            count_if(is_outbound).alias("destinations"),
            count_if(is_inbound).alias("origins"),
            F.sum(when(is_outbound, col("total_fare"))).alias("fare_out"),
        )
    )


def find_strongly_connected_zones(flows: DataFrame) -> DataFrame:
    """Return each area's strongly connected component (``zone``), with its size and inbound and outbound trips."""
    flows = materialize(flows.drop("total_fare"))
    zones = Lookup.of(graph.strong_components(flows))
    zone_flows = zones.named("dst", "to_zone").join_to(
        zones.named("src", "from_zone").join_to(flows, ["src"]), ["dst"]
    )
    cross_zone_trips = zone_flows.filter("from_zone != to_zone").selectExpr(
        "stack(2, to_zone, 0L, trip_count, 0L, from_zone, 0L, 0L, trip_count)"
    )
    count_cols = ("zone_size", "zone_trips_in", "zone_trips_out")
    counts = (
        zones.table.selectExpr("component", "1L", "0L", "0L")
        .union(cross_zone_trips)
        .toDF("zone", *count_cols)
    )
    totals = counts.groupBy("zone").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    return lookup_join(zones.table.toDF("id", "zone"), totals, ["zone"]).select(
        "id", "zone", *count_cols
    )


def impute_missing_areas(trips: DataFrame) -> DataFrame:
    """Impute ``area`` for trip endpoints with valid coordinates but no area, from the nearest endpoint with both.

    ``distance`` is the Euclidean distance in degrees. Duplicate trip records are counted once.
    """
    endpoints = [
        struct(
            lit(endpoint).alias("trip_end"),
            col(f"{endpoint}_area").alias("label"),
            col(f"{endpoint}_longitude").alias("x"),
            col(f"{endpoint}_latitude").alias("y"),
        )
        for endpoint in ("pickup", "dropoff")
    ]
    valid_points = trips.select("trip_id", inline(array(*endpoints))).filter(
        "abs(x) <= 180 AND abs(y) <= 90"
    )
    unlabeled_points = valid_points.filter(isnull("label")).drop("label").distinct()
    imputed_points = with_nearest_site(
        unlabeled_points, valid_points.filter(isnotnull("label"))
    )
    return imputed_points.select(
        "trip_id", "trip_end", col("label").alias("area"), "distance"
    )


def compute_landmark_distances(
    flows: DataFrame, landmark: int = LANDMARK, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Compute the minimum hop count to ``landmark`` from every other area within ``max_hops`` trips of it."""
    return graph.cheapest_routes(flows, lit(1), landmark, max_hops).select(
        "id",
        lit(landmark).cast("bigint").alias("landmark"),
        col("cost").cast("int").alias("distance"),
    )


def cheapest_routes(
    trips: DataFrame, landmark: int = LANDMARK, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Compute the minimum sum of mean fares to ``landmark`` from every other area, in at most ``max_hops`` trips."""
    paid_trips = trips.filter(
        "fare > 0 AND NOT isnan(fare) AND pickup_area != dropoff_area"
    )
    mean_fare = col("total_fare") / col("trip_count")
    return graph.cheapest_routes(
        aggregate_flows(paid_trips), mean_fare, landmark, max_hops
    ).toDF("id", "total_fare")


def compute_pagerank_by_trips(flows: DataFrame) -> DataFrame:
    """Run PageRank weighted by trip count until convergence."""
    return graph.pagerank(flows, col("trip_count"), tolerance=RANK_TOLERANCE)


def compute_pagerank_by_connections(flows: DataFrame) -> DataFrame:
    """Run unweighted PageRank over connected area pairs, ignoring trip counts."""
    return graph.pagerank(flows, lit(1), iterations=ITERATIONS)


def compute_pagerank_by_fares(flows: DataFrame) -> DataFrame:
    """Run PageRank weighted by total fare."""
    return graph.pagerank(flows, col("total_fare"), iterations=ITERATIONS)


def _round_pagerank() -> Column:
    return F.round("pagerank", 6)


def get_top_five(ranks: DataFrame) -> DataFrame:
    """Return the top five areas, ordered by PageRank rounded to six decimals, breaking ties by lowest id."""
    return top_k(ranks, [_round_pagerank().desc(), "id"], 5)


def flag_top_five(ranks: DataFrame, top_areas: DataFrame) -> DataFrame:
    """Add a boolean ``top_five`` column to ``ranks`` that is true for the five areas in ``top_areas``."""
    flags = top_areas.select("id", lit(True).alias("top_five"))
    return ranks.join(broadcast(flags), "id", "left").fillna({"top_five": False})


def compare_ranks(by_trips: DataFrame, by_fares: DataFrame) -> DataFrame:
    """Compare each area's PageRank score and position by trips and by fares. Scores equal to six decimals tie."""
    trip_ranks, fare_ranks = (
        with_rank(ranks, _round_pagerank(), f"place_by_{name}").withColumnRenamed(
            "pagerank", f"rank_by_{name}"
        )
        for name, ranks in (("trips", by_trips), ("fares", by_fares))
    )
    return trip_ranks.join(fare_ranks, "id").withColumn(
        "places_gained", col("place_by_trips") - col("place_by_fares")
    )
