"""Test the taxi reports against reference SQL and hand-computed results for small datasets."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from math import nan

import pytest

from millrace.plans.taxi import demand, queries, sql
from millrace.plans.taxi.fare_job import fare_analysis_job
from millrace.plans.taxi.job import taxi_analysis_job
from millrace.sources.tables import TAXI_TRIPS
from tests.building import append_rows, create_df, read_saved_csv, make_trip
from tests.comparing import assert_matches_sql, assert_same_rows, rows, fetch_sql_rows

REFERENCE_SQL = {
    taxi_analysis_job: sql.TAXI_ANALYSIS,
    fare_analysis_job: sql.FARE_ANALYSIS,
    queries.area_vertices: sql.VERTICES,
    queries.trip_edges: sql.EDGES,
    queries.enriched_area_pairs: sql.ENRICHED_PAIRS,
    queries.same_area_trips: sql.SAME_AREA_COUNTS,
    queries.same_area_trip_rows: sql.SAME_AREA_EDGES,
    queries.area_pair_fares: sql.PAIR_FARES,
    queries.area_flow_balance: sql.FLOW_BALANCE,
    queries.area_search_first_hits: sql.NEAREST_TO_LANDMARK,
    queries.landmark_distances: sql.LANDMARK_DISTANCES,
    queries.landmark_paths: sql.LANDMARK_PATHS,
    queries.area_cheapest_routes: sql.CHEAPEST_ROUTES,
    queries.area_pagerank_trips: sql.PAGERANK_BY_TRIPS,
    queries.area_pagerank_pairs: sql.PAGERANK_BY_CONNECTIONS,
    queries.area_pagerank_fares: sql.PAGERANK_BY_FARES,
    queries.area_rank_comparison: sql.RANK_COMPARISON,
    queries.area_components: sql.COMPONENTS,
    queries.area_communities: sql.COMMUNITIES,
    queries.area_round_trip_zones: sql.STRONGLY_CONNECTED_ZONES,
    queries.area_triangles: sql.CLUSTERING,
    queries.trip_area_recovery: sql.IMPUTED_AREAS,
    queries.trips_under_way: sql.ACTIVE_TRIPS,
    queries.fare_metrics_export: sql.FARE_METRICS,
    queries.fare_summary: sql.FARE_SUMMARY,
    queries.avg_fare_by_miles: sql.MEAN_FARE_BY_MILES,
    queries.avg_fare_by_seconds: sql.MEAN_FARE_BY_SECONDS,
    queries.avg_fare_by_hour: sql.MEAN_FARE_BY_HOUR,
    queries.fare_bin_report: sql.FARE_BINS,
    queries.fare_outlier_trips: sql.FARE_OUTLIERS,
    queries.stream_area_pair_totals: sql.DISTINCT_TRIP_TOTALS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.enriched_area_pairs,
        queries.area_search_first_hits,
        queries.fare_outlier_trips,
    ],
)
def test_query_matches_reference_sql_with_broadcasts_disabled(
    spark, no_broadcasts, sample_dir, query
):
    assert_matches_sql(query(spark, sample_dir), REFERENCE_SQL[query], sample_dir)


def test_approx_quantiles_are_observed_fares_within_rank_tolerance(spark, data_dir):
    fares_by_hour = defaultdict(list)
    for fare, _, _, hour in sorted(fetch_sql_rows(sql.FARE_METRICS, data_dir)):
        fares_by_hour[hour].append(fare)
    actual = rows(queries.approx_fare_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in actual) == [
        (h, p, len(fares_by_hour[h]))
        for h in sorted(fares_by_hour)
        for p in (50, 90, 99)
    ]
    for hour, percentile, n, fare in actual:
        assert fare in fares_by_hour[hour]
        assert (
            bisect_left(fares_by_hour[hour], fare) <= (percentile / 100 + 0.005) * n + 1
        )
        assert (
            bisect_right(fares_by_hour[hour], fare)
            >= (percentile / 100 - 0.005) * n - 1
        )


def test_area_search_respects_predicates_and_max_trips(spark, tmp_path):
    data_dir = append_rows(
        tmp_path, TAXI_TRIPS, [make_trip(area, area, area + 1) for area in range(1, 5)]
    )
    assert rows(
        queries.area_search_first_hits(spark, data_dir, "id < 4", "id = 5")
    ) == [(3, 5, 2)]
    assert (
        rows(
            queries.area_search_first_hits(
                spark, data_dir, "id < 4", "id = 5", max_trips=1
            )
        )
        == []
    )


def test_trips_remain_active_across_midnight(spark):
    long_trip, short_trip = (
        make_trip(n, 1, 2, seconds=n, start="01/01/2024 11:45:00 PM")
        for n in (1800, 899)
    )
    assert sorted(
        rows(
            demand.count_active_trips(
                create_df(spark, TAXI_TRIPS.schema, [long_trip, long_trip, short_trip])
            )
        )
    ) == [
        ("2024-01-01 23:45:00", 2, 1, 1),
        ("2024-01-02 00:00:00", 0, 0, 1),
        ("2024-01-02 00:15:00", 0, 1, 0),
    ]


def test_flow_balance_counts_same_area_trip_as_inbound_and_outbound(spark, tmp_path):
    trips = [make_trip(1, 1, 2, 5.0)] * 2 + [
        make_trip(2, 1, 1, nan),
        make_trip(3, 2, 1, None),
        make_trip(4, 3, None),
    ]
    actual = sorted(
        rows(queries.area_flow_balance(spark, append_rows(tmp_path, TAXI_TRIPS, trips)))
    )
    assert actual == [
        (1, 3, 2, -1, 2, 2, 10.0),
        (2, 1, 2, 1, 1, 1, None),
        (3, 0, 0, 0, 0, 0, None),
    ]


def test_fare_weighted_pagerank_favors_area_with_few_expensive_trips(spark, tmp_path):
    trips = [*(make_trip(n, 1, 2, 1.0) for n in range(3)), make_trip(3, 1, 3, 9.0)]
    # Area 1 has the base rank of 0.15 and contributes 0.85 of it, split 3:1; ranks are then normalized to sum to 3.
    source_rank, low_rank, high_rank = (
        3 * (1 + 0.85 * share) / 3.85 for share in (0, 0.25, 0.75)
    )
    expected = [
        (1, source_rank, 3, source_rank, 3, 0),
        (2, high_rank, 1, low_rank, 2, -1),
        (3, low_rank, 2, high_rank, 1, 1),
    ]
    assert_same_rows(
        rows(
            queries.area_rank_comparison(
                spark, append_rows(tmp_path, TAXI_TRIPS, trips)
            )
        ),
        expected,
    )


def test_strongly_connected_components_and_triangles_for_cycle_with_sink(
    spark, tmp_path
):
    edges = [(1, 2), (2, 3), (3, 1), (2, 1), (3, 4), (3, 4), (4, 4), (None, 5)]
    data_dir = append_rows(
        tmp_path, TAXI_TRIPS, [make_trip(n, *edge) for n, edge in enumerate(edges)]
    )
    zones = sorted(rows(queries.area_round_trip_zones(spark, data_dir)))
    assert zones == [
        (1, 1, 3, 0, 2),
        (2, 1, 3, 0, 2),
        (3, 1, 3, 0, 2),
        (4, 4, 1, 2, 0),
        (5, 5, 1, 0, 0),
    ]
    triangles = sorted(rows(queries.area_triangles(spark, data_dir)))
    assert triangles == [
        (1, 2, 1, 1),
        (2, 2, 1, 1),
        (3, 3, 1, 1 / 3),
        (4, 1, 0, None),
        (5, 0, 0, None),
    ]


def test_imputes_nearest_area_and_breaks_ties_by_lowest_id(spark, tmp_path):
    def make_trip_with_coords(trip_id, src, dst, *coords):
        return (*make_trip(trip_id, src, dst)[:-4], *coords)

    reference_trip = make_trip_with_coords(1, 8, 7, 0.0, 0.0, 6.0, 8.0)
    trip_to_impute = make_trip_with_coords(2, None, None, 3.0, 4.0, -0.0, 0.0)
    data_dir = append_rows(
        tmp_path,
        TAXI_TRIPS,
        [
            reference_trip,
            trip_to_impute,
            trip_to_impute,
            make_trip_with_coords(3, None, None, 91.0, 0.0, nan, 0.0),
        ],
    )
    assert sorted(rows(queries.trip_area_recovery(spark, data_dir))) == [
        (2, "dropoff", 8, 0),
        (2, "pickup", 7, 5),
    ]


@pytest.mark.parametrize(
    "query",
    [queries.avg_fare_by_miles, queries.avg_fare_by_seconds, queries.avg_fare_by_hour],
)
def test_mean_fares_are_sorted_by_grouping_key(spark, sample_dir, query):
    keys = [row[0] for row in rows(query(spark, sample_dir))]
    assert len(keys) >= 24 and keys == sorted(keys)


def test_fare_job_writes_sorted_means_and_reproduces_results_from_saved_metrics(
    spark, tmp_path
):
    trips = [
        make_trip(1, 1, 2, 30.0, 10.0),
        make_trip(2, 1, 2, 4.0, -0.0),
        make_trip(3, 1, 2, 2.0, 0.0),
        make_trip(4, 1, 2, None),
    ]
    data_dir = append_rows(tmp_path, TAXI_TRIPS, trips)
    reports = rows(fare_analysis_job(spark, data_dir, data_dir))
    assert {
        ("mean", "fare", None, 3, 12),
        ("fare_by_bin", "trip_minutes", 0, 3, 12),
    } <= set(reports)
    assert_same_rows(
        rows(
            fare_analysis_job(
                spark, None, data_dir, metrics_csv=f"{data_dir}/fare_metrics"
            )
        ),
        reports,
    )
    assert read_saved_csv(tmp_path / "avg_fare_by_trip_miles")[1:] == [
        ["0.0", "3.0"],
        ["10.0", "30.0"],
    ]


def test_saved_metrics_preserve_precision_and_reproduce_bin_report(spark, tmp_path):
    metrics = [
        (0.1 + 0.2, 9.999999999999998, 899),
        (1.7976931348623157e308, 5e-324, -1),
    ]
    data_dir = append_rows(
        tmp_path,
        TAXI_TRIPS,
        [make_trip(n, None, None, *values) for n, values in enumerate(metrics)],
    )
    assert sorted(rows(queries.fare_metrics_export(spark, data_dir, data_dir))) == [
        (*row, 13) for row in metrics
    ]
    csv_report_df = queries.fare_bin_report(
        spark, data_dir, metrics_csv=f"{data_dir}/fare_metrics"
    )
    assert_same_rows(
        rows(csv_report_df), rows(queries.fare_bin_report(spark, data_dir))
    )


def test_malformed_saved_metrics_are_treated_as_null(spark, tmp_path):
    path = tmp_path / "metrics.csv"
    path.write_text(
        "fare,trip_miles,trip_seconds,hour_of_day\n8,10.0,7200,1\n$9,1,1,1\n9,far,1,1\n4,100,900,1\n"
    )
    report_df = queries.fare_bin_report(spark, str(tmp_path), metrics_csv=str(path))
    assert sorted(rows(report_df)) == [
        ("miles", 10, 20, 1, 8.0),
        ("minutes", 15, 30, 1, 4.0),
    ]


def test_job_reads_csv_with_spaces_in_headers_and_overwrites_output_on_rerun(
    spark, tmp_path
):
    header = ",".join(field.header for field in TAXI_TRIPS.fields)
    for trip_args in ([(8, 9, 1), (9, 8, 1)], [(1, 2, 1), (1, 2, 1), (1, 3, 10)]):
        trips = [make_trip(n, *values) for n, values in enumerate(trip_args)]
        lines = [
            ",".join("" if value is None else str(value) for value in row)
            for row in trips
        ]
        (tmp_path / "taxi_trips.csv").write_text("\n".join([header, *lines]))
        reports = rows(taxi_analysis_job(spark, str(tmp_path), str(tmp_path)))

    assert {
        ("count", "areas", 3),
        ("count", "pairs", 2),
        ("fare_by_hour", "13", 4),
    } <= set(reports)
    assert [row[0] for row in read_saved_csv(tmp_path / "top_areas_by_trips")] == [
        "id",
        "2",
        "3",
        "1",
    ]
    assert [row[0] for row in read_saved_csv(tmp_path / "top_areas_by_fares")] == [
        "id",
        "3",
        "2",
        "1",
    ]
    assert [row[0] for row in read_saved_csv(tmp_path / "fare_metrics")] == [
        "fare",
        "1.0",
        "1.0",
        "10.0",
    ]
    assert read_saved_csv(tmp_path / "fare_summary")[1][:3] == ["fare", "3", "4.0"]
