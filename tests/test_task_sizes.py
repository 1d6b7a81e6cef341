"""A task's share of a timetable table is bounded by rows, however well they compress."""

from buslake.operators import network, timetable


def stop_times(spark):
    return spark.range(1000).selectExpr("concat('t', id div 10) as trip_id", "concat('s', id % 7) as stop_id",
                                        "cast(id % 10 as string) as stop_sequence", "'07:00:00' as departure_time")


def dealt_by_trip(df):
    return df._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM")


def test_trips_stay_whole_and_tasks_small(spark, monkeypatch):
    monkeypatch.setattr(timetable, "ROWS_PER_TASK", 100)
    tasks = timetable.by_trip(stop_times(spark)).selectExpr("spark_partition_id() as p", "trip_id")
    assert tasks.select("p").distinct().count() > 5
    assert tasks.distinct().count() == 100


def test_stop_graph_orders_rows_in_small_tasks(spark):
    _, edges = network.stop_graph(stop_times(spark))
    assert dealt_by_trip(edges) == 1


def test_validation_groups_trips_and_stop_times_in_small_tasks(spark):
    trips = spark.createDataFrame([("r", "s", "t1")], "route_id string, service_id string, trip_id string")
    stops = spark.createDataFrame([("s1", "0", "0")], "stop_id string, stop_lat string, stop_lon string")
    found = timetable.feed_validation(trips, stop_times(spark), trips.select("service_id"), trips.select("route_id"), stops)
    assert dealt_by_trip(found) == 2
    counts = {r["check"]: r["n"] for r in found.collect()}
    assert counts["stop_times_unknown_stop"] == 1000 - 143 and counts["stop_times_unknown_trip"] == 990
