"""Stops-with-address job and stop and address reports."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from buslake.operators import stops as st
from buslake.plans import tables
from buslake.session import scratch_path
from buslake.sources.storage import overwrite_table, read_table, table_exists


def stops_with_address(spark: SparkSession, stops_table: str, answers: DataFrame | str | Callable,
                       addresses_out: str, stops_out: str) -> DataFrame:
    """Attach addresses to every loaded stop, looking each distinct coordinate up once.

    ``answers`` is a table (or its path) of stored geocoder answers, or a
    callable ``(lat, lon) -> JSON answer``. Lookup results are stored in
    ``addresses_out`` before the join, so a retried task never calls the
    geocoder again for the join; a failed lookup keeps its stops with NULLs.
    """
    stops = read_table(spark, stops_table, "stops table")
    coords = st.distinct_coordinates(stops)
    if callable(answers):
        resolved = st.resolve_with_function(coords, answers)
    else:
        table = read_table(spark, answers, "geocoder answers") if isinstance(answers, str) else answers
        resolved = st.resolve_with_answers(coords, table)
    overwrite_table(resolved, addresses_out)
    addresses = spark.read.parquet(addresses_out)
    overwrite_table(st.attach_addresses(stops, addresses), stops_out)
    return spark.read.parquet(stops_out)


def refresh_addresses(spark: SparkSession, stops: DataFrame, answers: DataFrame | Callable, store: str,
                      lookups_per_task: int = 1000) -> DataFrame:
    """Look up the stop coordinates that have no address in ``store`` yet, and add the outcomes to it.

    ``answers`` is a table of stored geocoder answers or a callable
    ``(lat, lon) -> JSON answer``. The store keeps one row per lookup, failed
    ones too, so later runs repeat only the failures. Returns the store by
    coordinate: lookups made, whether one succeeded, and the address.
    """
    open_ = st.distinct_coordinates(stops)
    if table_exists(spark, store):
        found = spark.read.parquet(store).filter("resolvido").select("stop_lat", "stop_lon").distinct()
        open_ = open_.join(found, ["stop_lat", "stop_lon"], "left_anti")
    tasks = st.spread_lookups(open_, lookups_per_task)
    responses = st.called_responses(tasks, answers) if callable(answers) else st.stored_responses(tasks, answers)
    st.lookup_outcomes(responses).write.mode("append").parquet(store)
    return st.addresses_by_coordinate(spark.read.parquet(store))


def _loaded_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.load_stops(tables.gtfs(spark, tables_dir, "stops"))


def coerce_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.coerce_coordinates(tables.gtfs(spark, tables_dir, "stops"))


def distinct_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.distinct_coordinates(_loaded_stops(spark, tables_dir))


def reverse_geocode_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = f"{scratch_path(spark, 'addresses')}/enderecos"
    coords = st.distinct_coordinates(_loaded_stops(spark, tables_dir))
    overwrite_table(st.resolve_with_answers(coords, tables.geocoder_answers(spark, tables_dir)), out)
    return spark.read.parquet(out)


def address_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.answer_fields(tables.geocoder_answers(spark, tables_dir))


def stops_address_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "addresses")
    overwrite_table(_loaded_stops(spark, tables_dir), f"{root}/paradas_gtfs")
    return stops_with_address(spark, f"{root}/paradas_gtfs", tables.geocoder_answers(spark, tables_dir),
                              f"{root}/enderecos", f"{root}/paradas_com_endereco")


def address_coverage_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    coords = st.distinct_coordinates(_loaded_stops(spark, tables_dir))
    addresses = st.resolve_with_answers(coords, tables.geocoder_answers(spark, tables_dir))
    return st.address_coverage(st.attach_addresses(_loaded_stops(spark, tables_dir), addresses))


def address_store_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The address store after two runs over the same stops: the second repeats only failed lookups."""
    store = f"{scratch_path(spark, 'address-store')}/consultas"
    stops, answers = _loaded_stops(spark, tables_dir), tables.geocoder_answers(spark, tables_dir)
    refresh_addresses(spark, stops, answers, store)
    return refresh_addresses(spark, stops, answers, store)
