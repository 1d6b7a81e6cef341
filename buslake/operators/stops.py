"""Stops: loading, coordinate cleaning, reverse geocoding and address coverage."""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslake.functions.address import ADDRESS_COLUMNS, address_fields, has_address
from buslake.functions.geo import coerce_coordinate
from buslake.schemas import STOP_COLUMNS
from buslake.session import cut_lineage


def coerce_coordinates(stops: DataFrame) -> DataFrame:
    """Every stop with its coordinate texts and their numeric values (NULL when not a number)."""
    return stops.select("stop_id",
                        F.col("stop_lat").alias("stop_lat_txt"), F.col("stop_lon").alias("stop_lon_txt"),
                        coerce_coordinate("stop_lat").alias("stop_lat"),
                        coerce_coordinate("stop_lon").alias("stop_lon"))


def load_stops(raw: DataFrame) -> DataFrame:
    """Standard stop columns present, numeric coordinates, stops lacking one dropped.

    Rows are dropped only when both coordinate columns exist; there is no
    range check, so swapped or out-of-range values stay.
    """
    present = [c for c in STOP_COLUMNS if c in raw.columns]
    if not present:
        raise ValueError("stops file has none of the standard GTFS stop columns")

    def typed(c: str) -> F.Column:
        if c in ("stop_lat", "stop_lon"):
            return coerce_coordinate(F.col(c).cast("string")).alias(c)
        if c == "location_type":
            return F.trim(F.col(c).cast("string")).try_cast("int").alias(c)
        return F.col(c)

    out = raw.select(*[typed(c) for c in present])
    if "stop_lat" in present and "stop_lon" in present:
        out = out.filter(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull())
    return out


def stop_load_counts(raw: DataFrame) -> DataFrame:
    """Stops read, kept and dropped by ``load_stops``, in one pass."""
    lat, lon = coerce_coordinate("stop_lat"), coerce_coordinate("stop_lon")
    kept = lat.isNotNull() & lon.isNotNull()
    return raw.agg(F.count(F.lit(1)).alias("stops_read"), F.count_if(kept).alias("stops_kept"),
                   F.count_if(~kept).alias("stops_dropped"))


def distinct_coordinates(stops: DataFrame) -> DataFrame:
    """Unique coordinate pairs of loaded stops, with the stops at each."""
    return stops.groupBy("stop_lat", "stop_lon").agg(F.count(F.lit(1)).alias("n_paradas"))


def resolve_with_answers(coords: DataFrame, answers: DataFrame) -> DataFrame:
    """Look each coordinate up in a table of stored geocoder answers.

    No answer, a NULL or unreadable answer, or one without an address object
    gives five NULLs.
    """
    return answer_fields(stored_responses(coords, answers))


def stored_responses(coords: DataFrame, answers: DataFrame) -> DataFrame:
    """(stop_lat, stop_lon, response) from stored answers: the row with exactly equal doubles, NULL without one.

    Copies of an answer are collapsed first.
    """
    one = answers.dropDuplicates(["stop_lat", "stop_lon"]).select("stop_lat", "stop_lon", "response")
    return coords.select("stop_lat", "stop_lon").join(one, ["stop_lat", "stop_lon"], "left")


def resolve_with_function(coords: DataFrame, resolver: Callable[[float, float], str | None],
                          lookups_per_task: int = 1000) -> DataFrame:
    """Call ``resolver(lat, lon) -> JSON answer`` once per coordinate and read the address fields."""
    return answer_fields(called_responses(spread_lookups(coords, lookups_per_task), resolver))


def spread_lookups(coords: DataFrame, lookups_per_task: int) -> DataFrame:
    """The coordinates in tasks of about ``lookups_per_task``; their number caps how many lookups run at once."""
    pairs = cut_lineage(coords.select("stop_lat", "stop_lon"))
    return pairs.repartition(max(1, -(-pairs.count() // lookups_per_task)))


def called_responses(coords: DataFrame, resolver: Callable[[float, float], str | None]) -> DataFrame:
    """(stop_lat, stop_lon, response) from calls of ``resolver(lat, lon)``, one after the other in each task.

    A lookup that raises gives a NULL answer and the job goes on. Store the
    result before joining, since Spark may rerun a task.
    """
    def call(batches):
        for pdf in batches:
            answers = []
            for lat, lon in zip(pdf["stop_lat"], pdf["stop_lon"]):
                try:
                    answers.append(resolver(float(lat), float(lon)))
                except Exception:
                    answers.append(None)
            yield pd.DataFrame({"stop_lat": pdf["stop_lat"], "stop_lon": pdf["stop_lon"],
                                "response": answers})

    return coords.mapInPandas(call, "stop_lat double, stop_lon double, response string")


def attach_addresses(stops: DataFrame, addresses: DataFrame) -> DataFrame:
    """Every stop once, its columns unchanged, then the five address fields."""
    a = addresses.select(F.col("stop_lat").alias("__lat"), F.col("stop_lon").alias("__lon"),
                         *ADDRESS_COLUMNS)
    cond = F.col("stop_lat").eqNullSafe(F.col("__lat")) & F.col("stop_lon").eqNullSafe(F.col("__lon"))
    return stops.join(a, cond, "left").select(*stops.columns, *ADDRESS_COLUMNS)


def address_coverage(stops_with_address: DataFrame) -> DataFrame:
    """Stops, and stops with a street, per city and neighbourhood."""
    street = F.col("endereco_logradouro")
    return (stops_with_address.groupBy("endereco_cidade", "endereco_bairro")
            .agg(F.count(F.lit(1)).alias("paradas"),
                 F.count_if(street.isNotNull() & (street != "")).alias("com_logradouro")))


def answer_fields(answers: DataFrame) -> DataFrame:
    """The five address fields of each stored answer, one row per row."""
    return answers.select("stop_lat", "stop_lon", *address_fields("response"))


def lookup_outcomes(responses: DataFrame) -> DataFrame:
    """One row per lookup: whether it found an address object, and the five address fields."""
    return responses.select("stop_lat", "stop_lon", has_address("response").alias("resolvido"), *address_fields("response"))


def addresses_by_coordinate(outcomes: DataFrame) -> DataFrame:
    """Lookups made for each coordinate, whether one succeeded, and the address it found."""
    found = F.max(F.when(F.col("resolvido"), F.struct(*ADDRESS_COLUMNS)))
    return (outcomes.groupBy("stop_lat", "stop_lon")
            .agg(F.count(F.lit(1)).alias("consultas"), F.bool_or("resolvido").alias("resolvido"), found.alias("found"))
            .select("stop_lat", "stop_lon", "consultas", "resolvido", *[F.col(f"found.{c}").alias(c) for c in ADDRESS_COLUMNS]))
