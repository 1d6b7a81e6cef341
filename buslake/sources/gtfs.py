"""GTFS feed files (CSV with a header row), read by header name as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslake.sources.storage import MissingInputError, require_input

# Feed files by table name.
FEED_FILES = {
    "routes": "routes.txt",
    "stops": "stops.txt",
    "trips": "trips.txt",
    "stop_times": "stop_times.txt",
    "calendar": "calendar.txt",
}

def feed_file(feed_dir: str, name: str) -> str:
    return f"{feed_dir.rstrip('/')}/{FEED_FILES[name]}"


def read_feed_table(spark: SparkSession, feed_dir: str, name: str,
                    required: bool = True) -> DataFrame | None:
    """One GTFS file as all-text columns named by its header.

    Quotes escape by doubling, as in RFC 4180; blank cells are NULL; a
    byte-order mark and blanks around header names are dropped. Returns None
    for a missing optional file.
    """
    path = feed_file(feed_dir, name)
    try:
        require_input(spark, path, f"GTFS {FEED_FILES[name]}")
    except MissingInputError:
        if required:
            raise
        return None
    df = (spark.read.option("header", "true")
          .option("inferSchema", "false")
          .option("escape", '"')
          .option("multiLine", "true" if _spans_lines(spark, path) else "false")
          .option("encoding", "UTF-8")
          .csv(path))
    return df.select(*[F.col(f"`{c}`").alias(_header_name(c)) for c in df.columns])


def _spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted value of the file runs over a line break.

    The line where such a value starts holds an odd number of quotes. A file
    without such a line is read in parallel splits; only others need one
    reader for each file.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return not spark.read.text(path).filter(quotes % 2 == 1).isEmpty()


def _header_name(name: str) -> str:
    """A header cell without byte-order mark, outer blanks and the quotes that a byte-order mark makes part of it."""
    return name.replace("\ufeff", "").strip().strip('"').strip()
