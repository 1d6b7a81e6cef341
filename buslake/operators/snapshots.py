"""From landed snapshot documents to flat vehicle positions, plus file-level audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslake.functions import documents as D
from buslake.functions.timeparts import LOCAL_OFFSET_HOURS, epoch_micros_ntz
from buslake.operators.sequences import with_previous
from buslake.schemas import LINE_OF_TEXTS, POSITION_COLUMNS, SNAPSHOT, VEHICLE
from buslake.sources.snapshots import distinct_files, json_files


def _parsed(payload: str = "payload"):
    """The parsed document, NULL unless the text is exactly one JSON object."""
    doc = F.when(D.closes_once(payload), D.parse_wrapped(payload, SNAPSHOT))
    return doc, doc.isNotNull()


def _lines(doc: Column, payload: str = "payload") -> Column:
    """The lines of a parsed document, each element of ``l`` and ``vs`` on its own.

    The parser gives up a whole array if one element has the wrong type. Only
    documents where that shows are read again, element by element; an odd
    element then is a line without vehicles or a vehicle without values.
    """
    def vehicles(line: Column) -> Column:
        return F.transform(line.getField("vs"), lambda v: F.from_json(v, VEHICLE, D.STRICT_JSON))

    def read(text: Column) -> Column:
        line = F.from_json(text, LINE_OF_TEXTS, D.STRICT_JSON)
        return line.withField("vs", vehicles(line))

    lines = doc.getField("l")
    complete = F.forall(lines, lambda line: line.getField("vs").isNotNull())
    texts = D.parse_wrapped(payload, "struct<l:array<string>>").getField("l")
    return F.when(complete, lines).when(doc.isNotNull(), F.transform(texts, read))


def valid_snapshots(snapshots: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``.json`` files whose text is exactly one JSON object, one row per path.

    Blank, ``null`` in any case, malformed, single-quoted, trailing-text and
    non-object payloads are skipped; nested content is not checked here.
    ``keep`` names file columns carried along.
    """
    files = distinct_files(json_files(snapshots).select("path", "payload", *(keep or [])))
    ok = D.single_value("payload") & D.has_object_root("payload")
    return files.filter(ok)


def flatten_documents(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per vehicle of each line of each valid document.

    Missing, null or empty arrays yield nothing for that part, missing or
    wrong-typed values are NULL and repeats are kept. ``dt``/``hh`` come from
    the path (NULL when absent). ``keep`` names file columns carried along.
    """
    keep = keep or []
    doc, _ = _parsed()
    # No filter on the parsed document: an invalid file gives a NULL document,
    # whose lines explode to nothing, so a regular payload is parsed exactly once.
    # The path is searched here, once for a file and not for each of its vehicles.
    hour = [D.partition_value("path", key).alias(f"_{key}") for key in ("dt", "hh")]
    lines = (files.withColumn("payload", D.without_mistyped_texts("payload"))
             .select(*keep, "path", *hour, "payload", doc.alias("doc"))
             .select(*keep, "path", "_dt", "_hh", F.col("doc.hr").alias("hr"),
                     F.explode(_lines(F.col("doc"))).alias("line")))
    vehicles = lines.select(*keep, "path", "_dt", "_hh", "hr", "line.c", "line.sl", "line.lt0", "line.lt1",
                            F.explode("line.vs").alias("v"))
    return vehicles.select(
        *keep,
        "path",
        F.col("_dt").alias("dt"),
        F.col("_hh").alias("hh"),
        "hr",
        F.col("c").alias("cod_linha"),
        F.col("lt0").alias("letreiro_origem"),
        F.col("lt1").alias("letreiro_destino"),
        F.col("sl").alias("sentido"),
        F.col("v.p").alias("prefixo"),
        F.col("v.a").alias("acessivel"),
        F.col("v.ta").alias("ts_posicao"),
        F.col("v.py").alias("lat"),
        F.col("v.px").alias("lon"),
    )


def flatten_positions(snapshots: DataFrame) -> DataFrame:
    """Flat positions of every valid ``.json`` file, before any partition filter."""
    files = distinct_files(json_files(snapshots).select("path", "payload"))
    out = flatten_documents(files)
    return out.select("path", *POSITION_COLUMNS)


def partitioned_rows(flat: DataFrame) -> DataFrame:
    """Positions carrying both partition values, without the file path."""
    return flat.filter(F.col("dt").isNotNull() & F.col("hh").isNotNull()).select(*POSITION_COLUMNS)


def snapshot_positions(snapshots: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Positions as stored in Silver, optionally with file columns such as path.

    Only ``.json`` files count, each path once; invalid files give no rows,
    nor do files outside ``dt=``/``hh=`` folders.
    """
    keep = [c for c in (keep or []) if c != "path"]
    cols = ["path", "payload", *keep]
    files = distinct_files(json_files(snapshots).select(*cols))
    flat = flatten_documents(files, keep=keep)
    flat = flat.filter(F.col("dt").isNotNull() & F.col("hh").isNotNull())
    return flat


def positions(snapshots: DataFrame) -> DataFrame:
    """The twelve Silver columns of every position of the landed files."""
    return snapshot_positions(snapshots).select(*POSITION_COLUMNS)


def quarantine(snapshots: DataFrame) -> DataFrame:
    """Files that yield no positions, with the first reason each fails.

    Reasons, in order: not_json_file, empty, null_literal, invalid_json,
    not_object, no_partition, no_vehicles. Valid files never appear.
    """
    doc, _ = _parsed()
    files = distinct_files(snapshots.select("path", "payload")).withColumn("doc", doc)
    valid = F.col("doc").isNotNull()
    n_vehicles = F.aggregate(
        F.coalesce(_lines(F.col("doc")), F.array()), F.lit(0),
        lambda acc, line: acc + F.greatest(F.coalesce(F.size(line.getField("vs")), F.lit(0)),
                                           F.lit(0)))
    p, path = F.col("payload"), F.col("path")
    no_partition = D.partition_value(path, "dt").isNull() | D.partition_value(path, "hh").isNull()
    reason = (F.when(~path.endswith(".json"), F.lit("not_json_file"))
              .when(p.isNull() | D.is_blank(p), F.lit("empty"))
              .when(D.is_null_literal(p), F.lit("null_literal"))
              .when(~D.single_value(p), F.lit("invalid_json"))
              .when(~D.has_object_root(p), F.lit("not_object"))
              .when(no_partition, F.lit("no_partition"))
              .when(~F.coalesce(valid, F.lit(False)) | (n_vehicles == 0), F.lit("no_vehicles")))
    return (files.select("path", reason.alias("motivo"),
                         F.coalesce(F.length(p), F.lit(0)).cast("bigint").alias("tamanho"))
            .filter(F.col("motivo").isNotNull()))


def latest_per_collector(snapshots: DataFrame) -> DataFrame:
    """Per collector, the catalogued file with the greatest modification time.

    Ties go to the greatest path. Name, collection time and validity do not
    matter, so a late re-landed old file or an invalid one can win. The
    winner is chosen from (collector, modified_at, path) alone, so no
    payload is sorted or shuffled; only the winners' payloads are fetched,
    by a join against one row per collector.
    """
    cands = (snapshots.filter(F.col("path").rlike(D.CATALOG_PATTERN) & (F.length("payload") > 0))
             .withColumn("collector", D.first_segment("path")))
    best = (cands.select("collector", "modified_at", "path").groupBy("collector")
            .agg(F.max(F.struct("modified_at", "path")).alias("m"))
            .select("collector", F.col("m.path").alias("path"), F.col("m.modified_at").alias("modified_at")))
    # One row per collector: adaptive execution sees its measured size and broadcasts it.
    chosen = cands.select("path", "modified_at", "payload").join(best, ["path", "modified_at"], "inner")
    return chosen.select("collector", "path", "modified_at", "payload").distinct()


def landing_lag(snapshots: DataFrame, late_after_s: int = 600,
                offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Per collector and collection date, files landed and how late they landed.

    Delay is whole seconds from the collection time (local clock, moved to
    UTC) to the file's modification time.
    """
    files = snapshots.select("path", "collected_at", "modified_at").distinct()
    collected_utc_us = epoch_micros_ntz(
        F.col("collected_at") + F.make_dt_interval(F.lit(0), F.lit(offset_hours)))
    delay = F.expr("(unix_micros(modified_at) - collected_us) div 1000000")
    per_file = (files.select(D.first_segment("path").alias("collector"),
                             F.to_date("collected_at").cast("string").alias("dt"),
                             "modified_at", collected_utc_us.alias("collected_us"))
                .select("collector", "dt", delay.cast("bigint").alias("atraso_s")))
    return (per_file.groupBy("collector", "dt")
            .agg(F.count("*").alias("arquivos"),
                 F.count_if(F.col("atraso_s") > late_after_s).alias("atrasados"),
                 F.max("atraso_s").alias("atraso_max_s")))


def collection_gaps(snapshots: DataFrame, every_minutes: int = 2) -> DataFrame:
    """Runs of polls missing from the collection schedule, per collector.

    A valid snapshot fills the slot of its collection time, cut down to the
    schedule. A gap is what lies between two neighbouring filled slots, so the
    missing slots are counted but never listed. Days are compared one by one
    and joined at their edges; a collector's whole history is never sorted in one task.
    """
    slot = F.expr(f"timestampdiff(MINUTE, timestamp_ntz'1970-01-01 00:00:00', collected_at) div {every_minutes}")
    polls = (valid_snapshots(snapshots, keep=["collected_at"])
             .select(D.first_segment("path").alias("collector"), slot.alias("slot")).distinct()
             .withColumn("day", F.floor(F.col("slot") * every_minutes / 1440)))
    paired = with_previous(polls, ["collector"], "day", ["slot"], ["slot"])
    at = "timestampadd(MINUTE, cast(({}) * {} as int), timestamp_ntz'1970-01-01 00:00:00')"
    return (paired.filter("slot - prev_slot > 1")
            .select("collector", F.expr(at.format("prev_slot + 1", every_minutes)).alias("inicio"),
                    F.expr(at.format("slot - 1", every_minutes)).alias("fim"),
                    (F.col("slot") - F.col("prev_slot") - 1).alias("polls_perdidos")))
