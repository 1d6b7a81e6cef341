"""Personal data in texts: patterns of well-known formats, and identifiers learnt from their context.

Emails, IP addresses, card and phone numbers of well-known formats are the
seeds. The two words before a seed are a lexical pattern. Patterns and the
identifiers they introduce form a graph. A pattern is trusted as far as its
identifiers are, and an identifier as far as its best pattern; both are scored
in turns. Trusted patterns then reveal identifiers of unknown format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buslake.llm.staging import rewritten, staged

# Each format with its regular expression. Loops are possessive and runs are entered at their
# start only, so that long texts take linear time and no deep recursion.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OCTETS = r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})){3}$"
# A group of digits or capitals in an identifier written in groups, such as (743) 555-3824.
GROUP = r"(?:\([0-9]{1,8}\)(?=[\x20-]?[0-9])|(?=[A-Z@_./:#-]{0,32}[0-9])[A-Z0-9@_./:#-]++(?![a-z]))"
# Tokens that may be identifiers: six characters or more, with a digit early on. They are groups
# parted by single blanks or brackets (IBANs also have groups of four capitals), or one word.
TOKEN = (r"(?:\G|(?<![A-Za-z0-9@_+./:#-]))(?:"
         r"(?=(?:[\x20()]{0,2}[A-Z0-9@_./:#-]){6}(?![a-z]))" + GROUP +
         r"(?:(?<=[A-Z0-9)])(?:\x20(?=[A-Z0-9(]))?+(?:[A-Z]{4}\x20)?+" + GROUP + r")++"
         r"|(?=[A-Za-z@_+./:#-]{0,32}[0-9])[A-Za-z0-9@_+./:#-]{6,}+)")
SPAN = "array<struct<start: long, end: long, value: string, context: string>>"
# Appending to an array copies it, so long lists are built block by block.
BLOCK = 256


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often inner functions refer to it."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """The elements of an array in arrays of up to ``BLOCK``; one empty array for none."""
    last = lambda all_: F.floor(F.greatest(F.size(all_) - 1, F.lit(0)) / BLOCK).cast("int")
    return _bound(items, lambda all_: F.transform(F.sequence(F.lit(0), last(all_)), lambda b: F.slice(all_, b * BLOCK + 1, F.lit(BLOCK))))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """True if a string of up to 19 digits has a valid check digit."""
    full = F.lpad(digits, 19, "0")
    total = F.lit(0)
    for i in range(1, 20):
        digit = F.substring(full, i, 1)
        total += (F.translate(digit, "123456789", "246813579") if i % 2 == 0 else digit).cast("int")
    return total % 10 == 0


def _valid(kind: str):
    """What a match of a format has to fulfil beside its pattern."""
    return {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["value"].rlike(OCTETS),
        "card": lambda s: F.length(_digits(s["value"])).between(16, 19) & passes_luhn(_digits(s["value"])),
        "phone": lambda s: F.length(_digits(s["value"])).between(8, 15),
    }[kind]


def _labelled(kind: str) -> Column:
    """The spans of one format with its name."""
    return F.transform(kind, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                                                s["value"].alias("value"), s["context"].alias("context")))


def _matches(text: str, pattern: str, hint: Column) -> Column:
    """All matches as (start, end, value, context), in code points.

    Splitting at the pattern gives the texts between the matches, whose
    lengths place them; the last two words of each are the next one's context.
    """
    found = F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))
    between = F.split(F.col(text), pattern, -1)
    steps = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda gap, value: F.struct(
        F.length(gap).cast("long").alias("gap"), value.alias("value"),
        F.lower(F.regexp_replace(F.regexp_extract(F.substring(gap, -80, 80), r"(\S+\s+\S+)\s*$", 1), r"\s+", " ")).alias("context")))
    start = F.lit(0).cast("long").alias("at")
    none = F.array().cast(SPAN)

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.length(x["value"])
        return F.struct(end.alias("at"), F.array_append(state["spans"], F.struct(
            start.alias("start"), end.alias("end"), x["value"].alias("value"), x["context"].alias("context"))).alias("spans"))

    def shift(state: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: F.struct(
            (state["at"] + s["start"]).alias("start"), (state["at"] + s["end"]).alias("end"), s["value"], s["context"]))
        return F.struct((state["at"] + block["at"]).alias("at"), F.array_append(state["blocks"], moved).alias("blocks"))

    # Places within each block first, then those of the blocks.
    placed = F.transform(_blocks(steps), lambda block: F.aggregate(block, F.struct(start, none.alias("spans")), step))
    spans = F.aggregate(placed, F.struct(start, F.array().cast(f"array<{SPAN}>").alias("blocks")), shift,
                        lambda s: F.flatten(s["blocks"]))
    return F.when(hint, spans).otherwise(none)


def _apart(tokens: Column, base: Column) -> Column:
    """The tokens that overlap none of the spans in ``base``."""
    ranges = F.transform(_blocks(base), lambda b: F.struct(
        F.array_min(F.transform(b, lambda s: s["start"])).alias("start"),
        F.array_max(F.transform(b, lambda s: s["end"])).alias("end"), b.alias("spans")))
    meets = lambda t: lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])
    return _bound(ranges, lambda all_: F.filter(tokens, lambda t: ~F.exists(
        F.filter(all_, meets(t)), lambda r: F.exists(r["spans"], meets(t)))))


def find_personal_data(docs: DataFrame, rounds: int = 3, support: int = 3, trust: float = 0.8) -> DataFrame:
    """(doc_id, base, learnt) for every row of ``docs`` (doc_id, text).

    Both are arrays of (kind, start, end), in code points with the end
    exclusive. ``base`` has the well-known formats in the order of
    ``FORMATS``; spans of one kind never overlap. ``learnt`` has further
    identifiers. They stand after a pattern that introduces at least
    ``support`` different trusted identifiers of a kind, which make up at
    least ``trust`` of all it introduces. NULL and empty texts have no spans.
    Repeated rows are searched each. Other columns are ignored.
    """
    text = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    hints = {"email": F.col("text").contains("@"), "ip": F.col("text").rlike(r"[0-9]\.[0-9]"),
             "card": F.col("text").rlike("[0-9][ -]?[0-9]"), "phone": F.col("text").contains("+")}
    spans = text.select("row", "doc_id", *(
        F.filter(_matches("text", pattern, hints[kind]), _valid(kind)).alias(kind)
        for kind, pattern in FORMATS.items()), _matches("text", TOKEN, F.col("text").rlike("[0-9]")).alias("tokens"))
    found = staged(spans, "spans")

    base = F.concat(*map(_labelled, FORMATS))
    mentions = staged(found.select("row", "doc_id", base.alias("base"), "tokens")
                      .withColumn("tokens", _apart(F.col("tokens"), F.col("base"))), "mentions")
    seeds = mentions.select(F.explode("base").alias("s")).select("s.kind", "s.context", "s.value").distinct()
    tokens = mentions.select("row", F.explode("tokens").alias("s")).select("row", "s.*").filter("context != ''")
    graph = staged(seeds.filter("context != ''").select("context", "value", "kind")
                   .unionByName(tokens.select("context", "value", F.lit(None).cast("string").alias("kind")).distinct()), "graph")
    patterns = None
    for _ in range(rounds):
        links = graph.withColumn("score", F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0))
        if patterns is not None:
            best = (graph.filter("kind is null").drop("kind").join(patterns, "context")
                    .groupBy("value").agg(F.max(F.struct("confidence", "kind")).alias("best")))
            links = (links.join(best, "value", "left")
                     .select("context", "value", F.coalesce("kind", "best.kind").alias("kind"),
                             F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.coalesce("best.confidence", F.lit(0.0))).alias("score")))
        all_of = links.groupBy("context").agg(F.count(F.lit(1)).alias("n"))
        scored = (links.filter("score > 0").groupBy("context", "kind")
                  .agg(F.count(F.lit(1)).alias("trusted"), F.sum("score").alias("total")).filter(F.col("trusted") >= support))
        patterns = staged(scored.join(all_of, "context").withColumn("confidence", F.col("total") / F.col("n"))
                          .filter(F.col("confidence") >= trust).select("context", "kind", "confidence"), "patterns")
    learnt = (tokens.join(patterns.groupBy("context").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind")), "context")
              .groupBy("row").agg(F.sort_array(F.collect_set(F.struct("kind", "start", "end"))).alias("learnt")))
    plain = F.transform("base", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return (mentions.select("row", "doc_id", plain.alias("base")).join(learnt, "row", "left")
            .select("doc_id", "base", F.coalesce("learnt", F.array().cast("array<struct<kind: string, start: long, end: long>>"))
                    .alias("learnt")))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace all personal data in the texts by its kind in brackets, such as ``[email]``.

    Every row is masked by itself, also if its doc_id is missing or repeated.
    """
    # Stored row numbers stand in for the ids; the other columns are carried along.
    rows = staged(docs.select(F.monotonically_increasing_id().alias("doc_id"), "text", F.struct(
        *(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("others")), "rows")
    spans = (find_personal_data(rows).select("doc_id", F.array_sort(F.transform(
        F.concat("base", "learnt"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
        .alias("spans")).filter(F.size("spans") > 0).select("doc_id", _blocks(F.col("spans")).alias("blocks")))
    spans = staged(spans, "masked")
    # What is left of overlapping spans gets one mask. Each block of spans works on its own piece of the text.
    masked = F.expr("""aggregate(blocks, struct(0L as at, text as rest, array(cast('' as string)) as parts),
        (a, block) -> aggregate(block,
            struct(a.at as at, substring(a.rest, 1, cast(array_max(transform(block, s -> s.end)) - a.at as int)) as piece,
                   array(cast('' as string)) as parts),
            (b, s) -> if(s.start < b.at, struct(greatest(b.at, s.end) as at, b.piece as piece, b.parts as parts),
                         struct(s.end as at, b.piece as piece, array_append(b.parts, concat(
                             substring(b.piece, cast(b.at - a.at + 1 as int), cast(s.start - b.at as int)),
                             '[', s.kind, ']')) as parts)),
            b -> struct(b.at as at, substring(a.rest, cast(b.at - a.at + 1 as int)) as rest,
                        array_append(a.parts, array_join(b.parts, '')) as parts)),
        a -> concat(array_join(a.parts, ''), a.rest))""")
    return rewritten(rows, spans, masked).select(*("text" if c == "text" else F.col(f"others.`{c}`") for c in docs.columns))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of all documents: counts by format, a digest of the well-known formats, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    order = F.array(*map(F.lit, FORMATS))
    every = F.array_sort(F.transform(F.concat("base", "learnt"), lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("n"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select("doc_id", *map(count, FORMATS), F.sha2(listed("base"), 256).alias("base_sha256"), listed(every).alias("spans"))
