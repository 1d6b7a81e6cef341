"""URL filtering: rules by host and path, and a block list of canonical URLs.

A Bloom filter of the listed URLs lets most pages pass without a join. Only
possible hits are joined to the list, which removes the filter's mistakes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buslake.llm import bloom

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# (verdict, host, path): pages of the host and its subdomains whose path starts like this.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
# Query parameters that do not change what a page shows.
TRACKING = r"^(utm_[^=]*|ref|fbclid|gclid)(=|$)"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for URLs of the same page; NULL for texts without a host.

    Drops the scheme, ``www.``, default ports, a last slash, the fragment and
    tracking parameters, and sorts the other parameters.
    """
    host = F.regexp_replace(F.regexp_replace(url_host(url), r"^www\.", ""), r"\.?(:80|:443)?$", "")
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING))), "&")
    full = F.concat(host, F.regexp_replace(url_path(url), "/+$", ""), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))
    return F.when(host != "", full)


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The verdict and text of the longest rule that fits, as a struct; NULL if none does."""
    chosen = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, of, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((host == of) | host.endswith(f".{of}")) & path.startswith(start)
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(of + start).alias("rule"))).otherwise(chosen)
    return chosen


def judge_urls(pages: DataFrame, listed: DataFrame, rules=RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, listed) for every row of ``pages`` (page_id, url).

    The longest fitting rule decides; without one, a page is blocked if its
    canonical URL is that of a ``url`` in ``listed``. NULL urls and texts
    without a host are never listed. Repeated list entries change nothing.
    """
    known = listed.select(canonical_url(F.col("url")).alias("known")).filter("known is not null").distinct()
    table = pages.sparkSession.sparkContext.broadcast(bloom.build(known.select(F.xxhash64("known").alias("h")), "h"))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            may = bloom.might_contain(table.value, batch.column("h").to_numpy())
            yield batch.append_column("may", pa.array(may))

    plain = pages.select("page_id", "url", canonical_url(F.col("url")).alias("canonical"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in plain.schema)
    probed = plain.withColumn("h", F.xxhash64("canonical")).mapInArrow(probe, f"{kinds}, h long, may boolean")
    sure = probed.filter("not may").withColumn("listed", F.lit(False))
    hits = (probed.filter("may").join(known, F.col("canonical") == F.col("known"), "left")
            .withColumn("listed", F.col("known").isNotNull()).drop("known"))
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return (sure.unionByName(hits).select("page_id", host.alias("host"), path.alias("path"), "listed")
            .withColumn("r", longest_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", F.col("r.rule").alias("rule"),
                    F.coalesce("r.verdict", by_list).alias("verdict"), "listed"))
