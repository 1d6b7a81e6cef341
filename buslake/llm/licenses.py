"""License notices in texts: an exact set-similarity join with notice templates.

A line of about the template's length matches it if it holds at least
``threshold`` of the template's distinct words; so does a run of as many words
as the template has, wherever lines break in it. Such runs are looked for in overlapping blocks of words.
Words are ordered by how many documents have them, rare ones first. A matching
line or block must have one of a template's first few words, so only these are
joined (prefix filter); those with too few template words are never candidates
(length filter), and where in both orders the shared word stands bounds what
can still match (positional filter). Candidates are verified; they must have
the template's words that its label names, such as the version number, speak
of a license where the template does, and have no word that only a more
specific template has.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buslake.llm.staging import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases that name a license by themselves.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# A line may have this many times the words of a template and still be compared with it as a whole.
ROOM = 1.5
# Wording of common notices, by label.
TEMPLATES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("gpl-3.0", "Licensed under the GNU General Public License, version 3"),
    ("gpl-2.0", "Licensed under the GNU General Public License, version 2"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-4.0", "Licensed under CC BY 4.0"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
)


def words_of(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased; NULL is empty."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NO_WORD), "")


def _telling_words(templates) -> list[tuple[list[str], list[str], list[str]]]:
    """For each template, the words that a match must have, those of which it must have one, and those it must not have.

    It must have the words of the label, but for the 0 of versions such as 2.0,
    which notices often leave out, and one of the words for a license that the
    template has: "MIT released the code under embargo" is no notice. It must
    not have what another label's template adds to all of this one's words.
    """
    split = lambda text: {w for w in re.split(NO_WORD, text.translate(str.maketrans(UPPER, LOWER))) if w}
    words = [(label, split(text)) for label, text in templates]
    return [(sorted(own & split(label) - {"0"}), sorted(own & {"license", "licensed"}),
             sorted({w for other, more in words if other != label and own < more for w in more - own}))
            for label, own in words]


def find_licenses(docs: DataFrame, templates=TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """License phrases and notices in every row of ``docs`` (doc_id, text).

    Gives doc_id, n_words, n_base (places of ``PHRASES``), first_word and
    last_word (the smallest and largest word number where one starts),
    base_labels, labels (with those of matching ``templates``) and score: the
    highest share of a template found in a line or run of words, 1 for a phrase, else 0.
    Labels are sorted and comma-joined. NULL and empty texts have no words.
    Repeated rows are judged each. Other columns are ignored.
    """
    spark = docs.sparkSession
    notices = (spark.createDataFrame([(i, *template, *telling) for i, (template, telling)
                                      in enumerate(zip(templates, _telling_words(templates)))],
                                     "template int, label string, text string, required array<string>, naming array<string>, barred array<string>")
               .select("template", "label", "required", "naming", "barred", F.array_distinct(words_of(F.col("text"))).alias("wanted"),
                       F.size(words_of(F.col("text"))).alias("length"))
               .withColumn("need", F.ceil(F.size("wanted") * threshold).cast("int")))
    # The templates are part of the call: their words fit into the plan.
    rows = notices.select("wanted", "need", "length").collect()
    template_words = sorted({w for r in rows for w in r.wanted})
    vocabulary = F.array(*map(F.lit, template_words))
    least, longest = min(r.need for r in rows), max(r.length for r in rows)

    base = docs.select("doc_id", "text", words_of(F.col("text")).alias("words"))
    base = base.select("doc_id", "text", "words", F.size("words").cast("long").alias("n_words"),
                       F.array_intersect("words", vocabulary).alias("known"),
                       # Two blanks between words, so that neighbouring phrases share none.
                       F.concat(F.lit(" "), F.array_join("words", "  "), F.lit(" ")).alias("padded"))
    count = lambda part: ((F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))) / 2).cast("long")
    places, firsts, lasts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        spaced, length = f" {phrase.replace(' ', '  ')} ", len(phrase.split())
        there = F.col("padded").contains(spaced)
        places.append(F.when(there, ((F.length("padded") - F.length(F.replace("padded", F.lit(spaced), F.lit(""))))
                                     / len(spaced)).cast("long")).otherwise(0))
        firsts.append(F.when(there, count(F.substring_index("padded", spaced, 1))))
        lasts.append(F.when(there, F.col("n_words") - length - count(F.substring_index("padded", spaced, -1))))
        labels.append(F.when(there, F.lit(label)))
    # Template words of every line that has enough of them.
    lines = F.filter(F.transform(F.transform(F.split("text", r"[\r\n]+"), words_of),
                                 lambda x: F.struct(F.array_intersect(x, vocabulary).alias("part"), F.size(x).alias("size"))),
                     lambda x: F.size(x.part) >= least)
    # Blocks of twice the longest template, one starting every ``longest`` words, hold every run
    # of that length. Words of no template are blank. The outer array binds the words once.
    marked = F.transform("words", lambda w: F.when(w.isin(template_words), w).otherwise(""))
    blocks = F.flatten(F.transform(F.array(marked), lambda all_words: F.filter(
        F.transform(F.sequence(F.lit(1), F.greatest(F.size(all_words), F.lit(1)), F.lit(longest)),
                    lambda i: F.slice(all_words, i, 2 * longest)),
        lambda x: F.size(F.array_remove(F.array_distinct(x), "")) >= least)))
    judged = staged(base.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_words", "known",
        reduce(Column.__add__, places).alias("n_base"), F.least(*firsts).alias("first_word"),
        F.greatest(*lasts).alias("last_word"), F.array_compact(F.array(*labels)).alias("phrases"),
        F.when(F.size("known") >= least, lines).alias("lines"),
        F.when(F.size("known") >= least, blocks).alias("blocks")), "licenses")

    # Rarest first, then words that no document has; no more rows than the templates have words.
    counted = judged.select(F.explode("known").alias("word")).groupBy("word").count().collect()
    documents = {r.word: r["count"] for r in counted}
    order = F.array(*map(F.lit, sorted(template_words, key=lambda w: (documents.get(w, 0), w))))
    ordered = notices.withColumn("wanted", F.array_intersect(order, "wanted"))
    prefix = ordered.select("*", F.explode(F.expr("slice(wanted, 1, size(wanted) - need + 1)")).alias("word"))
    parts = (judged.select("row", F.inline("lines"))
             .unionByName(judged.select("row", F.explode("blocks").alias("part"), F.lit(None).cast("int").alias("size"))).distinct()
             .withColumn("whole", F.col("size").isNotNull())
             .withColumn("line", F.array_intersect(order, "part")))
    after = F.least(F.size("line") - F.array_position("line", F.col("word")),
                    F.size("wanted") - F.array_position("wanted", F.col("word")))
    shared = lambda words: F.size(F.array_intersect(words, "wanted"))
    told = lambda words: F.when((F.size(F.array_except("required", words)) == 0) & ~F.arrays_overlap(words, "barred")
                                & ((F.size("naming") == 0) | F.arrays_overlap(words, "naming")), shared(words)).otherwise(0)
    # A line counts as a whole, a block by its best run of the template's length.
    best = F.when(F.col("whole"), told(F.col("part"))).otherwise(F.array_max(F.transform(
        F.sequence(F.lit(1), F.size("part")), lambda i: told(F.slice("part", i, F.col("length"))))))
    matches = (parts.select("row", "whole", "size", "part", "line", F.explode("line").alias("word")).join(prefix, "word")
               .filter(~F.col("whole") | (F.col("size") <= ROOM * F.col("length")))
               .filter((F.size("line") >= F.col("need")) & (after + 1 >= F.col("need"))).filter(shared("line") >= F.col("need"))
               .withColumn("held", best).filter(F.col("held") >= F.col("need"))
               .groupBy("row").agg(F.collect_set("label").alias("notices"), F.max(F.col("held") / F.size("wanted")).alias("best")))
    joined = lambda c: F.array_join(F.array_sort(F.array_distinct(c)), ",")
    return (judged.drop("lines", "blocks", "known").join(matches, "row", "left")
            .select("doc_id", "n_words", F.col("n_base").cast("long").alias("n_base"), "first_word", "last_word",
                    joined(F.col("phrases")).alias("base_labels"),
                    joined(F.concat("phrases", F.coalesce("notices", F.array().cast("array<string>")))).alias("labels"),
                    F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in all documents."""
    return find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
