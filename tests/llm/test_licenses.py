"""License phrases and notices against a plain Python reading of small texts."""

import re

from buslake.llm.licenses import PHRASES, TEMPLATES, find_licenses

TEXTS = [
    None, "", "no notice here", "MIT License mit license, MIT\nLicense", "GNU General Public\nLicense",
    "x\nLicensed under: the Apache License (Version 2.0)!\ny", "cc by cc by-nc", "licensed under the general gnu public, version 3",
    "released the mit under", "released\nthe mit\nunder license", "LICENSED UNDER CC BY-NC 4.0.", "É MIT License é",
    "smit license", "word " * 200000 + "apache license", "Permission granted, free of charge, to any person obtaining a copy of this software is hereby",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
    "x " * 25 + "\n * This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy",
    "Licensed\r\nunder\nthe\nApache\nLicense,\nVersion\n2.0", "released " + "x\n" * 9 + "under the mit",
    "Licensed under the GNU General Public License, version 3\nLicensed under the Apache License, Version 2.0",
    "Licensed under CC BY 4.0, images licensed under CC BY-NC 4.0", "Licensed under the Apache License, Version 2",
    "Licensed under CC BY-NC 3.0", "Released under the Apache License",
]


# What notices with these labels must and must not say.
TELLING = {"mit": ("mit", ""), "apache-2.0": ("apache 2", ""), "gpl-3.0": ("3", ""), "gpl-2.0": ("2", ""),
           "cc-by-nc-4.0": ("cc by nc 4", ""), "cc-by-4.0": ("cc by 4", "nc"), "mpl-2.0": ("2", ""), "bsd": ("", "")}


def words(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def by_hand(text):
    own, starts, base, found, best = words(text), [], set(), set(), 0.0
    for phrase, label in PHRASES.items():
        p = phrase.split()
        at = [i for i in range(len(own)) if own[i:i + len(p)] == p]
        starts += at
        base |= {label} if at else set()
    lines = [words(line) for line in re.split(r"[\r\n]+", text or "")]
    for label, template in TEMPLATES:
        wanted, length = set(words(template)), len(words(template))
        must, never = (set(x.split()) for x in TELLING[label])
        naming = wanted & {"license", "licensed"}
        for part in [line for line in lines if len(line) <= 1.5 * length] + [own[i:i + length] for i in range(len(own))]:
            share = len(wanted & set(part)) / len(wanted)
            if share >= 0.8 and must & wanted <= set(part) and not never & set(part) \
                    and (not naming or naming & set(part)):
                found.add(label)
                best = max(best, share)
    return (len(own), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | found)), 1.0 if base else best)


def test_finds_notices_that_lines_break(spark):
    docs = spark.createDataFrame([
        (1, "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided"),
        (2, "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL")],
        "doc_id long, text string")
    assert {r.doc_id: r.labels for r in find_licenses(docs).collect()} == {1: "bsd", 2: "mpl-2.0"}


def test_leaves_ordinary_sentences_alone(spark):
    texts = ["The MIT team released the data under embargo.", "Yesterday MIT released the code under embargo.",
             "Version 2 of the Apache helicopter is licensed under an export license; 0 were sold."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.labels, r.score) for r in find_licenses(docs).collect()} == {("", 0.0)}


def test_tells_versions_apart(spark):
    docs = spark.createDataFrame([
        (1, "This work is licensed under the GNU General Public License, version 3."), (2, "Licensed under CC BY-NC 4.0."),
        (3, "Licensed under the GNU General Public License, version 2"), (4, "Licensed under CC BY 4.0")],
        "doc_id long, text string")
    assert {r.doc_id: r.labels for r in find_licenses(docs).collect()} == {
        1: "gpl,gpl-3.0", 2: "cc-by,cc-by-nc-4.0", 3: "gpl,gpl-2.0", 4: "cc-by,cc-by-4.0"}


def test_equals_plain_reading(spark):
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(TEXTS)] + [(None, "mit license", "z")],
                                 "doc_id long, text string, labels string")
    rows = find_licenses(docs).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows if r.doc_id is not None} == {i: by_hand(t) for i, t in enumerate(TEXTS)}
    assert len(rows) == len(TEXTS) + 1
    assert find_licenses(docs.limit(0)).collect() == []
