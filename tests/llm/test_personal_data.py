"""Personal data: formats against Python's regular expressions, learnt identifiers, and masking."""

import random
import re

from buslake.llm.personal_data import find_personal_data, mask_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


def by_hand(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15):
                out.append((kind, m.start(), m.end()))
    return out


def test_formats_equal_plain_patterns(spark):
    # Made-up texts from pieces that meet, overlap and fail in all ways.
    rng = random.Random(4)
    pieces = ["a.b@c.de", "x@y", "@", "_", "é", "😀", " ", "-", ".", "+", "1.2.3.4", "300.1.1.1", "007.0.0.255", "4111 1111 1111 1111",
              "4111111111111111", "+1 (743) 555-3824", "+12", "(", ")", "12", "5", "\n", "word ", "b.c_x@d.e.f", "5500-0000-0000-0004"]
    texts = [None, "", *("".join(rng.choice(pieces) for _ in range(rng.randrange(1, 14))) for _ in range(1500))]
    texts += ["7" * 100000, "a" * 100000, "1 " * 50000, "a.b@" + "c." * 30000, "+" + "1(" * 40000]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, base string")
    got = {r.doc_id: [tuple(s) for s in r.base] for r in find_personal_data(docs).collect()}
    for i, t in enumerate(texts[:-5]):
        assert got[i] == by_hand(t), t
    assert len(got) == len(texts)


def test_texts_with_very_many_matches(spark):
    # Made-up addresses, more than are placed in one block.
    parts = [f"é u{i}@x{i % 7}.de" if i % 3 else f"1.2.3.{i % 300}," for i in range(3000)]
    text = " ".join(parts)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [tuple(s) for s in find_personal_data(docs).first().base] == by_hand(text)
    spans = sorted((start, end, kind) for kind, start, end in by_hand(text))
    masked, at = [], 0
    for start, end, kind in spans:
        masked += [text[at:start], f"[{kind}]"]
        at = end
    assert mask_personal_data(docs).first().text == "".join(masked) + text[at:]


def test_learns_identifiers_from_context(spark):
    # Made-up phone numbers of a known format, and one of an unknown format after the same words.
    rows = [(i, f"Note {i}: please call me at +1 (743) 555-38{i:02d} soon", "x") for i in range(20)]
    rows += [(50, "é please call me at 0743/5553824 soon", "x"), (51, "the part has number 0743/5553824", "x"), (52, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {r.doc_id: [tuple(s) for s in r.learnt] for r in find_personal_data(docs).collect()}
    assert got[50] == [("phone", 20, 32)] and not got[51] and not got[52]
    masked = mask_personal_data(docs)
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert masked.columns == docs.columns and texts[52] is None and texts[51] == rows[21][1]
    assert texts[50] == "é please call me at [phone] soon" and texts[3] == "Note 3: please call me at [phone] soon"
    assert find_personal_data(docs.limit(0)).collect() == []


def test_learns_identifiers_written_in_groups(spark):
    # Made-up phone and account numbers after words that introduce known phone numbers.
    spelled = ["(743) 555-3824", "(743)555-3824", "030 1234 5678", "0743 5553824", "0743.555.3824", "0743/555 3824",
               "DE00 1234 5678 9012 3456 00", "GB00 ABCD 1234 5678 9012 34", "0743/5553824", "ab-12345-cd"]
    after = [" soon", ". 2 days later", " Monday", ", 3pm", ") now"]
    rows = [(i, f"Note {i}: please call me at +1 (743) 555-{3800 + i} soon") for i in range(100)]
    cases = [(s, a) for s in spelled for a in after]
    rows += [(1000 + i, f"é please call me at {s}{a}") for i, (s, a) in enumerate(cases)]
    rows += [(2000, "please call me at 12 34 soon"), (2001, "the part has number 030 1234 5678")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    for i, (s, a) in enumerate(cases):
        # A full stop right behind an identifier counts as part of it.
        assert texts[1000 + i] == f"é please call me at [phone]{a.removeprefix('.')}", s + a
    assert texts[2000] == rows[-2][1] and texts[2001] == rows[-1][1]


def test_masks_rows_without_or_with_repeated_ids(spark):
    # Made-up addresses.
    rows = [(None, "write to a@b.de"), (None, "no address"), (7, "write to c@d.de"), (7, "or to e@f.de now")]
    masked = mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, map(tuple, masked.collect()))) == sorted(map(str, [
        (None, "write to [email]"), (None, "no address"), (7, "write to [email]"), (7, "or to [email] now")]))
