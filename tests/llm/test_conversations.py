"""Conversation repair against trying every edit, on made-up turns."""

import hashlib
import random
import re
from collections import defaultdict
from heapq import heappop, heappush

from buslake.llm.conversations import cheapest, compressed, repair_report, symbol_tables

SPACE = " \t\n\v\f\r"


def shortest_repair(rows):
    """Dijkstra over (rows used, state), with (cost, edits) as the distance; rows are (initial, truncated, doomed)."""
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, i, state = heappop(queue)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(rows) and state in ("", "a"):
            return cost, edits
        for to in "ua":
            if to in after[state]:
                heappush(queue, (cost + 2, edits + "I", i, to))
        if i < len(rows):
            initial, truncated, doomed = rows[i]
            heappush(queue, (cost + 3, edits + "D", i + 1, state))
            if not doomed:
                if initial in after[state]:
                    heappush(queue, (cost + truncated, edits + "K", i + 1, initial))
                for to in "ua":
                    if to in after[state]:
                        heappush(queue, (cost + 2 + truncated, edits + "R", i + 1, to))


def plain_report(turns):
    """The report in plain Python."""
    out, by_conv = {}, defaultdict(list)
    for conv, turn, role, text in turns:
        by_conv[conv].append((turn is not None, turn or 0, role if role is not None else " ", text if text is not None else " "))
    for conv, rows in by_conv.items():
        rows.sort()
        seen, counts, marks = set(), dict.fromkeys(("blank", "duplicate", "truncated"), 0), []
        for _, _, role, text in rows:
            body = text.strip(SPACE)
            fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
            seen.add((role, text))
            if fault:
                counts[fault] += 1
            marks.append((role[:1], fault == "truncated", fault in ("blank", "duplicate")))
        cost, audit = shortest_repair(marks)
        lines, state, left = [], "", iter(rows)
        for edit in audit:
            row = None if edit == "I" else next(left)
            if edit == "D":
                continue
            role = row[2] if edit == "K" else {"": "user", "s": "user", "u": "assistant", "a": "user"}[state]
            state = role[0]
            lines.append(f"{role}:{row[3] if row else ''}")
        initials = [m[0] for m in marks]
        numbers = [t for known, t, _, _ in rows if known]
        out[conv] = (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *counts.values(),
                     sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
                     hashlib.sha256("\n".join(lines).encode()).hexdigest())
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    return out


def report(spark, turns):
    df = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, place string")
    return {r.conv_id: tuple(r)[1:] for r in repair_report(df.repartition(3)).collect()}


def test_symbols_give_the_same_edits_as_single_turns():
    rng = random.Random(5)
    letters = {"s": ("s", 0, 0), "u": ("u", 0, 0), "a": ("a", 0, 0), "o": ("", 0, 0), "S": ("s", 1, 0), "U": ("u", 1, 0),
               "A": ("a", 1, 0), "O": ("", 1, 0), "1": ("s", 0, 1), "2": ("u", 0, 1), "3": ("a", 0, 1), "4": ("", 0, 1)}
    one, two, three, four, five = map(chr, range(0xE000, 0xE005))
    rules = [("ua", one), (one + one, two), ("1u", three), ("Ao", four), (two + two, five)]
    tables = symbol_tables(rules)
    for n in range(600):
        text = "".join(rng.choice("uauauasoSUAO1234") for _ in range(rng.randrange(0, 14)))
        text += "ua" * rng.choice([0, 0, 3, 9])
        assert cheapest(compressed(text, rules), tables) == shortest_repair([letters[c] for c in text]), text


def test_report_equals_plain_python(spark):
    """Short conversations with every fault, one very long one, repeated rows, and turns without number, role or text."""
    rng = random.Random(3)
    texts = ["Hello there.", "What is it?", "cut off in the mid", "", " \n", "Yes!", None, "Fine. \t", "a "]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "unknown", "", None]
    turns = [(conv, rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts)) for conv in range(150) for _ in range(rng.randrange(1, 9))]
    turns += [(500, i, "user" if i % 2 == 0 else "assistant", f"Line {i}" + rng.choice([".", ".", "", "?"])) for i in range(6000) if i % 97]
    turns += turns[::40]
    assert report(spark, turns) == plain_report(turns)


def test_worked_examples(spark):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = report(spark, [(1, 0, "user", "Hi."), (1, 3, "assistant", "Hello."), (2, 0, "assistant", "Hello."), (3, 0, "user", ""),
                         (4, None, "system", "Be kind."), (None, 0, "user", "Hi.")])
    assert got == {1: (2, 0, 0, 0, 0, 0, "KK", digest("user:Hi.\nassistant:Hello.")),
                   2: (0, 0, 0, 0, 0, 2, "IK", digest("user:\nassistant:Hello.")),
                   3: (0, 1, 0, 0, 0, 3, "D", digest("")),
                   4: (0, 0, 0, 0, 0, 3, "D", digest(""))}
    assert report(spark, []) == {}
