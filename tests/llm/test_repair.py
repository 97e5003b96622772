import hashlib
import random
import re

import pytest

from cutpoint.llm import repair

FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults(rows):
    seen = set()
    for _, role, text in rows:
        marks = re.findall(r"[^\x20\x09-\x0D]", text or "")
        yield "blank" if not marks else "duplicate" if (role, text) in seen else "truncated" if marks[-1] not in ".!?" else None
        seen.add((role, text))


def cheapest(rows):
    """Least (cost, audit, turns) by trying every edit of every row, keeping the least audit per last role."""
    best = {"": (0, "", ())}

    def put(to, role, cost, audit, turns):
        if role not in to or (cost, audit) < to[role][:2]:
            to[role] = cost, audit, turns

    def insert():
        for _ in range(3):
            for last, (cost, audit, turns) in list(best.items()):
                for role in ("user", "assistant"):
                    if role[0] in FOLLOW[last]:
                        put(best, role[0], cost + 2, audit + "I", (*turns, (role, "")))

    for (_, role, text), fault in zip(rows, faults(rows)):
        insert()
        after = {}
        for last, (cost, audit, turns) in best.items():
            put(after, last, cost + 3, audit + "D", turns)
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                if role and role[0] in FOLLOW[last]:
                    put(after, role[0], cost, audit + "K", (*turns, (role, text)))
                for new in ("user", "assistant"):
                    if new[0] in FOLLOW[last]:
                        put(after, new[0], cost + 2, audit + "R", (*turns, (new, text)))
        best = after
    insert()
    return min((best[last] for last in ("", "a") if last in best), key=lambda b: b[:2])


def summary(rows):
    cost, audit, turns = cheapest(rows)
    numbers = [t for t, _, _ in rows if t is not None]
    found = list(faults(rows))
    illegal = sum((a[1] or "")[:1] + (b[1] or "")[:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()
    return (gaps, *(found.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


@pytest.mark.parametrize("piece_rows", [65_536, 3])
def test_repairs_equal_a_search_over_all_edits(spark, piece_rows):
    """Made-up damaged conversations: missing values, odd roles, repeated and cut rows, long ones, one without an id."""
    rng = random.Random(8)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", "", None], ["Yes.", "No", "Why?", "", " \n", None, "é!", "ok. "]
    talks = {}
    for conv_id in [None, *range(150)]:
        turns = [None] * rng.randrange(0, 2) + sorted(rng.sample(range(100), rng.choice((1, 2, 5, 9, 40))))
        rows = [(t, rng.choice(roles), f"{i}{text}" if (text := rng.choice(texts)) and text.strip() and rng.random() < 0.8 else text) for i, t in enumerate(turns)]
        talks[conv_id] = [r for r in rows for _ in range(1 + (rng.random() < 0.1))]
    table = [(c, *r, "clash") for c, rows in talks.items() for r in rows]
    rng.shuffle(table)
    frame = spark.createDataFrame(table, "conv_id long, turn long, role string, text string, fault string")
    found = repair.summarise_repairs(repair.repair_conversations(frame, piece_rows)).collect()
    # A missing role or text is an empty one.
    plain = {c: [(t, r or "", x or "") for t, r, x in rows] for c, rows in talks.items()}
    assert {r.conv_id: tuple(r)[1:] for r in found} == {c: summary(rows) for c, rows in plain.items()}


def test_edits_show_what_became_of_each_row(spark):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "user", "Hi!"), (1, 2, "user", " ")]  # made up for the test
    edits = repair.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.edit, r.turn, r.fault, r.new_role) for r in edits] == [
        ("I", None, None, "user"), ("K", 0, None, "assistant"), ("K", 1, None, "user"), ("D", 2, "blank", None), ("I", None, None, "assistant"),
    ]


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.summarise_repairs(repair.repair_conversations(none)).count() == 0
