"""Conversation repair against a plain search. All turns are made up for the tests, with faults put in on purpose."""

import hashlib
import random
import re
from datetime import date

from pyspark.sql import functions as F

from alertscope.llm.conversations import audit_conversations, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"u": "user", "a": "assistant"}
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def plain_audit(rows):
    """The columns after conv_id, by trying every edit at every place."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    rows = [(t, r or "", x or "") for t, r, x in rows]
    faults, seen = [], set()
    for _, role, text in rows:
        words = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    # best[last role] = (cost, edits, repaired turns) from the current place on
    best = {"": (0, "", ()), "a": (0, "", ())}
    for row in [*reversed(list(zip(rows, faults))), None]:
        for _ in range(3):
            for last in ("", "s", "u", "a"):
                for new in "ua":
                    if (last, new) in NEXT and new in best:
                        cost, edits, kept = best[new]
                        option = cost + 5, "I" + edits, (ROLES[new] + ":", *kept)
                        best[last] = min(best.get(last, option), option, key=lambda o: o[:2])
        if row is None:
            break
        ((_, role, text), fault), later, best = row, best, {}
        for last in ("", "s", "u", "a"):
            options = []
            if last in later:
                options.append((later[last][0] + 2, "D" + later[last][1], later[last][2]))
            if fault not in ("blank", "duplicate"):
                for letter, cost, new in (("K", 0, role), ("R", 1, "user"), ("R", 1, "assistant")):
                    to = later.get(new[:1]) if (last, new[:1]) in NEXT else None
                    if to:
                        options.append((to[0] + cost + 5 * (fault == "truncated"), letter + to[1], (f"{new}:{text}", *to[2])))
            best[last] = min(options, key=lambda o: o[:2])
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    cost, edits, kept = best[""]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs),
        cost,
        edits,
        hashlib.sha256("\n".join(kept).encode()).hexdigest(),
    )


def random_conversation(rng):
    texts = ["Made up.", "Made up", "Is it?", "é!", "", " \t", None, "No end,", "Yes. "]
    roles = ["user", "assistant"] * 6 + ["system", "system", "tool", "", None]
    rows = [(rng.choice([k, k, k, k + 2, None]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Line {k}.") for k in range(rng.randint(1, 9))]
    return rows + [rng.choice(rows) for _ in range(rng.choice([0, 0, 1, 3]))]


def test_same_as_plain_search(spark):
    rng = random.Random(3)
    conversations = {k: random_conversation(rng) for k in range(300)}
    conversations[300] = [(k, ["user", "assistant"][k % 2 ^ (k % 50 == 7)], f"Turn {k}" + "." * (k % 9 > 0)) for k in range(120)]
    rows = [(k, *r) for k, rs in conversations.items() for r in rs]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # conversations go on from batch to batch
    try:
        turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
        found = {r[0]: tuple(r)[1:] for r in audit_conversations(turns, turns).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found == {k: plain_audit(rs) for k, rs in conversations.items()}


def test_repaired_turns(spark):
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 2, "user", "Why?")]
    turns = spark.createDataFrame([(*r, date(2025, 1, 1), "x") for r in rows], SCHEMA + ", place date, given string")
    edits = repair_conversations(turns).orderBy("conv_id", "place", "step").collect()
    assert [(e["edit"], e["given"] or e["role"], e["text"], e["copies"]) for e in edits] == [
        ("D", "user", "Hello.", 1), ("K", "user", "Hi!", 2), ("R", "assistant", "Why?", 1),
    ]


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(none).count() == 0
    lost = audit_conversations(none, spark.range(2).withColumnRenamed("id", "conv_id")).orderBy("conv_id").collect()
    assert [tuple(r) for r in lost] == [(k, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest()) for k in range(2)]


def test_long_conversation_in_order(spark):
    """One conversation that holds nearly all rows, each of them sound."""
    turns = spark.range(30_000).select(
        F.lit(7).alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.concat(F.lit("Turn "), "id", F.lit(".")).alias("text"),
    )
    row = audit_conversations(turns, turns).first()
    assert row["cost"] == row["gaps"] == row["illegal"] == 0 and row["audit"] == "K" * 30_000
