import hashlib
import itertools
import random
import re

from orderlens.llm.conversations import conversation_faults, marked_turns, repair_conversations, repair_digests

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def faults(rows):
    found, seen = [], set()
    for role, text in rows:
        end = text.rstrip(SPACE)[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows):
    """Try every edit of every turn with up to two insertions before and after each."""
    found = faults(rows)
    turns = []
    for (role, text), fault in zip(rows, found, strict=True):
        more = fault == "truncated"
        kept = [("K", more, [(role, text)]), *(("R", 2 + more, [(r, text)]) for r in ("user", "assistant"))]
        turns.append([("D", 3, [])] + ([] if fault in ("blank", "duplicate") else kept))
    gaps = [("I" * n, 2 * n, [(r, "") for r in roles]) for n in range(3) for roles in itertools.product(("user", "assistant"), repeat=n)]
    parts = [gaps]
    for turn in turns:
        parts += [turn, gaps]
    best, partial = None, [(0, "", [])]
    for part in parts:
        partial = [(c + d, a + b, r + s) for c, a, r in partial for b, d, s in part if c + d <= 3 * len(rows)]
    for cost, audit, repaired in partial:
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in repaired)):
            best = min(best or (cost, audit, repaired), (cost, audit, repaired))
    text = "\n".join(f"{role}:{text}" for role, text in best[2])
    return best[0], best[1], hashlib.sha256(text.encode()).hexdigest()


def test_repairs_equal_the_best_of_all_edit_lists(spark):
    # Made-up turns: every mix of roles, empty, repeated and unfinished texts.
    random.seed(4)
    roles, texts = ("system", "user", "assistant", "tool", "user", "assistant"), ("Yes.", "No", " \t", "Why?", "Go!\n")
    talks = {i: sorted((random.choice(roles), random.choice(texts)) for _ in range(random.randint(1, 3))) for i in range(60)}
    talks |= {i: [(random.choice(roles), random.choice(texts)) for _ in range(3)] for i in range(60, 120)}
    rows = [(i, turn, *row) for i, talk in talks.items() for turn, row in enumerate(talk)]
    marked = marked_turns(spark.createDataFrame(rows, SCHEMA))
    got = {r.conv_id: tuple(r)[1:] for r in repair_digests(repair_conversations(marked)).collect()}
    assert got == {i: cheapest(talk) for i, talk in talks.items()}


def test_long_transcripts_are_repaired_across_batches(spark):
    # Made-up turns, with an unanswered question now and then.
    talk = [(1, i, "user" if i % 2 == 0 or i % 37 == 0 else "assistant", f"Text {i}" + ".!"[i % 2]) for i in range(400)]
    rows = talk + [(2, None, None, None), (2, 3, "user", "é" * 100_000 + ".")]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS place", "1 AS edits")
    whole = sorted(repair_digests(repair_conversations(marked_turns(frame))).collect())
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "7")
    try:
        assert sorted(repair_digests(repair_conversations(marked_turns(frame))).collect()) == whole
    finally:
        spark.conf.set(setting, before)
    repaired = [r.role for r in repair_conversations(marked_turns(frame)).where("conv_id = 1 AND role IS NOT NULL").collect()]
    assert repaired == ["user", "assistant"] * (len(repaired) // 2)
    assert whole[1][1:3] == (5, "DKI")


def test_faults_are_counted(spark):
    # Made-up turns.
    rows = [
        (1, None, "user", "Hi."), (1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (1, 6, "assistant", ""), (1, 6, "system", "ok"),
        (2, None, None, "a."),
    ]
    got = {r.conv_id: tuple(r)[1:] for r in conversation_faults(marked_turns(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert got == {1: (3, 1, 2, 1, 3), 2: (0, 0, 0, 0, 0)}
    nothing = marked_turns(spark.createDataFrame([], SCHEMA))
    assert conversation_faults(nothing).count() == repair_digests(repair_conversations(nothing)).count() == 0
