"""Conversation repair against a search over all edits, and on odd rows.  All messages are made up for the tests."""

import heapq
import random
import re

from spendlens.llm.conversation_repair import REPAIRED, repair_conversations, with_every_conversation

MESSAGES = "conv_id bigint, turn bigint, role string, text string"


def cheapest(messages):
    """The least (cost, edits) by Dijkstra's search over messages used and roles given so far."""
    faults, seen = [], set()
    for role, text in messages:
        said = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, used, roles = heapq.heappop(queue)
        # What may follow depends on the last role only.
        state = (used, roles[-1:])
        if state in done:
            continue
        done.add(state)
        if used == len(messages) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, faults
        steps = [(3, "I", 0, role) for role in "ua"]
        if used < len(messages):
            steps.append((4, "D", 1, ""))
            if faults[used] not in ("blank", "duplicate"):
                extra = 3 if faults[used] == "truncated" else 0
                steps += [(extra, "K", 1, messages[used][0][:1] or "?"), (extra + 3, "R", 1, "u"), (extra + 3, "R", 1, "a")]
        for more, edit, n, role in steps:
            if not role or re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + more, edits + edit, used + n, roles + role))


def test_repairs_are_the_cheapest_of_all(spark):
    rng = random.Random(5)
    talks = []
    for conv in range(400):
        roles = ["system", "user", "assistant", "user", "assistant", "tool", ""]
        talks.append([(rng.choice(roles), rng.choice(["Hi.", "So?", "and then", " ", "", "Yes!\n", "No", "One."])) for _ in range(rng.randint(1, 9))])
    rows = [(conv, turn, role, text) for conv, talk in enumerate(talks) for turn, (role, text) in enumerate(talk)]
    for row in repair_conversations(spark.createDataFrame(rows, MESSAGES).repartition(5)).collect():
        cost, edits, faults = cheapest(talks[row.conv_id])
        assert (row.cost, row.audit) == (cost, edits), talks[row.conv_id]
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert re.fullmatch("(s?(ua)+)?", "".join(m.role[0] for m in row.repaired))
        kept = [text for edit, (_, text) in zip(edits.replace("I", ""), talks[row.conv_id]) if edit != "D"]
        assert [m.text for m in row.repaired if m.text] == [text for text in kept if text]


def test_null_turns_roles_and_texts_and_long_conversations(spark):
    rows = [(1, None, "user", "Hello."), (1, 4, None, "Hm."), (1, 2, "assistant", "Hi."), (1, 7, "user", None)]
    rows += [(None, 1, "user", "Anyone?"), (2, 1, "user", "Same."), (2, 1, "user", "Same.")]
    rows += [(3, i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(3000)]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, MESSAGES)).collect()}
    assert (found[1].gaps, found[1].blank, found[1].illegal, found[1].cost, found[1].audit) == (3, 1, 2, 8, "KKDD")
    assert (found[None].cost, found[None].audit) == (3, "KI")
    assert (found[2].duplicate, found[2].cost, found[2].audit) == (1, 7, "KDI")
    assert (found[3].cost, found[3].audit) == (0, "K" * 3000)


def test_conversations_without_messages(spark):
    messages = spark.createDataFrame([(1, 1, "user", "Hi.")], MESSAGES)
    none = repair_conversations(messages.limit(0))
    assert none.collect() == []
    row = with_every_conversation(spark.createDataFrame([], REPAIRED), messages).first()
    assert row == (1, 0, 0, 0, 0, 0, 0, "", [])
