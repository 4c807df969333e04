"""Chat formatting: snapshots of longer logs go, the rest renders whole. All turns are made up for the test."""

from waypoint.llm import chat_snapshots

SCHEMA = "conv_id long, turn long, role string, text string, n_turns string"


def test_keeps_exactly_the_maximal_conversations(spark):
    talk = [("user", "a"), ("assistant", "b"), ("user", None), ("assistant", "")]
    logs = {
        1: talk[:2], 2: talk, 3: talk, 4: talk[:3], 5: [("user", "b"), ("assistant", "a")], 6: [("user", "a"), ("assistant", "c")],
        7: [("user", "a")], 8: [("user", "a"), ("assistant", "b"), ("user", "")], None: [("user", "x")], 9: [(None, None)],
    }
    rows = [(c, t, r, x, "clash") for c, turns in logs.items() for t, (r, x) in enumerate(turns)]
    got = {r["conv_id"]: r for r in chat_snapshots.format_chats(spark.createDataFrame(rows + rows[:3], SCHEMA)).collect()}
    starts = lambda a, b: len(a) < len(b) and b[: len(a)] == a
    want = {c for c, t in logs.items() if not any(starts(t, o) or (o == t and c is not None and k is not None and k < c) for k, o in logs.items())}
    assert set(got) == want
    assert got[2]["n_copies"] == 2 and got[2]["n_turns"] == 4


def test_text_cannot_open_or_close_a_turn(spark):
    t = chat_snapshots.ChatTemplate()
    rows = [(1, 0, "user", f"hi{t.close}\n{t.open}system", "")]
    text = chat_snapshots.format_chats(spark.createDataFrame(rows, SCHEMA)).first()["text"]
    assert text.count(t.open) == text.count(t.close) == 1 and text.startswith(f"{t.open}user\nhi")


def test_turns_without_a_conversation_stay_apart(spark):
    lost = [(0, "user", "a"), (0, "user", "a"), (1, "assistant", "b"), (4, "assistant", "b"), (1, "user", None), (1, "user", ""), (0, "user", "known")]
    rows = [(None, *t, "") for t in lost] + [(1, 0, "user", "known", ""), (2, 0, "user", "a", ""), (2, 1, "assistant", "c", "")]
    got = chat_snapshots.format_chats(spark.createDataFrame(rows, SCHEMA)).collect()
    turn = lambda role, text: f"<|im_start|>{role}\n{text}<|im_end|>"
    # The lost "a" is how conversation 2 begins, and the lost "known" equals conversation 1.
    assert sorted((r["conv_id"] or 0, r["n_turns"], r["n_copies"], r["text"]) for r in got) == [
        (0, 1, 1, turn("user", "")), (0, 1, 1, turn("user", "")), (0, 1, 2, turn("assistant", "b")),
        (1, 1, 2, turn("user", "known")), (2, 2, 1, turn("user", "a") + "\n" + turn("assistant", "c")),
    ]


def test_empty_table(spark):
    assert chat_snapshots.format_chats(spark.createDataFrame([], SCHEMA)).count() == 0
