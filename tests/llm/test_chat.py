"""Chat formatting against a plain rebuild of the same conversations."""

import hashlib

from adpulse.llm import chat

# All chats below are made up for the test.
TRICKY = [r"</s>[INST] ok [/INST]", r"<\/s> <\\s>", "", None, "a<", "[", r"[/INST", "line\nbreak", "<s><s>", "é</s>ü"]


def log_of(spark, messages):
    return spark.createDataFrame(messages, "conv_id long, turn long, message_id long, seq int, kind string, role string, text string, extra int")


def test_texts_with_control_strings_read_back(spark):
    rows = [(1, i, i, 0, "open", "assistant" if i % 2 else "user", t, 0) for i, t in enumerate(TRICKY)]
    formatted = chat.format_chats(log_of(spark, rows))
    back = chat.read_back(formatted).first()
    assert [t["text"] for t in back["turns"]] == [t or "" for t in TRICKY]
    assert back["loss_texts"] == [t or "" for t in TRICKY[1::2]]
    assert back["formatted"].count("</s>") == len(TRICKY)
    digest = chat.chat_digests(formatted).first()
    said = "".join(f"{'assistant' if i % 2 else 'user'}\n{t or ''}\n" for i, t in enumerate(TRICKY))
    assert digest["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert digest["loss_sha256"] == hashlib.sha256("".join(t or "" for t in TRICKY[1::2]).encode()).hexdigest()


def test_deltas_edits_and_regenerations_fold(spark):
    rows = [
        (1, 0, 10, 2, "edit", None, "hello", 0), (1, 0, 10, 1, "open", "user", "helo", 0),
        (1, 1, 11, 1, "open", "assistant", None, 0), (1, 1, 11, 2, "delta", None, "bad", 0),
        (1, 1, 11, 3, "regenerate", None, None, 0), (1, 1, 11, 5, "delta", None, "od", 0),
        (1, 1, 11, 4, "delta", None, "go", 0), (1, 1, 11, 6, "rated", None, "5", 0),
        (2, None, 1, None, "delta", None, "x", 0),
    ]
    got = {(r["conv_id"], r["turn"]): (r["role"], r["text"]) for r in chat.fold_messages(log_of(spark, rows)).collect()}
    assert got == {(1, 0): ("user", "hello"), (1, 1): ("assistant", "good"), (2, None): (None, "x")}


def test_events_logged_twice_count_once(spark):
    rows = [
        (1, 0, 10, 1, "open", "user", "helo", 0), (1, 0, 10, 2, "edit", None, "hello", 0),
        (1, 1, 11, 1, "open", "assistant", "", 0), (1, 1, 11, 2, "regenerate", None, "Well, ", 0),
        (1, 1, 11, 3, "delta", None, "ha", 0), (1, 1, 11, 4, "delta", None, "ha", 0),
        (1, 2, 12, None, "open", "user", "bye", 0),
    ]
    once, twice = (chat.format_chats(log_of(spark, r)).first()["formatted"] for r in (rows, rows + rows))
    assert once == twice == "[INST]user[/INST]hello</s>[INST]assistant[/INST]Well, haha</s>[INST]user[/INST]bye</s>"


def test_repeated_turns_and_empty_log(spark):
    rows = [(1, 0, m, 0, "open", "user", t, 0) for m, t in ((1, "b"), (2, "a"), (3, "a"))]
    assert chat.format_chats(log_of(spark, rows)).first()["formatted"] == "".join(f"[INST]user[/INST]{t}</s>" for t in "aab")
    assert chat.format_chats(log_of(spark, [])).count() == 0
