"""Rebuilding chats from their event log and rendering them for training.

A chat service logs what happened to each message: it was opened, text was streamed
to it, it was edited, or its text was thrown away and generated again. Folding the
events in sequence gives the final messages, which are rendered with turn marks and
a loss mask that covers the assistant's texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Turn marks: [INST] role [/INST] text </s>. A mark inside a text gets a backslash
# after its first character, and one that already has backslashes gets one more.
ROLE_OPEN, ROLE_CLOSE, TURN_END = "[INST]", "[/INST]", "</s>"
_PLAIN = r"([<\[])(\\*)(/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\])"


def escape_marks(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN, r"$1\\$2$3")


def unescape_marks(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def fold_messages(log: DataFrame) -> DataFrame:
    """Final messages of an event log.

    ``log`` has conv_id, turn, message_id, seq, kind, role and text. Kinds: ``open``,
    ``edit`` and ``regenerate`` set the message's text (null: empty) and drop what was
    there; ``delta`` appends to it. Events apply by seq; equal seqs apply resets first,
    then by text. An event that was logged twice counts once. Role is that of the newest event that names one, else null. Any other
    kind is ignored. Returns conv_id, turn, message_id, role, text.
    """
    text = F.coalesce("text", F.lit(""))
    resets = F.col("kind").isin("open", "edit", "regenerate")
    folded = (
        log.where(resets | (F.col("kind") == "delta"))
        .groupBy("conv_id", "turn", "message_id")
        .agg(
            F.max(F.when(resets, F.col("seq"))).alias("since"),
            F.max_by("role", F.when(F.col("role").isNotNull(), F.struct("seq"))).alias("role"),
            F.sort_array(F.collect_set(F.struct("seq", (~resets).alias("delta"), text.alias("text")))).alias("events"),
        )
    )
    # The last reset, and the deltas after it.
    reset = F.filter("events", lambda e: ~e["delta"] & e["seq"].eqNullSafe(F.col("since")))
    deltas = F.filter("events", lambda e: e["delta"] & (F.col("since").isNull() | (e["seq"] >= F.col("since"))))
    live = F.concat(F.slice(F.reverse(reset), 1, 1), deltas)
    return folded.select("conv_id", "turn", "message_id", "role", F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"))


def render_chats(messages: DataFrame) -> DataFrame:
    """One formatted text per conversation, with its loss mask.

    Messages stand in the order of turn (nulls first), then role, text and message_id.
    A null role renders as an empty one. Returns conv_id, formatted and loss_spans: for
    each assistant message the turn's place in the chat (from 0), and the start and
    length of its text inside that turn, in characters.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), "message_id")
    chats = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))
    head = lambda m: F.concat(F.lit(ROLE_OPEN), escape_marks(m["role"]), F.lit(ROLE_CLOSE))
    rendered = chats.select(
        "conv_id",
        F.transform(
            "messages",
            lambda m, i: F.struct(
                F.concat(head(m), escape_marks(m["text"]), F.lit(TURN_END)).alias("text"),
                (m["role"] == "assistant").alias("loss"),
                F.struct(i.alias("turn"), F.length(head(m)).alias("start"), F.length(escape_marks(m["text"])).alias("length")).alias("span"),
            ),
        ).alias("turns"),
    )
    return rendered.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t["text"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: t["span"]).alias("loss_spans"),
    )


def format_chats(log: DataFrame) -> DataFrame:
    """Event log to formatted chats; see ``fold_messages`` and ``render_chats``. An
    empty log gives no rows."""
    return render_chats(fold_messages(log))


def read_back(formatted: DataFrame) -> DataFrame:
    """What a formatted chat says: conv_id, turns (role, text) and loss_texts, the
    texts under the loss mask, all unescaped."""
    pieces = F.split("formatted", TURN_END)
    split = formatted.select("conv_id", "formatted", "loss_spans", F.slice(pieces, 1, F.size(pieces) - 1).alias("pieces"))
    close = len(ROLE_CLOSE)
    return split.select(
        "conv_id",
        "formatted",
        F.transform(
            F.transform("pieces", lambda p: F.struct(p.alias("p"), F.call_function("locate", F.lit(ROLE_CLOSE), p).alias("at"))),
            lambda x: F.struct(
                unescape_marks(F.substring(x["p"], F.lit(len(ROLE_OPEN) + 1), x["at"] - len(ROLE_OPEN) - 1)).alias("role"),
                unescape_marks(F.substring(x["p"], x["at"] + close, F.length(x["p"]))).alias("text"),
            ),
        ).alias("turns"),
        F.transform("loss_spans", lambda s: unescape_marks(F.substring(F.get("pieces", s["turn"]), s["start"] + 1, s["length"]))).alias("loss_texts"),
    )


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of formatted chats, taken from what they read back as."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("loss_texts", "")
    return read_back(formatted).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
