r"""Conversations as training text that reads back as the same turns.

A chat is a run of turns, each ``### role: text</turn>`` and a line break. Roles and
texts may hold these marks themselves. So every turn is parsed again after rendering,
and a turn that does not come back the same is escaped: its backslashes and marks
become ``\b``, ``\h``, ``\t`` and ``\c``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEAD, COLON, END = "### ", ": ", "</turn>"
# The backslash comes first, so that every backslash of an escaped text starts a code.
CODES = (("\\", "\\b"), (HEAD, "\\h"), (END, "\\t"), (COLON, "\\c"))
LOSS_ROLE = "assistant"


def escaped(content: Column) -> Column:
    for plain, code in CODES:
        content = F.replace(content, F.lit(plain), F.lit(code))
    return content


def unescaped(content: Column) -> Column:
    for plain, code in reversed(CODES):
        content = F.replace(content, F.lit(code), F.lit(plain))
    return content


def rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(HEAD), role, F.lit(COLON), text, F.lit(END + "\n"))


def read_turns(chat: Column) -> Column:
    """The turns of a formatted chat, as an array of ``role`` and ``text``.

    A turn starts at every head mark. It ends at its first end mark, and its role at the first colon.
    """

    def turn(piece: Column) -> Column:
        parts = F.split(F.substring_index(piece, END, 1), COLON, 2)
        return F.struct(unescaped(parts[0]).alias("role"), unescaped(F.get(parts, F.lit(1))).alias("text"))

    pieces = F.split(chat, HEAD, -1)
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def round_trip(role: Column, text: Column) -> Column:
    """One turn, escaped only if its plain form does not read back as this turn."""

    def reads_back(turn: Column) -> Column:
        return read_turns(turn) == F.array(F.struct(role.alias("role"), text.alias("text")))

    plain, safe = rendered(role, text), rendered(escaped(role), escaped(text))
    never = F.raise_error(F.lit("a turn does not read back from its escaped form")).cast("string")
    return F.when(reads_back(plain), plain).when(reads_back(safe), safe).otherwise(never)


def format_chats(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    loss_role: str = LOSS_ROLE,
) -> DataFrame:
    """One row per conversation: its id, ``chat``, and ``loss``, the parts of it to learn from.

    ``loss`` lists the texts of ``loss_role`` as spans of code points (``start``,
    ``end`` exclusive). Turns are ordered by ``turn``, null first; ties by role and text.
    Null roles and texts count as empty. Turns without a conversation id form one chat.
    Repeated rows are turns of their own. Other columns are dropped, and an empty table
    gives no rows. A chat is one value, so it must stay below 2 GB.
    """
    given = turns.select(
        F.col(f"`{conversation}`").alias("conversation"),
        F.col(f"`{turn}`").alias("turn"),
        F.coalesce(F.col(f"`{role}`").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"),
    )
    lines = given.select(
        "conversation",
        "turn",
        round_trip(F.col("role"), F.col("text")).alias("line"),
        (F.col("role") == loss_role).alias("learnt"),
    )
    # Equal lines may swap places; the chat stays the same.
    so_far = Window.partitionBy("conversation").orderBy("turn", "line").rowsBetween(Window.unboundedPreceding, 0)
    placed = lines.select(
        "conversation",
        "line",
        "learnt",
        F.sum(F.length("line")).over(so_far).alias("end"),
    )
    chats = placed.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("end", "line", "learnt"))).alias("lines"))
    head = len(HEAD + loss_role + COLON)

    def span(line: Column) -> Column:
        start = line["end"] - F.length(line["line"]) + head
        return F.struct(start.alias("start"), (line["end"] - len(END + "\n")).alias("end"))

    return chats.select(
        F.col("conversation").alias(conversation),
        F.array_join(F.col("lines.line"), "").alias("chat"),
        F.transform(F.filter("lines", lambda line: line["learnt"]), span).alias("loss"),
    )


def learnt_text(chat: Column, loss: Column) -> Column:
    """All text of a chat under its loss mask, unescaped, with nothing between the spans."""
    parts = F.transform(loss, lambda s: unescaped(F.substr(chat, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return F.array_join(parts, "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe what reads back from the result.

    Per conversation: its number of turns, a digest of their roles and texts, length and
    digest of the text to learn from, and the length of the formatted chat.
    """
    chats = format_chats(turns).select("conv_id", "chat", read_turns(F.col("chat")).alias("turns"), learnt_text(F.col("chat"), F.col("loss")).alias("learnt"))
    listed = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(listed, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("chat").cast("long").alias("formatted_chars"),
    )
