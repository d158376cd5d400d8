"""Chat turns as one training text per conversation, in DataFrame operations only.

    <|im_start|>user
    first text<|im_sep|>next text of the same role<|im_end|>
    <|im_start|>assistant
    ...<|im_end|>

Adjacent turns of one role share a block. Every control string begins with ``<|``; inside
texts, ``<`` followed by any backslashes and ``|`` gets one more backslash, so that texts
never hold a control string and can be read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_chats(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conv_id of turns (conv_id, turn, role, text; other columns are ignored),
    with ``segments``: array of (text, loss), whose texts joined are the formatted
    conversation; loss marks the texts of the role to learn from.

    Turns are ordered by turn, role and text, nulls first; repeated rows are repeated
    turns. A null role or text is empty; a line break in a role becomes a space. Rows
    with a null conv_id form one conversation. A conversation is one output row, so it
    has to fit into a task's memory."""
    role = F.regexp_replace(F.coalesce("role", F.lit("")), r"[\r\n]", " ")
    sorted_turns = turns.select("conv_id", F.struct("turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
                                .alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def segment(turn: Column, i: Column) -> Column:
        before, after = F.get("turns", i - 1)["role"], F.get("turns", i + 1)["role"]
        begin = F.when(before == turn["role"], SEPARATOR).otherwise(F.concat(F.lit(START), escape(turn["role"]), F.lit("\n")))
        end = F.when(after == turn["role"], "").otherwise(END)
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(part(begin, F.lit(False)), part(escape(turn["text"]), turn["role"] == learn_from), part(end, F.lit(False)))

    return sorted_turns.select("conv_id", F.flatten(F.transform("turns", segment)).alias("segments"))


def formatted(segments: str = "segments") -> Column:
    """The conversation's whole text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse_chat(text: Column) -> Column:
    """The turns, array of (role, text), read back from a formatted text."""
    blocks = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = unescape(F.regexp_extract(block, r"\A<\|im_start\|>([^\n]*)\n", 1))
        texts = F.split(F.regexp_replace(block, r"\A<\|im_start\|>[^\n]*\n", ""), r"<\|im_sep\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def loss_text(segments: str = "segments") -> Column:
    """All text to learn from, in order, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def digest_chats(turns: DataFrame) -> DataFrame:
    """Format the turns and describe what can be read back from the result: per conv_id
    the number of turns, SHA-256 of roles and texts, length and SHA-256 of the text to
    learn from, and the formatted length."""
    chats = format_chats(turns).select("conv_id", "segments", formatted().alias("formatted"))
    read = chats.select("conv_id", "formatted", parse_chat(F.col("formatted")).alias("turns"), loss_text().alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
