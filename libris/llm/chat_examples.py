"""One training example per assistant reply.

A conversation with several replies yields several examples. Each holds all turns before its
reply as context, and only the reply itself is trained on. Control strings inside texts are
escaped, so no text can pass for a turn, and reading an example gives back the exact turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

ASSISTANT = "assistant"

#: A reply stands between <s> and </s>, any other turn between [INST] and [/INST]; both begin
#: with the role and a line break.
_TURN = r"(?s)<s>.*?</s>|\[INST\].*?\[/INST\]"
#: A control string inside a text gets a backslash after its first character. One that already
#: has backslashes there gets one more, which keeps the two apart.
_CONTROL = r"([<\[])(\\*/?(?:s>|INST\]))"
_ESCAPED = r"([<\[])\\(\\*/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def _header(role: Column) -> Column:
    return F.concat(F.url_encode(F.coalesce(role, F.lit(""))), F.lit("\n"))


def format_examples(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples: conv_id, example, text, loss_start, loss_end.

    Reads conv_id, turn, role and text, one row per turn; other columns are ignored. ``text``
    ends with the example's reply, and the characters from ``loss_start`` to before
    ``loss_end`` are the reply alone. Turns after the last reply, or of a conversation without
    one, are kept in a last example that trains nothing (loss_start = loss_end). Turns follow
    their number, null first, then role and text; a null role or text is empty. Contexts repeat
    earlier turns, so the output grows with the square of a conversation's length.
    """
    role, is_reply = F.col("role"), F.coalesce(F.col("role") == ASSISTANT, F.lit(False))
    body = escape(F.coalesce("text", F.lit("")))
    shown = F.when(is_reply, F.concat(F.lit("<s>"), _header(role), body, F.lit("</s>"))).otherwise(
        F.concat(F.lit("[INST]"), _header(role), body, F.lit("[/INST]")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    examples = (turns.select("conv_id", "turn", "role", "text")
                .withColumn("shown", shown).withColumn("reply", is_reply).withColumn("body", F.length(body))
                .select("conv_id", "reply", "body", F.row_number().over(order).alias("example"),
                        F.lead(F.lit(1)).over(order).isNull().alias("last"),
                        F.collect_list("shown").over(so_far).alias("shown"))
                .where("reply or last")
                .withColumn("text", F.array_join("shown", "")))
    end = F.length("text") - F.when(F.col("reply"), F.lit(len("</s>"))).otherwise(0)
    return examples.select("conv_id", "example", "text",
                           (end - F.when(F.col("reply"), F.col("body")).otherwise(0)).cast("long").alias("loss_start"),
                           end.cast("long").alias("loss_end"))


def trained_text(text: Column, loss_start: Column, loss_end: Column) -> Column:
    """What an example trains on, as it was written in the conversation."""
    return unescape(F.substring(text, (loss_start + 1).cast("int"), (loss_end - loss_start).cast("int")))


def read_turns(text: Column) -> Column:
    """The turns of an example in order: ``array<struct<role, text>>``."""

    def turn(shown: Column) -> Column:
        inner = F.regexp_replace(shown, r"^(<s>|\[INST\])|(</s>|\[/INST\])$", "")
        head = F.substring_index(inner, "\n", 1)
        return F.struct(F.url_decode(head).alias("role"),
                        unescape(F.substring(inner, F.length(head) + 2, F.length(inner))).alias("text"))

    return F.transform(F.regexp_extract_all(text, F.lit(_TURN), F.lit(0)), turn)
