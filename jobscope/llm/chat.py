"""Turn conversations into training examples, one for every assistant turn.

An example holds all turns before its target as context and the target's text as
the only trainable part, so each reply is learned once, in the context it had.
Turns are written as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a
newline. Inside texts a backslash parts every ``<`` from a following ``|``, so no text
can hold a control string, and ``read_turns`` restores it; roles are URL-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TARGET_ROLE = "assistant"


def escape(text: Column) -> Column:
    """One more backslash between every ``<`` and ``|`` that only backslashes part."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _written(turn: Column) -> Column:
    return F.concat(F.lit(START), F.url_encode(turn.role), F.lit("\n"), turn.escaped, F.lit(END))


def training_examples(turns: DataFrame) -> DataFrame:
    """Examples from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``example`` (from 0), ``text`` and the trainable span ``loss_start`` and
    ``loss_chars`` in code points. What follows the last assistant turn trains nothing; it comes as one more
    example with an empty span, so that no turn is lost. NULL texts and roles count as empty, and a NULL
    ``conv_id`` is a conversation of its own. Turns are ordered by ``turn``, NULL first, and equal numbers by
    role and text; repeated rows stay repeated turns. Other columns are ignored.

    A conversation is put together in one row, as each of its examples holds it whole.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                   escape(F.coalesce("text", F.lit(""))).alias("escaped"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    last = F.size("turns") - 1
    targets = F.filter(F.sequence(F.lit(0), last),
                       lambda i: (F.get("turns", i).role == TARGET_ROLE) | (i == last))
    examples = whole.select("conv_id", "turns", F.posexplode(targets).alias("example", "target"))
    target = F.get("turns", F.col("target"))
    trains = target.role == TARGET_ROLE
    parts = examples.select(
        "conv_id", "example", trains.alias("trains"), target.escaped.alias("reply"),
        F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("target") + 1), _written), "").alias("text"))
    chars = F.when(F.col("trains"), F.length("reply")).otherwise(0)
    return parts.select("conv_id", "example", "text",
                        (F.length("text") - len(END) - chars).cast("long").alias("loss_start"),
                        chars.cast("long").alias("loss_chars"))


def trained_text(text: Column, loss_start: Column, loss_chars: Column) -> Column:
    """The text under an example's loss mask as it was before escaping."""
    return unescape(F.substring(text, loss_start.cast("int") + 1, loss_chars.cast("int")))


def read_turns(text: Column) -> Column:
    """The turns of an example, as an array of (role, text)."""
    written = F.slice(F.split(text, r"<\|im_end\|>\n", -1), F.lit(1), F.size(F.split(text, r"<\|im_end\|>\n", -1)) - 1)

    def turn(part: Column) -> Column:
        body = F.substring(part, F.lit(len(START) + 1), F.length(part))
        return F.struct(F.url_decode(F.substring_index(body, "\n", 1)).alias("role"),
                        unescape(F.substring(body, F.instr(body, "\n") + 1, F.length(body))).alias("text"))

    return F.transform(written, turn)


def example_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, digests of all turns and of all trainable text, read back from its examples.

    The last example of a conversation holds all its turns. ``turns_sha256`` covers role, newline, text and newline
    of each turn; ``loss_sha256`` the trained texts in order, nothing between them.
    """
    trained = trained_text(F.col("text"), F.col("loss_start"), F.col("loss_chars"))
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("example", trained.alias("trained")))),
                           lambda e: e.trained)
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.array_join(in_order, "").alias("trained"),
        F.sum(F.length("text")).alias("formatted_chars"))
    whole = whole.select("*", read_turns(F.col("text")).alias("turns"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return whole.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2(F.col("trained"), 256).alias("loss_sha256"),
        "formatted_chars")
