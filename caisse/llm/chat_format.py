"""Chat turns formatted as training text, with Spark expressions only.

A conversation becomes one text of blocks, each a run of adjacent turns with
the same role::

    <|im_start|>user
    first question<|im_next|>and another one<|im_end|>
    <|im_start|>assistant
    the answer<|im_end|>

Control strings inside a turn, of this template or of common tokenizers, get a
backslash behind their first character, and one more if they have some
already, so that a text never acts as markup and can be read back exactly.

Turns are first collected and joined in short stretches of a conversation and
then stretch by stretch, so a very long conversation is formatted by many tasks
and meets in one only as finished text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"
#: What follows the first character, ``<`` or ``[``, of the strings that are escaped.
CONTROL_TAILS = r"(?:\|[a-z_]+\|>|/?s>|unk>|pad>|/?INST\]|<SYS>>|</SYS>>)"
LOSS_ROLE = "assistant"
STRETCH_TURNS = 512


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*)(?={CONTROL_TAILS})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*)\\(?={CONTROL_TAILS})", "$1")


def _opening(role: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"))


def _between(before: Column, role: Column) -> Column:
    """What stands between two turns: a mere divider if both have the same role."""
    return F.when(before == role, F.lit(NEXT)).otherwise(F.concat(F.lit(END), _opening(role)))


def _joined(parts: Column, first_role: str, last_role: str) -> Column:
    """The texts of ``parts`` in order with what belongs between them."""
    return F.array_join(F.transform(parts, lambda part, at: F.when(
        at == 0, part["text"]).otherwise(F.concat(
            _between(F.get(parts, at - 1)[last_role], part[first_role]), part["text"]))), "")


def format_conversations(turns: DataFrame, conversation_col: str = "conv_id",
                         turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """``conversation_col`` and ``formatted``, one row for each conversation.

    Turns stand in the order of ``turn_col``, ties by role and text, NULL
    turns first; repeated rows are turns of their own.  A NULL text or role is
    an empty one.  Newlines in roles become spaces.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        escape(F.translate(F.coalesce(F.col(role_col), F.lit("")), "\n", " ")).alias("role"),
        escape(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    stretches = (
        turns.groupBy(F.col(conversation_col).alias("conversation"),
                      F.floor(F.col(turn_col) / STRETCH_TURNS).alias("stretch"))
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conversation", F.struct(
            "stretch", F.get("turns", F.lit(0))["role"].alias("first_role"),
            F.element_at("turns", -1)["role"].alias("last_role"),
            _joined(F.col("turns"), "role", "role").alias("text")).alias("part")))
    return (stretches.groupBy("conversation").agg(F.sort_array(F.collect_list("part")).alias("parts"))
            .select(F.col("conversation").alias(conversation_col), F.concat(
                _opening(F.get("parts", F.lit(0))["first_role"]),
                _joined(F.col("parts"), "first_role", "last_role"), F.lit(END)).alias("formatted")))


def blocks(formatted: Column) -> Column:
    """The blocks of a formatted text: ``role`` and ``texts``, still escaped."""
    def parts(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        return F.struct(F.substr(head, F.lit(len(START) + 1)).alias("role"),
                        F.split(F.substr(block, F.length(head) + 2), r"<\|im_next\|>", -1)
                        .alias("texts"))

    return F.transform(F.filter(F.split(formatted, r"<\|im_end\|>\n", -1),
                                lambda block: block != ""), parts)


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as they were: an array of ``role`` and ``text``."""
    return F.flatten(F.transform(blocks(formatted), lambda block: F.transform(
        block["texts"], lambda text: F.struct(
            unescape(block["role"]).alias("role"), unescape(text).alias("text")))))


def loss_mask(formatted: Column, loss_role: str = LOSS_ROLE) -> Column:
    """Stretches of a formatted text in order: ``chars`` (code points) and ``loss``.

    Loss falls on the texts of ``loss_role`` as they stand, never on markup.
    """
    def stretch(chars: Column, loss: Column) -> Column:
        return F.struct(chars.cast("int").alias("chars"), loss.alias("loss"))

    def of(block: Column) -> Column:
        texts = F.flatten(F.transform(block["texts"], lambda text, at: F.array(
            stretch(F.when(at > 0, len(NEXT)).otherwise(len(START) + F.length(block["role"]) + 1),
                    F.lit(False)),
            stretch(F.length(text), block["role"] == loss_role))))
        return F.concat(texts, F.array(stretch(F.lit(len(END)), F.lit(False))))

    return F.flatten(F.transform(blocks(formatted), of))


def read_back(conversations: DataFrame, conversation_col: str = "conv_id",
              loss_role: str = LOSS_ROLE) -> DataFrame:
    """Counts and digests of formatted conversations, taken from the formatted text alone.

    ``turns_sha256`` covers role and text of each turn, each followed by a
    newline; ``loss_sha256`` covers the texts under the loss mask, joined.
    """
    turns = read_turns(F.col("formatted"))
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["role"] == loss_role),
                                    lambda t: t["text"]), "")
    every = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (conversations.withColumn("turns", turns).withColumn("loss", loss)
            .select(conversation_col, F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(every, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
