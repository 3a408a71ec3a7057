"""Chat examples from conversations of several speakers, one for each speaker's point of view.

Every participant is the assistant once: their turns become the assistant's, with the loss on
them, and all others speak as named users. System turns stay what they are and take no part.

The result has one row per turn and point of view. A conversation of any length therefore never
has to fit in one row or task; joined in the order of ``turn``, its ``rendered`` parts are the
example's text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.texts import read_table, written

SYSTEM = "system"
UNNAMED = "unknown"
START, END = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(
    turns: DataFrame, conversation: str = "conv_id", order: str = "turn", speaker: str = "role", text: str = "text"
) -> DataFrame:
    """Render every turn from the point of view of each participant of its conversation.

    Columns: ``conversation``, ``order``, ``perspective`` (who is the assistant), ``role``, ``name`` (of
    a user; null otherwise), ``rendered``, ``loss`` (whether the model learns this turn), and
    ``loss_start`` and ``loss_end``, the code points of ``rendered`` that the loss covers.

    A null text is empty; a null speaker is called ``unknown``. Marks of turns inside a text or a
    speaker's name are broken up so that it cannot end its turn, and white space in names becomes one blank. Turns without a conversation form one of their own each, seen by
    their speaker. Repeated turns stay repeated. A conversation of system turns only has no
    participants and gives no rows.
    """
    def unmarked(said: F.Column) -> F.Column:
        return F.regexp_replace(said, r"<\|(im_start|im_end)\|>", "<| $1 |>")

    # A name stands in the first line of a turn, which white space of other kinds than blanks could end.
    named = F.trim(F.regexp_replace(F.col(speaker), r"[\s\p{Z}\p{Cc}]+", " "))
    turns = turns.select(
        F.col(conversation).alias("conversation"),
        F.col(order).alias("order"),
        unmarked(F.coalesce(F.nullif(named, F.lit("")), F.lit(UNNAMED))).alias("speaker"),
        unmarked(F.coalesce(F.col(text), F.lit(""))).alias("said"),
    )
    is_system = F.lower("speaker") == SYSTEM
    # Written first, so that the join below sees two plain inputs and can split a conversation that holds many turns.
    participants = written(
        turns.where(~is_system & F.col("conversation").isNotNull())
        .select("conversation", F.col("speaker").alias("perspective"))
        .distinct(),
        "participants",
    )
    seen = turns.join(participants, "conversation").unionByName(
        turns.where(F.col("conversation").isNull() & ~is_system).withColumn("perspective", F.col("speaker"))
    )
    loss = ~is_system & (F.col("speaker") == F.col("perspective"))
    role = F.when(is_system, SYSTEM).when(loss, "assistant").otherwise("user")
    name = F.when(~is_system & ~loss, F.col("speaker"))
    head = F.concat(F.lit(START), role, F.coalesce(F.concat(F.lit(" name="), name), F.lit("")), F.lit("\n"))
    return seen.select(
        F.col("conversation").alias(conversation),
        F.col("order").alias(order),
        "perspective",
        role.alias("role"),
        name.alias("name"),
        F.concat(head, "said", F.lit(f"{END}\n")).alias("rendered"),
        loss.alias("loss"),
        F.when(loss, F.length(head)).alias("loss_start"),
        # The end mark is learned, too: it tells the model to stop.
        F.when(loss, F.length(head) + F.length("said") + len(END)).alias("loss_end"),
    )


def run_format_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as chat examples, one for each of its participants."""
    return rotate_perspectives(read_table(spark, root, "conversations"))
