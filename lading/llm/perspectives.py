"""Training views of a dialogue, one for every participant.

In each view one speaker is the assistant, whose words are learned, and all
others are users with their names.  System messages stay system messages.

A view is a series of segments, one row per message: written one after the other
by ``turn``, they are the dialogue in chat markup.  So a dialogue of any length is
never gathered in one row, and each row has its own part of the loss mask.

All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"
NOBODY = "unknown"


def rotate_perspectives(messages: DataFrame) -> DataFrame:
    """Segments of all views of ``messages`` (conv_id, turn, speaker, text).

    ``perspective`` is the speaker who is the assistant, ``role`` and ``name``
    say who speaks, ``segment`` is the message in markup, and its characters from
    ``loss_start`` to before ``loss_end`` bear loss (equal: none).

    A null speaker is called ``unknown``, a null text is empty, and marks of the
    markup inside a text lose their bar.  Control characters, ``<``, ``>`` and ``|`` in
    a written name become spaces, so that no name can open a turn.  Messages without conv_id belong to no
    dialogue and are left out.  Repeated messages and turns are kept; null turns
    come first, equal ones go by perspective, role, name and segment.  A dialogue of system messages alone has no view.
    """
    said = messages.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("speaker", F.lit(NOBODY)).alias("speaker"),
        F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>").alias("text"))
    speakers = said.where(F.col("speaker") != SYSTEM).select("conv_id", F.col("speaker").alias("perspective")).distinct()
    own = F.col("speaker") == F.col("perspective")
    role = F.when(own, "assistant").when(F.col("speaker") == SYSTEM, SYSTEM).otherwise("user")
    name = F.when(role == "user", F.col("speaker"))
    written = F.regexp_replace(name, r"[\p{Cc}\x{2028}\x{2029}<>|]+", " ")
    head = F.concat(F.lit("<|im_start|>"), role, F.coalesce(F.concat(F.lit(" name="), written), F.lit("")), F.lit("\n"))
    body = F.concat(F.col("text"), F.lit("<|im_end|>"))
    return said.join(speakers, "conv_id").select(
        "conv_id", "perspective", "turn", role.alias("role"), name.alias("name"),
        F.concat(head, body, F.lit("\n")).alias("segment"), F.length(head).alias("loss_start"),
        (F.length(head) + F.when(own, F.length(body)).otherwise(0)).alias("loss_end"))
