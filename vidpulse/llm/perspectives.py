"""Multi-party dialogues rendered once from each participant's side.

For every participant the dialogue is told with that speaker as the assistant and
all others as users with their names.  Each turn is one row, so a dialogue of any
length is spread over tasks.  ``rendered`` is the turn as a chat message in JSON, so
that no text can pass for a turn of its own; ordered by turn, the rows are the
dialogue.  ``trained`` masks the assistant's turns, the only ones a model should
learn to produce.

Turns of the role ``system`` are instructions and nobody's side: every participant
sees them as they are, and a dialogue of nothing else has no sides and gives no rows.
A null role is a speaker without a name, and a null text is empty.  Repeated turns
are kept as they are, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.tables import read_table, staged

INSTRUCTIONS = "system"


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) as conv_id, perspective, turn, rendered and trained."""
    said = turns.select("conv_id", "turn", F.col("role").alias("speaker"), F.coalesce("text", F.lit("")).alias("text"))
    is_instruction = F.col("speaker").eqNullSafe(INSTRUCTIONS)
    speakers = staged(said.where(~is_instruction).select("conv_id", F.col("speaker").alias("perspective")).distinct(), "speakers")
    own = F.col("speaker").eqNullSafe(F.col("perspective"))
    role = F.when(is_instruction, INSTRUCTIONS).when(own, "assistant").otherwise("user")
    name = F.when(role == "user", F.col("speaker"))
    message = F.to_json(F.struct(role.alias("role"), name.alias("name"), F.col("text").alias("content")))
    sides = said.alias("s").join(speakers.alias("p"), F.col("s.conv_id").eqNullSafe(F.col("p.conv_id")))
    return sides.select("s.conv_id", "perspective", "turn", message.alias("rendered"), own.alias("trained"))


def conversation_perspectives(spark: SparkSession, base_dir: str) -> DataFrame:
    """All conversations from the side of each of their participants."""
    return rotate_perspectives(read_table(spark, base_dir, "conversations", "conv_id", "turn", "role", "text"))
