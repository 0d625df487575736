"""Turn dialogues into training examples, one for each speaker's perspective."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_SPANS = "array<struct<start:bigint,end:bigint>>"


def rotate_perspectives(turns: DataFrame, narrators: tuple[str, ...] = ("system",), part_turns: int = 4096) -> DataFrame:
    """Render ``turns(conv_id, turn, role, text)`` once for every participant of each dialogue.

    Returns ``conv_id, speaker, part, n_turns, text, learnt``. In ``text`` that
    speaker is the assistant, other participants are users with their role as
    name, and ``narrators`` keep their own role and get no perspective.
    ``learnt`` lists the character spans that count for training: what the speaker says,
    with the end mark. A dialogue is one row for each speaker. Only from turn number ``part_turns`` on
    do further rows follow, each with a higher ``part``, so that no row grows without bound; they start with
    the first narrator's turn again, which ``n_turns`` includes.

    A null role is the participant ``unknown``; a null text is empty; turns without a
    number form part -1. Turns of equal number follow by role, then text. Repeated
    rows stay. Marks inside a text are split by a space, so that no text can
    forge a turn. An empty table gives an empty result.
    """
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1)).alias("part")
    safe = F.replace(F.coalesce("text", F.lit("")), F.lit("<|im_"), F.lit("<| im_"))
    rows = turns.select("conv_id", part, "turn", F.coalesce("role", F.lit("unknown")).alias("role"), safe.alias("text"))
    narrates = F.col("role").isin(*narrators)
    cast = rows.groupBy(F.col("conv_id").alias("conv")).agg(
        F.collect_set(F.when(~narrates, F.col("role"))).alias("speakers"),
        F.min(F.when(narrates & (F.col("part") >= 0), F.struct("turn", "part", "role", "text"))).alias("opening"))
    seen = (rows.join(cast.select("conv", F.explode("speakers").alias("speaker"), "opening"), F.col("conv_id").eqNullSafe(F.col("conv")))
            .withColumn("opening", F.when(F.col("part") > F.col("opening.part"), F.col("opening"))))
    speaks = F.col("role") == F.col("speaker")
    head = (F.when(speaks, "assistant").when(narrates, F.col("role"))
            .otherwise(F.concat(F.lit("user name="), F.regexp_replace("role", r"\s+", "_"))))
    turn = F.struct("turn", "role", F.concat(F.lit(START), head, F.lit("\n")).alias("head"),
                    F.concat("text", F.lit(END)).alias("body"), speaks.alias("learn"))
    grouped = seen.groupBy("conv_id", "speaker", "part").agg(F.sort_array(F.collect_list(turn)).alias("turns"), F.min("opening").alias("opening"))
    again = F.struct(F.col("opening.turn").alias("turn"), F.col("opening.role").alias("role"),
                     F.concat(F.lit(START), "opening.role", F.lit("\n")).alias("head"),
                     F.concat("opening.text", F.lit(END)).alias("body"), F.lit(False).alias("learn"))
    turns_again = F.when(F.col("opening").isNotNull(), F.concat(F.array(again), "turns")).otherwise(F.col("turns"))
    grouped = grouped.withColumn("turns", turns_again)
    # Each turn is head, body and a line end; spans count characters from the start of the text.
    spans = F.expr(f"""aggregate(turns, named_struct('at', 0L, 'spans', CAST(array() AS {_SPANS})), (done, t) -> named_struct(
        'at', done.at + length(t.head) + length(t.body) + 1,
        'spans', IF(t.learn, concat(done.spans, array(named_struct('start', done.at + length(t.head),
                                                                    'end', done.at + length(t.head) + length(t.body)))), done.spans)),
        done -> done.spans)""")
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit("\n"))), "")
    return grouped.select("conv_id", "speaker", F.col("part").cast("long").alias("part"), F.size("turns").alias("n_turns"),
                          text.alias("text"), spans.alias("learnt"))
