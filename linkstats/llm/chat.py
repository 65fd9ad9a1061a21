"""Multi-party dialogues rendered once from the view of every participant.

For each participant of a conversation, that speaker's messages become the assistant's and
everybody else's those of named users; system messages stay what they are. A mask marks the
assistant's words, which are the ones to learn from. Long conversations are rendered in
parts of consecutive turns, so no task ever holds a whole one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.tables import read_corpus

#: Turns in one rendered part.
PART_TURNS = 256
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: The markers that divide messages. Inside a message their first bar is escaped with a backslash.
MARKER, ESCAPED = r"<\|(im_start|im_end)\|>", r"<\\|$1|>"


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row per conversation, participant and part: conv_id, perspective, part, n_turns,
    text and mask, the [start, end) character ranges of the assistant's words in ``text``.

    Parts in order of ``part`` make up the whole dialogue. A participant is a distinct role
    other than system; a null role is the participant "unknown", a null text an empty message.
    Turns without a number come last, in parts of their own by text hash. Repeated rows are one message;
    messages that share a turn number follow each other by speaker and text. A conversation of
    system messages only has no participants and no rows. Markers in a message are escaped, so
    it cannot pose as a turn of its own. Other columns are left out.
    """
    number = F.col("turn").cast("long")
    said = turns.select(
        "conv_id", number.alias("turn"), F.coalesce("role", F.lit("unknown")).alias("speaker"),
        F.regexp_replace(F.coalesce("text", F.lit("")), MARKER, ESCAPED).alias("said"),
        # Rows without a number can't be told apart by it: their texts spread them over parts.
        F.coalesce(F.floor(number / part_turns), F.lit(1 << 40) + F.pmod(F.xxhash64("text"), F.lit(64))).alias("part"))
    people = (said.where("speaker <> 'system'").select(F.col("conv_id").alias("_conv"), F.col("speaker").alias("perspective"))
              .distinct())
    # Messages are gathered once per part, before they are repeated for every participant.
    parts = (said.groupBy("conv_id", "part")
             .agg(F.array_sort(F.collect_set(F.struct(F.coalesce("turn", F.lit(1 << 60)).alias("turn"), "speaker", "said")))
                  .alias("messages")))
    seen = parts.join(people, F.col("conv_id").eqNullSafe(F.col("_conv")))

    def head(m):
        name = F.regexp_replace(m["speaker"], r"[\s<>|]", "_")
        return (F.when(m["speaker"] == F.col("perspective"), F.lit(f"{OPEN}assistant\n"))
                .when(m["speaker"] == "system", F.lit(f"{OPEN}system\n"))
                .otherwise(F.concat(F.lit(f"{OPEN}user name="), name, F.lit("\n"))))

    rendered = seen.withColumn("messages", F.transform("messages", lambda m: F.struct(
        head(m).alias("head"), m["said"].alias("said"), (m["speaker"] == F.col("perspective")).alias("own"))))
    ranges = F.array().cast("array<struct<start:int,end:int>>")
    begin = F.struct(F.lit(0).alias("at"), ranges.alias("mask"))

    def add(state, m):
        start = state["at"] + F.length(m["head"])
        end = start + F.length(m["said"])
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(CLOSE)).alias("at"),
                        F.when(m["own"], F.concat(state["mask"], own)).otherwise(state["mask"]).alias("mask"))

    return rendered.select(
        "conv_id", "perspective", "part", F.size("messages").alias("n_turns"),
        F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["said"], F.lit(CLOSE))), "").alias("text"),
        F.aggregate("messages", begin, add, lambda s: s["mask"]).alias("mask"))


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as chat training text, once per participant."""
    return rotate_perspectives(read_corpus(spark, tables_dir, "conversations"))
