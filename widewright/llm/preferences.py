"""Format preference data: one shared prompt and two masked completions, with Spark SQL functions only.

A chosen and a rejected conversation share their first turns.  The longest
common prefix of turns is rendered once as the prompt; the rest of either
conversation becomes a completion, a list of text segments that say whether
they count for the loss.  Only what an assistant says counts.

A conversation is one training example, so it is held in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _turns(turns: DataFrame, key: str, name: str) -> DataFrame:
    """One row per conversation with its turns in order; repeated rows count once."""
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.array_sort(F.collect_set(turn))
    return turns.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(name)
    )


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), turn["role"], F.lit("\n"))


_TAIL = "<|im_end|>\n"


def _completion(turns: Column, shared: Column) -> Column:
    """Segments of the turns after the shared ones: the frame of a turn never counts, an assistant's words and end do."""
    rest = F.slice(turns, shared + 1, F.greatest(F.size(turns) - shared, F.lit(0)))

    def segment(words: Column, counts: Column) -> Column:
        return F.struct(words.alias("text"), counts.alias("counts"))

    return F.flatten(F.transform(rest, lambda t: F.array(
        segment(_head(t), F.lit(False)),
        segment(F.concat(t["text"], F.lit(_TAIL)), t["role"] == "assistant"),
    )))


def preference_pairs(chosen: DataFrame, rejected: DataFrame, key: str = "conv_id") -> DataFrame:
    """Pair the conversations of two turn tables (``key, turn, role, text``) that have the same key.

    Returns ``key, n_shared, prompt, chosen, rejected``.  Turns are ordered by
    number; repeated rows count once, turns with one number follow by role and
    text, and a NULL role or text is empty.  Conversations on one side only
    have no pair and are left out, as are those that don't differ.
    """
    both = _turns(chosen, key, "a").join(_turns(rejected, key, "b"), "key")
    same = F.zip_with("a", "b", lambda x, y: F.coalesce(x == y, F.lit(False)))
    shared = F.array_position(same, F.lit(False)).cast("int") - 1
    prompt = F.array_join(F.transform(F.slice("a", F.lit(1), F.col("n_shared")), lambda t: F.concat(_head(t), t["text"], F.lit(_TAIL))), "")
    return both.withColumn("n_shared", shared).where("n_shared >= 0").select(
        F.col("key").alias(key), "n_shared", prompt.alias("prompt"),
        _completion(F.col("a"), F.col("n_shared")).alias("chosen"),
        _completion(F.col("b"), F.col("n_shared")).alias("rejected"),
    )
