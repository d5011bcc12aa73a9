r"""Conversations as training examples: one for each assistant turn.

An example is the conversation up to and including one assistant turn. Only
that turn's text is trained on; everything before it is context. Turns after
the last assistant turn, or those of a conversation without one, come in one
more example with nothing to train on, so no turn is lost.

A turn is written as ``[role]text</s>``. In roles and texts a backslash is put
before ``\``, ``[``, ``]`` and ``<``, so what a text says can't end a turn or
begin one, and removing the backslashes gives the text back.

Turns are in order of ``turn``, then role and text. Null roles and texts are
empty ones; a null turn comes first. Repeated rows are repeated turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</s>"

_TURN = r"(?s)\[([^\\\]]*+(?:\\.[^\\\]]*+)*+)\]([^\\<]*+(?:\\.[^\\<]*+)*+)</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\\[\]<])", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\\[\]<])", "$1")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Examples of each conversation: conv_id, example (from 0), text, and where in it (in code points) the trained part is."""
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    head = F.concat(F.lit("["), escape(F.col("role")), F.lit("]"))
    written = (rows.withColumn("written", F.concat(head, escape(F.col("text")), F.lit(END)))
               .withColumn("length", F.char_length("written").cast("long"))
               .withColumn("end", F.sum("length").over(by_turn))
               .withColumn("begin", F.when(F.col("role") == "assistant", F.col("end") - F.col("length") + F.char_length(head))))
    whole = written.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("end", "written"))).alias("turns"),
        F.array_sort(F.collect_list(F.when(F.col("begin").isNotNull(), F.struct("end", "begin")))).alias("replies"),
        F.max("end").alias("length"))
    rest = F.expr("IF(size(replies) > 0 AND element_at(replies, -1).end = length, replies, "
                  "concat(replies, array(named_struct('end', length, 'begin', CAST(NULL AS BIGINT)))))")
    examples = whole.select("conv_id", F.expr("array_join(transform(turns, t -> t.written), '')").alias("text"), F.posexplode(rest).alias("example", "at"))
    return examples.select(
        "conv_id", "example", F.expr("substring(text, 1, CAST(at.end AS INT))").alias("text"),
        F.coalesce("at.begin", "at.end").alias("loss_start"),
        F.when(F.col("at.begin").isNull(), F.col("at.end")).otherwise(F.col("at.end") - len(END)).alias("loss_end"))


def read_examples(examples: DataFrame) -> DataFrame:
    """conv_id, turns (role and text of each) and replies (all trained texts in order), read back from formatted examples; and their size."""
    trained = unescape(F.expr("substring(text, CAST(loss_start AS INT) + 1, CAST(loss_end - loss_start AS INT))"))
    return (examples.groupBy("conv_id").agg(
                F.max_by("text", "example").alias("longest"),
                F.array_sort(F.collect_list(F.struct("example", trained.alias("text")))).alias("trained"),
                F.sum(F.char_length("text")).alias("formatted_chars"))
            .withColumn("found", F.regexp_extract_all("longest", F.lit(_TURN), F.lit(0)))
            .select("conv_id",
                    F.transform("found", lambda t: F.struct(
                        unescape(F.regexp_extract(t, _TURN, 1)).alias("role"), unescape(F.regexp_extract(t, _TURN, 2)).alias("text"))).alias("turns"),
                    F.expr("transform(trained, x -> x.text)").alias("replies"), "formatted_chars"))


def summarize_examples(examples: DataFrame) -> DataFrame:
    """conv_id, n_turns, and digests of the turns and of the trained text, all read back from the examples."""
    loss = F.array_join("replies", "")
    return read_examples(examples).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.expr("array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), '')"), 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
