r"""Training examples from conversations, one for every assistant turn.

Each assistant turn becomes an example of its own: all turns before it as
context, then the reply, and only the reply's text is trained on.

Turns are written as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  A marker
inside a role or text cannot be mistaken for one of the template's: every
``<|`` in it gets a backslash, ``<\|``, and every ``<\|`` one more, so taking
one away restores the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def training_examples(turns: DataFrame) -> DataFrame:
    """One row per assistant turn of ``turns`` (conv_id, turn, role, text), in the order of ``turn``.

    Returns conv_id, target (place of the reply among the turns, from 1),
    text, loss_start and loss_end (code points of ``text``, from 0, end
    exclusive).  Turns after the last reply, or a conversation without one,
    make a last row whose loss span is empty, so the rows of a conversation
    hold all of it; filter on ``loss_end > loss_start`` to leave them out.

    A NULL text or role counts as empty.  Turns with the same number are
    ordered by role and text, those without a number come first, and repeated
    turns all stay.  Other columns are ignored.  A conversation is put
    together in one task, as each of its examples holds all earlier turns.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = talks.select("conv_id", F.transform("turns", lambda t: F.struct(
        (t["role"] == "assistant").alias("reply"),
        F.concat(F.lit(START), escape(t["role"]), F.lit(SEPARATOR)).alias("head"),
        escape(t["text"]).alias("body"))).alias("turns"))
    places = F.sequence(F.lit(1), F.size("turns"))
    targets = F.filter(places, lambda i: F.element_at("turns", i)["reply"] | (i == F.size("turns")))
    each = written.select("conv_id", "turns", F.explode(targets).alias("target"))
    last = F.element_at("turns", F.col("target"))
    context = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("target") - 1),
                                       lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    parts = each.select("conv_id", "target", F.concat(context, last["head"]).alias("before"),
                        last["body"].alias("body"), last["reply"].alias("reply"))
    start = F.length("before")
    return parts.select("conv_id", "target", F.concat("before", "body", F.lit(END)).alias("text"),
                        start.alias("loss_start"),
                        (start + F.when(F.col("reply"), F.length("body")).otherwise(0)).alias("loss_end"))


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, what its training examples say once the template is undone.

    ``turns_sha256`` digests role, newline, text, newline of every turn, and
    ``loss_sha256`` all trained text in order: digests of the source rows must
    agree, or the template lost or changed something.
    """
    trained = F.struct("target", unescape(F.expr("substring(text, loss_start + 1, loss_end - loss_start)")).alias("t"))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "target").alias("talk"), F.sum(F.length("text")).cast("long").alias("formatted_chars"),
        F.array_join(F.transform(F.sort_array(F.collect_list(trained)), lambda x: x["t"]), "").alias("loss"))
    pieces = F.split("talk", r"<\|im_end\|>")
    turns = whole.withColumn("pieces", F.slice(pieces, F.lit(1), F.size(pieces) - 1))
    said = F.transform("pieces", lambda p: F.concat(
        unescape(F.substring_index(F.substr(p, F.lit(len(START) + 1)), SEPARATOR, 1)),
        F.lit("\n"), unescape(F.substring_index(p, SEPARATOR, -1)), F.lit("\n")))
    return turns.select("conv_id", F.size("pieces").cast("long").alias("n_turns"),
                        F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"),
                        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
