"""Training text of conversations, rebuilt from their event logs.

A log holds one row per event: ``conv_id``, ``sequence`` (order within the
conversation), ``message`` (the message it belongs to), ``kind``, ``role`` and
``text``.  Kind ``delta`` appends its text to the message; ``edit`` and
``regenerate`` replace all text so far, and so does any other kind, such as
``message`` or NULL.  Everything here is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEAD, COLON, END = "### ", ": ", "</turn>\n"


def message_events(turns: DataFrame) -> DataFrame:
    """Finished turns (``conv_id``, ``turn``, ``role``, ``text``) as events.

    Every row is a message of its own, repeated rows too.  Rows are ordered by
    turn, role and text, NULL first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (turns.select("conv_id", "turn", "role", "text").withColumn("sequence", F.row_number().over(order).cast("long"))
            .select("conv_id", "sequence", F.col("sequence").alias("message"), F.lit("message").alias("kind"), "role", "text"))


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages: ``conv_id``, ``position`` (first event), ``role``, ``text``.

    The text starts at the last event that is no delta.  The role is the first
    one given; NULL roles and texts count as empty.
    """
    log = F.sort_array(F.collect_list(F.struct("sequence", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))))
    starts = F.max(F.when(~F.col("kind").eqNullSafe("delta"), F.col("sequence")))
    folded = events.groupBy("conv_id", "message").agg(log.alias("log"), starts.alias("start"))
    live = F.filter("log", lambda x: F.col("start").isNull() | (x.sequence >= F.col("start")))
    roles = F.filter(F.transform("log", lambda x: x.role), lambda x: x.isNotNull())
    return folded.select("conv_id", F.col("log")[0].sequence.alias("position"),
                         F.coalesce(F.get(roles, F.lit(0)), F.lit("")).alias("role"),
                         F.array_join(F.transform(live, lambda x: x.text), "").alias("text"))


def escape(text: Column, more: str = "") -> Column:
    """Put a backslash into everything that could read as template text."""
    return F.regexp_replace(text, rf"([\\#{more}]|(?<=<)/)", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss``.

    A message reads ``### role: text</turn>`` and a line feed.  ``loss`` lists
    the spans (``start``, ``length`` in code points) of the escaped texts of
    role ``learn``; template text is never part of it.
    """
    order = Window.partitionBy("conv_id").orderBy("position")
    head = F.concat(F.lit(HEAD), escape(F.col("role"), ":"), F.lit(COLON))
    pieces = (messages.withColumn("head", head).withColumn("body", escape(F.col("text")))
              .withColumn("size", F.length("head") + F.length("body") + F.lit(len(END)))
              .withColumn("start", F.sum("size").over(order) - F.col("size") + F.length("head")))
    whole = F.sort_array(F.collect_list(F.struct("position", F.concat("head", "body", F.lit(END)).alias("piece"), "role",
                                                 F.struct("start", F.length("body").cast("long").alias("length")).alias("span"))))
    learnt = F.filter("all", lambda x: x.role == learn)
    return (pieces.groupBy("conv_id").agg(whole.alias("all"))
            .select("conv_id", F.array_join(F.transform("all", lambda x: x.piece), "").alias("formatted"),
                    F.transform(learnt, lambda x: x.span).alias("loss")))


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation: an array of ``role`` and ``text``."""
    parts = F.filter(F.split(formatted, END), lambda x: x != "")
    pattern = rf"(?s)\A{HEAD}((?:[^\\:]|\\.)*+){COLON}(.*)\z"
    return F.transform(parts, lambda x: F.struct(unescape(F.regexp_extract(x, pattern, 1)).alias("role"),
                                                 unescape(F.regexp_extract(x, pattern, 2)).alias("text")))


def masked_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between spans."""
    spans = F.transform(loss, lambda x: unescape(F.substring(formatted, (x.start + 1).cast("int"), x.length.cast("int"))))
    return F.array_join(spans, "")


def format_summary(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what their training text holds.

    Read back from the rendered text: ``n_turns``, ``turns_sha256`` (role, line
    feed, text, line feed per turn), ``loss_chars`` and ``loss_sha256`` (text
    under the mask) and ``formatted_chars``.  Also returns the text and mask.
    """
    found = (render(fold_events(message_events(turns)))
             .withColumn("turns", parse(F.col("formatted"))).withColumn("learnt", masked_text(F.col("formatted"), F.col("loss"))))
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x.role, F.lit("\n"), x.text, F.lit("\n"))), "")
    return found.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"), "formatted", "loss")
