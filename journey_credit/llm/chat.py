"""Chat formatting: root-to-leaf branches of reply trees as training conversations with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journey_credit.llm.text import text_or_empty
from journey_credit.session import materialize

# Control strings all begin with <|.  A text gets one backslash more inside
# every "<", backslashes, "|", so it can't hold a control string, and taking
# one away again restores it exactly.
TURN_END = "<|/turn|>\n"
ESCAPE = (r"<(\\*)\|", r"<$1\\|")
UNESCAPE = (r"<\\(\\*)\|", r"<$1|")


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, *ESCAPE)


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, *UNESCAPE)


def turn_start(role: Column) -> Column:
    """``<|role|>`` and a line break; URL encoding keeps any role apart from control characters."""
    return F.concat(F.lit("<|"), F.url_encode(role), F.lit("|>\n"))


def branches(messages: DataFrame) -> DataFrame:
    """Every root-to-leaf path of the reply trees, one row per message on it.

    ``messages``: ``tree_id``, ``message_id`` (unique in its tree) and
    ``parent_id`` (null for a root).  Returns ``tree_id``, ``leaf_id``,
    ``message_id`` and ``height`` (0 at the leaf).

    Each round joins the paths found so far with links that span twice as many
    replies as before, so a thread of n messages takes log2(n) rounds.  A
    message whose parent is missing begins its own path.  Messages on a
    cycle have no leaf below them and are on no path unless one branches off,
    which then ends where the cycle would repeat.
    """
    nodes = messages.select("tree_id", "message_id", "parent_id")
    known = nodes.select("tree_id", F.col("message_id").alias("parent_id"))
    links = materialize(
        nodes.join(known, ["tree_id", "parent_id"], "left_semi").select(
            "tree_id", "message_id", F.col("parent_id").alias("above")
        ),
        "chat-links",
    )
    parents = links.select("tree_id", F.col("above").alias("message_id"))
    paths = nodes.join(parents, ["tree_id", "message_id"], "left_anti").select(
        "tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("height")
    )
    limit, span = messages.count(), 1
    while span <= limit and not links.isEmpty():
        higher = paths.join(links, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("above").alias("message_id"), (F.col("height") + span).alias("height")
        )
        paths = materialize(paths.unionByName(higher), "chat-paths")
        upper = links.select("tree_id", F.col("message_id").alias("above"), F.col("above").alias("top"))
        links = materialize(
            links.join(upper, ["tree_id", "above"]).select("tree_id", "message_id", F.col("top").alias("above")),
            "chat-links",
        )
        span *= 2
    once = paths.groupBy("tree_id", "leaf_id", "message_id").agg(F.min("height").alias("height"))
    return once


def format_conversations(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` branches of every reply tree by mean score, each formatted as one conversation.

    ``messages``: ``tree_id``, ``message_id``, ``parent_id``, ``role``,
    ``text``, ``score``.  Returns ``tree_id``, ``leaf_id``, ``score``,
    ``formatted`` and ``loss_spans``: where the assistant's texts lie in
    ``formatted``, as arrays of ``start`` (from 0) and ``length`` in code points.

    Null roles and texts count as empty, null scores as 0; equal branches rank
    by leaf id.  Repeated messages must be removed or renumbered first.  An
    empty table gives no rows.
    """
    content = messages.select(
        "tree_id",
        "message_id",
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
    )
    paths = materialize(branches(messages), "chat-branches")
    ranked = (
        paths.join(content.select("tree_id", "message_id", "score"), ["tree_id", "message_id"])
        .groupBy("tree_id", "leaf_id")
        .agg(F.avg("score").alias("score"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id")))
        .where(F.col("rank") <= best)
        .drop("rank")
    )
    head, body = turn_start(F.col("role")), escaped(F.col("text"))
    turn = F.struct(
        (-F.col("height")).alias("order"),
        F.concat(head, body, F.lit(TURN_END)).alias("turn"),
        F.length(head).alias("before"),
        F.when(F.col("role") == "assistant", F.length(body)).alias("loss"),
    )
    turns = (
        paths.join(content.drop("score"), ["tree_id", "message_id"])
        .join(ranked, ["tree_id", "leaf_id"])
        .groupBy("tree_id", "leaf_id", "score")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    )
    nowhere = F.struct(F.lit(0).alias("end"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans"))
    spans = F.aggregate(
        "turns",
        nowhere,
        lambda done, t: F.struct(
            (done["end"] + F.length(t["turn"])).alias("end"),
            F.when(
                t["loss"].isNotNull(),
                F.concat(
                    done["spans"],
                    F.array(F.struct((done["end"] + t["before"]).alias("start"), t["loss"].alias("length"))),
                ),
            )
            .otherwise(done["spans"])
            .alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return turns.select(
        "tree_id",
        "leaf_id",
        "score",
        F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
        spans.alias("loss_spans"),
    )


def parsed_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of every turn, read back from a formatted conversation."""
    pieces = F.split(formatted, r"<\|/turn\|>\n")
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda piece: F.struct(
            F.url_decode(F.regexp_extract(piece, r"\A<\|([^|]*)\|>\n", 1)).alias("role"),
            unescaped(F.regexp_replace(piece, r"\A<\|[^|]*\|>\n", "")).alias("text"),
        ),
    )


def loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts that training learns to produce, cut out by ``loss_spans`` and unescaped."""
    return F.transform(loss_spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"])))


def threads(turns: DataFrame) -> DataFrame:
    """Linear conversations (``conv_id``, ``turn``, ``role``, ``text``) as reply trees of one branch.

    Each row replies to the one before it.  Rows order by turn (null first);
    rows of one turn by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select(
        F.col("conv_id").alias("tree_id"),
        F.row_number().over(order).alias("message_id"),
        F.nullif(F.row_number().over(order) - 1, F.lit(0)).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format linear conversations and describe each one by what can be read back from the result."""
    threaded = materialize(threads(turns), "chat-threads")
    read = format_conversations(threaded).select(
        F.col("tree_id").alias("conv_id"),
        "formatted",
        parsed_turns(F.col("formatted")).alias("turns"),
        F.array_join(loss_texts(F.col("formatted"), F.col("loss_spans")), "").alias("loss"),
    )
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
