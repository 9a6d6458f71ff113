"""Training conversations from trees of replies.

Every leaf of a reply tree ends one conversation. Self-joins that double the
distance to an ancestor each time give every message its depth and the score
of its path, and then list the messages of the chosen paths, so deep trees
need few joins. Each path becomes one text in which marks close off the turns;
where a message itself holds a mark, a backslash inside it keeps the two apart
and can be taken out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitmart.session import shared_dir

ROLE_START, ROLE_END, TURN_END = "[INST]", "[/INST]", "</s>"
#: The rest of a mark after its bracket.
MARK = r"/?(?:INST\]|s>)"


def escape(text: Column) -> Column:
    """Put a backslash behind the bracket of every mark, also where there are some already."""
    return F.regexp_replace(text, rf"([<\[])(\\*{MARK})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*{MARK})", "$1$2")


def branches(messages: DataFrame, best: int | None = None) -> DataFrame:
    """The messages of each root-to-leaf path: ``tree_id``, ``leaf_id``, ``branch`` (1 is the best), ``message_id``, ``depth``.

    Takes ``tree_id``, ``message_id`` (unique in its tree), ``parent_id`` and
    ``score``. Paths are ranked by their mean score, then by leaf; null scores
    count as 0, and ``best`` keeps that many per tree. A message whose parent
    is null or missing starts a tree of its own; messages that answer each
    other in a circle have no leaf and are left out. A null ``tree_id`` is an
    id like others.
    """
    shared_dir(messages.sparkSession)  # names the folder for checkpoints
    # Null equals null inside a struct, so joins keep the messages without a tree id.
    nodes = messages.select(F.struct("tree_id").alias("tree_id"), "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = nodes.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    up = (
        nodes.join(known, ["tree_id", "parent_id"], "left")
        .select("tree_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("up"), F.lit(1).alias("depth"), "score")
        .checkpoint()
    )
    # steps[k] leads 2**k messages up, where there are that many.
    steps, most = [up], up.count()
    while up.filter("up is not null").limit(1).count() and 1 << len(steps) <= 2 * most:
        above = up.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), F.col("score").alias("add"))
        # Messages that have reached their root are through; only the others are joined.
        higher = up.filter("up is not null").join(above, ["tree_id", "up"]).select(
            "tree_id",
            "message_id",
            F.col("next").alias("up"),
            (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("score") + F.col("add")).alias("score"),
        )
        up = up.filter("up is null").union(higher).checkpoint()
        steps.append(up)
    parents = steps[0].filter("up is not null").select("tree_id", F.col("up").alias("message_id"))
    leaves = up.filter("up is null").join(parents, ["tree_id", "message_id"], "left_anti")
    order = Window.partitionBy("tree_id").orderBy((F.col("score") / F.col("depth")).desc(), "message_id")
    paths = leaves.select(
        "tree_id", F.col("message_id").alias("leaf_id"), F.row_number().over(order).alias("branch"), "message_id", "depth"
    )
    if best is not None:
        paths = paths.filter(F.col("branch") <= best)
    for k in range(len(steps) - 2, -1, -1):
        step = steps[k].filter("up is not null").select("tree_id", "message_id", "up")
        higher = paths.join(step, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", "branch", F.col("up").alias("message_id"), (F.col("depth") - (1 << k)).alias("depth")
        )
        # Both sides read the paths so far; the checkpoint keeps the plan from doubling.
        paths = paths.union(higher).checkpoint()
    return paths.withColumn("tree_id", F.col("tree_id.tree_id"))


def format_conversations(messages: DataFrame, best: int | None = None, trained_role: str = "assistant") -> DataFrame:
    """One row for each chosen path: ``tree_id``, ``leaf_id``, ``branch``, ``formatted`` and ``loss_mask``.

    Takes the columns of :func:`branches` and ``role`` and ``text``, where null
    is the empty string. ``loss_mask`` has an entry for each turn: after
    ``skip`` characters of it, ``take`` characters count in training, which are
    the text of ``trained_role``. Offsets start anew in each turn, so a slice
    costs no more than its turn.
    """
    role, text = (escape(F.coalesce(name, F.lit(""))) for name in ("role", "text"))
    head = F.concat(F.lit(ROLE_START), role, F.lit(ROLE_END))
    trained = F.col("role") == trained_role
    turns = messages.select(
        F.struct("tree_id").alias("tree_id"),
        "message_id",
        F.concat(head, text, F.lit(TURN_END)).alias("turn"),
        F.struct(F.length(head).alias("skip"), F.when(trained, F.length(text)).otherwise(0).alias("take")).alias("mask"),
    )
    grouped = (
        branches(messages, best)
        .withColumn("tree_id", F.struct("tree_id"))
        .join(turns, ["tree_id", "message_id"])
        .groupBy("tree_id", "leaf_id", "branch")
        .agg(F.array_sort(F.collect_list(F.struct("depth", "turn", "mask"))).alias("turns"))
    )
    return grouped.select(
        "tree_id.tree_id", "leaf_id", "branch", F.array_join("turns.turn", "").alias("formatted"), F.col("turns.mask").alias("loss_mask")
    )


def turns_of(formatted: Column) -> Column:
    """The turns of a formatted text, each with its marks."""
    return F.transform(F.filter(F.split(formatted, TURN_END), lambda turn: turn != ""), lambda turn: F.concat(turn, F.lit(TURN_END)))


def role_and_text(turn: Column) -> tuple[Column, Column]:
    """What a turn was made from."""
    parts = F.split(turn, r"\[/INST\]", 2)
    text = F.substring(parts[1], F.lit(1), F.length(parts[1]) - len(TURN_END))
    return unescape(F.substring(parts[0], F.lit(len(ROLE_START) + 1), F.length(parts[0]))), unescape(text)


def chains(conversations: DataFrame) -> DataFrame:
    """Conversations without branches (``conv_id``, ``turn``, ``role``, ``text``) as reply trees: each turn answers the one before.

    Rows of equal or null turn are all kept; role and text order them. Rows
    without a ``conv_id`` are one conversation, whose id is null.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order)
    return conversations.select(
        F.col("conv_id").alias("tree_id"),
        number.alias("message_id"),
        F.when(number > 1, number - 1).alias("parent_id"),
        F.lit(0.0).alias("score"),
        "role",
        "text",
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and read turns and trained text back from the result, as counts and digests."""
    formatted = format_conversations(chains(conversations))

    def said(turn: Column) -> Column:
        role, text = role_and_text(turn)
        return F.concat(role, F.lit("\n"), text, F.lit("\n"))

    turns = turns_of(F.col("formatted"))
    masked = F.zip_with(turns, "loss_mask", lambda turn, mask: unescape(F.substring(turn, mask["skip"] + 1, mask["take"])))
    read = formatted.select("tree_id", "formatted", turns.alias("turns"), F.array_join(masked, "").alias("trained"))
    return read.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", said), ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
