"""Convert reply trees into training conversations using only built-in Spark functions.

Paths are scored by pointer jumping: each self-join doubles the distance to a message's ancestor, so
a tree of depth n takes log2(n) joins. Only the selected root-to-leaf paths are then expanded, using
the same jump tables, so a long shared prefix is not duplicated for every leaf. These steps operate
on ids; text is shuffled once, and only for messages on a selected path. A very large conversation
is instead partitioned by message and formatted in parts, which can be concatenated at the end.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.chat_template import (
    ASSISTANT,
    BOS_TOKEN,
    turn_suffix,
    escape,
    turn_prefix,
)
from meterlake.llm.expressions import sanitize_text
from meterlake.llm.ordered import with_adjacent_rows
from meterlake.operators.joins import broadcast_if_small
from meterlake.operators.ranking import top_n_per_group
from meterlake.sources.scratch import materialize

MESSAGES_PER_PART = 4096

_PATH_COLUMNS = ["conv_id", "branch", "score"]


def _node_key(id_column: str) -> Column:
    """Build a message's join key. Structs compare equal even with null fields, so it's null-safe."""
    return F.struct("conv_id", F.col(id_column).alias("message_id"))


def _compute_ancestors(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each node's ``score`` and ``depth`` from its root, and its 2^i-th ancestor tables."""
    frontier = edges.withColumn("depth", F.lit(1).cast("long"))
    resolved = frontier.limit(0)
    jump_tables = []
    prev_n_pending = None
    while True:
        pending = frontier.filter(F.col("ancestor").isNotNull())
        resolved = resolved.unionByName(frontier.filter(F.col("ancestor").isNull()))
        # Each iteration resolves at least one node, unless only cycles and their replies remain.
        if (n_pending := pending.count()) in (0, prev_n_pending):
            return resolved, jump_tables
        jump_tables.append(pending.select("node", "ancestor"))
        ancestors = resolved.unionByName(pending).select(
            "node", F.struct("ancestor", "score", "depth")
        )
        next_frontier = pending.join(
            ancestors.toDF("ancestor", "up"), "ancestor"
        ).select(
            "node",
            "up.ancestor",
            *[
                (F.col(name) + F.col("up")[name]).alias(name)
                for name in ("score", "depth")
            ],
        )
        frontier = materialize(next_frontier, "ancestors")
        prev_n_pending = n_pending


def _select_best_paths(edges: DataFrame, branches: int | None) -> DataFrame:
    """Return each ``node`` of the top paths, with its ``depth`` and the path's rank and score."""
    resolved, jump_tables = _compute_ancestors(edges)
    parents = edges.select(F.col("ancestor").alias("node")).distinct()
    leaves = resolved.join(parents, "node", "left_anti")
    order_by = [F.desc("score"), F.desc("depth"), "node"]
    paths = top_n_per_group(leaves, ["node.conv_id"], order_by, branches).drop(
        "ancestor"
    )
    # Apply the longest jumps first, so a path stays one row until a jump is shorter than the path.
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        current = F.struct("node", "depth")
        ancestor_depth = F.col("depth") - (1 << level)
        ancestor = F.struct(
            F.col("ancestor").alias("node"), ancestor_depth.alias("depth")
        )
        steps = F.when(F.isnull("ancestor"), F.array(current)).otherwise(
            F.array(current, ancestor)
        )
        paths = paths.join(jump_table, "node", "left").select(
            "rank", "score", F.inline(steps)
        )
    return materialize(paths, "paths")


def _concat_formatted(
    segments: DataFrame, group_by: list[str], order_by: list[str], prefix: Column
) -> DataFrame:
    """Concatenate each group's ``formatted`` text after ``prefix`` and shift its ``loss_spans``."""
    size = F.octet_length("formatted")
    offset = F.col("offset")
    running_window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = (F.octet_length(prefix) + F.sum(size).over(running_window) - size).cast(
        "int"
    )
    spans = F.transform(
        "loss_spans", lambda span: span.withField("start", span.start + offset)
    )
    sorted_segments = F.sort_array(
        F.collect_list(F.struct(offset, "formatted", spans.alias("spans")))
    )
    return (
        segments.withColumn("offset", start)
        .groupBy(*group_by)
        .agg(
            F.concat(prefix, F.array_join(sorted_segments["formatted"], "")).alias(
                "formatted"
            ),
            F.flatten(sorted_segments["spans"]).alias("loss_spans"),
        )
    )


def _format_parts(turns: DataFrame, part_messages: int) -> DataFrame:
    """Format each path as one row per ``part_messages`` consecutive messages."""
    role, body = F.col("role"), F.col("body")
    span = F.struct(
        F.octet_length(turn_prefix(role)).alias("start"),
        F.octet_length(body).alias("length"),
    )
    segments = turns.withColumn("body", escape(F.col("text"))).withColumns(
        {
            "part": F.ceil(F.col("depth") / part_messages),
            "formatted": F.concat(turn_prefix(role), body, turn_suffix(role)),
            "loss_spans": F.when(role == ASSISTANT, F.array(span)).otherwise(F.array()),
        }
    )
    prefix = F.when(F.col("part") == 1, BOS_TOKEN).otherwise("")
    return _concat_formatted(
        segments, [*_PATH_COLUMNS, "part"], ["depth", "role", "text"], prefix
    )


def _turns_by_conversation(messages: DataFrame, steps: DataFrame) -> DataFrame:
    """Join messages to path steps via a union and window, so later operations share one shuffle."""
    return (
        messages.unionByName(steps, allowMissingColumns=True)
        .select("node.*", "role", "text", "step")
        .repartition("conv_id")
        .withColumn(
            "steps",
            F.collect_list("step").over(Window.partitionBy("conv_id", "message_id")),
        )
        .filter(F.col("step").isNull())
        .select("conv_id", "role", "text", F.inline("steps"))
    )


def _turns_by_message(messages: DataFrame, steps: DataFrame) -> DataFrame:
    """Join messages to path steps partitioned by message, which costs an extra text shuffle later."""
    turns = messages.join(steps.hint("merge"), "node")
    return turns.select("node.conv_id", "role", "text", "step.*")


def _format_paths(
    messages: DataFrame,
    edges: DataFrame,
    branches: int | None,
    part_messages: int,
    whole: bool,
) -> DataFrame:
    if part_messages < 1:
        raise ValueError("part_messages must be at least 1")
    edges = materialize(edges, "links")
    paths = _select_best_paths(edges, branches)
    unused_nodes = materialize(
        edges.select("node").join(paths, "node", "left_anti"), "unused"
    )
    path_messages = messages.join(broadcast_if_small(unused_nodes), "node", "left_anti")
    step = F.struct(F.col("rank").alias("branch"), "score", "depth")
    steps = paths.select("node", step.alias("step"))

    conversation_sizes = paths.groupBy(F.col("node.conv_id").alias("large_id")).count()
    large_ids = conversation_sizes.filter(F.col("count") > part_messages).select(
        "large_id"
    )
    large_ids = broadcast_if_small(materialize(large_ids, "large-conversations"))
    join_condition = F.col("node.conv_id").eqNullSafe(F.col("large_id"))
    small_parts, large_parts = (
        _format_parts(
            build_turns(
                *(
                    df.join(large_ids, join_condition, how)
                    for df in (path_messages, steps)
                )
            ),
            part_messages,
        )
        for build_turns, how in (
            (_turns_by_conversation, "anti"),
            (_turns_by_message, "semi"),
        )
    )
    if whole:
        return small_parts.drop("part").unionByName(
            _concat_formatted(large_parts, _PATH_COLUMNS, ["part"], F.lit(""))
        )
    return small_parts.unionByName(large_parts)


def _select_message_texts(df: DataFrame, id_column: str) -> DataFrame:
    return df.select(
        _node_key(id_column).alias("node"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )


def format_reply_trees(
    messages: DataFrame,
    *,
    branches: int | None = 1,
    part_messages: int = MESSAGES_PER_PART,
    whole: bool = True,
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each conversation, or all paths if None.

    ``messages`` needs ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. The result has one row per path:

    - ``conv_id`` and ``branch``, the path's 1-based rank.
    - ``score``: the sum of its message scores. Ties go to the longer path, then the lower leaf id.
    - ``formatted``: the text rendered with `chat_template`. It is a single value, so each path
      must fit in a task's memory, although the whole tree need not.
    - ``loss_spans``: the 0-based ``start`` and ``length``, in UTF-8 bytes, of each assistant text.

    Paths are formatted in parts of ``part_messages`` messages, which does not affect this result.
    If ``whole`` is false, the parts are returned as separate rows, so paths can be of any length.
    Each row has a 1-based ``part`` and spans relative to its own start, and concatenating the parts
    in order gives the full path.

    Null roles and texts are treated as empty, and null and NaN scores as 0. Null is a valid id, but
    a message with a null or missing parent is a root. Messages in or below a cycle are dropped.
    Rows that share a ``message_id`` form one message with their minimum parent id and maximum
    score; all of them are output, ordered by role and text. Empty input yields empty output.
    """
    score = F.nanvl(F.col("score").cast("double"), F.lit(0.0))
    nodes = messages.groupBy(_node_key("message_id").alias("node")).agg(
        F.min(F.when(F.col("parent_id").isNotNull(), _node_key("parent_id"))).alias(
            "parent"
        ),
        F.coalesce(F.max(score), F.lit(0.0)).alias("score"),
    )
    nodes = materialize(nodes, "messages")
    node_keys = nodes.select(F.col("node").alias("ancestor"))
    edges = nodes.join(node_keys, F.col("parent") == F.col("ancestor"), "left").drop(
        "parent"
    )
    return _format_paths(
        _select_message_texts(messages, "message_id"),
        edges,
        branches,
        part_messages,
        whole,
    )


def format_conversations(
    turns: DataFrame, *, part_messages: int = MESSAGES_PER_PART, whole: bool = True
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as in `format_reply_trees`.

    Each turn replies to the previous one, so a conversation is a single path with all its rows.
    Null turns sort last, and rows that share a turn are ordered by role and text.
    """
    turn_keys = turns.select(
        "conv_id", F.isnull("turn").alias("unnumbered"), "turn"
    ).distinct()
    previous = F.col("previous")
    has_parent = previous.isNotNull() & previous.conv_id.eqNullSafe(F.col("conv_id"))
    edges = with_adjacent_rows(turn_keys, turn_keys.columns).select(
        _node_key("turn").alias("node"),
        F.when(has_parent, _node_key("previous.turn")).alias("ancestor"),
        F.lit(0.0).alias("score"),
    )
    return _format_paths(
        _select_message_texts(turns, "turn"), edges, 1, part_messages, whole
    )
