"""Build training conversations from reply trees using only built-in DataFrame functions.

Messages are rows of ``tree_id, message_id, parent_id, role, text, score``. Paths are found by
pointer doubling: self-joins on ids only, each doubling the distance covered. An upward pass
computes the depth and score of every leaf, and a reverse pass over the same tables expands only
the selected branches. A thread of a thousand replies takes ten joins per pass. Message text is
then shuffled once, to the task that formats its tree.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    inline,
    length,
    lit,
    max_by,
    nanvl,
    nullif,
    sequence,
    sort_array,
    struct,
    when,
)

from linkrank.functions.columns import fill_null, union_by_name
from linkrank.llm.chat_template import ChatTemplate
from linkrank.operators.ordering import top_per_group
from linkrank.operators.skew import find_hot_keys, salted_join
from linkrank.scratch import stage, stage_with_count, stage_with_metrics
from linkrank.session import eager_shuffle_cleanup

MESSAGE_KEY = ["tree_id", "message_id"]
ANCESTOR_KEY = ["tree_id", "ancestor"]
BRANCH_KEY = ["tree_id", "branch"]


def format_conversations(
    messages: DataFrame, branches: int = 1, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each of the ``best_paths`` of every tree as a conversation.

    A null role or text is treated as empty. Duplicate message ids resolve to the smallest
    ``(role, text)``. Other columns are ignored, and empty input returns no rows.

    Returns:
        ``tree_id``, ``branch`` (1 is the best), ``leaf_id``, ``score``, ``n_turns``, ``text`` and
        ``loss_spans``, the zero-based ``start`` and ``length`` in code points of each message
        body to train on.
    """
    paths = best_paths(messages, branches)
    contents = messages.dropna(subset=MESSAGE_KEY).select(*MESSAGE_KEY, "role", "text")
    hot_keys = find_hot_keys(contents, "tree_id")
    if hot_keys.n_keys:
        # Filter skewed trees to their selected messages so no task receives the entire tree.
        selected = (
            hot_keys.hot(contents)
            .groupBy(*MESSAGE_KEY)
            .agg(F.min(_message_content()).alias("said"))
        )
        selected = selected.join(paths, MESSAGE_KEY, "left_semi").select(
            *MESSAGE_KEY, "said.*"
        )
        contents = hot_keys.cold(contents).unionByName(selected)
    return _format_paths(paths, contents.repartition("tree_id"), template)


def format_threads(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format linear threads of ``conv_id, turn, role, text`` like ``format_conversations``.

    Every row, including duplicates, is a reply to the previous one. Null turns sort last, and
    ties are broken by role and text. Rows with a null ``conv_id`` are dropped.
    """
    turns = turns.select(col("conv_id").alias("tree_id"), "turn", "role", "text")
    turns = turns.dropna(subset="tree_id")
    # Message ids are sequential, so derive parent links from row counts without shuffling text.
    message_ids = explode(sequence(lit(1), col("count").cast("int"))).alias(
        "message_id"
    )
    links = turns.groupBy("tree_id").count().select("tree_id", message_ids)
    links = links.withColumns(
        {"parent_id": nullif(col("message_id") - 1, lit(0)), "score": lit(0.0)}
    )
    sort_order = [asc_nulls_last(name) for name in ("turn", "role", "text")]
    row_number = F.row_number().over(Window.partitionBy("tree_id").orderBy(*sort_order))
    contents = turns.repartition("tree_id").withColumn("message_id", row_number)
    return _format_paths(best_paths(links), contents, template)


def _message_content() -> Column:
    return struct(*(fill_null(name, "").alias(name) for name in ("role", "text")))


def _format_paths(
    paths: DataFrame, contents: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Render paths using the roles and texts in ``contents``, which is partitioned by tree."""
    # A union preserves the partitioning. A join would shuffle text by message, then by branch.
    rows = union_by_name(
        [
            contents.select(*MESSAGE_KEY, _message_content().alias("said")),
            paths.repartition("tree_id"),
        ]
    )
    message_content = F.min("said").over(Window.partitionBy(*MESSAGE_KEY))
    turns = rows.withColumn("said", message_content).where(col("branch").isNotNull())
    turns = turns.withColumns(
        {
            "header": template.header(col("said.role")),
            "body": template.escape(col("said.text")),
        }
    )
    turns = turns.select(
        *BRANCH_KEY,
        "message_id",
        "score",
        "position",
        concat("header", "body", lit(template.closing)).alias("text"),
        length("body").alias("length"),
        col("said.role").isin(*template.trained_roles).alias("trained"),
    )

    branch_window = Window.partitionBy(*BRANCH_KEY).orderBy("position")
    start = (
        F.sum(length("text")).over(branch_window)
        - len(template.closing)
        - col("length")
    )
    span = when(col("trained"), struct(start.cast("int").alias("start"), "length"))
    sorted_turns = sort_array(collect_list(struct("position", "text")))
    return (
        turns.withColumn("span", span)
        .groupBy(*BRANCH_KEY)
        .agg(
            max_by("message_id", "position").alias("leaf_id"),
            F.max("score").alias("score"),
            count("*").alias("n_turns"),
            array_join(sorted_turns["text"], "").alias("text"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
    )


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Find the highest-scoring root-to-leaf paths in each tree.

    A path's score is the sum of its message scores, with null and NaN treated as 0. Ties go to
    the longer path, then to the smaller leaf id. A message with a null or missing parent is a
    root. Rows with a null tree or message id are excluded, as are messages in a cycle and their
    descendants. Duplicate message ids are merged using the smallest parent id and highest score.

    Returns:
        ``tree_id, branch, score, position, message_id`` for each message on each selected path.
    """
    if branches < 1:
        raise ValueError("at least one branch per tree must be chosen")
    with eager_shuffle_cleanup(messages.sparkSession):
        score = nanvl(fill_null(col("score").cast("double"), 0.0), lit(0.0))
        replies = messages.dropna(subset=MESSAGE_KEY).groupBy(*MESSAGE_KEY)
        replies = replies.agg(
            F.min("parent_id").alias("ancestor"), F.max(score).alias("score")
        )
        replies, n_messages = stage_with_count(
            replies.withColumn("depth", lit(1).cast("long"))
        )
        *ancestor_tables, path_totals = _build_ancestor_tables(replies, n_messages)

        parents = replies.select(*ANCESTOR_KEY).distinct().toDF(*MESSAGE_KEY)
        leaves = path_totals.where(col("ancestor").isNull()).join(
            parents, MESSAGE_KEY, "left_anti"
        )
        sort_order = [desc("score"), desc("depth"), "message_id"]
        paths = top_per_group(leaves, ["tree_id"], sort_order, branches).select(
            *MESSAGE_KEY,
            col("position").alias("branch"),
            "score",
            col("depth").alias("position"),
        )
        for level, ancestor_table in reversed(list(enumerate(ancestor_tables))):
            paths = _with_ancestors(paths, ancestor_table, 2**level)
        return stage(paths.select(*BRANCH_KEY, "score", "position", "message_id"))


def _build_ancestor_tables(replies: DataFrame, n_messages: int) -> list[DataFrame]:
    """Build binary lifting tables, where table k maps each message to its 2^k-th ``ancestor``.

    Score and depth are accumulated up to, but excluding, that ancestor. The ancestor is null past
    the root. In the last table it is null for every message that does not lead into a cycle.
    """
    tables, prev_unresolved_count = [replies], None
    while True:
        current = tables[-1]
        ancestor_state = struct("ancestor", "score", "depth").alias("beyond")
        lookup = current.select(
            "tree_id", col("message_id").alias("ancestor"), ancestor_state
        )
        is_resolved = col("ancestor").isNull()
        extended = salted_join(
            current.where(~is_resolved), lookup, ANCESTOR_KEY, "left", n_messages
        ).select(
            *MESSAGE_KEY,
            "beyond.ancestor",
            _add_ancestor_value("score"),
            _add_ancestor_value("depth"),
        )
        table, metrics = stage_with_metrics(
            extended.unionByName(current.where(is_resolved)), climbing=count("ancestor")
        )
        tables.append(table)
        if metrics["climbing"] in (0, prev_unresolved_count):
            return tables
        prev_unresolved_count = metrics["climbing"]


def _add_ancestor_value(name: str) -> Column:
    return (col(name) + fill_null(f"beyond.{name}", 0)).alias(name)


def _with_ancestors(
    paths: DataFrame, ancestor_table: DataFrame, distance: int
) -> DataFrame:
    """Extend each path with the ancestor ``distance`` levels above each of its messages."""
    current = struct("position", "message_id")
    ancestor = struct(
        (col("position") - distance).alias("position"),
        col("ancestor").alias("message_id"),
    )
    joined = paths.join(ancestor_table.select(*MESSAGE_KEY, "ancestor"), MESSAGE_KEY)
    return joined.select(*BRANCH_KEY, "score", inline(array(current, ancestor))).where(
        "position > 0"
    )
