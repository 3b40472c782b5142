"""Apply change events from recrawls to the page and link tables.

The latest event for a page or link takes precedence, ordered by event time and then by event id.
Duplicate and out-of-order events therefore do not affect the result, and applying a feed is
idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, max_by, struct, when

from linkrank.functions.columns import fill_null, union_by_name
from linkrank.graph import drop_incomplete_links
from linkrank.operators.ordering import with_group_positions, with_positions
from linkrank.scratch import stage


def page_names(pages: DataFrame) -> DataFrame:
    """Return ``id, name``, deduplicated by id and keeping the smallest non-null name."""
    return pages.groupBy("id").agg(F.min("name").alias("name"))


def get_latest_page_updates(updates: DataFrame) -> DataFrame:
    """Return ``id, name, gone`` from the latest update for each page."""
    latest = max_by(struct("name", "gone"), struct("changed_at", "update_id"))
    return updates.groupBy("id").agg(latest.alias("last")).select("id", "last.*")


def upsert_pages(pages: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply page updates, inserts and deletes, and return ``id, name, status``.

    ``status`` is ``kept``, ``updated`` or ``inserted``.
    """
    existing = page_names(pages).withColumn("known", lit(True))
    changes = get_latest_page_updates(updates).withColumnRenamed("name", "new_name")
    is_unchanged = col("gone").isNull()
    name = when(is_unchanged, col("name")).otherwise(col("new_name"))
    status = (
        when(is_unchanged, "kept").when(col("known"), "updated").otherwise("inserted")
    )
    active_pages = existing.join(changes, "id", "full").where(
        is_unchanged | ~col("gone")
    )
    return active_pages.select("id", name.alias("name"), status.alias("status"))


def filter_link_changes(events: DataFrame) -> DataFrame:
    """Return the add and remove events that have both endpoints."""
    return drop_incomplete_links(events).where(col("kind").isin("add", "remove"))


def filter_link_additions(events: DataFrame) -> DataFrame:
    """Return the add events that have both endpoints."""
    return drop_incomplete_links(events).where(col("kind") == "add")


def latest_link_event() -> Column:
    """Return an aggregate that selects ``seen_at, event_id, live`` from a link's latest change."""
    return F.max(struct("seen_at", "event_id", (col("kind") == "add").alias("live")))


def link_states(events: DataFrame) -> DataFrame:
    """Return the latest ``src, dst, live`` per link in ``events``. Supports batch and streaming."""
    latest = (
        filter_link_changes(events)
        .groupBy("src", "dst")
        .agg(latest_link_event().alias("last"))
    )
    return latest.select("src", "dst", "last.live")


def copies_after_change() -> Column:
    """Compute a link's edge count from ``live`` and its previous ``copies``; either may be null."""
    return when(~col("live"), 0).otherwise(fill_null("copies", 1))


def apply_link_states(pairs: DataFrame, states: DataFrame) -> DataFrame:
    """Merge link states into ``pairs`` and return ``src, dst, copies``.

    Removing a link deletes all its parallel edges. Adding a link keeps its existing edges, or
    inserts one if it has none.
    """
    join_keys = ["src", "dst"]
    # Unlike a full join, a left join avoids shuffling the stored pairs when Spark can broadcast the
    # states. Stage the result so the join runs once, however often it is read.
    existing = stage(
        pairs.join(states, join_keys, "left").select(*join_keys, "copies", "live")
    )
    inserts = states.where("live").join(existing.where("live"), join_keys, "left_anti")
    merged = union_by_name([existing, stage(inserts)]).select(
        *join_keys, copies_after_change().alias("copies")
    )
    return merged.where(col("copies") > 0)


def link_history(links: DataFrame, events: DataFrame) -> DataFrame:
    """Return each link's validity periods as ``src, dst, period_no, valid_from, valid_to``.

    ``links`` is the initial snapshot, so the first ``valid_from`` of those links is null.
    ``valid_to`` is null while a link is active. If a link has several events with the same
    timestamp, only the last is used. Events are ordered by a global sort rather than a window, so
    those of a frequently changing link are spread across many tasks.
    """
    link_key = struct("src", "dst").alias("link")
    latest_state = max_by(col("kind") == "add", "event_id").alias("live")
    deduped_events = stage(
        filter_link_changes(events).groupBy("src", "dst", "seen_at").agg(latest_state)
    )
    links_with_events = deduped_events.select(
        "src", "dst", lit(True).alias("reported")
    ).distinct()
    snapshot = drop_incomplete_links(links).select("src", "dst").distinct()
    snapshot = stage(snapshot.join(links_with_events, ["src", "dst"], "left"))

    states = union_by_name(
        [deduped_events, snapshot.where("reported").toDF("src", "dst", "live")]
    )
    states = with_positions(
        states.select(link_key, "seen_at", "live"), ["link", "seen_at"]
    )
    previous_states = states.selectExpr(
        "link", "position + 1 AS position", "live AS was_live"
    )
    transitions = states.join(previous_states, ["link", "position"], "left")
    transitions = transitions.where(col("live") != fill_null("was_live", False))
    # A link's transitions alternate and start with an add, so each add/remove pair is one period.
    transitions = with_group_positions(
        transitions.select("link", "seen_at", "live"), "link", ["seen_at"]
    )
    period_no = ceil(col("position") / 2).cast("int").alias("period_no")
    periods = transitions.groupBy("link.src", "link.dst", period_no).agg(
        F.max(when(col("live"), col("seen_at"))).alias("valid_from"),
        F.max(when(~col("live"), col("seen_at"))).alias("valid_to"),
    )
    unchanged = snapshot.where(col("reported").isNull())
    return union_by_name(
        [periods, unchanged.select("src", "dst", lit(1).alias("period_no"))]
    )
