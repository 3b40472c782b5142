"""Jobs that monitor ``stream_link_events`` for link activity and abuse."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lag,
    least,
    struct,
    unix_micros,
    when,
)

from linkrank.operators.skew import find_hot_keys, salted_join
from linkrank.operators.trust import spam_pages, trusted_pages
from linkrank.operators.updates import filter_link_additions, filter_link_changes
from linkrank.scratch import stage
from linkrank.streaming.base import StreamJob
from linkrank.streaming.sinks import AppendTable, UpsertTable


class LinkChurn(StreamJob):
    """Counts link additions, removals and late-arriving events per hourly event-time window."""

    def __init__(
        self, spark: SparkSession, path: str, late_after: timedelta = timedelta(hours=1)
    ):
        super().__init__(spark, path)
        self._late_after = late_after
        schema = "hour_start timestamp, n_added long, n_removed long, n_late long"
        self.hours = UpsertTable(spark, f"{path}/hours", schema, ["hour_start"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            filter_link_changes(stream)
            .dropDuplicates(["event_id"])
            .groupBy(F.window("seen_at", "1 hour"))
            .agg(
                count_if(col("kind") == "add").alias("n_added"),
                count_if(col("kind") == "remove").alias("n_removed"),
                count_if(
                    ~_is_within_interval("seen_at", "received_at", self._late_after)
                ).alias("n_late"),
            )
            .select(
                col("window.start").alias("hour_start"),
                "n_added",
                "n_removed",
                "n_late",
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.hours.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        """Return ``hour_start, n_added, n_removed, n_late`` for each hourly window."""
        return self.hours.read()


class LinkBursts(StreamJob):
    """Flags pages that gain links from many other pages within a sliding window."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_sources: int = 10,
        window_duration: str = "1 hour",
        slide_duration: str = "15 minutes",
    ):
        super().__init__(spark, path)
        self._min_sources = min_sources
        self._window = F.window("seen_at", window_duration, slide_duration)
        schema = "dst long, window_start timestamp, n_sources long"
        self.bursts = UpsertTable(
            spark, f"{path}/bursts", schema, ["dst", "window_start"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            filter_link_additions(stream)
            .where(col("src") != col("dst"))
            .select("dst", self._window["start"].alias("window_start"), "src")
            .distinct()
            .groupBy("dst", "window_start")
            .agg(count("*").alias("n_sources"))
            .where(col("n_sources") >= self._min_sources)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.bursts.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        """Return ``dst, window_start, n_sources`` for each detected burst."""
        return self.bursts.read()


class LinkExchanges(StreamJob):
    """Detects pairs of pages that add reciprocal links within ``max_gap``.

    A stream self-join would produce every pair of events for a high-volume link. Instead, events
    are grouped into tumbling windows of length ``max_gap``, keeping only the first and last
    addition per direction and window. The earliest exchange is either between a window's two first
    additions, or between a first addition and the previous window's last in the opposite direction.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_gap: timedelta = timedelta(hours=24)
    ):
        super().__init__(spark, path)
        self._max_gap = max_gap
        self._pair = ["low_id", "high_id"]
        schema = (
            "low_id long, high_id long, period timestamp, "
            "first_up timestamp, last_up timestamp, first_down timestamp, last_down timestamp"
        )
        self._periods = UpsertTable(
            spark, f"{path}/periods", schema, [*self._pair, "period"]
        )
        schema = "low_id long, high_id long, exchanged_at timestamp"
        self.exchanges = UpsertTable(spark, f"{path}/exchanges", schema, self._pair)

    def transform(self, stream: DataFrame) -> DataFrame:
        src, dst = col("src"), col("dst")
        period = F.window("seen_at", f"{_to_microseconds(self._max_gap)} microseconds")[
            "start"
        ]
        agg_exprs = [
            agg_func(when(condition, col("seen_at"))).alias(f"{prefix}_{direction}")
            for direction, condition in (("up", src < dst), ("down", src > dst))
            for prefix, agg_func in (("first", F.min), ("last", F.max))
        ]
        return (
            filter_link_additions(stream)
            .where(src != dst)
            .withColumns(
                {
                    "low_id": least(src, dst),
                    "high_id": greatest(src, dst),
                    "period": period,
                }
            )
            .groupBy(*self._pair, "period")
            .agg(*agg_exprs)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        updated_periods = self._periods.upsert(batch, batch_id)
        periods = self._periods.read().join(updated_periods, self._pair, "left_semi")
        window = Window.partitionBy(*self._pair).orderBy("period")
        is_reciprocal = col("first_up").isNotNull() & col("first_down").isNotNull()
        exchange_times = [when(is_reciprocal, greatest("first_up", "first_down"))]
        for end_col, start_col in (
            ("first_up", "last_down"),
            ("first_down", "last_up"),
        ):
            within_gap = _is_within_interval(
                lag(start_col).over(window), end_col, self._max_gap
            )
            exchange_times.append(when(within_gap, col(end_col)))
        matches = periods.select(
            *self._pair, least(*exchange_times).alias("at")
        ).dropna()
        earliest = matches.groupBy(*self._pair).agg(F.min("at").alias("exchanged_at"))
        self.exchanges.upsert(earliest, batch_id)

    def result(self) -> DataFrame:
        """Return ``low_id, high_id, exchanged_at`` for each pair's first completed exchange."""
        return self.exchanges.read()


class NewPages(StreamJob):
    """Discovers the targets of new links that are not among the fetched ``pages``."""

    def __init__(self, spark: SparkSession, path: str, pages: DataFrame):
        super().__init__(spark, path)
        self._fetched = pages.select("id").distinct()
        schema = "id long, src long, seen_at timestamp, event_id long"
        self._sightings = UpsertTable(spark, f"{path}/sightings", schema, ["id", "src"])
        schema = "id long, first_seen_at timestamp, first_src long, n_sources long"
        self.discoveries = UpsertTable(spark, f"{path}/discoveries", schema, ["id"])

    def transform(self, stream: DataFrame) -> DataFrame:
        by_link = filter_link_additions(stream).groupBy(col("dst").alias("id"), "src")
        first_events = by_link.agg(F.min(struct("seen_at", "event_id")).alias("first"))
        return first_events.select("id", "src", "first.*")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        unfetched = salted_join(stage(batch), self._fetched, "id", "left_anti")
        updated_ids = (
            self._sightings.upsert(unfetched, batch_id).select("id").distinct()
        )
        first_event = F.min(struct("seen_at", "event_id", "src"))
        pages = (
            salted_join(self._sightings.read(), updated_ids, "id", "left_semi")
            .groupBy("id")
            .agg(
                first_event["seen_at"].alias("first_seen_at"),
                first_event["src"].alias("first_src"),
                count("*").alias("n_sources"),
            )
        )
        self.discoveries.upsert(pages, batch_id)

    def result(self) -> DataFrame:
        """Return ``id, first_seen_at, first_src, n_sources`` for each discovered page."""
        return self.discoveries.read()


class TrustLeakAlerts(StreamJob):
    """Emits one alert per event in which a trusted page adds a link to a known spam page.

    Alerts are rare, so they are deduplicated against the alert table instead of keeping every
    event ID in state.
    """

    def __init__(self, spark: SparkSession, path: str, reviews: DataFrame):
        super().__init__(spark, path)
        self._trusted = trusted_pages(reviews).toDF("src")
        self._spam = spam_pages(reviews).toDF("dst")
        schema = "event_id long, src long, dst long, seen_at timestamp"
        self.alerts = AppendTable(spark, f"{path}/alerts", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_link_additions(stream).select("event_id", "src", "dst", "seen_at")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        links_to_spam = salted_join(batch, self._spam, "dst", "left_semi")
        leaks = find_hot_keys(batch, "src").join(
            links_to_spam, self._trusted, "left_semi"
        )
        new_alerts = leaks.distinct().join(self.alerts.read(), "event_id", "left_anti")
        self.alerts.append(new_alerts, batch_id)

    def result(self) -> DataFrame:
        """Return ``event_id, src, dst, seen_at`` for each alert."""
        return self.alerts.read()


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _is_within_interval(
    start: Column | str, end: Column | str, interval: timedelta
) -> Column:
    """Compare elapsed time, since calendar arithmetic would depend on the session time zone."""
    return unix_micros(end) - unix_micros(start) <= _to_microseconds(interval)
