"""Detect when each purged vendor and group stops receiving late child rows (residuals), so monitoring can end.

Each parent's residuals are grouped into session windows, called bursts in the output. The watermark lags the latest
arrival time across the whole stream. Once it passes the end of a session's quiet period, the session is stored as
finished and evicted from the state, as are the ids kept for deduplication. State size therefore scales with the number
of active parents, not with the length of the stream.

State is stored in the job's own tables. A stateful operator would silently drop rows behind the watermark, hide open
sessions, and send all rows for a hot parent key to a single task.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakecull.concurrency import run_concurrently
from lakecull.errors import DestinationError
from lakecull.functions.times import TimestampLike, parse_timestamp, timestamp_literal
from lakecull.jobs.request import Request
from lakecull.operators.frames import create_literal_df, union_all
from lakecull.operators.frozen import Materialized, freeze, union_materialized
from lakecull.operators.joins import anti_join
from lakecull.operators.lookup import lookup
from lakecull.sources.versions import Append, Change, Replace, Version, open_version
from lakecull.streaming.batches import start_job

# Maps each parent type to its foreign key column and the key set of its purged ids.
_WATCHED_PARENT_TYPES = {
    "vendor": ("clientownedvendor_id", "target"),
    "group": ("vendorgroup_id", "group"),
}
_PARENT_KEY = ("parent_id", "parent_type")
_EVENT_TIME_SCHEMA = {"latest": "timestamp_ntz", "watch": "string"}


@dataclass(frozen=True)
class WatchConfig:
    """Settings for detecting residual rows and inactive parents.

    Attributes:
        start: rows that arrive at or after this time are residuals.
        quiet_period: the session gap. A longer period of inactivity closes the session.
        late_after: a row that arrives more than this long after its creation is also counted as late.
        disorder: the watermark delay relative to the latest arrival. A residual behind the watermark is a straggler.
    """

    start: TimestampLike
    quiet_period: timedelta = timedelta(hours=168)
    late_after: timedelta = timedelta(hours=1)
    disorder: timedelta = timedelta(hours=24)

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", parse_timestamp(self.start))
        if self.quiet_period <= timedelta() or self.disorder < timedelta():
            raise ValueError(
                "the quiet period must be positive, and the disorder cannot be negative"
            )

    def watermark(self, latest_arrival: datetime | None) -> Column:
        """Return the timestamp before which no more residuals are expected."""
        return timestamp_literal(
            max(latest_arrival or self.start, self.start + self.disorder)
            - self.disorder
        )


def start_quiet_watch(
    stream_df: DataFrame,
    request: Request,
    config: WatchConfig,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Monitor the ``vendor_child`` stream for residuals of a request's targets and flagged groups.

    A row in ``finished_bursts`` means that its parent was inactive at ``quiet_at``; a later residual opens a new
    session and resumes monitoring. Every parent starts with an empty session, so parents without residuals are reported
    too. Rows behind the watermark go to ``stragglers`` instead of a session, even if they duplicate an evicted row.
    ``get_parent_status`` summarizes these tables. A folder initialized with a different ``config`` is rejected.
    """
    _get_latest_arrival(open_version(request.spark, folder), config)
    key_sets = request.keys.fetch(*(name for _, name in _WATCHED_PARENT_TYPES.values()))
    parent_dfs = (
        keys.select("key AS parent_id", f"'{parent_type}' AS parent_type")
        for parent_type, keys in zip(_WATCHED_PARENT_TYPES, key_sets)
    )
    parents = union_materialized(list(parent_dfs))

    def process_batch(batch_df: DataFrame, version: Version) -> Mapping[str, Change]:
        previous_latest, (batch_latest,), residuals = run_concurrently(
            batch_df.sparkSession,
            lambda: _get_latest_arrival(version, config),
            batch_df.agg(F.max("arrived_at")).first,
            lambda: _find_residuals(batch_df, parents, config).rows,
        )
        latest_arrival = max(
            filter(None, (previous_latest, batch_latest)), default=None
        )
        is_within_watermark = F.col("arrived_at") >= config.watermark(previous_latest)
        if version.number:
            recent_ids, open_sessions = version.tables.fetch(
                "recent_ids", "open_bursts"
            )
        else:
            recent_ids = residuals.select("id", "arrived_at").limit(0)
            open_sessions = _init_sessions(parents.rows, config)

        new_residuals = anti_join(
            residuals.where(is_within_watermark), "id", recent_ids.select("id")
        )
        sessions = freeze(
            _sessionize(
                union_all(
                    [open_sessions.drop("quiet_at"), _pieces(new_residuals, config)]
                ),
                config,
            )
        ).rows
        is_finished = F.col("quiet_at") < config.watermark(latest_arrival)
        seen_ids = union_all(
            [recent_ids, new_residuals.select(*recent_ids.columns).distinct()]
        )
        return {
            "clock": Replace(
                create_literal_df(
                    batch_df.sparkSession,
                    [(latest_arrival, repr(config))],
                    _EVENT_TIME_SCHEMA,
                )
            ),
            "recent_ids": Replace(
                seen_ids.where(F.col("arrived_at") >= config.watermark(latest_arrival))
            ),
            "open_bursts": Replace(sessions.where(~is_finished)),
            "finished_bursts": Append(sessions.where(is_finished)),
            "stragglers": Append(residuals.where(~is_within_watermark)),
        }

    return start_job(stream_df, folder, process_batch, trigger_interval)


def get_parent_status(version: Version) -> DataFrame:
    """Return one status row per monitored parent, as of the given version.

    ``residual_rows``, ``late_rows``, ``burst_count`` and ``last_arrival`` cover all sessions so far. ``quiet_at`` is
    the end of the last quiet period, or null until the latest arrival time passes it. ``is_watched`` is true until the
    watermark passes it too. ``straggler_rows`` counts the distinct rows that arrived behind the watermark.
    """
    open_sessions, finished_sessions, stragglers = version.tables.fetch(
        "open_bursts", "finished_bursts", "stragglers"
    )
    latest_arrival = version.tables["clock"].select("latest").scalar()
    sessions = union_all(
        [
            open_sessions.withColumn("is_open", F.lit(True)),
            finished_sessions.withColumn("is_open", F.lit(False)),
        ]
    )
    totals = (
        sessions.unionByName(
            stragglers.select(*_PARENT_KEY, "id").distinct(), allowMissingColumns=True
        )
        .groupBy("parent_type", "parent_id")
        .agg(
            F.expr("sum(residual_rows) AS residual_rows"),
            F.expr("sum(late_rows) AS late_rows"),
            F.expr("count_if(residual_rows > 0) AS burst_count"),
            F.expr(
                "max(last_arrival) FILTER (WHERE residual_rows > 0) AS last_arrival"
            ),
            F.expr("max(quiet_at) AS quiet_at"),
            F.expr("any(is_open) AS is_watched"),
            F.expr("count(id) AS straggler_rows"),
        )
    )
    return totals.withColumn(
        "quiet_at", F.when(F.col("quiet_at") < latest_arrival, F.col("quiet_at"))
    )


def _get_latest_arrival(version: Version, config: WatchConfig) -> datetime | None:
    latest_arrival, stored_config = (
        version.tables["clock"].first() if version.number else (None, repr(config))
    )
    if stored_config != repr(config):
        raise DestinationError(
            f"{version.folder} was started with {stored_config}, not with {config}"
        )
    return latest_arrival


def _find_residuals(
    batch_df: DataFrame, parents: Materialized, config: WatchConfig
) -> Materialized:
    """Return one row per residual and monitored parent it references. Rows are deduplicated before the shuffle."""
    parent_structs = ", ".join(
        f"struct({foreign_key} AS parent_id, '{parent_type}' AS parent_type)"
        for parent_type, (foreign_key, _) in _WATCHED_PARENT_TYPES.items()
    )
    is_late = (
        F.col("arrived_at") > F.col("createtime") + F.lit(config.late_after)
    ).alias("is_late")
    candidates = batch_df.where(F.col("arrived_at") >= timestamp_literal(config.start))
    parent_refs = candidates.select(
        F.expr(f"inline(array({parent_structs}))"), "id", "arrived_at", is_late
    ).where("parent_id IS NOT NULL")
    return freeze(lookup(parent_refs, parents, _PARENT_KEY, "semi").distinct())


def _init_sessions(parents: DataFrame, config: WatchConfig) -> DataFrame:
    sessions = parents.withColumns(
        dict.fromkeys(
            ("first_arrival", "last_arrival"), timestamp_literal(config.start)
        )
    )
    return sessions.selectExpr("*", "0L AS residual_rows", "0L AS late_rows")


def _pieces(residuals: DataFrame, config: WatchConfig) -> DataFrame:
    """Pre-aggregate residuals into partial sessions to limit skew from hot parent keys.

    Each tumbling window is one quiet period long, so a parent's rows in it always belong to the same session.
    """
    window = F.window(
        "arrived_at", f"{config.quiet_period // timedelta(microseconds=1)} microseconds"
    )
    return (
        residuals.groupBy(*_PARENT_KEY, window)
        .agg(
            F.expr("min(arrived_at) AS first_arrival"),
            F.expr("max(arrived_at) AS last_arrival"),
            F.expr("count(*) AS residual_rows"),
            F.expr("count_if(is_late) AS late_rows"),
        )
        .drop("window")
    )


def _sessionize(partial_sessions: DataFrame, config: WatchConfig) -> DataFrame:
    """Merge partial sessions. Each keeps its session open until one quiet period after its last arrival."""
    gap_micros = F.timestamp_diff(
        "MICROSECOND",
        "first_arrival",
        F.col("last_arrival") + F.lit(config.quiet_period),
    )
    gap = F.make_interval(secs=gap_micros.cast("decimal(18, 0)") / 1_000_000)
    return (
        partial_sessions.groupBy(*_PARENT_KEY, F.session_window("first_arrival", gap))
        .agg(
            F.expr("min(first_arrival) AS first_arrival"),
            F.expr("max(last_arrival) AS last_arrival"),
            F.expr("sum(residual_rows) AS residual_rows"),
            F.expr("sum(late_rows) AS late_rows"),
        )
        .withColumn("quiet_at", F.col("session_window.end"))
        .drop("session_window")
    )
