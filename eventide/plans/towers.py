"""Jobs over cell-tower pings (the ``sensor_readings`` topic export).

Each tower id is a record key; the value is a signal reading in dBm as text.
The windowed jobs share one clock: the stream time of the tower's log
partition (largest timestamp that arrived earlier in the partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.numbers import parse_double_text
from eventide.operators.folds import Fold, fold_by_key
from eventide.operators.scan import ScanSpec, offset_block, prefix_scan, time_block
from eventide.operators.sketches import heavy_hitters
from eventide.operators.streamtime import with_stream_time
from eventide.operators.windows import (
    admitted,
    assign_hopping,
    assign_tumbling,
    closed_windows,
    final_window_counts,
    ms_to_ts,
    window_changes,
)
from eventide.sources.topics import read_records, read_topic_export, table_path

TABLE = "sensor_readings"


def pings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct ping records with a tower id (null keys never reach a window)."""
    return read_records(spark, base_dir, TABLE, columns=["key", "value", "ts"]).where(F.col("key").isNotNull())


def raw_pings(spark: SparkSession, base_dir: str, columns=("key", "ts")) -> DataFrame:
    """Ping rows with a tower id, replays still in; for jobs that drop them during the stream-time scan."""
    df = read_topic_export(spark, table_path(base_dir, TABLE)).where(F.col("key").isNotNull())
    return df.select("topic", "partition_id", "log_offset", *columns)


def clocked_pings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct pings with their partition's stream time; one shuffle does both."""
    return with_stream_time(raw_pings(spark, base_dir), drop_replays=True)


def _out_key(key: str, start_ms: str) -> F.Column:
    return F.concat(F.col(key), F.lit("@"), F.col(start_ms).cast("string"))


def tumbling_count_changes(clocked: DataFrame, size_ms: int, grace_ms: int = 0) -> DataFrame:
    """Per admitted record: the (tower, window) count after it (input carries ``stream_time``)."""
    staged = assign_tumbling(clocked, size_ms)
    kept = staged.where(admitted("window_start_ms", size_ms, grace_ms))
    return window_changes(kept)


def count_pings_tumbling(spark: SparkSession, base_dir: str, size_ms: int = 5000, also: Sequence[str] = ()) -> DataFrame:
    """Count pings per tower in epoch-aligned windows, emitting the count after every ping."""
    changes = tumbling_count_changes(clocked_pings(spark, base_dir), size_ms)
    return changes.select(
        "log_offset",
        "key",
        ms_to_ts(F.col("window_start_ms")).alias("window_start"),
        _out_key("key", "window_start_ms").alias("out_key"),
        "count",
        *also,
    )


def count_pings_hopping(
    spark: SparkSession, base_dir: str, size_ms: int = 60_000, step_ms: int = 30_000, also: Sequence[str] = ()
) -> DataFrame:
    """Count pings per tower in overlapping windows, one update per (ping, open window)."""
    staged = assign_hopping(clocked_pings(spark, base_dir), size_ms, step_ms)
    kept = staged.where(admitted("window_start_ms", size_ms, 0))
    return window_changes(kept).select(
        "log_offset",
        "key",
        ms_to_ts(F.col("window_start_ms")).alias("window_start"),
        _out_key("key", "window_start_ms").alias("out_key"),
        "count",
        *also,
    )


def final_counts(df: DataFrame, size_ms: int, grace_ms: int, drop_replays: bool = False) -> DataFrame:
    """Final counts of closed windows. ``df`` may hold replays when ``drop_replays`` is set;
    they do not change the partition high-water marks, which are maxima."""
    staged = assign_tumbling(with_stream_time(df, drop_replays=drop_replays), size_ms)
    kept = staged.where(admitted("window_start_ms", size_ms, grace_ms))
    closed = final_window_counts(kept, df, size_ms, grace_ms)
    return closed.select("key", ms_to_ts(F.col("window_start_ms")).alias("window_start"), "count")


def final_ping_counts(spark: SparkSession, base_dir: str, size_ms: int = 5000) -> DataFrame:
    """One final count per tower window, emitted once stream time reaches the window end."""
    return final_counts(raw_pings(spark, base_dir), size_ms, 0, drop_replays=True)


def ping_windows_with_grace(
    spark: SparkSession, base_dir: str, size_ms: int = 5000, grace_ms: int = 5000
) -> DataFrame:
    """Final window counts that still accept late pings for ``grace_ms`` after the end."""
    return final_counts(raw_pings(spark, base_dir), size_ms, grace_ms, drop_replays=True)


def early_final_ping_counts(spark: SparkSession, base_dir: str, size_ms: int = 60_000) -> DataFrame:
    """Early updates and final results of one per-tower windowed count, tagged by phase."""
    df = raw_pings(spark, base_dir)
    staged = assign_tumbling(with_stream_time(df, drop_replays=True), size_ms)
    kept = staged.where(admitted("window_start_ms", size_ms, 0))
    changes = window_changes(kept)
    early = changes.select(
        F.lit("early").alias("phase"),
        "key",
        ms_to_ts(F.col("window_start_ms")).alias("window_start"),
        "count",
        "log_offset",
    )
    # A window's final count is its last running count; the changes are
    # already partitioned by (key, window), so this needs no new shuffle.
    per_window = changes.groupBy("topic", "partition_id", "key", "window_start_ms").agg(F.max("count").alias("count"))
    final = closed_windows(per_window, df, size_ms, 0).select(
        F.lit("final").alias("phase"),
        "key",
        ms_to_ts(F.col("window_start_ms")).alias("window_start"),
        "count",
        F.lit(None).cast("bigint").alias("log_offset"),
    )
    return early.unionByName(final)


def _late_flags(spark: SparkSession, base_dir: str, size_ms: int) -> DataFrame:
    return assign_tumbling(clocked_pings(spark, base_dir), size_ms)


def late_ping_rows(spark: SparkSession, base_dir: str, size_ms: int = 60_000) -> DataFrame:
    """Label every ping admitted or late for its window under no grace."""
    staged = _late_flags(spark, base_dir, size_ms)
    return staged.select(
        "log_offset",
        "key",
        ms_to_ts(F.col("window_start_ms")).alias("window_start"),
        "stream_time",
        F.when(admitted("window_start_ms", size_ms, 0), F.lit("admitted")).otherwise(F.lit("late")).alias("status"),
    )


def late_pings_per_window(
    spark: SparkSession, base_dir: str, size_ms: int = 60_000, grace_ms: int = 5000
) -> DataFrame:
    """Per tower window: records, late without grace, late with ``grace_ms`` of grace."""
    staged = _late_flags(spark, base_dir, size_ms)
    late0 = ~admitted("window_start_ms", size_ms, 0)
    late_g = ~admitted("window_start_ms", size_ms, grace_ms)
    return staged.groupBy("key", "window_start_ms").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(late0, 1)).alias("late_no_grace"),
        F.count(F.when(late_g, 1)).alias("late_with_grace"),
    ).select(
        "key",
        ms_to_ts(F.col("window_start_ms")).alias("window_start"),
        "records",
        "late_no_grace",
        "late_with_grace",
    )


def tower_reading_stats_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tower and minute: pings, parsed readings and their min, max and mean."""
    df = pings(spark, base_dir).withColumn("reading", parse_double_text("value"))
    minute = F.floor(F.unix_millis("ts") / 60_000) * 60_000
    return df.groupBy("key", minute.alias("_m")).agg(
        F.count(F.lit(1)).alias("pings"),
        F.count("reading").alias("readings"),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
        F.avg("reading").alias("mean_reading"),
    ).select(
        "key",
        ms_to_ts(F.col("_m")).alias("minute_start"),
        "pings",
        "readings",
        "min_reading",
        "max_reading",
        "mean_reading",
    )


def tower_silence_gaps(spark: SparkSession, base_dir: str, silence_ms: int = 300_000) -> DataFrame:
    """Every silence longer than ``silence_ms`` between consecutive pings of a tower.

    The previous ping time is a running maximum in event-time order, blocked
    by the minute so the busiest tower is spread over many tasks.
    """
    df = pings(spark, base_dir).select("key", "ts", "log_offset")
    scanned = prefix_scan(
        df,
        ["key"],
        ["ts", "log_offset"],
        [ScanSpec("last_ping", "max", F.col("ts"), inclusive=False)],
        block=time_block("ts", 60_000),
    )
    gap = F.unix_millis("ts") - F.unix_millis("last_ping")
    return scanned.where(gap > silence_ms).select(
        "key", "last_ping", F.col("ts").alias("next_ping"), gap.alias("gap_ms")
    )


def approx_heavy_towers(spark: SparkSession, base_dir: str, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Towers sending at least ``share`` of all pings, from one bounded-memory pass."""
    return heavy_hitters(pings(spark, base_dir), "key", share, error).withColumnRenamed("estimate", "pings_estimate")


def approx_reading_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of each tower's numeric readings."""
    df = pings(spark, base_dir).withColumn("reading", parse_double_text("value")).where(F.col("reading").isNotNull())
    q = F.percentile_approx("reading", [0.5, 0.95], accuracy)
    return df.groupBy("key").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q")).select(
        "key", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def _steepest(earlier: F.Column, later: F.Column) -> F.Column:
    drop = F.greatest(earlier["drop"], later["drop"], earlier["high"] - later["low"])
    return F.struct(F.greatest(earlier["high"], later["high"]).alias("high"), F.least(earlier["low"], later["low"]).alias("low"), drop.alias("drop"))


def _longest(earlier: F.Column, later: F.Column) -> F.Column:
    """Declining runs of two stretches of readings: the one at the start, the one at the end and the longest."""
    goes_on = later["first"] < earlier["last"]
    head = F.when(goes_on & (earlier["head"] == earlier["n"]), earlier["n"] + later["head"]).otherwise(earlier["head"])
    tail = F.when(goes_on & (later["tail"] == later["n"]), earlier["tail"] + later["n"]).otherwise(later["tail"])
    across = F.when(goes_on, earlier["tail"] + later["head"]).otherwise(F.lit(1).cast("long"))
    return F.struct(
        earlier["first"].alias("first"),
        later["last"].alias("last"),
        (earlier["n"] + later["n"]).alias("n"),
        head.alias("head"),
        tail.alias("tail"),
        F.greatest(earlier["best"], later["best"], across).alias("best"),
    )


#: What ``fold_by_key_user_functions`` finds in a tower's readings.
SIGNAL_FOLDS = {
    "readings": Fold(lambda a, b: a + b, lift=lambda v: F.lit(1).cast("long")),
    "lowest_reading": Fold(lambda a, b: F.least(a, b)),
    "worst_drop": Fold(
        _steepest,
        lift=lambda v: F.struct(v.alias("high"), v.alias("low"), F.lit(0.0).alias("drop")),
        finish=lambda state: state["drop"],
    ),
    "longest_decline": Fold(
        _longest,
        lift=lambda v: F.struct(v.alias("first"), v.alias("last"), *[F.lit(1).cast("long").alias(c) for c in ("n", "head", "tail", "best")]),
        finish=lambda state: state["best"],
    ),
}


def fold_by_key_user_functions(spark: SparkSession, base_dir: str, folds: dict[str, Fold] = SIGNAL_FOLDS) -> DataFrame:
    """A caller's folds over each tower's readings in arrival order: by default their number, the weakest one,
    the worst drop from an earlier to a later one, and the longest unbroken decline."""
    readings = pings(spark, base_dir).withColumn("reading", parse_double_text("value")).where(F.col("reading").isNotNull())
    return fold_by_key(readings, folds, offset_block(size=1 << 16), value="reading", order=["log_offset", "partition_id"])


def concurrent_tower_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spans of time in which the same number of towers, at least one, has sent nothing for over five minutes."""
    gaps = tower_silence_gaps(spark, base_dir)
    edges = F.explode(F.array(F.struct(F.col("last_ping").alias("ts"), F.lit(1).alias("n")), F.struct(F.col("next_ping").alias("ts"), F.lit(-1).alias("n"))))
    turns = gaps.select(edges.alias("e")).groupBy(F.lit(0).alias("all"), F.col("e.ts").alias("ts")).agg(F.sum("e.n").alias("n")).where("n != 0")
    block = time_block("ts", 3_600_000)
    turns = prefix_scan(turns, ["all"], ["ts"], [ScanSpec("silent_towers", "sum", F.col("n"))], block=block)
    turns = prefix_scan(turns, ["all"], ["ts"], [ScanSpec("span_end", "min", F.col("ts"), inclusive=False)], block=block, descending=True)
    return turns.where("silent_towers > 0").select(F.col("ts").alias("span_start"), "span_end", "silent_towers")


# Oracle SQL (DuckDB) stating each job's result over the raw export, used by
# the tests as an independent oracle. Stream time is the running maximum of
# earlier-arrived timestamps in the log partition.
_PINGS_CTE = """
WITH r AS (SELECT DISTINCT topic, partition_id, log_offset, key, value, ts
           FROM sensor_readings WHERE key IS NOT NULL),
st AS (SELECT *, epoch_us(ts) // 1000 AS ms,
              max(epoch_us(ts) // 1000) OVER (PARTITION BY partition_id ORDER BY log_offset
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st_ms,
              max(epoch_us(ts) // 1000) OVER (PARTITION BY partition_id) AS hw_ms
       FROM r)
"""

COUNT_PINGS_TUMBLING_SQL = _PINGS_CTE + """,
w AS (SELECT *, (ms // 5000) * 5000 AS ws FROM st),
a AS (SELECT * FROM w WHERE st_ms IS NULL OR ws + 5000 > st_ms)
SELECT log_offset, key, make_timestamp(ws * 1000) AS window_start,
       key || '@' || CAST(ws AS VARCHAR) AS out_key,
       count(*) OVER (PARTITION BY key, ws ORDER BY log_offset ROWS UNBOUNDED PRECEDING) AS count
FROM a
"""

COUNT_PINGS_HOPPING_SQL = _PINGS_CTE + """,
w AS (SELECT st.*, (ms // 30000) * 30000 - k * 30000 AS ws FROM st, (VALUES (0), (1)) AS t(k)),
a AS (SELECT * FROM w WHERE ws >= 0 AND ws <= ms AND ms < ws + 60000 AND (st_ms IS NULL OR ws + 60000 > st_ms))
SELECT log_offset, key, make_timestamp(ws * 1000) AS window_start,
       key || '@' || CAST(ws AS VARCHAR) AS out_key,
       count(*) OVER (PARTITION BY key, ws ORDER BY log_offset ROWS UNBOUNDED PRECEDING) AS count
FROM a
"""

FINAL_PING_COUNTS_SQL = _PINGS_CTE + """,
w AS (SELECT *, (ms // 5000) * 5000 AS ws FROM st)
SELECT key, make_timestamp(ws * 1000) AS window_start, count(*) AS count
FROM w WHERE (st_ms IS NULL OR ws + 5000 > st_ms) AND hw_ms >= ws + 5000
GROUP BY key, ws
"""

PING_WINDOWS_WITH_GRACE_SQL = _PINGS_CTE + """,
w AS (SELECT *, (ms // 5000) * 5000 AS ws FROM st)
SELECT key, make_timestamp(ws * 1000) AS window_start, count(*) AS count
FROM w WHERE (st_ms IS NULL OR ws + 10000 > st_ms) AND hw_ms >= ws + 10000
GROUP BY key, ws
"""

EARLY_FINAL_PING_COUNTS_SQL = _PINGS_CTE + """,
w AS (SELECT *, (ms // 60000) * 60000 AS ws FROM st),
a AS (SELECT * FROM w WHERE st_ms IS NULL OR ws + 60000 > st_ms)
SELECT 'early' AS phase, key, make_timestamp(ws * 1000) AS window_start,
       count(*) OVER (PARTITION BY key, ws ORDER BY log_offset ROWS UNBOUNDED PRECEDING) AS count,
       log_offset
FROM a
UNION ALL
SELECT 'final' AS phase, key, make_timestamp(ws * 1000) AS window_start, count(*) AS count,
       CAST(NULL AS BIGINT) AS log_offset
FROM a WHERE hw_ms >= ws + 60000 GROUP BY key, ws
"""

LATE_PING_ROWS_SQL = _PINGS_CTE + """
SELECT log_offset, key, make_timestamp((ms // 60000) * 60000 * 1000) AS window_start,
       make_timestamp(st_ms * 1000) AS stream_time,
       CASE WHEN st_ms IS NOT NULL AND (ms // 60000) * 60000 + 60000 <= st_ms THEN 'late' ELSE 'admitted' END AS status
FROM st
"""

LATE_PINGS_PER_WINDOW_SQL = _PINGS_CTE + """
SELECT key, make_timestamp((ms // 60000) * 60000 * 1000) AS window_start, count(*) AS records,
       count(*) FILTER (WHERE st_ms IS NOT NULL AND (ms // 60000) * 60000 + 60000 <= st_ms) AS late_no_grace,
       count(*) FILTER (WHERE st_ms IS NOT NULL AND (ms // 60000) * 60000 + 65000 <= st_ms) AS late_with_grace
FROM st GROUP BY key, ms // 60000
"""

TOWER_READING_STATS_MINUTE_SQL = """
WITH r AS (SELECT DISTINCT topic, partition_id, log_offset, key, value, ts
           FROM sensor_readings WHERE key IS NOT NULL),
p AS (SELECT key, (epoch_us(ts) // 60000000) * 60000 AS m,
             CASE WHEN regexp_full_match(value, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(value AS DOUBLE) END AS x
      FROM r)
SELECT key, make_timestamp(m * 1000) AS minute_start, count(*) AS pings, count(x) AS readings,
       min(x) AS min_reading, max(x) AS max_reading, avg(x) AS mean_reading
FROM p GROUP BY key, m
"""

TOWER_SILENCE_GAPS_SQL = """
WITH r AS (SELECT DISTINCT topic, partition_id, log_offset, key, ts
           FROM sensor_readings WHERE key IS NOT NULL),
l AS (SELECT key, ts, lag(ts) OVER (PARTITION BY key ORDER BY ts, log_offset) AS prev FROM r)
SELECT key, prev AS last_ping, ts AS next_ping, epoch_us(ts) // 1000 - epoch_us(prev) // 1000 AS gap_ms
FROM l WHERE prev IS NOT NULL AND epoch_us(ts) // 1000 - epoch_us(prev) // 1000 > 300000
"""

CONCURRENT_TOWER_OUTAGES_SQL = f"""
WITH gaps AS ({TOWER_SILENCE_GAPS_SQL}),
turns AS (SELECT ts, sum(n) AS n FROM (SELECT last_ping AS ts, 1 AS n FROM gaps UNION ALL SELECT next_ping, -1 FROM gaps) GROUP BY ts HAVING sum(n) <> 0),
spans AS (SELECT ts AS span_start, lead(ts) OVER (ORDER BY ts) AS span_end, CAST(sum(n) OVER (ORDER BY ts) AS BIGINT) AS silent_towers FROM turns)
SELECT * FROM spans WHERE silent_towers > 0
"""

# A decline ends where a reading isn't lower than the one before it.
FOLD_BY_KEY_USER_FUNCTIONS_SQL = """
WITH r AS (SELECT DISTINCT topic, partition_id, log_offset, key, value, ts FROM sensor_readings WHERE key IS NOT NULL),
p AS (SELECT key, log_offset, partition_id, CAST(value AS DOUBLE) AS x FROM r WHERE regexp_full_match(value, '-?[0-9]+(\\.[0-9]+)?')),
s AS (SELECT *, max(x) OVER w - x AS fall, CASE WHEN x < lag(x) OVER w THEN 0 ELSE 1 END AS turn
      FROM p WINDOW w AS (PARTITION BY key ORDER BY log_offset, partition_id)),
d AS (SELECT *, sum(turn) OVER (PARTITION BY key ORDER BY log_offset, partition_id) AS run FROM s),
n AS (SELECT key, run, count(*) AS n FROM d GROUP BY ALL)
SELECT key, count(*) AS readings, min(x) AS lowest_reading, max(fall) AS worst_drop,
       (SELECT max(n) FROM n WHERE n.key = d.key) AS longest_decline
FROM d GROUP BY key
"""
