"""Jobs over payment messages (the ``payment_msgs`` export).

Three topics share the export: ``payments`` and the two retry topics
``retry-1`` and ``retry-2``. Keys are transaction ids; values look like
``charge:<cents>:<currency>``, possibly behind a routing prefix. Headers carry
a ``trace-id`` and an ``attempt`` counter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.numbers import parse_ascii_long
from eventide.functions.payloads import header_count, last_header, set_header
from eventide.operators.dedup import accepted_records, surviving_anchors
from eventide.operators.routing import retry_destination
from eventide.operators.stateful import KeyedStep, run_keyed_steps
from eventide.operators.windows import utc_date, utc_hour
from eventide.sinks.storage import completed, fresh_folder
from eventide.sources.topics import RECORD_ID, read_records

TABLE = "payment_msgs"
ALL_TOPICS = ("payments", "retry-1", "retry-2")
RETRY_TOPICS = ("retry-1", "retry-2")

# A charge payload: optional routing prefix, "charge:", cents, ":", currency.
CHARGE_PATTERN = "\\A(retry1:|retry2:|fail:|FAIL:)?charge:([0-9]+):([^:]+)\\z"


def payment_records(spark: SparkSession, base_dir: str, topics=ALL_TOPICS, headers: bool = False) -> DataFrame:
    cols = ["key", "value", "ts"] + (["headers"] if headers else [])
    return read_records(spark, base_dir, TABLE, topics=topics, columns=cols, with_headers=headers)


def route_payment_retries(spark: SparkSession, base_dir: str, also: Sequence[str] = ()) -> DataFrame:
    """One routing pass over the payment and retry topics read as one stream."""
    df = payment_records(spark, base_dir)
    return df.select(
        "log_offset", F.col("topic").alias("source_topic"), "key", "value", retry_destination("value").alias("destination"), *also
    )


def dead_letter_volume_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly record counts per source topic and routing destination."""
    df = payment_records(spark, base_dir)
    return df.groupBy(
        utc_hour("ts").alias("hour"),
        F.col("topic").alias("source_topic"),
        retry_destination("value").alias("destination"),
    ).agg(F.count(F.lit(1)).alias("records"))


def merge_payment_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three payment topics merged into one stream, resends kept."""
    return payment_records(spark, base_dir).select(
        F.col("topic").alias("source_topic"), "log_offset", "key", "value", "ts"
    )


def extract_attempt_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last ``attempt`` header of each record as text, and how many there are."""
    df = payment_records(spark, base_dir, headers=True)
    return df.select(
        "log_offset",
        "topic",
        "key",
        last_header("headers", "attempt").alias("attempt"),
        header_count("headers", "attempt").cast("int").alias("attempt_headers"),
    )


def parse_charges(df: DataFrame) -> DataFrame:
    """Add ``_parsed``, ``prefix``, ``amount_cents`` and ``currency`` from charge payloads."""
    v = F.col("value")
    matches = F.coalesce(v.rlike(CHARGE_PATTERN), F.lit(False))
    amount = F.regexp_extract(v, CHARGE_PATTERN, 2).try_cast("bigint")
    ok = matches & amount.isNotNull()
    prefix = F.regexp_extract(v, CHARGE_PATTERN, 1)
    return df.select(
        *df.columns,
        ok.alias("_parsed"),
        F.when(ok & (prefix != F.lit("")), prefix).alias("prefix"),
        F.when(ok, amount).alias("amount_cents"),
        F.when(ok, F.regexp_extract(v, CHARGE_PATTERN, 3)).alias("currency"),
    )


def split_charges(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed charges, unparsable records for the dead-letter table)."""
    parsed = parse_charges(df)
    good = parsed.where("_parsed").drop("_parsed")
    bad = parsed.where(~F.col("_parsed")).select(*df.columns)
    return good, bad


def parse_charge_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split payloads into routing prefix, amount in cents and currency."""
    good, _ = split_charges(payment_records(spark, base_dir))
    return good.select("topic", "log_offset", "key", "prefix", "amount_cents", "currency")


def _payments_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return payment_records(spark, base_dir, topics=("payments",))


def accepted_payments(spark: SparkSession, base_dir: str, window_ms: int = 600_000) -> DataFrame:
    """Records of topic ``payments`` accepted by the ten-minute anchored dedup."""
    return accepted_records(_payments_topic(spark, base_dir), window_ms)


def dedup_payments(spark: SparkSession, base_dir: str, window_ms: int = 600_000) -> DataFrame:
    """Pass a payment on only if its transaction is new or last accepted over ten minutes earlier."""
    acc = accepted_payments(spark, base_dir, window_ms)
    return acc.where(F.col("value").isNotNull()).select("log_offset", "key", "value", "ts")


def duplicate_charge_report(spark: SparkSession, base_dir: str, window_ms: int = 600_000) -> DataFrame:
    """Per transaction sent more than once: copies, accepted and suppressed counts."""
    records = _payments_topic(spark, base_dir).where(F.col("key").isNotNull())
    copies = records.groupBy("key").agg(
        F.count(F.lit(1)).alias("copies"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    ).where(F.col("copies") >= 2)
    accepted = accepted_records(records, window_ms).groupBy("key").agg(F.count(F.lit(1)).alias("accepted"))
    return copies.join(accepted, "key", "inner").select(
        "key",
        "copies",
        "accepted",
        (F.col("copies") - F.col("accepted")).alias("suppressed"),
        "first_ts",
        "last_ts",
    )


def accepted_charge_totals_daily(spark: SparkSession, base_dir: str, window_ms: int = 600_000) -> DataFrame:
    """Daily charged amount per currency and outcome over deduplicated payments."""
    emitted = accepted_payments(spark, base_dir, window_ms).where(F.col("value").isNotNull())
    good, _ = split_charges(emitted)
    outcome = (
        F.when(F.col("prefix").isin("fail:", "FAIL:"), F.lit("failed"))
        .when(F.col("prefix").isin("retry1:", "retry2:"), F.lit("retry"))
        .otherwise(F.lit("charged"))
    )
    return good.groupBy(utc_date("ts").alias("day"), "currency", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("charges"),
        F.sum(F.col("amount_cents").cast("decimal(38,0)")).cast("bigint").alias("total_cents"),
    )


def dedup_state_expiry(spark: SparkSession, base_dir: str, window_ms: int = 600_000, ttl_ms: int = 600_000) -> DataFrame:
    """Dedup anchors that survive eviction at the end of the input (event-time clock)."""
    records = _payments_topic(spark, base_dir)
    now = records.agg(F.max("ts").alias("now"))
    return surviving_anchors(accepted_records(records, window_ms), now, ttl_ms)


#: Largest attempt that is told apart; one more still fits a 32-bit integer.
MAX_ATTEMPT = 2**31 - 2


def attempt_number(headers: str = "headers") -> F.Column:
    """The last ``attempt`` header as ASCII digits; 0 when missing or not digits.

    A number beyond ``MAX_ATTEMPT``, of any length, counts as ``MAX_ATTEMPT``.
    """
    header = last_header(headers, "attempt")
    parsed = F.least(parse_ascii_long(header), F.lit(MAX_ATTEMPT))
    return F.when(header.rlike("\\A[0-9]+\\z"), F.coalesce(parsed, F.lit(MAX_ATTEMPT))).otherwise(F.lit(0)).cast("bigint")


def backoff_route(df: DataFrame, attempt: F.Column, max_attempts: int = 3, base_ms: int = 1000) -> DataFrame:
    """Route like the retry router, counting attempts and scheduling retries.

    A record bound for a retry topic gets ``next_attempt = attempt + 1``; past
    ``max_attempts`` it is dead-lettered instead, else it is due at
    ``ts + base_ms * 2^attempt``. Others keep their attempt and have no due time.
    """
    dest = retry_destination("value")
    is_retry = dest.isin(*RETRY_TOPICS)
    nxt = F.when(is_retry, attempt + 1).otherwise(attempt)
    exhausted = is_retry & (nxt > max_attempts)
    final_dest = F.when(exhausted, F.lit("dlq")).otherwise(dest)
    due = F.when(
        is_retry & ~exhausted,
        F.timestamp_millis(F.unix_millis("ts") + F.lit(base_ms) * F.pow(F.lit(2), F.least(attempt, F.lit(40))).cast("bigint")),
    )
    return df.select(*df.columns, final_dest.alias("destination"), nxt.cast("int").alias("next_attempt"), due.alias("due_at"))


def retry_with_backoff(spark: SparkSession, base_dir: str, max_attempts: int = 3) -> DataFrame:
    """One retry round: route by prefix, count attempts, back off, dead-letter after the last."""
    df = payment_records(spark, base_dir, headers=True)
    routed = backoff_route(df, attempt_number("headers"), max_attempts)
    return routed.select(
        F.col("topic").alias("source_topic"), "log_offset", "key", "value", "destination", "next_attempt", "due_at"
    )


def outgoing_retry_records(routed: DataFrame) -> DataFrame:
    """Records bound for a retry topic, with the attempt count written into their headers."""
    return routed.where(F.col("destination").isin(*RETRY_TOPICS)).withColumn(
        "headers", set_header("headers", "attempt", F.col("next_attempt").cast("string"))
    )


_ROUND_SCHEMA = T.StructType(
    [
        T.StructField("source_topic", T.StringType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("attempt", T.LongType()),
        T.StructField("destination", T.StringType()),
        T.StructField("next_attempt", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
    ]
)


def retry_until_settled(
    spark: SparkSession, base_dir: str, max_attempts: int = 3, folder: str | None = None
) -> DataFrame:
    """Run retry rounds until every record settles in the output or the dead-letter queue.

    Each round's routed records are written to the shared work folder before
    the next round reads the retry-bound ones back, so lineage never grows
    across rounds. Every run starts afresh, unless the caller names a ``folder``:
    then a stopped run over the same input resumes after its last completed
    round. The number of rounds is bounded by ``max_attempts + 1``.
    """
    folder = folder or fresh_folder(spark, "retry_until_settled")
    df = payment_records(spark, base_dir, headers=True)
    pending = df.select(
        F.col("topic").alias("source_topic"), "log_offset", "key", "value", "ts", attempt_number("headers").alias("attempt")
    )
    rounds = []
    n = 1
    while True:
        target = f"{folder}/round={n}"
        if not completed(spark, target):
            routed = backoff_route(pending, F.col("attempt"), max_attempts).drop("due_at")
            routed.withColumn("round", F.lit(n)).write.mode("overwrite").parquet(target)
        done = spark.read.schema(_ROUND_SCHEMA).parquet(target)
        rounds.append(done)
        retry = done.where(F.col("destination").isin(*RETRY_TOPICS))
        if retry.isEmpty() or n > max_attempts + 1:
            break
        pending = retry.select(
            "source_topic", "log_offset", "key", "value", "ts", F.col("next_attempt").cast("bigint").alias("attempt")
        )
        n += 1
    all_rounds = rounds[0]
    for r in rounds[1:]:
        all_rounds = all_rounds.unionByName(r)
    return all_rounds.where(~F.col("destination").isin(*RETRY_TOPICS)).select(
        "source_topic",
        "log_offset",
        "key",
        F.col("destination").alias("final_destination"),
        F.col("next_attempt").alias("attempts"),
        F.col("round").alias("rounds"),
    )


def delivery_trace_step() -> KeyedStep:
    """Example user function: per transaction, number each delivery and time its gaps.

    State: (deliveries so far, time of the previous delivery, time of the first).
    """
    out = T.StructType(
        [
            T.StructField("key", T.StringType()),
            T.StructField("log_offset", T.LongType()),
            T.StructField("seq", T.LongType()),
            T.StructField("since_prev_ms", T.LongType()),
            T.StructField("since_first_ms", T.LongType()),
        ]
    )

    def step(key, state, row):
        seen, prev_ms, first_ms = state
        offset, ts_ms = row
        seen = (seen or 0) + 1
        first_ms = ts_ms if first_ms is None else first_ms
        gap = None if prev_ms is None else ts_ms - prev_ms
        return (seen, ts_ms, first_ms), [(key, offset, seen, gap, ts_ms - first_ms)]

    return KeyedStep(
        inputs=["log_offset", "ts_ms"],
        state_schema=T.StructType(
            [
                T.StructField("seen", T.LongType()),
                T.StructField("prev_ms", T.LongType()),
                T.StructField("first_ms", T.LongType()),
            ]
        ),
        output_schema=out,
        initial=(None, None, None),
        step=step,
        name="delivery_trace",
    )


def payment_attempt_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour, payments that settled on the first attempt, after one or more retries, or in the dead-letter queue.

    A payment's last record decides. Retries still under way count as dead-lettered, since none of them settles.
    """
    records = payment_records(spark, base_dir, headers=True).where(F.col("key").isNotNull())
    attempt = F.regexp_extract(F.coalesce(last_header("headers", "attempt"), F.lit("")), "\\A0*([0-9]*)\\z", 1)  # digits of any length
    state = F.struct("ts", attempt.alias("attempt"), (retry_destination("value") == "output").alias("settled"))
    last = records.groupBy("key").agg(F.max_by(state, F.struct("ts", "log_offset", "partition_id")).alias("last")).select("last.*")
    tries = {"first_attempt": F.col("attempt").isin("", "1"), "one_retry": F.col("attempt") == "2", "two_or_more_retries": ~F.col("attempt").isin("", "1", "2")}
    return last.groupBy(utc_hour("ts").alias("hour")).agg(
        F.count("*").alias("payments"),
        *[F.count_if(F.col("settled") & when).alias(name) for name, when in tries.items()],
        F.count_if(~F.col("settled")).alias("dead_lettered"),
    )


def resend_gap_step() -> KeyedStep:
    """User function: the number of each copy of a payment and the time since the one before it."""

    def step(key, state, row):
        copies, previous = state
        partition, offset, ts_ms = row
        copies = (copies or 0) + 1
        return (copies, ts_ms), [(partition, offset, key, copies, None if previous is None else ts_ms - previous)]

    return KeyedStep(
        inputs=["partition_id", "log_offset", "ts_ms"],
        state_schema=T.StructType.fromDDL("copies long, previous_ms long"),
        output_schema=T.StructType.fromDDL("partition_id int, log_offset long, key string, copy_no long, gap_ms long"),
        initial=(None, None),
        step=step,
        name="resend_gap",
    )


def stateful_transform_user_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run a user step function over each transaction's records in arrival order."""
    df = payment_records(spark, base_dir).where(F.col("key").isNotNull())
    staged = df.select("key", *RECORD_ID, F.unix_millis("ts").alias("ts_ms"))
    return run_keyed_steps(staged, delivery_trace_step(), "key", ["log_offset", "partition_id", "topic"])


# Oracle SQL (DuckDB) for the exactly stated payment jobs.
_DISTINCT = "SELECT DISTINCT topic, partition_id, log_offset, key, value, ts FROM payment_msgs"
_DEST = """CASE WHEN value IS NULL OR starts_with(value, 'fail:') THEN 'dlq'
     WHEN starts_with(value, 'retry2:') THEN 'retry-2'
     WHEN starts_with(value, 'retry1:') THEN 'retry-1' ELSE 'output' END"""

ROUTE_PAYMENT_RETRIES_SQL = f"""
SELECT log_offset, topic AS source_topic, key, value, {_DEST} AS destination FROM ({_DISTINCT})
"""

DEAD_LETTER_VOLUME_HOURLY_SQL = f"""
SELECT date_trunc('hour', ts) AS hour, topic AS source_topic, {_DEST} AS destination, count(*) AS records
FROM ({_DISTINCT}) GROUP BY ALL
"""

MERGE_PAYMENT_TOPICS_SQL = f"SELECT topic AS source_topic, log_offset, key, value, ts FROM ({_DISTINCT})"

PARSE_CHARGE_VALUES_SQL = f"""
WITH m AS (SELECT *, regexp_extract(value, '^(retry1:|retry2:|fail:|FAIL:)?charge:([0-9]+):([^:]+)$',
                                    ['p', 'a', 'c']) AS g
           FROM ({_DISTINCT}) WHERE regexp_full_match(value, '(retry1:|retry2:|fail:|FAIL:)?charge:([0-9]+):([^:]+)'))
SELECT topic, log_offset, key, nullif(g.p, '') AS prefix, TRY_CAST(g.a AS BIGINT) AS amount_cents, g.c AS currency
FROM m WHERE TRY_CAST(g.a AS BIGINT) IS NOT NULL
"""

# The anchored dedup carried through a recursive query over each key's records.
_ACCEPTED_CTE = """
WITH RECURSIVE r AS (SELECT DISTINCT topic, partition_id, log_offset, key, value, ts FROM payment_msgs
                     WHERE topic = 'payments' AND key IS NOT NULL),
n AS (SELECT *, epoch_us(ts) // 1000 AS ms, row_number() OVER (PARTITION BY key ORDER BY log_offset) AS i FROM r),
walk AS (
  SELECT key, i, ms AS anchor, true AS acc, log_offset, value, ts FROM n WHERE i = 1
  UNION ALL
  SELECT n.key, n.i,
         CASE WHEN n.ms - w.anchor > 600000 THEN n.ms ELSE w.anchor END,
         n.ms - w.anchor > 600000, n.log_offset, n.value, n.ts
  FROM walk w JOIN n ON n.key = w.key AND n.i = w.i + 1),
acc AS (SELECT * FROM walk WHERE acc)
"""

DEDUP_PAYMENTS_SQL = _ACCEPTED_CTE + "SELECT log_offset, key, value, ts FROM acc WHERE value IS NOT NULL"

DUPLICATE_CHARGE_REPORT_SQL = _ACCEPTED_CTE + """
SELECT c.key, c.copies, a.accepted, c.copies - a.accepted AS suppressed, c.first_ts, c.last_ts
FROM (SELECT key, count(*) AS copies, min(ts) AS first_ts, max(ts) AS last_ts FROM r GROUP BY key HAVING count(*) >= 2) c
JOIN (SELECT key, count(*) AS accepted FROM acc GROUP BY key) a USING (key)
"""

ACCEPTED_CHARGE_TOTALS_DAILY_SQL = _ACCEPTED_CTE + """,
m AS (SELECT ts, regexp_extract(value, '^(retry1:|retry2:|fail:|FAIL:)?charge:([0-9]+):([^:]+)$', ['p', 'a', 'c']) AS g
      FROM acc WHERE regexp_full_match(value, '(retry1:|retry2:|fail:|FAIL:)?charge:([0-9]+):([^:]+)'))
SELECT CAST(ts AS DATE) AS day, g.c AS currency,
       CASE WHEN g.p IN ('fail:', 'FAIL:') THEN 'failed' WHEN g.p IN ('retry1:', 'retry2:') THEN 'retry' ELSE 'charged' END AS outcome,
       count(*) AS charges, CAST(sum(CAST(g.a AS DECIMAL(38, 0))) AS BIGINT) AS total_cents
FROM m WHERE TRY_CAST(g.a AS BIGINT) IS NOT NULL GROUP BY ALL
"""

DEDUP_STATE_EXPIRY_SQL = _ACCEPTED_CTE + """,
now AS (SELECT max(ts) AS now FROM payment_msgs WHERE topic = 'payments'),
an AS (SELECT key, max(ts) AS anchor FROM acc GROUP BY key)
SELECT key, anchor, epoch_us(now) // 1000 - epoch_us(anchor) // 1000 AS age_ms
FROM an, now WHERE epoch_us(now) // 1000 - epoch_us(anchor) // 1000 <= 600000
"""

_ATTEMPT = """coalesce(TRY_CAST(CASE WHEN regexp_full_match(decode(list_filter(headers, lambda h: h.key = 'attempt')[-1].value), '[0-9]+')
      THEN decode(list_filter(headers, lambda h: h.key = 'attempt')[-1].value) END AS BIGINT), 0)"""

RETRY_WITH_BACKOFF_SQL = f"""
WITH r AS (SELECT DISTINCT topic, partition_id, log_offset, key, value, ts, headers FROM payment_msgs),
a AS (SELECT *, {_ATTEMPT} AS attempt, {_DEST} AS dest FROM r),
b AS (SELECT *, CASE WHEN dest IN ('retry-1', 'retry-2') THEN attempt + 1 ELSE attempt END AS nxt FROM a)
SELECT topic AS source_topic, log_offset, key, value,
       CASE WHEN dest IN ('retry-1', 'retry-2') AND nxt > 3 THEN 'dlq' ELSE dest END AS destination,
       CAST(nxt AS INTEGER) AS next_attempt,
       CASE WHEN dest IN ('retry-1', 'retry-2') AND nxt <= 3
            THEN make_timestamp((epoch_us(ts) // 1000 + 1000 * CAST(pow(2, attempt) AS BIGINT)) * 1000) END AS due_at
FROM b
"""

# Retries keep their value, so a retry-bound record goes round until its
# attempt passes the cap; the closed form states the settled result.
RETRY_UNTIL_SETTLED_SQL = f"""
WITH r AS (SELECT DISTINCT topic, partition_id, log_offset, key, value, ts, headers FROM payment_msgs),
a AS (SELECT *, {_ATTEMPT} AS attempt, {_DEST} AS dest FROM r)
SELECT topic AS source_topic, log_offset, key,
       CASE WHEN dest IN ('retry-1', 'retry-2') THEN 'dlq' ELSE dest END AS final_destination,
       CAST(CASE WHEN dest IN ('retry-1', 'retry-2') THEN attempt + greatest(1, 4 - attempt) ELSE attempt END AS INTEGER) AS attempts,
       CAST(CASE WHEN dest IN ('retry-1', 'retry-2') THEN greatest(1, 4 - attempt) ELSE 1 END AS INTEGER) AS rounds
FROM a
"""

EXTRACT_ATTEMPT_HEADER_SQL = """
WITH r AS (SELECT DISTINCT topic, partition_id, log_offset, key, headers FROM payment_msgs)
SELECT log_offset, topic, key, decode(list_filter(headers, lambda h: h.key = 'attempt')[-1].value) AS attempt,
       CAST(coalesce(len(list_filter(headers, lambda h: h.key = 'attempt')), 0) AS INTEGER) AS attempt_headers
FROM r
"""

PAYMENT_ATTEMPT_FUNNEL_SQL = f"""
WITH r AS (SELECT DISTINCT topic, partition_id, log_offset, key, value, ts, headers FROM payment_msgs WHERE key IS NOT NULL),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY key ORDER BY ts DESC, log_offset DESC, partition_id DESC) = 1),
a AS (SELECT ts, {_DEST} = 'output' AS settled, decode(list_filter(headers, lambda h: h.key = 'attempt')[-1].value) AS t FROM l),
n AS (SELECT ts, settled, CASE WHEN regexp_full_match(t, '[0-9]+') THEN CAST(t AS HUGEINT) ELSE 0 END AS n FROM a)
SELECT date_trunc('hour', ts) AS hour, count(*) AS payments, count(*) FILTER (settled AND n <= 1) AS first_attempt,
       count(*) FILTER (settled AND n = 2) AS one_retry, count(*) FILTER (settled AND n > 2) AS two_or_more_retries,
       count(*) FILTER (NOT settled) AS dead_lettered
FROM n GROUP BY 1
"""
