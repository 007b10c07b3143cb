"""When each lab stops producing and when it resumes, from a stream of raw events.

Time is cut into slots as long as the quiet spell that counts as a stoppage, so no stoppage lies within
one slot.  Spark's state store keeps the first and last event of each lab in each slot; a stoppage is a gap between
neighbouring slots.  Copies of a message change no first or last event, and a late event
corrects its slot however late it comes, so stoppages found before shrink, split or vanish.

The clock is the latest arrival time of any message, valid or not: a lab that falls silent has a
stoppage as soon as the messages of others show that enough time has passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lensmeter.functions.job_text import decode_raw_events, utf8_text
from lensmeter.functions.job_text_sql import DISTINCT_MESSAGES_SQL, decoded_raw_events_sql
from lensmeter.functions.times import MS_PER_MINUTE
from lensmeter.sources.tables import MESSAGE_ID
from lensmeter.streaming.live_views import current_view, start_ahead_table, start_update_view

QUIET_MS = 30 * MS_PER_MINUTE
TOLERANCE_MS = 10 * MS_PER_MINUTE
SLOT_SCHEMA = "lab string, slot bigint, first bigint, last bigint, clock bigint"


def lab_events(messages: DataFrame) -> DataFrame:
    """Every message with ``lab`` and ``timestamp`` where it is an event: an object with a time and a lab."""
    texts = messages.select(*MESSAGE_ID, "msg_time", utf8_text("value").alias("text"))
    event = ~F.col("unparsable") & F.col("timestamp").isNotNull() & F.col("lab_id").isNotNull()
    return decode_raw_events(texts, "text", [*MESSAGE_ID, "msg_time"]).select(
        *MESSAGE_ID, "msg_time", F.when(event, F.col("lab_id")).alias("lab"), F.when(event, F.col("timestamp")).alias("timestamp")
    )


def active_slots(events: DataFrame, quiet_ms: int) -> DataFrame:
    """First and last event of each lab and slot, with the latest arrival; other messages share one row without a lab."""
    time = F.col("timestamp")
    # Division rounds towards zero; negative times move down by one, so that no slot is longer than the others.
    slot = F.expr(f"timestamp div {int(quiet_ms)}") - F.when(time < 0, 1).otherwise(0)
    # Rounded up: a part of a millisecond counts as "after".
    arrival = F.ceil(F.unix_micros("msg_time") / F.lit(1000).cast("decimal(5,0)")).cast("bigint")
    return events.groupBy("lab", slot.alias("slot")).agg(
        F.min(time).alias("first"), F.max(time).alias("last"), F.max(arrival).alias("clock")
    )


def stoppages_between(slots: DataFrame, quiet_ms: int) -> DataFrame:
    """``lab, stopped_at, resumed_at`` of every gap of more than ``quiet_ms`` between slots, and of every lab silent since."""
    clock = slots.agg(F.max("clock").alias("now"))
    following = F.lead("first").over(Window.partitionBy("lab").orderBy("slot"))
    gaps = slots.where("lab is not null").select("lab", F.col("last").alias("stopped_at"), following.alias("resumed_at"))
    # A difference beyond the range of long is a gap too.
    wide = F.coalesce(F.try_subtract("resumed_at", "stopped_at") > F.lit(int(quiet_ms)), F.lit(True))
    silent = F.col("stopped_at") < clock.scalar() - F.lit(int(quiet_ms))
    return gaps.where(F.when(F.col("resumed_at").isNull(), silent).otherwise(wide))


def start_stoppage_log(messages: DataFrame, folder: str, quiet_ms: int = QUIET_MS, tolerance_ms: int = TOLERANCE_MS, trigger: dict | None = None):
    """Start the log under ``folder``; return its streams.

    An event dated more than ``tolerance_ms`` after its arrival comes from a wrong clock: it goes to
    ``folder/ahead`` (as often as it arrives) and counts as a message without a lab.
    """
    events = lab_events(messages)
    latest = F.unix_millis("msg_time") + F.lit(int(tolerance_ms))
    ahead = F.coalesce(F.col("timestamp") > latest, F.lit(False))
    kept = events.withColumns({name: F.when(~ahead, F.col(name)) for name in ("lab", "timestamp")})
    return [
        start_ahead_table(events.where(ahead), folder, trigger),
        start_update_view(active_slots(kept, quiet_ms), folder, ["lab", "slot"], trigger),
    ]


def stoppages(spark: SparkSession, folder: str, quiet_ms: int = QUIET_MS) -> DataFrame:
    """The log as the last completed micro-batch leaves it: one row per stoppage, ``resumed_at`` null while it lasts."""
    return stoppages_between(current_view(spark, folder, ["lab", "slot"], SLOT_SCHEMA), quiet_ms)


# The same stoppages stated in SQL (DuckDB).
_EVENTS_SQL = decoded_raw_events_sql(DISTINCT_MESSAGES_SQL.format(table="raw_messages"), "text", "msg_time")
STREAM_LAB_STOPPAGES_SQL = f"""SELECT lab, stopped_at, resumed_at FROM (
  SELECT lab_id AS lab, "timestamp" AS stopped_at, lead("timestamp") OVER (PARTITION BY lab_id ORDER BY "timestamp") AS resumed_at
  FROM {_EVENTS_SQL} WHERE NOT unparsable AND "timestamp" IS NOT NULL AND lab_id IS NOT NULL
    AND NOT coalesce("timestamp" > epoch_ms(msg_time) + {TOLERANCE_MS}, false))
WHERE CASE WHEN resumed_at IS NULL
  THEN stopped_at::HUGEINT * 1000 + {QUIET_MS}000 < (SELECT max(epoch_us(msg_time)) FROM raw_messages)
  ELSE resumed_at::HUGEINT - stopped_at > {QUIET_MS} END"""
