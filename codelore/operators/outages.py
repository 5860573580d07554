"""Detect outages in the serving log: time intervals with a high request error rate."""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
)

from codelore.functions.times import HOUR, micros, period_start
from codelore.operators.monitoring import has_failed
from codelore.operators.running import compute_global_offsets


@dataclass(frozen=True)
class AlarmRule:
    """Alarm when the error rate is at least `share` in a `window` that advances by `slide`."""

    window: timedelta = HOUR
    slide: timedelta = timedelta(minutes=10)
    share: float = 0.25

    def __post_init__(self) -> None:
        if min(self.window, self.slide) <= timedelta(0):
            raise ValueError(
                "windows and the time between their starts must be longer than 0"
            )

    @property
    def slot(self) -> timedelta:
        """The time bucket size: the greatest common divisor of `window` and `slide`."""
        return timedelta(microseconds=math.gcd(micros(self.window), micros(self.slide)))


def count_requests_by_slot(log: DataFrame, rule: AlarmRule = AlarmRule()) -> DataFrame:
    """Count distinct requests and failures per slot_start, for batch or streaming input."""
    deduped = log.select("request_id", "requested_at", "status_code").dropDuplicates(
        ["request_id"]
    )
    return deduped.groupBy(
        period_start("requested_at", rule.slot).alias("slot_start")
    ).agg(count("*").alias("requests"), count_if(has_failed()).alias("failures"))


def find_incidents(slots: DataFrame, rule: AlarmRule = AlarmRule()) -> DataFrame:
    """Merge overlapping or adjacent alarm windows into incidents.

    `slots` is the output of `count_requests_by_slot`. Returns incident_start, incident_end, the
    requests and failures in that interval, and the peak_error_rate across its windows. Cost scales
    with the time range covered, not the number of requests.
    """
    window, slide, slot = map(micros, (rule.window, rule.slide, rule.slot))
    slot_start = col("at")
    window_start = col("start")
    slots = slots.select(unix_micros("slot_start").alias("at"), "requests", "failures")
    window_slots = slots.withColumn("earlier", _explode_range(window, slide))
    window_slots = window_slots.withColumn(
        "start", slot_start - pmod(slot_start, lit(slide)) - col("earlier")
    )
    error_rate = (F.sum("failures") / F.sum("requests")).alias("rate")
    windows = (
        window_slots.where(slot_start < window_start + window)
        .groupBy("start")
        .agg(error_rate)
    )
    alarms = windows.where(col("rate") >= rule.share).withColumn(
        "later", _explode_range(window, slot)
    )
    alarm_slots = alarms.groupBy((window_start + col("later")).alias("at")).agg(
        F.max("rate").alias("rate")
    )
    alarm_slots = compute_global_offsets(
        alarm_slots.join(slots, "at", "left"), {"place": lit(1)}, ["at"]
    ).df
    # Gaps and islands: slot start minus row index * slot size is constant within an incident.
    incidents = alarm_slots.groupBy(
        (slot_start - col("place") * slot).alias("incident")
    ).agg(
        timestamp_micros(F.min(slot_start)).alias("incident_start"),
        timestamp_micros(F.max(slot_start) + slot).alias("incident_end"),
        F.sum("requests").alias("requests"),
        F.sum("failures").alias("failures"),
        F.max("rate").alias("peak_error_rate"),
    )
    return incidents.drop("incident")


def _explode_range(stop: int, step: int) -> Column:
    return explode(
        sequence(*(lit(number).cast("long") for number in (0, stop - 1, step)))
    )
