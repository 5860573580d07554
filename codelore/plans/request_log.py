"""A denormalized table with one row per request, loaded incrementally by period."""

from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from codelore.operators.monitoring import build_request_records
from codelore.operators.skew import build_key_filter
from codelore.sources.stored_table import StoredTable

_ARRIVAL_COLUMNS = ("received_at", "logged_at", "served_at", "rated_at")


class RawLogs(NamedTuple):
    """The full chat_requests, serving_log, served_passages and review_feedback tables."""

    requests: DataFrame
    log: DataFrame
    served: DataFrame
    feedback: DataFrame


def load_period(
    logs: RawLogs,
    location: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Upsert the requests with any source row in [`start`, `end`), and return the table.

    Each affected request is rebuilt from all of its rows up to the high watermark, the latest `end`
    loaded so far. Late-arriving log rows or ratings therefore update old requests, and reloading
    an old period never reverts newer data.
    """
    table = StoredTable(logs.requests.sparkSession, location, ["request_id"])
    watermark = end
    if table.exists and end is not None:
        stored_watermark = table.properties["horizon"]
        watermark = stored_watermark and max(
            end, datetime.fromisoformat(stored_watermark)
        )
    filtered_logs = _filter_logs_by_period(logs, None, watermark)
    if start is not None or watermark != end:
        affected_ids = [
            df.select("request_id") for df in _filter_logs_by_period(logs, start, end)
        ]
        filtered_logs = map(
            build_key_filter(reduce(DataFrame.union, affected_ids)), filtered_logs
        )
    table.upsert(
        build_request_records(*filtered_logs),
        horizon=watermark and watermark.isoformat(),
    )
    return table.read()


def _filter_logs_by_period(
    logs: RawLogs, start: datetime | None, end: datetime | None
) -> list[DataFrame]:
    filtered_logs = []
    for df, arrival_column in zip(logs, _ARRIVAL_COLUMNS):
        if start is not None:
            df = df.where(col(arrival_column) >= start)
        if end is not None:
            df = df.where(col(arrival_column) < end)
        filtered_logs.append(df)
    return filtered_logs
