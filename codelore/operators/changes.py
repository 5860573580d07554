"""Change data capture (CDC) for the chunk table: compute and apply changes, and query history.

A feed row has the chunk columns, change_type and commit_version. A "delete" holds the old row and
any other type holds the new one. Rows may be duplicated or out of order; the highest
commit_version per key takes precedence.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from codelore.functions.text import text_hash, word_count
from codelore.operators.materialize import materialize, measure
from codelore.operators.running import (
    compute_global_offsets,
    with_offsets,
    with_running_aggregate,
)
from codelore.operators.skew import keep_latest_per_key, skew_lookup_join

_CHANGE_KEY = ["row_no", "commit_version"]
# Table snapshots are first compared in ranges of 256 keys.
_RANGE_BITS = 8
# Changed ranges are broadcast, so adjacent ranges are merged until at most this many remain.
_MOST_RANGES = 1 << 20


def is_delete() -> Column:
    """Return whether a feed row is a delete."""
    return col("change_type") == "delete"


def compute_chunk_changes(
    old: DataFrame, new: DataFrame, version: int, key: str = "row_no"
) -> DataFrame:
    """Diff the snapshots `old` and `new` and return the feed rows as a single commit.

    Only rows in the ranges from `find_changed_ranges` are shuffled. Both snapshots are read twice
    and should be materialized.
    """
    changed_ranges, key_range = measure(find_changed_ranges(old, new, key)), _key_range(
        new, key
    )
    while changed_ranges.rows > _MOST_RANGES:
        changed_ranges = measure(
            changed_ranges.df.select(_coarsen_key_range(col("key_range"))).distinct()
        )
        key_range = _coarsen_key_range(key_range)

    def select_candidates(df: DataFrame, alias: str) -> DataFrame:
        with_range = df.select(key, key_range, struct(*new.columns).alias(alias))
        return with_range.join(
            broadcast(changed_ranges.df), "key_range", "left_semi"
        ).drop("key_range")

    joined = select_candidates(old, "old").join(
        select_candidates(new, "new"), key, "full"
    )
    return _states_to_changes(
        joined.withColumn("commit_version", lit(version).cast("long"))
    )


def find_changed_ranges(
    old: DataFrame, new: DataFrame, key: str = "row_no"
) -> DataFrame:
    """Return each key_range in which two tables with a unique, non-null key differ.

    Each task XORs its row hashes into a 128-bit digest per range, so rows that are identical in
    both tables cancel out. Only the digests are shuffled.
    """
    # Spark's hash skips nulls, including in arrays and structs, so encode them explicitly.
    values = [
        col(name).cast("string") if "<" in dtype else name for name, dtype in new.dtypes
    ]
    hash_inputs = [*values, *map(isnull, new.columns)]
    checksums = (
        bit_xor(xxhash64(lit(salt), *hash_inputs)).alias(salt)
        for salt in ("high", "low")
    )
    combined = old.select(*new.columns).union(new)
    digests = combined.groupBy(_key_range(new, key)).agg(*checksums)
    return digests.where("high != 0 OR low != 0").select("key_range")


def get_latest_changes(feed: DataFrame, key: str = "row_no") -> DataFrame:
    """Return the change with the highest commit_version for each key."""
    return keep_latest_per_key(feed, [key], ["commit_version"])


def apply_changes(
    chunks: DataFrame, feed: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Apply the feed to `chunks`, optionally limited to commits at or before `as_of`.

    commit_version identifies the change that last wrote a row and is null for unchanged rows.
    """
    if as_of is not None:
        feed = feed.where(col("committed_at") <= as_of)
    unchanged = chunks.join(feed.select("row_no").distinct(), "row_no", "left_anti")
    upserts = (
        get_latest_changes(feed)
        .where(~is_delete())
        .select(*chunks.columns, "commit_version")
    )
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def compact_changes(chunks: DataFrame, feed: DataFrame) -> DataFrame:
    """Compact the feed to at most one change per key, with the same net effect on `chunks`."""
    row = struct(*chunks.columns)
    new_row = when(~is_delete(), row).alias("new")
    latest = get_latest_changes(feed).select("row_no", "commit_version", new_row)
    return _states_to_changes(
        latest.join(chunks.select("row_no", row.alias("old")), "row_no", "left")
    )


def build_chunk_history(chunks: DataFrame, feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: each key's states, numbered from 1, with start and end commits."""
    events = _build_change_events(chunks, feed)
    increments = {"earlier_states": (~is_delete()).cast("long")}
    numbered = with_offsets(
        events, increments, ["commit_version"], ["row_no"], keys_like=feed
    )
    commit = {"next": struct("commit_version", "committed_at")}
    with_next_commit = _with_min_over_later_versions(numbered, commit, feed)
    return with_next_commit.where(~is_delete()).select(
        "row_no",
        (col("earlier_states") + 1).alias("state_no"),
        "file_path",
        "chunk_no",
        "chunk_text",
        col("commit_version").alias("from_version"),
        col("next.commit_version").alias("to_version"),
        col("committed_at").alias("valid_from"),
        col("next.committed_at").alias("valid_to"),
    )


def build_validity_periods(chunks: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each state that was visible to readers, with its interval [valid_from, valid_to).

    A state ends as soon as any higher version of its key is committed, even if commit times are
    not in version order. A null bound means the interval is unbounded on that side.
    """
    events = _with_min_over_later_versions(
        _build_change_events(chunks, feed), {"valid_to": col("committed_at")}, feed
    )
    states = events.where(~is_delete()).withColumnRenamed("committed_at", "valid_from")
    was_visible = coalesce(col("valid_from") < col("valid_to"), lit(True))
    return states.where(was_visible).select(*chunks.columns, "valid_from", "valid_to")


def summarize_embedding_work(chunks: DataFrame, feed: DataFrame) -> DataFrame:
    """Report each commit's change volume and the number and size of previously unseen texts."""
    changes = feed.select(
        *_CHANGE_KEY,
        is_delete().alias("deleted"),
        text_hash("chunk_text").alias("text"),
        when(is_delete(), 0).otherwise(word_count("chunk_text")).alias("words"),
    )
    changes = materialize(changes.distinct())
    change_counts = changes.groupBy("commit_version").agg(
        count_if(~col("deleted")).alias("upserts"),
        count_if("deleted").alias("deletes"),
        F.sum("words").alias("upsert_words"),
    )
    new_text_counts = (
        changes.where(~col("deleted"))
        .groupBy("text", "words")
        .agg(F.min("commit_version").alias("commit_version"))
        .join(
            chunks.select(text_hash("chunk_text").alias("text")).distinct(),
            "text",
            "left_anti",
        )
        .groupBy("commit_version")
        .agg(count("*").alias("new_texts"), F.sum("words").alias("new_words"))
    )
    commits = change_counts.join(new_text_counts, "commit_version", "left").fillna(0)
    cumulative = compute_global_offsets(
        commits, {"total_new_words": col("new_words")}, ["commit_version"]
    ).df
    return cumulative.withColumn(
        "total_new_words", col("total_new_words") + col("new_words")
    )


def stale_citations(
    passages: DataFrame, chunks: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return the passages served from `chunks` after the feed had deleted, moved or edited them.

    This as-of lookup unions each key's changes and passages into one timeline instead of joining
    them, so the cost of a key that is hot on both sides is the sum of the row counts, not the product.
    """
    snapshot = chunks.select("row_no", struct("file_path", "chunk_text").alias("shown"))
    staleness = (
        when(is_delete(), "deleted")
        .when(col("file_path") != col("shown.file_path"), "other_document")
        .when(col("chunk_text") != col("shown.chunk_text"), "edited")
    )
    changes = skew_lookup_join(feed, snapshot, ["row_no"]).select(
        "row_no",
        col("committed_at").alias("at"),
        struct("commit_version", staleness.alias("staleness")).alias("change"),
    )
    served = passages.select(
        "row_no", col("served_at").alias("at"), "request_id", "hit_rank"
    )
    timeline = changes.unionByName(served, allowMissingColumns=True)
    keys = feed.select("row_no").union(passages.select("row_no"))
    # Changes have a null request_id, so they sort before passages with the same timestamp.
    order_by = ["at", "request_id", "hit_rank", "change.commit_version"]
    with_latest_change = with_running_aggregate(
        timeline, "max", {"change": col("change")}, order_by, ["row_no"], keys
    )
    stale = with_latest_change.where(
        isnotnull("request_id") & isnotnull("change.staleness")
    )
    return stale.select(
        "request_id", "hit_rank", "row_no", "change.staleness", "change.commit_version"
    ).distinct()


def _key_range(df: DataFrame, key: str) -> Column:
    """Bucket integer keys by range, since adjacent keys change together; hash other key types."""
    if isinstance(df.schema[key].dataType, IntegralType):
        return shiftright(col(key).cast("long"), _RANGE_BITS).alias("key_range")
    return xxhash64(col(key).cast("string")).alias("key_range")


def _coarsen_key_range(key_range: Column) -> Column:
    return shiftright(key_range, 4).alias("key_range")


def _build_change_events(chunks: DataFrame, feed: DataFrame) -> DataFrame:
    """Union the deduplicated feed with the table's rows as inserts with null version and timestamp."""
    initial_inserts = chunks.withColumn("change_type", lit("insert"))
    return initial_inserts.unionByName(
        feed.dropDuplicates(_CHANGE_KEY), allowMissingColumns=True
    )


def _with_min_over_later_versions(
    events: DataFrame, values: dict[str, Column], feed: DataFrame
) -> DataFrame:
    """Add the minimum of each value over the higher versions of the event's key."""
    return with_running_aggregate(
        events, "min", values, [desc("commit_version")], ["row_no"], feed
    )


def _states_to_changes(states: DataFrame) -> DataFrame:
    """Convert the `old` and `new` structs (null when the row is absent) to feed rows."""
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return (
        states.where(~col("old").eqNullSafe(col("new")))
        .withColumn("carried", coalesce("new", "old"))
        .select("carried.*", change_type.alias("change_type"), "commit_version")
    )
