"""Extract notebook text from a workspace's folder listing and its base64 exports."""

import string
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    replace,
    rtrim,
    struct,
    to_json,
    try_validate_utf8,
    unbase64,
    when,
)

from codelore.functions.values import evaluate_once
from codelore.operators.materialize import measure
from codelore.operators.skew import keep_latest_per_key, skew_lookup_join

# Folders that contain no production notebooks.
EXCLUDED_NAMES = ("archive", "sandbox", "scratch", "templates")

EXPORT_ORDER = ("exported_at", "export_id")

_NOT_BASE64 = f"[^{string.ascii_letters}{string.digits}+/=]"


def derive_source_paths(entries: DataFrame) -> DataFrame:
    """Add file_name and file_path; the notebook of a listed folder NAME is at tables/NAME."""
    name = replace("entry_name", lit("/"))
    path = replace(concat("entry_path", lit("tables/"), name), lit("file:"))
    return entries.withColumns({"file_name": name, "file_path": path})


def exclude_sources(
    sources: DataFrame, names: Collection[str] | DataFrame
) -> DataFrame:
    """Drop sources with an exact file_name match in `names`, a collection or a DataFrame."""
    if isinstance(names, DataFrame):
        return sources.join(names.select("file_name"), "file_name", "left_anti")
    return sources.where(~coalesce(col("file_name").isin(list(names)), lit(False)))


def select_sources_to_ingest(
    entries: DataFrame, excluded: Collection[str] = EXCLUDED_NAMES
) -> DataFrame:
    """Return the distinct file_name and file_path of the entries to ingest."""
    sources = derive_source_paths(entries).select("file_name", "file_path")
    return exclude_sources(sources, excluded).distinct()


def build_source_manifest(
    entries: DataFrame, exports: DataFrame, excluded: Collection[str] = EXCLUDED_NAMES
) -> DataFrame:
    """Classify each entry as "excluded", "missing" (never exported) or "ready"."""
    export_stats = (
        exports.select(col("notebook_path").alias("file_path"), *EXPORT_ORDER)
        .distinct()
        .groupBy("file_path")
        .agg(count("*").alias("exports"), F.max(struct(*EXPORT_ORDER)).alias("newest"))
    )
    status = (
        when(col("file_name").isin(list(excluded)), "excluded")
        .when(isnull("exports"), "missing")
        .otherwise("ready")
    )
    return (
        derive_source_paths(entries)
        .join(export_stats, "file_path", "left")
        .withColumn("status", status)
        .select(
            "entry_path",
            "file_name",
            "file_path",
            "status",
            "exports",
            "newest.export_id",
        )
        .fillna(0, ["exports"])
    )


def decode_payloads(
    exports: DataFrame, column: str = "content", strict: bool = False
) -> DataFrame:
    """Replace a base64 column with file_text and error ("no_content", "bad_base64" or "bad_utf8").

    Characters outside the base64 alphabet, such as line breaks and quotes, are stripped first.
    With `strict`, an invalid payload fails the job instead.
    """
    length = octet_length("_base64")
    unpadded = rtrim("_base64", lit("="))
    is_valid_base64 = (
        (length % 4 == 0)
        & (length - octet_length(unpadded) <= 2)
        & ~unpadded.contains("=")
    )
    error = (
        when(isnull("_base64"), "no_content")
        .when(isnull("_bytes"), "bad_base64")
        .when(isnull("file_text"), "bad_utf8")
    )
    decoded = (
        exports.withColumn(
            "_base64", evaluate_once(regexp_replace(column, _NOT_BASE64, ""))
        )
        .withColumn("_bytes", evaluate_once(when(is_valid_base64, unbase64("_base64"))))
        .withColumn("file_text", try_validate_utf8(col("_bytes").cast("string")))
        .withColumn("error", error)
        .drop(column, "_base64", "_bytes")
    )
    if not strict:
        return decoded
    error_message = concat(lit("undecodable payload: "), to_json(struct("*")))
    return decoded.where(isnull(assert_true(isnull("error"), error_message)))


def fetch_notebooks(
    entries: DataFrame, exports: DataFrame, excluded: Collection[str] = EXCLUDED_NAMES
) -> DataFrame:
    """Return file_name, file_path, file_text and error for each included source's latest export.

    A source without any export gets the error "no_export". The latest exports are selected from
    metadata alone. Payloads are shuffled once, for both deduplication and the join to their
    sources, and only the selected ones are decoded.
    """
    exports = exports.select(
        col("notebook_path").alias("file_path"), *EXPORT_ORDER, "content"
    )
    latest_exports = keep_latest_per_key(
        exports.drop("content"), ["file_path"], EXPORT_ORDER
    )
    sources = measure(
        select_sources_to_ingest(entries, excluded).join(
            latest_exports, "file_path", "left"
        )
    )
    payloads = exports.select("export_id", "content")
    if sources.small:
        payloads = skew_lookup_join(payloads, sources, ["export_id"], "left_semi")
    matched = payloads.dropDuplicates(["export_id"]).join(sources.df, "export_id")
    never_exported = sources.df.where(isnull("export_id"))
    decoded = decode_payloads(
        matched.unionByName(never_exported, allowMissingColumns=True)
    )
    error = when(isnull("export_id"), "no_export").otherwise(col("error"))
    return decoded.select("file_name", "file_path", "file_text", error.alias("error"))
