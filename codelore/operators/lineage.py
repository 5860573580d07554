"""Table usage and lineage across notebooks: ground truth for the assistant's most common questions.

Each notebook builds the table named by its file_name. It mentions another table wherever an
identifier in its text equals that table's name.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit

from codelore.functions.text import extract_identifiers
from codelore.operators.materialize import measure
from codelore.operators.skew import join_many_to_many, skew_lookup_join

_EDGE_KEY = ["table_name", "source_name"]
# Known paths are reused as steps (path doubling) while there are at most this many per direct read.
_MAX_STEPS_PER_READ = 32


def find_table_mentions(chunks: DataFrame) -> DataFrame:
    """Return table_name, row_no, file_name, file_path and mentions per chunk and other table."""
    table_names = measure(
        chunks.select(col("file_name").alias("table_name")).distinct()
    )
    location_cols = ["row_no", "file_name", "file_path"]
    identifiers = chunks.select(
        *location_cols, explode(extract_identifiers("chunk_text")).alias("table_name")
    )
    identifiers = identifiers.where(col("table_name") != col("file_name"))
    mentions = skew_lookup_join(identifiers, table_names, ["table_name"], "left_semi")
    return mentions.groupBy("table_name", *location_cols).agg(
        count("*").alias("mentions")
    )


def summarize_table_usage(chunks: DataFrame) -> DataFrame:
    """Report how often and where each notebook mentions each table other than its own."""
    return (
        find_table_mentions(chunks)
        .groupBy("table_name", "file_path")
        .agg(
            F.sum("mentions").alias("mentions"),
            count("*").alias("chunks"),
            F.min("row_no").alias("first_row_no"),
        )
    )


def build_table_lineage(chunks: DataFrame) -> DataFrame:
    """List every direct and transitive source_name of each table_name, with the minimum hops."""
    edges = find_table_mentions(chunks).select(
        col("file_name").alias("table_name"), col("table_name").alias("source_name")
    )
    return find_shortest_paths(edges)


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum hop count for every pair of distinct tables connected through `edges`.

    Runs a breadth-first search from all tables at once, extending only the longest paths found so
    far. While there are few known paths they are reused as steps, doubling the depth per iteration.
    Paths through a hub table are spread across tasks to avoid skew. Once the frontier is small,
    the paths of fully explored tables are no longer shuffled.
    """
    direct = measure(
        edges.select(*_EDGE_KEY).distinct().withColumn("hops", lit(1).cast("long"))
    )
    path_dfs, path_count = [direct.df], direct.rows
    frontier = direct
    frontier_count = direct.rows
    steps = direct.df
    depth = 1
    stride = 1
    while frontier_count:
        depth += stride
        next_steps = steps.toDF("via", "source_name", "more")
        extended_paths = (
            join_many_to_many(
                frontier.df.withColumnRenamed("source_name", "via"), next_steps, ["via"]
            )
            .where(col("table_name") != col("source_name"))
            .select(*_EDGE_KEY, (col("hops") + col("more")).alias("hops"))
        )
        known_paths = reduce(DataFrame.union, path_dfs)
        if frontier.small:
            known_paths = skew_lookup_join(
                known_paths, frontier.select("table_name"), ["table_name"], "left_semi"
            )
        shortest_paths = (
            extended_paths.union(known_paths)
            .groupBy(*_EDGE_KEY)
            .agg(F.min("hops").alias("hops"))
        )
        is_new = col("hops") > depth - stride
        is_longest = col("hops") == depth
        new_paths = measure(shortest_paths.where(is_new), longest=count_if(is_longest))
        path_dfs.append(new_paths.df)
        path_count += new_paths.rows
        frontier = new_paths.where(is_longest)
        frontier_count = new_paths.figures["longest"]
        if path_count <= _MAX_STEPS_PER_READ * direct.rows:
            steps = reduce(DataFrame.union, path_dfs)
            stride = depth
    return reduce(DataFrame.union, path_dfs)
