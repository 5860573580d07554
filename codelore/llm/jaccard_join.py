"""Exact Jaccard similarity self-join of word shingle sets, by partitioning the shingle universe.

Two sets that meet the threshold differ in at most H shingles. Shingles are hashed into segments,
and each set allocates H + 1 probe units across them: a segment's first unit finds sets that match
it exactly, and its second also finds sets that differ in one shingle there. Any set that no probe
finds differs in more than H shingles. Each set allocates its units to minimize the number of
candidates (Deng, Li, Wen and Feng, PVLDB 2015).

Five optimizations reduce the cost of the join without losing a link:

- Identical texts are deduplicated before the join.
- A set with too many shingles that occur in no other set cannot match, and is not indexed.
- The inverted index lists tiles of similar sets instead of individual sets, and a task verifies one
  pair of tiles. A tile's sets probe a posting list together, as one bitmap. A group of near
  duplicates therefore costs matrix multiplications rather than one row per pair.
- Near duplicates share most signatures only with each other. A posting list confined to one tile
  pairs that tile with itself and needs no probe allocation, so its entries are shuffled only once.
- Near duplicates that span many tiles are first connected within each tile, forming cores, and the
  cores are then connected through one hub set each. Sets in the same family of connected cores are
  not compared again, so the cost of such a group is linear in its size.

Shingles are compared by 63-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    floor,
    getbit,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from codelore.llm.batches import (
    Ragged,
    factorize,
    offsets,
    concat_ranges,
    spans,
    text_slices,
)
from codelore.llm.bitmaps import Sieve
from codelore.llm.columns import digest
from codelore.llm.hashing import mix64, shingle_sets
from codelore.llm.links import (
    LINK_STATS_SCHEMA,
    LinkStats,
    connected_components,
    assign_components,
)
from codelore.llm.sharing import share
from codelore.operators.materialize import (
    Measured,
    gauge,
    measure,
    measure_staged,
    stage,
)
from codelore.operators.running import compute_global_offsets
from codelore.operators.skew import keep_latest_per_key, skew_lookup_join

# Fraction of the hash space searched for shingles exclusive to one set, as a multiple of the
# fraction of exclusive shingles that rules out any match.
_SEARCH_RATIO = Fraction(5, 3)
# Size of the bottom-k sketch used to assign sets to tiles.
_SKETCH_SHINGLES = 8
_MAX_SETS_PER_TILE = 1024
# A bitmap has one bit per tile slot (the `seat` column), stored in 64-bit words.
_BITMAP_WORD_COLUMNS = [f"word_{n}" for n in range(_MAX_SETS_PER_TILE // 64)]
# Searching for cores is only worthwhile in label groups that span more tiles than this.
_LARGE_GROUP_TILES = 8
_MAX_CORES_PER_TILE = 16
_SHINGLES_PER_SLICE = 1 << 18
_MATRIX_CELLS = 1 << 22

_ENTRY_SCHEMA = "signature long, whole boolean, set_no long, tile long, band long, segment long, spare long"
_CORE_SCHEMA = f"{LINK_STATS_SCHEMA}, set_no long, seat long, hub long"


@dataclass(frozen=True)
class JaccardDedupConfig:
    """Settings for linking texts whose shingle sets have Jaccard similarity >= `threshold`.

    `shingle_words` is the number of words per shingle. `tile_shingles` limits how much a task
    verifies at once and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tile_shingles: int = 1 << 17

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), to avoid rounding errors at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def max_difference(
        self, left_size: np.ndarray, right_size: np.ndarray
    ) -> np.ndarray:
        """Return the maximum symmetric difference size for two linked sets of these sizes."""
        numerator, denominator = self.ratio
        return (
            (left_size + right_size)
            * (denominator - numerator)
            // (denominator + numerator)
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    config: JaccardDedupConfig = JaccardDedupConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for each row of `docs`, which may be empty.

    `component_id` is the smallest id in the connected component. A text shorter than the shingle
    size has one shingle. Null and blank texts have no shingles and no links. Rows with a null id
    have no links and a null component. Rows with duplicate ids are all compared and share a
    component. Each text is shingled in full by a single task, regardless of its length.

    With `count_links`, an `n_links` column counts the other directly linked rows. This requires
    comparing all pairs of distinct texts within each group.
    """
    rows, classes, sets = _build_distinct_sets(docs, config)
    if count_links:
        link_stats = _compute_link_stats(
            _cells(sets, _assign_tiles(_build_sketches(sets), config), config), config
        )
    else:
        link_stats = _compute_spanning_link_stats(sets, config)
    groups = assign_components(rows, classes, link_stats).withColumnRenamed(
        "id", "doc_id"
    )
    groups = groups.select("doc_id", "n_shingles", "component_id", "n_links")
    return groups if count_links else groups.drop("n_links")


def find_similar_pairs(
    docs: DataFrame, config: JaccardDedupConfig = JaccardDedupConfig()
) -> DataFrame:
    """Return (left_id, right_id, similarity) for each linked pair of distinct texts.

    Identical texts are represented by their smallest id.
    """

    def build_pairs(cell: pa.Table) -> pa.Table:
        left, right, similarity = _verify_candidates(cell, config)
        ids = np.sort(cell["first_id"].to_numpy()[np.stack([left, right])], axis=0)
        return pa.table(
            {"left_id": ids[0], "right_id": ids[1], "similarity": similarity}
        )

    *_, sets = _build_distinct_sets(docs, config)
    cells = _cells(sets, _assign_tiles(_build_sketches(sets), config), config)
    return cells.applyInArrow(
        build_pairs, "left_id long, right_id long, similarity double"
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardDedupConfig = JaccardDedupConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Rows that share a retained id are deduplicated to one. All rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(docs, config).where(col("doc_id").isNotNull())
    is_canonical = (col("doc_id") == col("component_id")).alias("leads")
    id_counts = groups.groupBy("doc_id", is_canonical).count()
    affected_ids = measure(
        id_counts.where(~col("leads") | (col("count") > 1)).drop("count")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    deduplicated = skew_lookup_join(
        rows, affected_ids.select("doc_id"), ["doc_id"], "left_anti"
    ).select("row")
    duplicate_ids = affected_ids.where(col("leads")).select("doc_id")
    if not duplicate_ids.df.isEmpty():
        duplicate_rows = skew_lookup_join(rows, duplicate_ids, ["doc_id"], "left_semi")
        duplicate_rows = duplicate_rows.withColumn("content", digest(to_json("row")))
        deduplicated = deduplicated.union(
            keep_latest_per_key(duplicate_rows, ["doc_id"], ["content"]).select("row")
        )
    return deduplicated.select("row.*")


def _build_distinct_sets(
    docs: DataFrame, config: JaccardDedupConfig
) -> tuple[DataFrame, DataFrame, Measured]:
    """Return the rows without text, the classes of identical texts, and the sets to join."""
    texts = docs.select(col("doc_id").cast("long").alias("id"), "text")
    texts = texts.withColumn("digest", digest("text"))
    rows = _stage_shingle_counts(texts, config)
    valid_rows = rows.where(col("digest").isNotNull())
    classes = valid_rows.groupBy("digest", "n_shingles").agg(
        F.min("id").alias("first_id"), count("*").alias("copies")
    )
    sets = _build_shingle_sets(
        texts, _prune_unmatchable_classes(classes, texts, config), config
    )
    return rows, classes, sets


def _compute_spanning_link_stats(
    sets: Measured, config: JaccardDedupConfig
) -> DataFrame:
    """Compute link statistics for a subset of the links that spans every component.

    The cores' hubs are joined recursively. There is at most one hub per two sets, and typically
    one per several hundred. Cores whose hubs are connected share a `family`.
    """
    tiles = stage(_assign_tiles(_build_sketches(sets), config))
    cores = _find_cores(sets.df, tiles, config)
    if cores is None:
        return _compute_link_stats(_cells(sets, tiles, config), config)
    hub_ids = measure(cores.where(col("set_no") == col("hub")).select("set_no"))
    hubs = _stage_sets(skew_lookup_join(sets.df, hub_ids, ["set_no"], "left_semi"))
    hub_stats = stage(_compute_spanning_link_stats(hubs, config))
    hub_components = connected_components(hub_stats.select("first_id", "root")).toDF(
        "root", "family"
    )
    core_tiles = skew_lookup_join(cores, hub_components, ["root"], "left").select(
        "set_no",
        "seat",
        xxhash64(lit("core"), "hub").alias("tile"),
        xxhash64(lit("family"), coalesce("family", "root")).alias("family"),
    )
    # Compact the non-core sets into new tiles, since a family is replicated once for each such tile
    # it is paired with. Negative `seat` values avoid collisions with the cores.
    non_core_tiles = _assign_tiles(
        _build_sketches(sets).join(cores, "set_no", "left_anti"), config
    ).drop("label")
    non_core_tiles = non_core_tiles.withColumn("seat", bitwise_not("seat"))
    tiles = stage(core_tiles.unionByName(non_core_tiles, allowMissingColumns=True))
    cross_family_stats = _compute_link_stats(_cells(sets, tiles, config), config)
    return cross_family_stats.union(hub_stats).union(
        cores.select(cross_family_stats.columns)
    )


def _find_cores(
    sets: DataFrame, tiles: DataFrame, config: JaccardDedupConfig
) -> DataFrame | None:
    """Return link statistics for the cores in large label groups, or None if there are none.

    A core is a large connected component within one tile. Its `hub` and `root` are the `set_no`
    and `first_id` of its most connected set.
    """

    def find_tile_cores(tile: pa.Table) -> pa.Table:
        indices = np.arange(len(tile))
        stats = LinkStats(tile)
        stats.add(*_find_linked_pairs(tile, indices, indices, config)[:2])
        hubs = stats.hubs()
        in_core = np.bincount(hubs)[hubs] > max(len(tile) // _MAX_CORES_PER_TILE, 1)
        result = tile.select(["digest", "first_id", "set_no", "seat"])
        result = result.append_column("root", tile["first_id"].take(hubs))
        result = result.append_column("n_links", pa.array(stats.n_links))
        return result.append_column("hub", tile["set_no"].take(hubs)).filter(in_core)

    tile_counts = tiles.groupBy("label").agg(count_distinct("tile").alias("n_tiles"))
    large_groups = measure(
        tile_counts.where(col("n_tiles") > _LARGE_GROUP_TILES).select("label")
    )
    if not large_groups.rows:
        return None
    large_group_tiles = measure(
        skew_lookup_join(tiles, large_groups, ["label"], "left_semi").drop("label")
    )
    by_tile = skew_lookup_join(sets, large_group_tiles, ["set_no"]).groupBy("tile")
    cores = measure_staged(by_tile.applyInArrow(find_tile_cores, _CORE_SCHEMA))
    return cores.df if cores.rows else None


def _cells(sets: Measured, tiles: DataFrame, config: JaccardDedupConfig) -> GroupedData:
    """Group candidate sets by tile pair for verification.

    If `tiles` has a `family` column, all tiles of a family are indexed as one. From here on, `seat`
    replaces `set_no` so that the sets of a tile have nearby ids.
    """

    def renumber_sets(df: DataFrame) -> DataFrame:
        return df.drop("set_no", "label").withColumnRenamed("seat", "set_no")

    tiled_sets = stage(renumber_sets(sets.df.join(tiles, "set_no")))
    tiles = renumber_sets(tiles)
    n_shingles = sets.figures["shingles"]
    if "family" in tiles.columns:
        sets_to_index = tiled_sets.withColumn("tile", coalesce("family", "tile"))
        candidates = _filter_cross_family_candidates(
            _find_candidates(_build_index_entries(sets_to_index, n_shingles, config)),
            tiles,
        )
    else:
        candidates = _find_candidates(
            _build_index_entries(tiled_sets, n_shingles or 0, config)
        )
    cells = tiled_sets.join(candidates.select("set_no", "other"), "set_no").withColumns(
        {"low": least("tile", "other"), "high": greatest("tile", "other")}
    )
    return cells.groupBy("low", "high")


def _filter_cross_family_candidates(
    candidates: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Drop same-family candidates and resolve the rest to tiles with a reciprocal candidate."""
    forward = candidates.withColumnRenamed("tile", "own").join(tiles, "set_no")
    forward = stage(forward.where(~col("other").eqNullSafe(col("family"))))
    reverse = (
        forward.select("other", "own", "tile")
        .distinct()
        .toDF("own", "other", "answering")
    )
    reciprocal = skew_lookup_join(forward, stage(reverse), ["own", "other"])
    return reciprocal.select("set_no", col("answering").alias("other"))


def _compute_link_stats(cells: GroupedData, config: JaccardDedupConfig) -> DataFrame:
    def compute_cell_stats(cell: pa.Table) -> pa.Table:
        stats = LinkStats(cell)
        stats.add(*_verify_candidates(cell, config)[:2])
        return stats.rows()

    return cells.applyInArrow(compute_cell_stats, LINK_STATS_SCHEMA)


def _stage_shingle_counts(texts: DataFrame, config: JaccardDedupConfig) -> DataFrame:
    """Materialize the shingle count of each row."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch["text"], config.shingle_words)
            yield batch.drop_columns("text").append_column(
                "n_shingles", pa.array(sets.counts)
            )

    rows = texts.mapInArrow(count_shingles, "id long, digest binary, n_shingles long")
    is_valid = col("id").isNotNull() & (col("n_shingles") > 0)
    return stage(rows.withColumn("digest", when(is_valid, col("digest"))))


def _prune_unmatchable_classes(
    classes: DataFrame, texts: DataFrame, config: JaccardDedupConfig
) -> Measured:
    """Drop classes that have too many exclusive shingles to reach the threshold.

    Shingle hashes are recomputed here because storing them would nearly double the space used.
    """
    sample_fraction = min(_SEARCH_RATIO * (1 - Fraction(*config.ratio)), 1)
    max_hash = int(sample_fraction * np.iinfo(np.int64).max)

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch["text"], config.shingle_words)
            sampled = sets.where(sets.values <= max_hash).to_arrow()
            yield batch.drop_columns("text").append_column("searched", sampled)

    class_key = xxhash64("digest").alias("owner")
    exclusive_counts = (
        texts.where(col("id").isNotNull())
        .select(class_key, "text")
        .mapInArrow(sample_shingles, "owner long, searched array<long>")
        .select("owner", explode("searched").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .where(col("owner") == col("last_owner"))
        .groupBy("owner")
        .agg(count("*").alias("n_own"))
    )
    numerator, denominator = config.ratio
    max_overlap = col("n_shingles") - coalesce("n_own", lit(0))
    with_counts = classes.select("*", class_key).join(exclusive_counts, "owner", "left")
    matchable = with_counts.where(
        max_overlap * denominator >= col("n_shingles") * numerator
    )
    return measure_staged(
        matchable.select("digest", col("first_id").alias("id"), "copies")
    )


def _build_shingle_sets(
    texts: DataFrame, classes: Measured, config: JaccardDedupConfig
) -> Measured:
    """Materialize the full shingle set of each class, keyed by a unique `set_no`."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch["text"], config.shingle_words)
            yield batch.drop_columns("text").append_column("shingles", sets.to_arrow())

    distinct_texts = keep_latest_per_key(
        skew_lookup_join(texts, classes, ["id", "digest"]), ["digest"], ["id"]
    )
    distinct_texts = distinct_texts.select(
        "digest", col("id").alias("first_id"), "copies", "text"
    )
    schema = "digest binary, first_id long, copies long, shingles array<long>"
    sets = distinct_texts.mapInArrow(compute_shingles, schema).withColumn(
        "set_no", monotonically_increasing_id()
    )
    return _stage_sets(sets)


def _stage_sets(sets: DataFrame) -> Measured:
    return measure_staged(sets, shingles=F.sum(F.size("shingles")))


def _build_sketches(sets: Measured) -> DataFrame:
    """Return each set's size and bottom-k sketch (its smallest shingle hashes)."""
    sketch = F.slice("shingles", 1, _SKETCH_SHINGLES)
    return sets.df.select(
        "set_no", F.size("shingles").alias("size"), sketch.alias("sketch")
    )


def _assign_tiles(sketches: DataFrame, config: JaccardDedupConfig) -> DataFrame:
    """Assign sets to tiles of bounded size so that near duplicates are likely to be co-located.

    Sets are grouped by `label`, the most frequent shingle in their sketch, and large groups are
    split. Each set gets a unique slot number, `seat`. A tile's slots fall within one aligned range
    of length `_MAX_SETS_PER_TILE`.
    """
    weight = col("size") + config.tile_shingles // _MAX_SETS_PER_TILE
    sketches = sketches.select(
        "set_no",
        weight.alias("weight"),
        col("sketch")[0].alias("smallest"),
        explode("sketch").alias("shingle"),
    )
    most_common = max_by("shingle", struct("count", -col("shingle")))
    labelled = (
        skew_lookup_join(
            sketches, stage(sketches.groupBy("shingle").count()), ["shingle"]
        )
        .groupBy("set_no", "weight", "smallest")
        .agg(most_common.alias("label"))
    )
    with_offsets = compute_global_offsets(
        labelled, {"before": col("weight")}, ["label", "smallest", "set_no"]
    )
    tile = xxhash64("label", floor(col("before") / config.tile_shingles))
    slot = expr(f"before * {_MAX_SETS_PER_TILE} div {config.tile_shingles}")
    return with_offsets.df.select(
        "set_no", "label", tile.alias("tile"), slot.alias("seat")
    )


def _build_index_entries(
    sets: DataFrame, n_shingles: int, config: JaccardDedupConfig
) -> DataFrame:
    """Materialize the signatures of all segments and the one-deletion neighbours that may match."""

    def build_entries(signature_filter: Broadcast | None = None) -> DataFrame:
        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = pc.list_value_length(batch["shingles"]).to_numpy()
                for span in spans(sizes, _SHINGLES_PER_SLICE):
                    yield from _generate_signatures(
                        batch[span], config, signature_filter and signature_filter.value
                    )

        return sets.select("set_no", "tile", "shingles").mapInArrow(
            compute_signatures, _ENTRY_SCHEMA
        )

    n_segments = config.max_difference(n_shingles, n_shingles)
    broadcast_filter = share(
        sets.sparkSession, Sieve.of(build_entries(), "signature", n_segments)
    )
    entries = stage(build_entries(broadcast_filter))
    broadcast_filter.destroy()
    return entries


def _generate_signatures(
    batch: pa.RecordBatch, config: JaccardDedupConfig, signature_filter: Sieve | None
) -> Iterator[pa.RecordBatch]:
    """Yield each set's segment signatures for every size band that can hold it or a larger match.

    Band b covers set sizes in (2**(b - 1), 2**b], which all share one partitioning of the universe.
    A signature is the sum of a segment's shingle hashes, so deleting a shingle is a subtraction.
    `spare` is the number of probe units, out of two per segment, that the set can skip.
    """
    sets, (numerator, denominator) = Ragged.from_arrow(batch["shingles"]), config.ratio
    max_match_size = sets.counts * denominator // numerator
    first_band, last_band = (
        np.frexp(size - 1)[1] for size in (sets.counts, max_match_size)
    )
    band = concat_ranges(first_band, last_band - first_band + 1)
    row = np.repeat(np.arange(len(batch)), last_band - first_band + 1)
    size, max_band_size = sets.counts[row], 1 << band
    n_segments = config.max_difference(max_band_size, max_band_size) + 1
    n_probe_units = (
        config.max_difference(size, np.minimum(max_match_size[row], max_band_size)) + 1
    )

    shingles = sets.values[concat_ranges(offsets(sets.counts)[row], size)]
    segment_indices = np.repeat(offsets(n_segments)[:-1], size) + shingles % np.repeat(
        n_segments, size
    )
    segment = concat_ranges(0, n_segments)
    segment_band = np.repeat(band, n_segments)
    signatures = mix64(segment << 6 | segment_band).view(np.int64)
    np.add.at(signatures, segment_indices, shingles)
    metadata = {
        "set_no": np.repeat(batch["set_no"].to_numpy()[row], n_segments),
        "tile": np.repeat(batch["tile"].to_numpy()[row], n_segments),
        "band": segment_band,
        "segment": segment,
        "spare": np.repeat(2 * n_segments - n_probe_units, n_segments),
    }
    yield pa.record_batch(
        {"signature": signatures, "whole": np.ones(len(signatures), bool), **metadata}
    )
    if signature_filter:
        deletion_signatures = signatures[segment_indices] - shingles
        matches = np.flatnonzero(signature_filter.passes(deletion_signatures))
        metadata = {
            name: values[segment_indices[matches]] for name, values in metadata.items()
        }
        is_whole = np.zeros(len(matches), bool)
        yield pa.record_batch(
            {"signature": deletion_signatures[matches], "whole": is_whole, **metadata}
        )


def _find_candidates(entries: DataFrame) -> DataFrame:
    """Return (set_no, tile, other) for each set and each tile that may contain a match for it."""
    posting_lists = entries.groupBy("signature").agg(
        when(F.min("tile") == F.max("tile"), F.min("tile")).alias("tile"),
        (bool_or("whole") & (count("*") > 1)).alias("matches"),
    )
    cross_tile_signature = when(isnull("tile"), col("signature")).alias("signature")
    posting_lists = stage(
        posting_lists.where("matches").select(cross_tile_signature, "tile")
    )
    self_paired_tiles = measure(posting_lists.select("tile").dropna().distinct())
    tile_members = entries.where(col("whole") & (col("segment") == 0)).select(
        "set_no", "tile"
    )
    local_candidates = skew_lookup_join(
        tile_members, self_paired_tiles, ["tile"], "left_semi"
    ).withColumn("other", col("tile"))
    cross_tile_keys = gauge(posting_lists.select("signature").dropna())
    probed_candidates = _probe_index(
        stage(skew_lookup_join(entries, cross_tile_keys, ["signature"], "left_semi"))
    )
    return probed_candidates.unionByName(local_candidates).distinct()


def _probe_index(entries: DataFrame) -> DataFrame:
    """Return the candidates found by probing the posting lists built from `entries`.

    Near duplicates probe the same lists and find the same tiles, so each list is probed once per
    tile bitmap. Bitmaps are expanded to one row per set and candidate tile only after merging.
    """
    postings = entries.groupBy("signature", "whole", col("tile").alias("other"))
    postings = stage(postings.agg(count("*").alias("n_sets")))
    probes = measure_staged(_pack_bitmaps(_allocate_probes(entries, postings)))
    hits = skew_lookup_join(probes, postings, ["signature", "whole"])
    is_self_match = (
        (col("other") == col("tile")) & (col("unit") == 1) & (col("n_sets") == 1)
    )
    merged_words = (bit_or(word).alias(word) for word in _BITMAP_WORD_COLUMNS)
    bitmaps = stage(
        hits.where(~is_self_match)
        .groupBy("tile", "other", "first_seat")
        .agg(*merged_words)
    )
    # Linked sets always find each other, so a tile pair without a reciprocal hit has no links.
    reverse_pairs = bitmaps.select(
        col("other").alias("tile"), col("tile").alias("other")
    ).distinct()
    return _unpack_bitmaps(bitmaps.join(reverse_pairs, ["tile", "other"], "left_semi"))


def _pack_bitmaps(df: DataFrame) -> DataFrame:
    """Pack rows that differ only in `set_no` into bitmaps, with bit 0 representing `first_seat`."""
    bit_index = pmod("set_no", _MAX_SETS_PER_TILE).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    words = (
        bit_or(when(shiftright(bit_index, 6) == n, bit_mask).otherwise(0)).alias(word)
        for n, word in enumerate(_BITMAP_WORD_COLUMNS)
    )
    base_slot = (col("set_no") - bit_index).alias("first_seat")
    return df.groupBy(*df.drop("set_no").columns, base_slot).agg(*words)


def _unpack_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Expand bitmaps into one row per `set_no`; the inverse of `_pack_bitmaps`."""
    key_cols = bitmaps.drop("first_seat", *_BITMAP_WORD_COLUMNS).columns
    words = transform(
        array(*_BITMAP_WORD_COLUMNS),
        lambda bits, n: struct(
            (col("first_seat") + 64 * n).alias("start"), bits.alias("bits")
        ),
    )
    nonzero_words = bitmaps.select(
        *key_cols, inline(F.filter(words, lambda word: word["bits"] != 0))
    )
    bit_indices = F.filter(
        lit(list(range(64))), lambda bit_index: getbit("bits", bit_index) == 1
    )
    exploded = nonzero_words.withColumn("place", explode(bit_indices))
    return exploded.select((col("start") + col("place")).alias("set_no"), *key_cols)


def _allocate_probes(entries: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the posting lists that each set probes, skipping its most expensive probe units.

    A unit's cost is the number of tiles on its lists, and a segment's second unit requires the
    first. Segments with no matches are omitted because their units have zero cost.
    """
    is_whole = col("whole")
    posting_stats = postings.groupBy("signature").agg(
        count_if(is_whole).alias("whole_tiles"),
        count_if(~is_whole).alias("shortened_tiles"),
        F.sum(when(is_whole, col("n_sets"))).alias("whole_sets"),
    )
    posting_stats = measure_staged(
        posting_stats.where(col("whole_sets") + col("shortened_tiles") > 1)
    )

    def build_probe(unit: int, targets_whole: bool, cost: Column) -> Column:
        target = lit(unit).alias("unit"), lit(targets_whole).alias("whole")
        return struct(*target, cost.alias("cost"))

    exact_probe = build_probe(
        1, True, when(col("whole_sets") > 1, col("whole_tiles")).otherwise(0)
    )
    insertion_probe = build_probe(2, False, col("shortened_tiles"))
    deletion_probe = build_probe(2, True, col("whole_tiles"))
    probes = inline(
        when(is_whole, array(exact_probe, insertion_probe)).otherwise(
            array(deletion_probe)
        )
    )
    segment_window = Window.partitionBy("set_no", "band", "segment").orderBy("unit")
    cost_window = Window.partitionBy("set_no", "band").orderBy(
        desc("unit_cost"), "segment", desc("unit")
    )
    return (
        skew_lookup_join(entries, posting_stats, ["signature"])
        .select("signature", "set_no", "tile", "band", "segment", "spare", probes)
        .repartition("set_no", "band")
        .withColumn("unit_cost", F.sum("cost").over(segment_window))
        .withColumn("place", dense_rank().over(cost_window))
        .where((col("place") > col("spare")) & (col("cost") > 0))
        .select("signature", "whole", "unit", "set_no", "tile")
    )


def _verify_candidates(
    cell: pa.Table, config: JaccardDedupConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices and similarities of the linked pairs among two tiles' candidates."""
    tile_ids = cell["tile"].to_numpy()
    low = cell["low"][0].as_py()
    high = cell["high"][0].as_py()
    return _find_linked_pairs(
        cell, np.flatnonzero(tile_ids == low), np.flatnonzero(tile_ids == high), config
    )


def _find_linked_pairs(
    table: pa.Table, left: np.ndarray, right: np.ndarray, config: JaccardDedupConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find linked pairs between two arrays of row indices, which must be equal or disjoint."""
    sets = Ragged.from_arrow(table["shingles"])
    intersection = _count_shared_shingles(sets, left, right)
    union = sets.counts[left, None] + sets.counts[right] - intersection
    numerator, denominator = config.ratio
    is_linked = intersection * denominator >= union * numerator
    pairs = np.nonzero(
        np.triu(is_linked, 1) if np.array_equal(left, right) else is_linked
    )
    return left[pairs[0]], right[pairs[1]], intersection[pairs] / union[pairs]


def _count_shared_shingles(
    sets: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each left and right set; not valid for self-pairs."""
    codes, _ = factorize(sets.values)
    is_shared_code = np.bincount(codes) > 1
    shared_mask = is_shared_code[codes]
    rows = sets.owners()[shared_mask]
    columns = offsets(is_shared_code)[codes[shared_mask]]
    n_columns = int(is_shared_code.sum())
    chunk_size = _MATRIX_CELLS // len(sets.counts)
    intersection = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(sets.counts), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection
