"""Persistent posting lists for sparse vectors.

The root table holds the size of each tier and references a version of the nested postings table,
so writing the root table commits a change. Postings are sorted by tier, which lets a search skip
the pages of tiers it does not need.
"""

from pyspark.sql import DataFrame, SparkSession

from codelore.operators.materialize import stage
from codelore.operators.postings import (
    PostingIndex,
    update_tier_sizes,
    build_postings,
    compute_tier_sizes,
)
from codelore.sources.stored_table import StoredTable


class PostingStore:
    """Posting lists at `location`, as of the latest commit or an earlier `version`."""

    def __init__(self, spark: SparkSession, location: str, version: int | None = None):
        self._sizes = StoredTable(spark, location, ["tier"], version=version)

    @property
    def version(self) -> int:
        """The version number of this snapshot."""
        return self._sizes.version

    def open(self) -> PostingIndex:
        """Return the posting lists as a searchable index."""
        postings = self._postings(self._sizes.properties["key"])
        return PostingIndex(postings.read(), self._sizes.read(), postings.key[1])

    def build(self, vectors: DataFrame, key: str = "row_no") -> PostingIndex:
        """Rebuild the index from `vectors` of equal dimension, and return it reopened."""
        postings = self._postings(key)
        stored = postings.replace(stage(build_postings(vectors, key)))
        self._sizes.replace(
            compute_tier_sizes(stored), key=key, postings=postings.version
        )
        return self.open()

    def sync(self, added: DataFrame, removed: DataFrame) -> PostingIndex:
        """Delete the postings for `removed` and upsert those for `added`.

        `removed` must contain the keys with their stored vectors. Tiers are derived from the
        vectors, so no stored postings need to be read.
        """
        key = self._sizes.properties["key"]
        postings = self._postings(key)
        upserts = stage(build_postings(added, key))
        deletes = stage(build_postings(removed, key))
        postings.upsert(upserts, remove=deletes)
        sizes = update_tier_sizes(self._sizes.read(), upserts, deletes)
        self._sizes.replace(sizes, key=key, postings=postings.version)
        return self.open()

    def _postings(self, key: str) -> StoredTable:
        sizes = self._sizes
        location = f"{sizes.location}/postings"
        version = sizes.properties.get("postings", 0)
        return StoredTable(
            sizes.spark, location, ["tier", key], ["tier"], version, ranged=True
        )
