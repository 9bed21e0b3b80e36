"""Near-duplicate document clustering: circulant MinHash generates candidates and exact Jaccard similarity verifies them.

No step materializes all pairs in an LSH bucket:

1. Documents with identical shingle sets are linked to the one with the minimum id, and only that one is processed further.
2. The minimum id in a bucket is its leader. The members of all buckets with the same leader form a candidate group.
3. Each candidate group is compared within a task. An oversized group is split into blocks with the leader replicated
   to each, which is enough to connect a large cluster of near-identical documents.
4. If an oversized group still spans multiple connected components, its blocks are compared with each other, skipping
   only pairs that are already connected or cannot reach the similarity threshold.

Two similar documents that share a bucket therefore always end up in the same component.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from orderloom.functions.sql import quote
from orderloom.llm.batches import text_or_empty
from orderloom.llm.components import find_connected_components
from orderloom.llm.minhash import (
    SimilarityConfig,
    verify_candidates,
    hash_shingles,
    compute_sketch,
)
from orderloom.operators.joins import size_aware_join
from orderloom.sources.scratch import ScratchDir
from orderloom.sources.sizes import SizedFrame

# Block capacity is measured in size units (``places``) of this many bytes. Each text's size is rounded up to whole units.
BYTES_PER_PLACE = 8192


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    block_size: int = 400,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` for every row.

    The key must be an integer. Rows whose text is null or has no words are never matched. Neither are rows with a null
    key, which are kept and get a null component. Rows with the same key share their edges and ``kept`` flag. Other
    columns are ignored, and empty input returns an empty result. ``block_size`` is the approximate number of texts a
    task compares at once; it bounds memory usage without dropping any matches.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col(quote(key)).cast("long").alias("doc_id"),
        make_valid_utf8(text_or_empty(text)).alias("text"),
    )
    with ScratchDir(spark) as scratch:
        size_units = ceil(octet_length("text") / BYTES_PER_PLACE).alias("places")
        sketched = texts.select(
            "doc_id",
            size_units,
            compute_sketch(col("text"), similarity).alias("sketch"),
        )
        sketches = scratch.save(sketched.select("doc_id", "places", "sketch.*"))
        edges = _EdgeBuilder(similarity, block_size, scratch).links(sketches, texts)
        components = _with_component_id(sketches.select("doc_id", "n_shingles"), edges)
        return ScratchDir(spark).save(
            components.withColumn("kept", expr("doc_id <=> component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the minimum key in each component, with all its columns. See ``near_duplicate_groups``.

    Retained rows are also deduplicated on key and text.
    """
    key_counts = (
        near_duplicate_groups(docs, similarity, key=key, text=text)
        .groupBy("doc_id", "kept")
        .count()
    )
    affected_keys = ScratchDir(docs.sparkSession).save_measured(
        key_counts.filter("NOT kept OR count > 1").drop("count")
    )
    keyed_rows = docs.select(
        col(quote(key)).cast("long").alias("doc_id"), struct("*").alias("row")
    )
    unaffected_rows = size_aware_join(
        keyed_rows, affected_keys, ["doc_id"], "left_anti"
    ).select("row.*")
    duplicate_keys = affected_keys.narrowed(affected_keys.frame.filter("kept"))
    if duplicate_keys.frame.isEmpty():
        return unaffected_rows
    duplicate_rows = size_aware_join(
        keyed_rows, duplicate_keys, ["doc_id"], "left_semi"
    ).select("row.*")
    return unaffected_rows.union(duplicate_rows.dropDuplicates([key, text]))


class _EdgeBuilder:
    """Builds near-duplicate edges from sketches, writing intermediate results to a shared scratch directory."""

    def __init__(
        self, similarity: SimilarityConfig, block_size: int, scratch: ScratchDir
    ):
        self._similarity = similarity
        self._block_size = block_size
        self._scratch = scratch
        self._save = scratch.save_measured

    def links(self, sketches: DataFrame, all_texts: DataFrame) -> SizedFrame:
        """Return an edge to each component's minimum id from every other document in that component."""
        unique_sketches, duplicate_edges = self._without_copies(
            sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        )
        members = self._circle_members(unique_sketches)
        block_counts = members.frame.groupBy("leader").agg(
            self._blocks_for(col("places")).alias("blocks")
        )
        oversized = self._save(block_counts.filter("blocks > 1"))
        # This is the only join against the full corpus. Later joins read only the candidates' texts.
        texts = self._scratch.save(
            _join(
                all_texts,
                self._save(members.frame.select("doc_id").distinct()),
                "doc_id",
            )
        )
        edges = find_connected_components(
            duplicate_edges.union(self._links_in_blocks(members, oversized, texts)),
            self._scratch,
        )
        if not oversized.rows:
            return edges
        unresolved = self._undecided(
            _with_component_id(
                _join(members.frame, oversized, "leader", "left_semi"), edges
            ),
            texts,
        )
        if not unresolved.rows:
            return edges
        return find_connected_components(
            edges.frame.union(self._links_across_blocks(unresolved, texts)),
            self._scratch,
        )

    def _without_copies(self, sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Deduplicate by fingerprint, returning the minimum id's sketch and edges to that id from its duplicates."""
        with_leader = _join(
            sketches, self._leaders(sketches, "fingerprint"), "fingerprint", "left"
        )
        duplicate_edges = with_leader.filter("doc_id > leader").selectExpr(
            "doc_id AS high", "leader AS low"
        )
        return (
            with_leader.filter("leader IS NULL OR leader = doc_id").drop("leader"),
            duplicate_edges,
        )

    def _circle_members(self, sketches: DataFrame) -> SizedFrame:
        buckets = sketches.select(
            "doc_id", "places", "n_shingles", explode("buckets").alias("bucket")
        )
        return self._save(
            _join(buckets, self._leaders(buckets, "bucket"), "bucket")
            .drop("bucket")
            .distinct()
        )

    def _leaders(self, df: DataFrame, column: str) -> SizedFrame:
        """Return the minimum id for each value of ``column`` shared by multiple documents."""
        id_ranges = df.groupBy(column).agg(
            F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
        )
        return self._save(id_ranges.filter("leader < last").drop("last"))

    def _links_in_blocks(
        self, members: SizedFrame, oversized: SizedFrame, texts: DataFrame
    ) -> DataFrame:
        candidates = _join(
            _join(texts, members.select("doc_id", "leader"), "doc_id"),
            oversized,
            "leader",
            "left",
        )
        num_blocks = coalesce("blocks", lit(1))
        block_ids = when(
            col("doc_id") == col("leader"), _all_block_ids(num_blocks)
        ).otherwise(array(_assign_block_id(num_blocks)))
        return self._compare(candidates.withColumn("block", explode(block_ids)))

    def _undecided(self, members: DataFrame, texts: DataFrame) -> SizedFrame:
        """Return the members of oversized groups that could still match a document in another component.

        A shingle unique to one of these documents cannot appear in any intersection, which bounds its similarity.
        This prunes the many documents that share a bucket only because they quote the same passage.
        """
        mixed_members = self._in_mixed_circles(members)
        if not mixed_members.rows:
            return mixed_members
        texts = _join(texts, mixed_members.select("doc_id"), "doc_id", "left_semi")
        shingles = texts.select(
            "doc_id",
            explode(hash_shingles(col("text"), self._similarity)).alias("shingle"),
        )
        id_ranges = shingles.groupBy("shingle").agg(
            F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
        )
        exclusive_counts = (
            id_ranges.filter("doc_id = last")
            .groupBy("doc_id")
            .agg(count("*").alias("own"))
        )
        # Exclusive shingles would be overcounted for keys with multiple distinct texts.
        single_text_keys = (
            texts.select("doc_id", xxhash64("text"))
            .distinct()
            .groupBy("doc_id")
            .count()
            .filter("count = 1")
        )
        with_counts = _join(
            mixed_members.frame,
            self._save(exclusive_counts.join(single_text_keys, "doc_id", "left_semi")),
            "doc_id",
            "left",
        )
        num_exclusive = coalesce("own", lit(0))
        max_intersection = col("n_shingles") - num_exclusive
        min_union = num_exclusive + greatest(max_intersection, col("fewest"))
        candidates = with_counts.filter(
            100 * max_intersection >= self._similarity.percent * min_union
        )
        return self._in_mixed_circles(candidates.select(members.columns))

    def _in_mixed_circles(self, members: DataFrame) -> SizedFrame:
        """Return members of groups that span multiple components, with the group's minimum shingle count as ``fewest``."""
        group_stats = members.groupBy("leader").agg(
            F.min("n_shingles").alias("fewest"),
            (F.min("component_id") < F.max("component_id")).alias("mixed"),
        )
        return self._save(
            _join(
                members, self._save(group_stats.filter("mixed").drop("mixed")), "leader"
            )
        )

    def _links_across_blocks(self, members: SizedFrame, texts: DataFrame) -> DataFrame:
        """Compare each block of documents outside a group's largest component with every block of the whole group."""
        component_sizes = members.frame.groupBy("leader", "component_id").agg(
            F.sum("places").alias("places")
        )
        grids = component_sizes.groupBy("leader").agg(
            F.max(struct("places", "component_id"))["component_id"].alias("largest"),
            ceil((F.sum("places") - F.max("places")) / self._block_size).alias(
                "height"
            ),
            self._blocks_for(col("places")).alias("width"),
        )
        candidates = _join(_join(texts, members, "doc_id"), self._save(grids), "leader")
        height, width = col("height"), col("width")
        column_blocks = transform(
            _all_block_ids(height), lambda row: row * width + _assign_block_id(width)
        )
        row_blocks = transform(
            _all_block_ids(width),
            lambda column: _assign_block_id(height) * width + column,
        )
        block_ids = when(
            col("component_id") == col("largest"), column_blocks
        ).otherwise(array_union(column_blocks, row_blocks))
        return self._compare(candidates.withColumn("block", explode(block_ids)))

    def _compare(self, candidates: DataFrame) -> DataFrame:
        blocks = candidates.groupBy("leader", "block").agg(
            collect_set(struct("doc_id", "text")).alias("members")
        )
        return verify_candidates(blocks, self._similarity)

    def _blocks_for(self, size_units: Column) -> Column:
        return ceil(F.sum(size_units) / self._block_size)


def _with_component_id(df: DataFrame, edges: SizedFrame) -> DataFrame:
    joined = _join(
        df,
        edges.narrowed(edges.frame.selectExpr("high AS doc_id", "low")),
        "doc_id",
        "left",
    )
    return joined.withColumn("component_id", coalesce("low", "doc_id")).drop("low")


def _join(
    left: DataFrame, right: SizedFrame, key: str, how: str = "inner"
) -> DataFrame:
    return size_aware_join(left, right, [key], how, nulls_match=False)


def _assign_block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), num_blocks)


def _all_block_ids(num_blocks: Column) -> Column:
    return sequence(lit(0), num_blocks - 1)
