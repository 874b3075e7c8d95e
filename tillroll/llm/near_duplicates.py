"""Cluster near-duplicate documents with MinHash LSH.

Exact duplicates collapse into one node. Nodes whose signatures share a band are partitioned into
small tiles and compared, first by signature and then by full shingle set. Each tile emits only
enough edges to connect its similar nodes, and the large-star/small-star algorithm computes the
connected components.

Bucket size is not capped. Instead, lossless optimizations reduce the cost of large buckets. Members
are first compared with a single pivot, and pairs already connected through any bucket are skipped.
If many members remain, those with too many exclusive shingles to match anything are pruned. The
rest are compared with a random block first, which connects clusters that have no central document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.batches import map_texts, rebatch_by_key
from tillroll.llm.columns import text_digest, with_struct_fields
from tillroll.llm.joins import lookup_join, with_group_minima
from tillroll.llm.minhash import MinHash, TileMatcher
from tillroll.llm.stars import find_connected_components
from tillroll.llm.tiles import (
    Tiling,
    assign_block_tiles,
    merge_buckets_by_pivot,
    assign_pivot_tiles,
)
from tillroll.plans.scratch import materialize
from tillroll.session import get_shuffle_partitions

# Long texts use more of a tile's capacity: one load unit per this many shingles.
_SHINGLES_PER_LOAD_UNIT = 2000
_TILES_PER_BATCH = 200
# A member is replicated to one tile per `loose` block. Above these block counts, the pivot and
# pruning passes are cheaper than that replication.
_BLOCKS_WORTH_A_PIVOT = 4
_BLOCKS_WORTH_PRUNING = 24


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 100
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` per row of `docs` (doc_id, text).

    `component_id` is the smallest id in the row's connected component of near duplicates, and
    `kept` is true if it equals the row's id. A tile holds two blocks of about `block_size` texts;
    this affects only the execution plan, not the result.

    Null texts and texts with no words never match. Rows with duplicate ids are each evaluated on
    their own text. A row with a null id can connect other rows, but is kept only if every id in its
    component is null. Other columns are ignored. Empty input produces empty output.
    """
    sketches, labels = _cluster_documents(docs, minhash, block_size)
    component_id = F.coalesce("component_id", "doc_id")
    return lookup_join(sketches, labels, ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 100
) -> DataFrame:
    """Deduplicate `docs` to one row per `near_duplicate_groups` group, preserving all columns.

    Keeps the row with the smallest id, breaking ties arbitrarily. Rows with no words are all kept.
    """
    _, labels = _cluster_documents(docs, minhash, block_size)
    keyed = docs.select(text_digest("text").alias("digest"), F.struct("*").alias("row"))
    labelled = lookup_join(keyed, labels, ["digest"], "left")
    canonical = labelled.filter("leads AND row.doc_id <=> component_id").dropDuplicates(
        ["digest"]
    )
    return labelled.filter("leads IS NULL").unionByName(canonical).select("row.*")


def _cluster_documents(
    docs: DataFrame, minhash: MinHash, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return every row's sketch, and component labels for texts with exact or near duplicates."""
    texts = docs.select("doc_id", text_digest("text").alias("digest"), "text")
    sketch_col = map_texts(
        "text", "n_shingles long, signature binary", minhash.sketches
    )
    sketches = materialize(with_struct_fields(texts, sketch_col).drop("text"))
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = materialize(_find_candidate_buckets(nodes, minhash))
    candidate_nodes = nodes.select("digest", "node").join(
        members.select("node").distinct(), "node"
    )
    candidate_texts = lookup_join(texts, candidate_nodes, ["digest"]).dropDuplicates(
        ["node"]
    )
    # Recomputing the few candidate signatures is cheaper than shuffling all signatures for a join.
    candidates = with_struct_fields(candidate_texts, sketch_col).selectExpr(
        "node", "signature", "make_valid_utf8(text) AS text"
    )
    components = _DuplicateSearch(
        minhash, block_size, materialize(candidates)
    ).components(members)
    return sketches, _label_components(nodes, components)


def _find_candidate_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of LSH buckets that contain more than one node."""
    band_bytes = 2 * minhash.band_rows
    bucket_keys = F.transform(
        F.sequence(F.lit(0), F.lit(minhash.bands - 1)),
        lambda band: F.xxhash64(
            band, F.substring("signature", band * band_bytes + 1, band_bytes)
        ),
    )
    members = nodes.select(
        "node", "n_shingles", F.posexplode(bucket_keys).alias("band", "bucket")
    )
    # Deduplicate buckets with identical members: only the first band's bucket has pairs to compare.
    candidate_buckets = (
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.min("band").alias("band"),
            F.min("node").alias("first"),
            F.bit_xor(F.xxhash64("node")).alias("roster"),
        )
        .filter("size > 1")
        .groupBy("first", "roster")
        .agg(F.min_by("bucket", "band").alias("bucket"))
    )
    return lookup_join(members, candidate_buckets, ["bucket"], "left_semi").withColumns(
        {
            "load": F.ceil(F.col("n_shingles") / _SHINGLES_PER_LOAD_UNIT),
            "group": F.col("node"),
        }
    )


@dataclass(frozen=True)
class _DuplicateSearch:
    minhash: MinHash
    block_size: int
    candidates: DataFrame

    def components(self, members: DataFrame) -> DataFrame:
        """Map each connected non-root `node` to its `root`, the smallest node in its component."""
        components = members.selectExpr("node", "group AS root").limit(0)
        tiling = Tiling.plan(members, self.block_size)
        if tiling.most_loose > _BLOCKS_WORTH_A_PIVOT:
            is_large = F.col("loose") > _BLOCKS_WORTH_A_PIVOT
            pivot_buckets = materialize(
                merge_buckets_by_pivot(tiling.members.filter(is_large))
            )
            tile_rows = assign_block_tiles(tiling.members.filter(~is_large)).union(
                assign_pivot_tiles(pivot_buckets)
            )
            components = self._extended(components, tile_rows)
            tiling = self._regrouped(pivot_buckets, components)
        if tiling.most_loose > _BLOCKS_WORTH_PRUNING:
            tiling = Tiling.plan(
                materialize(self._hopeful(tiling.members)), self.block_size
            )
        if tiling.most_loose > _BLOCKS_WORTH_PRUNING:
            components = self._extended(
                components, assign_block_tiles(tiling.members, first_block_only=True)
            )
            tiling = self._regrouped(tiling.members, components)
        return (
            self._extended(components, assign_block_tiles(tiling.members))
            if tiling.most_loose
            else components
        )

    def _extended(self, components: DataFrame, tile_rows: DataFrame) -> DataFrame:
        edges = self._links(tile_rows)
        return (
            components
            if edges.isEmpty()
            else find_connected_components(components.union(edges))
        )

    def _regrouped(self, members: DataFrame, components: DataFrame) -> Tiling:
        regrouped = members.join(components, "node", "left").withColumn(
            "group", F.nvl("root", "node")
        )
        return Tiling.plan(regrouped, self.block_size)

    def _hopeful(self, members: DataFrame) -> DataFrame:
        """Prune members that provably cannot match a member of another group in their bucket.

        Shingles exclusive to either member's group count towards the union but never the
        intersection, which gives an upper bound on the Jaccard similarity.
        """
        minhash = self.minhash

        def extract_shingles(texts: pa.Array) -> Iterator[tuple]:
            return (
                (shingles.view(np.int64),) for shingles in minhash.shingle_sets(texts)
            )

        texts = self.candidates.join(members.select("node", "group").distinct(), "node")
        shingled = with_struct_fields(
            texts, map_texts("text", "shingles array<long>", extract_shingles)
        )
        exploded = materialize(
            shingled.selectExpr("node", "group", "explode(shingles) AS shingle")
        )
        shingle_flags = exploded.groupBy("shingle").agg(
            (F.min("group") < F.max("group")).alias("is_shared")
        )
        exclusive = lookup_join(
            exploded, shingle_flags.filter("is_shared"), ["shingle"], "left_anti"
        )
        exclusive_counts = exclusive.groupBy("node").agg(F.count("*").alias("own"))
        size = F.col("n_shingles")
        n_exclusive = F.nvl("own", F.lit(0))
        with_counts = members.join(exclusive_counts, "node", "left")
        with_minima = with_group_minima(
            with_counts, "bucket", fewest_own=n_exclusive, smallest=size
        )
        min_union_size = F.greatest(
            size + F.col("fewest_own"), n_exclusive + F.col("smallest")
        )
        return with_minima.filter(
            100 * (size - n_exclusive) >= minhash.min_percent * min_union_size
        )

    def _links(self, tile_rows: DataFrame) -> DataFrame:
        """Filter each tile by signature, then join the remaining rows' texts to verify matches."""
        matcher = TileMatcher(self.minhash)
        with_signatures = tile_rows.join(
            self.candidates.select("node", "signature"), "node"
        )
        shortlisted = _map_tiles(
            with_signatures, matcher.shortlist, with_signatures.schema
        )
        with_texts = shortlisted.join(self.candidates.select("node", "text"), "node")
        return materialize(_map_tiles(with_texts, matcher.links, "a long, b long"))


def _map_tiles(
    tile_rows: DataFrame,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply `compare` to each tile like a grouped map, but without a Python round trip per tile."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = map(compare, rebatch_by_key(batches, "tile"))
        while chunk := list(islice(results, _TILES_PER_BATCH)):
            yield pa.concat_batches(chunk)

    partitioned = tile_rows.repartition(
        get_shuffle_partitions(tile_rows.sparkSession), "tile"
    )
    return partitioned.sortWithinPartitions("tile", "node").mapInArrow(
        process_partition, schema
    )


def _label_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return each duplicated `digest`, its `component_id` and whether it is canonical (`leads`)."""
    roots = components.selectExpr("root AS node", "root").distinct()
    duplicates = (
        nodes.join(components.unionByName(roots), "node", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .select("digest", "first_id", F.coalesce("root", "node").alias("root"))
    )
    sort_key = F.struct(F.isnull("first_id"), "first_id", "digest")
    return with_group_minima(duplicates, "root", leader=sort_key).selectExpr(
        "digest", "leader.first_id AS component_id", "leader.digest = digest AS leads"
    )
