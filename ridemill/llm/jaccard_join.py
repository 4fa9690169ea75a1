"""Near-duplicate grouping using an exact Jaccard self-join on word shingles.

Every edge is found with a count-vector R-tree and then verified (see ``count_tree``). A single tree
over the corpus would neither fit in a task nor prune well, so documents are first assigned to
*neighbourhoods* such that every similar pair shares one, and each is indexed separately:

1. Prefix filter: shingles are sorted by corpus frequency. Two similar sets must share a shingle in
   their *prefixes*, roughly the rarest quarter of each. Most documents have only unique shingles
   in their prefix and need no further work.
2. Positional filter: documents that share a prefix shingle go to the same neighbourhood, unless
   too few of their shingles follow it to match even the smallest of the other documents.
3. A neighbourhood too large for one task is hash-partitioned into small *tiles* twice, with
   different seeds, and its most central member, the *hub*, is replicated to every tile. This
   connects large clusters of near duplicates or templated pages with a linear amount of work.
4. Members still outside the neighbourhood's largest component are probed against all of its
   tiles, so no edge that could merge two components is missed.

``similar_pairs`` returns every edge instead. After step 2, it compares each pair of tiles in a
neighbourhood as a separate unit of work.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from ridemill.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    from_binary,
    parent_indices,
    concat_ranges,
    run_offsets,
    to_binary,
    window_hashes,
)
from ridemill.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus
from ridemill.llm.census import (
    REQUEST_SCHEMA,
    HashLookup,
    RoutingPlan,
    unpack_responses,
    compute_frequency_classes,
)
from ridemill.llm.components import connected_components
from ridemill.llm.count_tree import CountTree
from ridemill.operators.joins import salted_join
from ridemill.scratch import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.75
TILE_DOCUMENTS = 1024

# When sizing tiles, a document's weight is its shingle count divided by this value, rounded up.
_SHINGLES_PER_DOCUMENT = 1024
# The first pass over a split neighbourhood need not find every edge, so its tiles can be small.
_SMALL_TILES_PER_TILE = 16
_ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_SHINGLE_SET_SCHEMA = "doc_id bigint, n_shingles bigint, shared binary, prefix array<bigint>, n_shared bigint"
_TILE_ASSIGNMENT_COLUMNS = ("doc_id", "tile", "component_id", "is_indexed", "is_probe")
_EDGE_SCHEMA = "doc_id bigint, other_id bigint, similarity double"
_EDGES_PER_BATCH = 10_000

_Edge = tuple[int, int, float]


class JaccardJoinResult(NamedTuple):
    """Near-duplicate ``groups``, and enough verified edges (``links``) to connect each group.

    ``links`` has ``doc_id``, ``other_id`` and ``similarity``. Documents that are already connected
    are not compared, so a group has roughly one edge per member rather than one per pair.
    """

    groups: DataFrame
    links: DataFrame


class SimilarPairs(NamedTuple):
    """All ``pairs`` of similar but distinct sets, and each set's exact duplicates (``copies``).

    A set is identified by the minimum id of its documents. ``pairs`` has ``doc_id``, a greater
    ``other_id`` and ``similarity``. ``copies`` maps a duplicate's ``doc_id`` to the ``original_id``
    that identifies its set.
    """

    pairs: DataFrame
    copies: DataFrame


class _Candidates(NamedTuple):
    """All ``sets``, deduplicated ``originals``, edges to their ``copies``, and neighbourhoods."""

    sets: DataFrame
    originals: DataFrame
    copies: DataFrame
    members: DataFrame


def _extract_shingles(
    block: Block, width: int, routes: RoutingPlan
) -> tuple[HashLookup, np.ndarray, np.ndarray]:
    """Return a lookup of the block's shingles and the distinct (document, shingle rank) pairs."""
    words = block.words()
    sizes = np.diff(words.bounds)
    # Pad each document so that a text shorter than the window still yields one shingle.
    starts = sizes_to_offsets(sizes + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], sizes)] = words.hashes(
        _ASCII_LOWER.take(block.data)
    )
    counts = np.maximum(sizes - width + 1, sizes > 0)
    hashes = window_hashes(padded, width)[concat_ranges(starts[:-1], counts)]
    lookup = HashLookup(block.number, hashes, routes)
    pairs = np.sort(parent_indices(sizes_to_offsets(counts)) << 32 | lookup.rank)
    pairs = pairs[run_start_mask(pairs)]
    return lookup, pairs >> 32, pairs & 0xFFFFFFFF


def _count_shingles(width: int, routes: RoutingPlan, block: Block) -> pa.Table:
    lookup, _, ranks = _extract_shingles(block, width, routes)
    return lookup.how_often(np.bincount(ranks))


def _build_shingle_sets(
    width: int,
    threshold: Fraction,
    routes: RoutingPlan,
    block: Block,
    messages: pa.Table,
) -> pa.Table:
    """Build each document's shingle set, omitting shingles that occur in no other document.

    ``n_shared`` counts the remaining shingles. ``shared`` holds them unless ``prefix`` is empty.
    """
    lookup, doc_indices, ranks = _extract_shingles(block, width, routes)
    frequency = unpack_responses(messages).astype(np.int64)
    ranks = np.sort(doc_indices << 38 | frequency[ranks] << 32 | ranks) & 0xFFFFFFFF
    is_shared = frequency[ranks] > 0
    hashes = lookup.distinct[ranks[is_shared]]
    sizes = np.bincount(doc_indices, minlength=len(block.doc_ids))
    n_shared = np.bincount(doc_indices[is_shared], minlength=len(block.doc_ids))

    def take_rarest(counts: np.ndarray) -> np.ndarray:
        return hashes[concat_ranges(sizes_to_offsets(n_shared)[:-1], counts)]

    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_prefix = np.clip(n_shared - min_overlap + 1, 0, n_shared)
    n_emitted = np.where(n_prefix > 0, n_shared, 0)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_shingles": sizes,
            "shared": to_binary(take_rarest(n_emitted), sizes_to_offsets(n_emitted)),
            "prefix": pa.ListArray.from_arrays(
                sizes_to_offsets(n_prefix), take_rarest(n_prefix).view(np.int64)
            ),
            "n_shared": n_shared,
        }
    )


def _deduplicate_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate identical sets. Return the retained sets and the edges to their duplicates."""
    is_complete = octet_length("shared") == 8 * col("n_shingles")
    digest = when(is_complete, unhex(sha2("shared", 256))).alias("digest")
    digests = materialize(
        sets.select("doc_id", digest).filter("digest IS NOT NULL"), "digests"
    )
    min_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    duplicates = salted_join(digests, min_ids, ["digest"]).filter("doc_id != first")
    duplicates = materialize(duplicates, "copies")
    originals = sets.select("*", digest).join(
        duplicates, ["doc_id", "digest"], "left_anti"
    )
    edges = duplicates.selectExpr(
        "first AS doc_id", "doc_id AS other_id", "1d AS similarity"
    )
    return materialize(originals.drop("digest"), "originals"), edges


def _build_neighbourhoods(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``pivot``, ``doc_id``, ``weight`` and ``centrality`` for each neighbourhood member.

    The overlap of two sets is at most either set's suffix length (``rest``), counted from their
    rarest common shingle. This gives each set a maximum partner size. The smaller of two similar
    sets must allow a partner of its own size, which makes it a pivot candidate for that shingle,
    and both sets must allow a partner as large as the smallest pivot candidate.
    """
    size = col("n_shingles")
    suffix_length = col("rest")
    numerator, denominator = threshold.as_integer_ratio()
    max_partner_size = expr(
        f"rest * {numerator + denominator} div {numerator} - n_shingles"
    )
    exploded_prefix = posexplode("prefix").alias("position", "shingle")
    postings = sets.select("doc_id", size, "n_shared", exploded_prefix).selectExpr(
        "shingle", "doc_id", "n_shingles", "n_shared - position AS rest"
    )
    pivots = (
        postings.groupBy("shingle")
        .agg(
            F.min(when(max_partner_size >= size, col("doc_id"))).alias("pivot"),
            F.min(when(max_partner_size >= size, size)).alias("smallest"),
            F.count("*").alias("n_holders"),
        )
        .filter("n_holders > 1 AND pivot IS NOT NULL")
    )
    return (
        salted_join(postings, pivots, ["shingle"])
        .filter(max_partner_size >= col("smallest"))
        .groupBy("pivot", "doc_id", ceil(size / _SHINGLES_PER_DOCUMENT).alias("weight"))
        .agg(F.max(suffix_length / size * col("n_holders")).alias("centrality"))
    )


def _generate_candidates(
    docs: DataFrame,
    threshold: Fraction,
    shingle_words: int,
    tile_documents: int,
    block_bytes: int,
) -> _Candidates:
    """Build the shingle sets and their neighbourhoods, each with its ``n_tiles`` and ``hub``."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The similarity must lie in (0, 1], and a shingle needs at least one word"
        )
    blocks = BlockedCorpus(docs, block_bytes)
    routes = RoutingPlan.of(blocks)
    requests = blocks.visit(
        partial(_count_shingles, shingle_words, routes), REQUEST_SCHEMA
    )
    build_sets = partial(_build_shingle_sets, shingle_words, threshold, routes)
    sets = blocks.visit_with(
        compute_frequency_classes(blocks, requests), build_sets, _SHINGLE_SET_SCHEMA
    )
    sets = materialize(sets, "sets")

    originals, duplicate_edges = _deduplicate_sets(
        sets.filter(octet_length("shared") > 0)
    )
    members = materialize(_build_neighbourhoods(originals, threshold), "members")
    n_tiles = ceil(F.sum("weight") / tile_documents).alias("n_tiles")
    hub = F.min(struct(-col("centrality"), "doc_id"))["doc_id"].alias("hub")
    members = salted_join(
        members, members.groupBy("pivot").agg(n_tiles, hub), ["pivot"]
    )
    return _Candidates(sets, originals, duplicate_edges, members)


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per tile from record batches sorted by ``tile``."""
    runs = (
        batch.slice(start, stop - start)
        for batch in batches
        for start, stop in itertools.pairwise(run_offsets(batch["tile"].to_numpy()))
    )
    for _, tile_batches in itertools.groupby(
        runs, key=lambda run: run["tile"][0].as_py()
    ):
        yield pa.Table.from_batches(tile_batches)


def _build_count_tree(tile: pa.Table) -> CountTree:
    return CountTree(
        *from_binary(tile["shared"], np.uint64), tile["n_shingles"].to_numpy()
    )


def _find_spanning_edges(threshold: Fraction, tile: pa.Table) -> Iterator[_Edge]:
    """Yield one edge each time similar sets in the tile merge two components.

    Sets already known to be connected are skipped, so each near duplicate costs one comparison.
    """
    tree = _build_count_tree(tile)
    is_indexed = tile["is_indexed"].to_numpy().copy()
    doc_ids = tile["doc_id"].to_numpy()
    component_ids = tile["component_id"].to_numpy().copy()
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        is_indexed[probe] = False
        if (
            is_unconnected := is_indexed & (component_ids != component_ids[probe])
        ).any():
            matches, similarity = tree.similar(probe, is_unconnected, threshold)
            matched_components, first_indices = np.unique(
                component_ids[matches], return_index=True
            )
            for index in first_indices:
                yield doc_ids[probe], doc_ids[matches[index]], similarity[index]
            component_ids[np.isin(component_ids, matched_components)] = component_ids[
                probe
            ]


def _find_all_edges(threshold: Fraction, tile: pa.Table) -> Iterator[_Edge]:
    """Yield every edge between a tile's probes and its indexed sets exactly once."""
    tree = _build_count_tree(tile)
    is_indexed = tile["is_indexed"].to_numpy().copy()
    doc_ids = tile["doc_id"].to_numpy()
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        is_indexed[probe] = False
        matches, similarity = tree.similar(probe, is_indexed, threshold)
        yield from zip(itertools.repeat(doc_ids[probe]), doc_ids[matches], similarity)


def _join_tiles(
    assignments: DataFrame,
    sets: DataFrame,
    join_tile: Callable[[pa.Table], Iterator[_Edge]],
) -> DataFrame:
    """Shuffle each document's set to its assigned tiles and run ``join_tile`` on each tile."""

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = (edge for tile in _iter_tiles(batches) for edge in join_tile(tile))
        for edge_batch in itertools.batched(edges, _EDGES_PER_BATCH):
            yield pa.record_batch(
                list(zip(*edge_batch)), ["doc_id", "other_id", "similarity"]
            )

    rows = assignments.join(
        sets.select("doc_id", "n_shingles", "shared").hint("merge"), "doc_id"
    )
    # Probe with the hub first, or else the minimum id, so most edges connect directly to it.
    tiles = rows.repartition("tile").sortWithinPartitions(
        "tile", "is_indexed", "doc_id"
    )
    return materialize(tiles.mapInArrow(join_partition, _EDGE_SCHEMA), "links")


def _hash_bucket(count: Column, seed: Column) -> Column:
    """Hash a document into one of ``count`` buckets, independently for each ``seed``."""
    return pmod(xxhash64("doc_id", "pivot", seed), count)


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to its neighbourhood's only tile, or to two small tiles with the hub."""
    seed = col("deal")
    is_split = col("n_tiles") > 1
    count = when(is_split, col("n_tiles") * _SMALL_TILES_PER_TILE).otherwise(1)
    tiled = members.withColumn("deal", explode(sequence(lit(0), is_split.cast("int"))))
    tiled = tiled.withColumn("tile", xxhash64("pivot", seed, _hash_bucket(count, seed)))
    hubs = tiled.filter(is_split).selectExpr("hub", "tile", "false").distinct()
    assignments = tiled.selectExpr("doc_id", "tile", "true AS is_indexed").union(hubs)
    return assignments.withColumns(
        {"component_id": col("doc_id"), "is_probe": lit(True)}
    )


def _outsider_seats(members: DataFrame, tile_documents: int) -> DataFrame:
    """Assign tiles so members outside a neighbourhood's largest component probe all its members."""
    components = members.groupBy("pivot", "component_id").agg(
        F.sum("weight").alias("weight")
    )
    pivot_stats = components.groupBy("pivot").agg(
        F.max(struct("weight", "component_id"))["component_id"].alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / tile_documents).alias("n_parties"),
    )
    members = salted_join(members, pivot_stats, ["pivot"]).filter("n_parties > 0")

    def replicate(
        rows: DataFrame, count_col: str, keys: list[Column], is_probe: bool
    ) -> DataFrame:
        replicas = rows.withColumn(
            "each", explode(sequence(lit(0), col(count_col) - 1))
        )
        flags = {"is_probe": lit(is_probe), "is_indexed": lit(not is_probe)}
        return replicas.withColumns({"tile": xxhash64("pivot", *keys), **flags})

    replica_id = col("each")
    probe_members = members.filter("component_id != largest")
    index_bucket, probe_bucket = (
        _hash_bucket(col(count), lit(0)) for count in ("n_tiles", "n_parties")
    )
    index_side = replicate(
        members, "n_parties", [index_bucket, replica_id], is_probe=False
    )
    probe_side = replicate(
        probe_members, "n_tiles", [replica_id, probe_bucket], is_probe=True
    )
    return index_side.unionByName(probe_side).select(*_TILE_ASSIGNMENT_COLUMNS)


def _assign_all_tiles(members: DataFrame) -> DataFrame:
    """Pair each member with every tile in its neighbourhood. The higher-numbered tile probes."""
    bucket = _hash_bucket(col("n_tiles"), lit(0))
    other_bucket = col("each")
    return members.withColumn(
        "each", explode(sequence(lit(0), col("n_tiles") - 1))
    ).select(
        "doc_id",
        xxhash64(
            "pivot", least(bucket, other_bucket), greatest(bucket, other_bucket)
        ).alias("tile"),
        (bucket <= other_bucket).alias("is_indexed"),
        (bucket >= other_bucket).alias("is_probe"),
    )


def _to_exact_threshold(similarity: float) -> Fraction:
    """Convert the threshold to a simple fraction (0.6 becomes 3/5) so ties compare exactly."""
    return Fraction(similarity).limit_denominator(10_000)


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(components, "doc_id", "left")
    return labelled.withColumn("component_id", coalesce("component_id", "doc_id"))


def jaccard_join(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    tile_documents: int = TILE_DOCUMENTS,
    block_bytes: int = BLOCK_BYTES,
) -> JaccardJoinResult:
    """Transitively group documents whose Jaccard similarity is at least ``similarity``.

    Each document is represented by the 64-bit hashes of its shingles of ``shingle_words`` words,
    with ASCII letters lowercased. A shorter text yields one shingle. A text without words yields
    none and matches nothing.

    ``groups`` has ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in the group.
    Rows with the same id are compared individually but belong to one group. Rows with a null id
    are dropped because an edge cannot reference them. Other input columns are dropped too.
    """
    threshold = _to_exact_threshold(similarity)
    sets, originals, duplicate_edges, members = _generate_candidates(
        docs, threshold, shingle_words, tile_documents, block_bytes
    )
    find_edges = partial(_find_spanning_edges, threshold)
    edges = duplicate_edges.union(
        _join_tiles(_assign_initial_tiles(members), originals, find_edges)
    )
    components = connected_components(edges.drop("similarity"))

    split_members = materialize(
        _with_component(members.filter("n_tiles > 1"), components), "divided"
    )
    assignments = materialize(_outsider_seats(split_members, tile_documents), "seats")
    if not assignments.isEmpty():
        extra_edges = _join_tiles(assignments, originals, find_edges)
        components = connected_components(
            components.union(extra_edges.drop("similarity"))
        )
        edges = edges.union(extra_edges)
    groups = _with_component(sets.select("doc_id", "n_shingles"), components)
    return JaccardJoinResult(groups, edges.distinct())


def similar_pairs(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    tile_documents: int = TILE_DOCUMENTS,
    block_bytes: int = BLOCK_BYTES,
) -> SimilarPairs:
    """Return all similar pairs of distinct sets, rather than just enough to connect each group.

    Exact duplicates cost one row each, but n near duplicates produce about n * n / 2 pairs. A task
    processes at most two tiles at a time, but the total work grows with the output size. Use
    ``jaccard_join`` to group or drop near duplicates.

    Sets are built as in ``jaccard_join``, so texts without words appear in neither table, and rows
    with a null id and other input columns are dropped. Rows with the same id are compared
    individually. Each id pair is reported once with its maximum similarity, excluding self-pairs.
    """
    threshold = _to_exact_threshold(similarity)
    candidates = _generate_candidates(
        docs, threshold, shingle_words, tile_documents, block_bytes
    )
    edges = _join_tiles(
        _assign_all_tiles(candidates.members),
        candidates.originals,
        partial(_find_all_edges, threshold),
    )
    id_cols = "doc_id", "other_id"
    pairs = (
        edges.filter("doc_id != other_id")
        .groupBy(least(*id_cols).alias("doc_id"), greatest(*id_cols).alias("other_id"))
        .agg(F.max("similarity").alias("similarity"))
    )
    duplicates = candidates.copies.selectExpr(
        "other_id AS doc_id", "doc_id AS original_id"
    )
    return SimilarPairs(pairs, duplicates.distinct())


def drop_near_duplicates(docs: DataFrame, **join_options) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, with all its columns.

    ``join_options`` are passed to ``jaccard_join``. Rows with the same id are kept or dropped
    together, and rows with a null id are always kept.
    """
    groups = jaccard_join(docs, **join_options).groups
    duplicates = groups.filter("doc_id != component_id").select(
        col("doc_id").alias("later_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["later_id"], "left_anti")
