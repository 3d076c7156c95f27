"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingles.

The join is size-aware (Deng, Tao and Li, 2018) and uses prefix filtering. With shingles sorted by
ascending frequency, two similar sets share at least one shingle in their prefixes, and at least
two if the prefixes are extended by one. Large sets are matched through an inverted index of single
shingles, while small sets enumerate 2-subsets. The size boundary minimises the estimated cost.

Candidate sets are never expanded into pairs. Each set is assigned to one cell, and cells that share
a signature are compared in size-bounded tiles. Sets that all match one pivot form an anchored cell,
which needs no internal comparisons.
"""

from fractions import Fraction
from functools import partial
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    isnotnull,
    lit,
    log2,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from marketlake.functions.columns import integer_divide
from marketlake.llm.overlaps import link_tiles
from marketlake.llm.shingles import build_shingle_sets
from marketlake.operators.components import connected_components
from marketlake.operators.joins import balanced_join, lookup
from marketlake.session import apply_conf_defaults
from marketlake.storage import materialize

# Target number of shingles per tile. A fixed overhead per set also bounds the sets per tile.
TILE_SHINGLES = 2**18
_SHINGLES_PER_SET = 256
# Shuffling one signature costs about as much as scanning this many posting list entries in a tile.
_ENTRIES_PER_ROW = 2_048
_SIZE_CLASSES_PER_DOUBLING = 4
# Keep iterating while each pass anchors at least this fraction of the sets in skewed cells.
_MIN_ANCHORED_FRACTION = 1 / 8


def find_duplicate_groups(
    documents: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each (``doc_id``, ``text``) row.

    Text is split on ASCII whitespace and A-Z is lowercased. Each document is represented by its
    distinct shingles of ``shingle_size`` words, or by its whole text if shorter. Two documents are
    connected if their Jaccard similarity is at least ``threshold``, and ``component_id`` is the
    minimum id in the connected component. ``boundary`` (the minimum size of a large set) and
    ``tile_shingles`` only affect performance.

    Null or blank texts have no shingles and no matches. Rows with the same id are treated as one
    document with the union of their shingles, and rows with a null id produce nulls. Other columns
    are ignored, and empty input produces no rows.
    """
    groups = _assign_groups(documents, shingle_size, threshold, boundary, tile_shingles)
    size = when(isnotnull("doc_id"), coalesce("size", lit(0)))
    return (
        documents.select("doc_id")
        .join(groups, "doc_id", "left")
        .select(
            "doc_id",
            size.alias("n_shingles"),
            coalesce("root", "doc_id").alias("component_id"),
        )
    )


def deduplicate_documents(
    documents: DataFrame, shingle_size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-id document in each group from ``find_duplicate_groups``, with all columns.

    If several rows share that id, only one is kept. All rows with a null id are kept.
    """
    groups = _assign_groups(documents, shingle_size, threshold, None, TILE_SHINGLES)
    ids_to_drop = groups.filter(isnotnull("root")).select("doc_id")
    id_counts = documents.filter(isnotnull("doc_id")).groupBy("doc_id").count()
    repeated_ids = materialize(
        id_counts.filter(col("count") > 1).select("doc_id"), "repeated"
    )
    rows = documents.select("doc_id", struct("*").alias("row"))
    deduplicated_df = lookup(
        rows, ids_to_drop.union(repeated_ids), ["doc_id"], "left_anti"
    )
    if not repeated_ids.isEmpty():
        candidate_rows = lookup(
            rows, repeated_ids.subtract(ids_to_drop), ["doc_id"], "left_semi"
        )
        canonical_row = max_by("row", xxhash64(to_json("row"))).alias("row")
        deduplicated_df = deduplicated_df.unionByName(
            candidate_rows.groupBy("doc_id").agg(canonical_row)
        )
    return deduplicated_df.select("row.*")


def choose_boundary(sets: DataFrame, threshold: Fraction) -> int:
    """Return the lowest-cost size cutoff between subset enumeration and the inverted index."""
    prefix_len = _prefix_length(threshold).cast("double")
    saving = (
        prefix_len
        + col("list_entries") / _ENTRIES_PER_ROW
        - prefix_len * (prefix_len + 1) / 2
    )
    size_classes = sets.groupBy(floor(log2("size") * _SIZE_CLASSES_PER_DOUBLING)).agg(
        F.max("size").alias("largest"), F.sum(saving).alias("saving")
    )
    class_stats = sorted(size_classes.select("largest", "saving").collect())
    savings = list(accumulate((row.saving for row in class_stats), initial=0))
    return [0, *(row.largest + 1 for row in class_stats)][savings.index(max(savings))]


def generate_signatures(
    sets: DataFrame, threshold: Fraction, boundary: int
) -> DataFrame:
    """Generate (``signature``, ``id``, ``size``, ``reach``) rows; similar sets share a signature.

    A pair shares a single-shingle signature if its larger set has at least ``boundary`` shingles
    or could match on just one, and a 2-subset signature otherwise. ``reach`` is the maximum size
    of a matching set, assuming the signature contains the pair's first common shingles.
    """
    size = col("size")
    prefix_len = _prefix_length(threshold)
    can_match_on_one_shingle = _min_overlap(threshold) < 2
    can_match_large_set = size * threshold.denominator >= boundary * threshold.numerator
    base_columns = ("id", "size", F.size("tokens").alias("shared"))
    shingle_signatures = sets.filter(
        can_match_on_one_shingle | can_match_large_set
    ).select(
        *base_columns,
        posexplode(F.slice("tokens", 1, prefix_len)).alias("place", "signature"),
    )
    extended_prefix = F.slice("tokens", 1, prefix_len + 1)
    subsets = transform(
        extended_prefix,
        lambda second, idx: transform(
            F.slice(extended_prefix, 1, idx), lambda first: xxhash64(first, second)
        ),
    )
    small_sets = sets.filter(size < boundary)
    subset_signatures = small_sets.select(
        *base_columns, posexplode(subsets).alias("place", "subsets")
    ).withColumn("signature", explode("subsets"))

    def with_reach(df: DataFrame, prior_matches: int) -> DataFrame:
        max_overlap = (col("shared") - col("place") + prior_matches).cast("long")
        max_total_size = integer_divide(
            max_overlap * (threshold.numerator + threshold.denominator),
            threshold.numerator,
        )
        return df.select(
            "signature", "id", "size", (max_total_size - size).alias("reach")
        )

    return with_reach(shingle_signatures, 0).union(with_reach(subset_signatures, 1))


def _assign_groups(
    documents: DataFrame,
    shingle_size: int,
    min_similarity: float,
    boundary: int | None,
    tile_shingles: int,
) -> DataFrame:
    """Return ``doc_id``, ``size`` and ``root`` (the group's lowest id; null for that document)."""
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    if shingle_size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    # Every step is materialized, so its shuffle files can be deleted as soon as it finishes.
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    with apply_conf_defaults(documents.sparkSession, cleanup_conf):
        sets = materialize(
            build_shingle_sets(documents, shingle_size, threshold), "shingles"
        )
        exact_edges = materialize(_find_exact_duplicate_edges(sets), "copies")
        distinct_sets = lookup(
            sets.filter(col("list_entries") > 0), exact_edges, ["id"], "left_anti"
        )
        if boundary is None:
            boundary = choose_boundary(distinct_sets, threshold)
        edges = exact_edges.union(
            _find_similarity_edges(distinct_sets, threshold, boundary, tile_shingles)
        )
        roots = connected_components(edges).toDF("id", "root")
    return (
        sets.select("id", "size")
        .join(roots, "id", "left")
        .withColumnRenamed("id", "doc_id")
    )


def _find_exact_duplicate_edges(sets: DataFrame) -> DataFrame:
    """Return edges (``id``, ``partner``) from each duplicate to the lowest-id identical set."""
    digests = sets.filter(isnotnull("digest")).select("id", "digest")
    canonical_ids = digests.groupBy("digest").agg(F.min("id").alias("partner"))
    pairs = balanced_join(digests, canonical_ids, ["digest"])
    return pairs.filter(col("id") != col("partner")).select("id", "partner")


def _find_similarity_edges(
    sets: DataFrame, threshold: Fraction, boundary: int, tile_shingles: int
) -> DataFrame:
    """Return enough edges (``id``, ``partner``) between distinct sets to preserve connectivity."""
    postings = materialize(generate_signatures(sets, threshold, boundary), "signatures")
    candidates = materialize(_find_candidate_postings(postings), "meetings")
    # Assign each set to the cell of its longest posting list, so long lists yield few cell pairs.
    leader = min_by("first", struct(-col("length"), "first"))
    cell_assignments = candidates.groupBy("id").agg(_cell_key(leader, anchored=False))
    members = lookup(
        sets.select("id", "size", "tokens"), cell_assignments, ["id"], "inner"
    )
    members = _anchor_skewed_cells(
        materialize(members, "members"), threshold, tile_shingles
    )
    tiles, tile_counts = _build_tiles(members, tile_shingles)

    left_tiles = tiles.toDF("one", "one_tile", "left")
    right_tiles = tiles.toDF("other", "other_tile", "right")
    pairs = _find_candidate_tile_pairs(
        candidates.join(members.select("id", "cell"), "id"), tile_counts
    )
    cross_tile_df = pairs.join(left_tiles, ["one", "one_tile"]).join(
        right_tiles, ["other", "other_tile"]
    )
    within_tile_df = left_tiles.filter(~col("one.anchored")).select("left")
    comparisons = cross_tile_df.select("left", "right").unionByName(
        within_tile_df, allowMissingColumns=True
    )
    verified_edges = comparisons.mapInArrow(
        partial(link_tiles, threshold=threshold), "id long, partner long"
    )
    return verified_edges.union(
        members.filter("cell.anchored").select("id", "cell.leader")
    )


def _find_candidate_postings(postings: DataFrame) -> DataFrame:
    """Return postings that may have a match, with their list's ``first`` id and ``length``."""
    list_stats = postings.groupBy("signature").agg(
        F.min("id").alias("first"),
        F.count("*").alias("length"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("widest"),
    )
    joined_df = balanced_join(postings, list_stats.filter("length > 1"), ["signature"])
    candidates = joined_df.filter("smallest <= reach AND size <= widest")
    return candidates.select(*postings.columns, "first", "length")


def _anchor_skewed_cells(
    members: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Split oversized cells by moving the sets that match a pivot into that pivot's own cell.

    The first pivot is a set with the fewest unshared shingles; later pivots are chosen by hash.
    """
    unanchored_df, reassignments = members, None
    for attempt in count():
        unshared_count = col("size") - F.size("tokens") if attempt == 0 else lit(0)
        pivot = min_by("id", struct(unshared_count, xxhash64("id", lit(attempt))))
        cells = unanchored_df.groupBy("cell").agg(
            pivot.alias("id"), _load(), F.count("*").alias("sets")
        )
        skewed_cells = materialize(cells.filter(col("load") > tile_shingles), "crowds")
        if not (skewed_set_count := skewed_cells.agg(F.sum("sets")).first()[0]):
            break
        pivots = lookup(members, skewed_cells.select("id"), ["id"], "left_semi")
        pivots = pivots.select("cell", struct("id", "size", "tokens").alias("pivot"))
        overlap = F.size(array_intersect("tokens", "pivot.tokens")).cast("long")
        scaled_overlap = overlap * (threshold.numerator + threshold.denominator)
        matched_df = lookup(unanchored_df, pivots, ["cell"], "inner").filter(
            scaled_overlap >= (col("size") + col("pivot.size")) * threshold.numerator
        )
        new_cell = _cell_key(col("pivot.id"), anchored=True)
        anchored_df = materialize(matched_df.select("id", new_cell), "anchored")
        reassignments = (
            anchored_df if reassignments is None else reassignments.union(anchored_df)
        )
        if (
            anchored_df.count()
            < max(_MIN_ANCHORED_FRACTION * skewed_set_count, 2 * skewed_cells.count())
            and attempt
        ):
            break
        unanchored_df = lookup(members, reassignments.select("id"), ["id"], "left_anti")
    if reassignments is None:
        return members
    joined_df = lookup(members, reassignments.toDF("id", "new_cell"), ["id"])
    return joined_df.withColumn("cell", coalesce("new_cell", "cell")).drop("new_cell")


def _build_tiles(members: DataFrame, tile_shingles: int) -> tuple[DataFrame, DataFrame]:
    """Return one row of sets per (``cell``, ``tile``), and each cell's ``load`` and ``tiles``."""
    loads = members.groupBy("cell").agg(_load())
    tile_counts = materialize(
        loads.withColumn("tiles", ceil(col("load") / tile_shingles)), "cells"
    )
    joined_df = lookup(members, tile_counts, ["cell"], "inner")
    tiles = joined_df.groupBy("cell", pmod(xxhash64("id"), "tiles").alias("tile"))
    return tiles.agg(collect_list(struct("id", "size", "tokens"))), tile_counts


def _find_candidate_tile_pairs(
    postings: DataFrame, tile_counts: DataFrame
) -> DataFrame:
    """Return pairs of distinct tiles that may match, with the lower-load cell as ``one``."""
    cell_bounds = postings.groupBy("signature", "cell").agg(
        F.min("size"), F.max("reach")
    )
    left_cells = cell_bounds.toDF("signature", "one", "one_size", "one_reach")
    right_cells = cell_bounds.toDF("signature", "other", "other_size", "other_reach")
    cell_pairs = left_cells.join(right_cells, "signature").filter(
        "one != other AND one_size <= other_reach AND other_size <= one_reach"
    )
    self_pairs = tile_counts.filter("tiles > 1 AND NOT cell.anchored").select(
        "cell", "cell"
    )
    pairs = cell_pairs.select("one", "other").distinct().union(self_pairs)
    for side in ("one", "other"):
        pairs = pairs.join(
            tile_counts.toDF(side, f"{side}_load", f"{side}_tiles"), side
        )
    pairs = pairs.filter(
        "one_load < other_load OR one_load = other_load AND one <= other"
    )
    for side in ("one", "other"):
        tile_ids = sequence(lit(0), col(f"{side}_tiles") - 1)
        pairs = pairs.withColumn(f"{side}_tile", explode(tile_ids))
    tile_pairs = pairs.filter("one != other OR one_tile < other_tile")
    return tile_pairs.select("one", "one_tile", "other", "other_tile")


def _cell_key(leader: Column, anchored: bool) -> Column:
    """Build a cell key. Every set in an anchored cell is known to match the cell's leader."""
    return struct(leader.alias("leader"), lit(anchored).alias("anchored")).alias("cell")


def _load() -> Column:
    return F.sum(col("size") + _SHINGLES_PER_SET).alias("load")


def _min_overlap(threshold: Fraction) -> Column:
    scaled_size = col("size") * threshold.numerator + threshold.denominator - 1
    return integer_divide(scaled_size, threshold.denominator)


def _prefix_length(threshold: Fraction) -> Column:
    """Return the number of shared shingles in a set's prefix. Unshared shingles sort first."""
    return (F.size("tokens") - _min_overlap(threshold) + 1).cast("int")
