"""Near-duplicate detection with b-bit MinHash, verifying every match on the full shingle sets.

Documents that share an LSH band are candidates. Candidate pairs are never materialized as rows;
documents are compared in tiles of bounded size. Within a tile, popcounts of the packed signatures
select which texts to fetch, and only the edges needed to connect the components are verified.

1. Each candidate is assigned to one tile, keyed by the smallest id in any of its buckets. Large
   groups are split into slightly overlapping tiles. This resolves most matches at linear cost.
2. Buckets that still span several components and have uncompared members are resolved exactly:
   members outside the largest component are compared with all others, block by block. If there are
   many, as with templated pages, those with too many unique shingles are pruned first. Remaining
   skewed groups are split by their members' rarest shingles where that reduces tile assignments.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickerloom.llm.components import MEMBERSHIP_SCHEMA, follow, merge_components
from tickerloom.llm.frames import select_id_and_text, row_as_struct
from tickerloom.llm.minhash import (
    SimilarityConfig,
    ShingleSets,
    Signatures,
    hash_shingles,
    compute_sketches,
)
from tickerloom.llm.prefixes import build_prefix_groups
from tickerloom.llm.words import slice_batches
from tickerloom.operators.rows import lookup_join, matching_rows
from tickerloom.runtime import materialize, repartition_if_small

# Approximate number of shingles per block. Short texts count as `MIN_WEIGHT` shingles.
BLOCK_SHINGLES = 1 << 19
MIN_WEIGHT = 512
# One in this many documents of a large group is also assigned to a second tile.
OVERLAP = 4
# Up to this many `outside` blocks, comparing all block pairs is cheaper than prefix filtering.
FEW_BLOCKS = 2

# `version` is a hash of the text, which distinguishes rows with duplicate ids.
ROW_KEY_COLUMNS = ["doc_id", "version"]
SKETCH_SCHEMA = (
    "doc_id long, version long, n_shingles long, signature binary, bands array<long>"
)
TILE_ASSIGNMENT_SCHEMA = (
    "home long, tile long, doc_id long, version long, component long, signature binary"
)


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (smallest connected id) and `kept` per row.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one
    shingle yields a single shingle; a null or blank text has none and matches nothing. Long texts
    are not truncated. Rows that share an id form one document, which can match through any of its
    texts. Rows with a null id match nothing and are kept. Other columns are ignored, regardless of
    their names. Empty input produces empty output.
    """
    texts = select_id_and_text(docs).withColumn("version", xxhash64("text"))
    sketches = materialize(_compute_sketches(texts, config), "sketches")
    buckets = materialize(_find_shared_buckets(sketches), "buckets")
    candidates = materialize(_get_candidates(texts, sketches, buckets), "candidates")

    assigned = materialize(
        _assign_initial_tiles(candidates.drop("text"), block_shingles), "placed"
    )
    tile_rows = assigned.withColumn("tile", explode("tiles"))
    assigned = follow(
        assigned,
        "component",
        merge_components(_link_components(tile_rows, candidates, config)),
    )
    assigned = materialize(assigned, "linked")

    unresolved = materialize(_find_unresolved_members(buckets, assigned), "unsettled")
    if max_blocks := _max_outside_blocks(unresolved, block_shingles):
        if max_blocks > 1:
            unresolved = materialize(
                _prune_isolated_members(unresolved, candidates, config), "unsettled"
            )
        if (
            max_blocks > FEW_BLOCKS
            and _max_outside_blocks(unresolved, block_shingles) > FEW_BLOCKS
        ):
            regrouped = _split_skewed_groups(
                unresolved, candidates, config, block_shingles
            )
            unresolved = materialize(regrouped, "unsettled")
        tile_rows = _completing_tiles(unresolved, block_shingles)
        assigned = follow(
            assigned,
            "component",
            merge_components(_link_components(tile_rows, candidates, config)),
        )

    rows = sketches.select(*ROW_KEY_COLUMNS, "n_shingles")
    component = coalesce("component", "doc_id")
    return lookup_join(
        rows, assigned.select(*ROW_KEY_COLUMNS, "component"), ROW_KEY_COLUMNS, "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all their columns."""
    duplicate_ids = (
        find_near_duplicates(docs, config)
        .filter("NOT kept")
        .select("doc_id")
        .distinct()
    )
    rows = docs.select(row_as_struct(), "doc_id")
    deduplicated = lookup_join(
        rows, materialize(duplicate_ids, "dropped"), ["doc_id"], "left_anti"
    )
    return deduplicated.select("row.*")


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches):
        for batch in slice_batches(batches):
            shingle_counts, signatures, bands = compute_sketches(batch["text"], config)
            offsets = np.arange(len(batch) + 1) * bands.shape[1]
            yield pa.record_batch(
                {name: batch[name] for name in ROW_KEY_COLUMNS}
                | {
                    "n_shingles": shingle_counts,
                    "signature": [row.tobytes() for row in signatures],
                }
                | {"bands": pa.ListArray.from_arrays(offsets, bands.ravel())}
            )

    return texts.mapInArrow(sketch_batches, SKETCH_SCHEMA)


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of each `bucket` with multiple ids, using the smallest id as `home`."""
    entries = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL").select(
        "doc_id", explode("bands").alias("bucket")
    )
    id_ranges = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("home"), F.max("doc_id").alias("last")
    )
    return lookup_join(
        entries, id_ranges.filter("home < last").drop("last"), ["bucket"]
    )


def _get_candidates(
    texts: DataFrame, sketches: DataFrame, buckets: DataFrame
) -> DataFrame:
    group_keys = buckets.groupBy("doc_id").agg(F.min("home").alias("home"))
    candidate_sketches = lookup_join(
        sketches.drop("bands"), group_keys, ["doc_id"]
    ).distinct()
    return lookup_join(
        texts, materialize(candidate_sketches, "homes"), ROW_KEY_COLUMNS
    ).dropDuplicates(ROW_KEY_COLUMNS)


def _count_blocks(block_shingles: int, counted: Column) -> Column:
    """Return an aggregate counting the blocks needed for the `counted` rows, at most one per row."""
    weight = least(greatest("n_shingles", lit(MIN_WEIGHT)), lit(block_shingles))
    return ceil(F.sum(when(counted, weight)) / block_shingles)


def _assign_block(n_blocks: Column | str, salt: int) -> Column:
    return pmod(xxhash64(*ROW_KEY_COLUMNS, lit(salt)), n_blocks)


def _assign_initial_tiles(candidates: DataFrame, block_shingles: int) -> DataFrame:
    block_counts = candidates.groupBy("home").agg(
        _count_blocks(block_shingles, lit(True)).alias("n")
    )
    primary = _assign_block("n", 0)
    secondary = when(
        _assign_block(lit(OVERLAP), 1) == 0, _assign_block("n", 2)
    ).otherwise(primary)
    new_columns = {
        "tiles": array_distinct(array(primary, secondary)),
        "component": col("doc_id"),
    }
    return (
        lookup_join(candidates, block_counts, ["home"])
        .withColumns(new_columns)
        .drop("n")
    )


def _find_unresolved_members(buckets: DataFrame, assigned: DataFrame) -> DataFrame:
    """Return the members of buckets with unresolved pairs, once per group (`home`).

    Buckets are grouped by their largest component. Every unresolved pair falls within a group
    where at least one of its two members is flagged as `outside`.
    """
    tile_key = xxhash64("home", col("tiles")[0]).alias("met_in")
    doc_states = assigned.select("doc_id", "component", tile_key).distinct()
    component_stats = (
        lookup_join(buckets.drop("home"), doc_states, ["doc_id"])
        .groupBy("bucket", "component")
        .agg(
            count("*").alias("n"),
            F.min("met_in").alias("low"),
            F.max("met_in").alias("high"),
        )
    )
    is_unresolved = (count("*") > 1) & (F.min("low") != F.max("high"))
    largest = min_by("component", struct(-col("n"), "component"))
    group_keys = (
        component_stats.groupBy("bucket")
        .agg(largest.alias("home"), is_unresolved.alias("open"))
        .filter("open")
    )
    members = lookup_join(buckets.drop("home"), group_keys, ["bucket"])
    groups_per_doc = members.groupBy("doc_id").agg(collect_set("home").alias("homes"))
    joined = lookup_join(assigned.drop("home", "tiles"), groups_per_doc, ["doc_id"])
    exploded = joined.withColumn("home", explode("homes")).drop("homes")
    return exploded.withColumn("outside", col("component") != col("home"))


def _owner_hash() -> Column:
    return xxhash64(*ROW_KEY_COLUMNS).alias("owner")


def _get_member_texts(members: DataFrame, candidates: DataFrame) -> DataFrame:
    return repartition_if_small(
        matching_rows(candidates, members, ROW_KEY_COLUMNS).select(
            _owner_hash(), "text"
        )
    )


def _prune_isolated_members(
    members: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop members that cannot reach the similarity threshold within their group.

    The number of a text's shingles that occur in any other member is an upper bound on the
    intersection. The size of the group's smallest text gives a lower bound on the union.
    """

    def compute_owner_ranges(batches):
        for batch in slice_batches(batches):
            shingles, counts = hash_shingles(batch["text"], config.shingle_words)
            order = np.argsort(shingles)
            owners = np.repeat(batch["owner"].to_numpy(), counts)[order]
            distinct, starts = np.unique(shingles[order], return_index=True)
            owner_bounds = (
                ufunc.reduceat(owners, starts) for ufunc in (np.minimum, np.maximum)
            )
            yield pa.record_batch(
                [distinct.view(np.int64), *owner_bounds], ["shingle", "low", "high"]
            )

    unique_counts = (
        _get_member_texts(members, candidates)
        .mapInArrow(compute_owner_ranges, "shingle long, low long, high long")
        .groupBy("shingle")
        .agg(F.min("low").alias("owner"), F.max("high").alias("high"))
        .filter("owner = high")
        .groupBy("owner")
        .agg(count("*").alias("n_private"))
    )
    min_sizes = members.groupBy("home").agg(F.min("n_shingles").alias("smallest"))
    member_stats = lookup_join(
        members.select("*", _owner_hash()), unique_counts, ["owner"], "left"
    )
    max_intersection = col("n_shingles") - coalesce("n_private", lit(0))
    min_union = col("n_shingles") + greatest(col("smallest") - max_intersection, lit(0))
    can_match = 100 * max_intersection >= config.percent * min_union
    return (
        lookup_join(member_stats, min_sizes, ["home"])
        .filter(can_match)
        .select(members.columns)
    )


def _split_skewed_groups(
    members: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Split skewed groups with `build_prefix_groups` where that reduces tile assignments.

    The prefix groups cover every match among their input texts, so any original group made up
    entirely of those texts can be dropped, whether or not it is skewed.
    """
    skewed = _with_tile_counts(members, block_shingles).filter(
        col("n_outside") > FEW_BLOCKS
    )
    skewed = materialize(skewed, "crowded")
    grouped_by_doc = skewed.groupBy(
        *ROW_KEY_COLUMNS, "n_shingles", "signature", "component", _owner_hash()
    )
    docs = materialize(grouped_by_doc.agg(count("*").alias("n_homes")), "crowd")
    groups = build_prefix_groups(docs, _get_member_texts(docs, candidates), config)
    groups = materialize(groups.withColumnRenamed("shingle", "home"), "groups")
    groups = materialize(_minimise_outside_members(groups), "groups")

    amortized_cost = F.sum(col("n_visits") / col("n_homes")).alias("share")
    prefix_costs = (
        _with_tile_counts(groups, block_shingles)
        .groupBy(ROW_KEY_COLUMNS)
        .agg(amortized_cost)
    )
    cost_reduction = F.sum(col("n_visits") - coalesce("share", lit(0))).alias("saved")
    savings = (
        lookup_join(skewed, prefix_costs, ROW_KEY_COLUMNS, "left")
        .groupBy("home")
        .agg(cost_reduction)
    )
    reassigned = (
        matching_rows(members, savings.filter("saved > 0"), ["home"])
        .select(ROW_KEY_COLUMNS)
        .distinct()
    )
    reassigned = materialize(reassigned, "moved")
    retained = matching_rows(
        members,
        lookup_join(members, reassigned, ROW_KEY_COLUMNS, "left_anti"),
        ["home"],
    )
    return retained.unionByName(
        matching_rows(groups, reassigned, ROW_KEY_COLUMNS).select(members.columns)
    )


def _minimise_outside_members(groups: DataFrame) -> DataFrame:
    """Flag members to compare with their whole group as `outside`, and drop groups with none.

    Every unresolved pair has a member outside the largest component and a member that can be the
    smaller text. Either condition covers all pairs, so use the one that selects fewer rows.
    """
    component_stats = groups.groupBy("home", "component").agg(
        count("*").alias("n"), count_if("can_be_smaller").alias("n_smaller")
    )
    group_stats = component_stats.groupBy("home").agg(
        min_by("component", struct(-col("n"), "component")).alias("largest"),
        (F.sum("n") - F.max("n")).alias("n_apart"),
        F.sum("n_smaller").alias("n_smaller"),
    )
    outside = expr("if(n_apart <= n_smaller, component != largest, can_be_smaller)")
    unresolved_groups = group_stats.filter("n_apart > 0 AND n_smaller > 0")
    return lookup_join(groups, unresolved_groups, ["home"]).withColumn(
        "outside", outside
    )


def _max_outside_blocks(members: DataFrame, block_shingles: int) -> int:
    return (
        _count_blocks_per_group(members, block_shingles)
        .agg(F.max("n_outside"))
        .first()[0]
        or 0
    )


def _with_tile_counts(members: DataFrame, block_shingles: int) -> DataFrame:
    """Add the group's block counts and `n_visits`, a member's tile count in `_completing_tiles`."""
    counted = lookup_join(
        members, _count_blocks_per_group(members, block_shingles), ["home"]
    )
    return counted.withColumn(
        "n_visits", expr("n_outside + if(outside, n_inside - 1, 0)")
    )


def _count_blocks_per_group(members: DataFrame, block_shingles: int) -> DataFrame:
    outside = col("outside")
    return members.groupBy("home").agg(
        _count_blocks(block_shingles, outside).alias("n_outside"),
        coalesce(_count_blocks(block_shingles, ~outside), lit(1)).alias("n_inside"),
    )


def _completing_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Pair each `outside` block (these are numbered first) with every other block in its group."""
    block_counts = _count_blocks_per_group(members, block_shingles)
    outside = col("outside")
    n_outside = col("n_outside")
    n_inside = col("n_inside")
    block = when(outside, _assign_block(n_outside, 3)).otherwise(
        n_outside + _assign_block(n_inside, 3)
    )
    paired_blocks = sequence(
        lit(0), n_outside + when(outside, n_inside).otherwise(0) - 1
    )
    tile = greatest("block", "partner") * n_outside + least("block", "partner")
    return (
        lookup_join(members, block_counts, ["home"])
        .withColumns({"block": block, "partner": explode(paired_blocks)})
        .filter("block != partner")
        .withColumn("tile", tile)
    )


def _link_components(
    tile_rows: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the groups of components connected by verified matches within each tile."""

    def screen(tile: pa.Table) -> pa.Table:
        return _screen_tile(tile, config)

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, config)

    signatures = tile_rows.select(
        "home", "tile", *ROW_KEY_COLUMNS, "component", "signature"
    )
    screened = signatures.groupBy("home", "tile").applyInArrow(
        screen, TILE_ASSIGNMENT_SCHEMA
    )
    with_texts = lookup_join(
        screened, candidates.select(*ROW_KEY_COLUMNS, "text"), ROW_KEY_COLUMNS
    )
    return with_texts.groupBy("home", "tile").applyInArrow(verify, MEMBERSHIP_SCHEMA)


def _screen_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Keep rows whose signature is similar to that of a row in another component."""
    signatures = Signatures(tile["signature"].to_pylist())
    threshold = config.least_estimate()
    component = tile["component"].to_numpy()
    is_candidate = np.zeros(len(tile), bool)
    for row in range(len(tile)):
        if not is_candidate[row]:
            is_similar = (signatures.estimates(row) >= threshold) & (
                component != component[row]
            )
            is_candidate |= is_similar
            is_candidate[row] = is_similar.any()
    return tile.filter(is_candidate)


def _verify_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    signatures = Signatures(tile["signature"].to_pylist())
    threshold = config.least_estimate()
    shingle_sets = ShingleSets(tile["text"].combine_chunks(), config)
    component = tile["component"].to_numpy()
    roots = component.copy()
    for row in range(len(tile)):
        to_compare = roots != roots[row]
        to_compare[:row] = False
        if (
            to_compare.any()
            and (
                is_similar := to_compare & (signatures.estimates(row) >= threshold)
            ).any()
        ):
            candidate_rows = np.flatnonzero(is_similar)
            matched_roots = np.append(
                roots[candidate_rows[shingle_sets.alike(row, candidate_rows)]],
                roots[row],
            )
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
    is_merged = np.isin(roots, roots[roots != component])
    return pa.table({"node": component[is_merged], "leader": roots[is_merged]})
