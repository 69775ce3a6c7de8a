"""An exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

Two sets that meet the threshold share a shingle in their prefixes under any shingle ordering. As in
Rong et al., "Efficient and scalable processing of string similarity join" (2013), the first ordering
generates the candidates and each additional ordering prunes them before verification:

1. Identical sets are deduplicated to one representative.
2. Shingles are counted over the corpus. A set with only unique shingles in its prefix has no match.
3. The remaining sets are assigned to *groups* by the shingles in their rarest-first prefix, and
   large groups are split into tiles of bounded size.
4. Tiles of groups that share a prefix shingle are compared pairwise in a task. The task intersects
   the filters, verifies the remaining candidates and returns a spanning forest, so document pairs
   are never materialised as rows.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro import runtime
from lastro.llm import corpus, jaccard_tiles, shingles
from lastro.llm.jaccard_tiles import Tile
from lastro.operators.components import connected_components
from lastro.operators.joins import lookup_join

# Each set counts as at least this many shingles, which bounds the number of sets per tile.
_MIN_WEIGHT = 256


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Similarity join settings. ``n_orders`` and ``tile_shingles`` only affect performance."""

    shingle_words: int = 5
    threshold: float = 0.8
    n_orders: int = 3
    tile_shingles: int = 200_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.n_orders) < 1:
            raise ValueError(f"invalid settings: {self}")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors in comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def similarity_classes(
    documents: DataFrame,
    join: JaccardJoinConfig = JaccardJoinConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked if the Jaccard similarity of their shingle sets (see
    :func:`shingles.compute_shingle_sets`) is at or above the threshold. ``component_id`` is the
    smallest id in the connected component. Null, empty and blank texts have no shingles and no
    links. Missing and duplicate ids are handled by :func:`corpus.deduplicate_by_id`. Empty input
    gives an empty result.

    With ``count_links``, ``n_links`` is the number of other documents each one is linked to. This
    requires all pairwise comparisons within a cluster of near-duplicates. Otherwise, comparisons
    that cannot change a component are skipped, and the cost of such a cluster is linear in its size.
    """
    texts = corpus.select_texts(corpus.deduplicate_by_id(documents))
    with runtime.temporary_scratch(texts.sparkSession) as scratch:
        summaries, (n_postings,) = corpus.materialize_with_metrics(
            shingles.summarise_shingles(texts, join.shingle_words),
            F.sum("n_shingles"),
            within=scratch,
        )
        members = corpus.store(_with_representatives(summaries))
        distinct_texts = corpus.exclude_documents(
            texts, members.where("doc_id <> node")
        )
        hot_shingles = shingles.find_hot_shingles(summaries)
        shared_shingles = shingles.find_shared_shingles(
            distinct_texts, join.shingle_words, hot_shingles, n_postings or 0
        )
        sets = corpus.store(
            _with_prefixes(shared_shingles.join(members, "doc_id"), join.ratio), scratch
        )
        forest = corpus.store(_compute_links(sets, join, count_links, scratch))
    roots = connected_components(forest.selectExpr("doc_id AS src", "root AS dst"))
    components = members.join(roots, "node", "left")
    columns = ["doc_id", "n_shingles", "coalesce(root, node) AS component_id"]
    if not count_links:
        return components.selectExpr(*columns)
    link_counts = forest.groupBy(F.col("doc_id").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    n_links_sql = "coalesce(n_links, 0) + n_copies - 1 AS n_links"
    return lookup_join(components, link_counts, "node").selectExpr(
        *columns, n_links_sql
    )


def drop_near_duplicates(
    documents: DataFrame, join: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each component, with all its columns."""
    documents = corpus.deduplicate_by_id(documents)
    components = similarity_classes(documents, join)
    return corpus.exclude_documents(
        documents, components.where("doc_id <> component_id")
    )


def _with_representatives(summaries: DataFrame) -> DataFrame:
    """Map each document to the ``node`` that represents all ``n_copies`` of its shingle set."""
    duplicate_sets = (
        summaries.where("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("n_copies"))
        .where("n_copies > 1")
    )
    return lookup_join(summaries, duplicate_sets, "fingerprint").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(node, doc_id) AS node",
        "coalesce(n_copies, 1) n_copies",
    )


def _with_prefixes(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the sets that could have a match, with the number of shared shingles in their prefix."""
    min_overlap_sql = (
        f"(n_shingles * {ratio.numerator} - 1) DIV {ratio.denominator} + 1"
    )
    return sets.selectExpr(
        "* EXCEPT (node)",
        f"int(size(shared) - ({min_overlap_sql}) + 1) AS n_prefix",
        f"greatest(size(shared), {_MIN_WEIGHT}) AS weight",
    ).where("n_prefix > 0")


def _compute_links(
    sets: DataFrame, join: JaccardJoinConfig, count_links: bool, scratch: str
) -> DataFrame:
    """Return ``doc_id``, ``root`` and ``n_links`` rows with the similarity graph's connectivity."""
    postings = sets.selectExpr(
        "doc_id", "weight", "explode(slice(shared, 1, n_prefix)) AS shingle"
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("first"), F.expr("count(*) n")
    )
    postings = corpus.store(
        lookup_join(postings, shingle_stats.where("n > 1"), "shingle", "inner"), scratch
    )
    tiled, max_tiles = _assign_tiles(_assign_groups(postings), join, scratch)
    if count_links or max_tiles <= 1:
        return _compare(sets, _candidate_tile_pairs(tiled, postings, scratch), join)
    star_links = corpus.store(_compare(sets, _star_tile_pairs(tiled), join), scratch)
    tiled, _ = _assign_tiles(
        _regroup_large_components(tiled, star_links, join), join, scratch
    )
    return star_links.union(
        _compare(sets, _candidate_tile_pairs(tiled, postings, scratch), join)
    )


def _assign_groups(postings: DataFrame) -> DataFrame:
    """Assign each set a ``group``: the smallest id within two hops over shared prefix shingles.

    Sets that share a frequent shingle nearly all get the same id, so a large group has few
    neighbouring groups to which its tiles must be replicated.
    """
    one_hop_min = postings.groupBy("doc_id").agg(F.min("first").alias("near"))
    two_hop_min = (
        postings.join(one_hop_min, "doc_id")
        .groupBy("shingle")
        .agg(F.min("near").alias("far"))
    )
    group_col = F.expr("struct(false AS connected, min(far) AS id) AS group")
    return (
        lookup_join(postings, two_hop_min, "shingle")
        .groupBy("doc_id", "weight")
        .agg(group_col)
    )


def _assign_tiles(
    groups: DataFrame, join: JaccardJoinConfig, scratch: str
) -> tuple[DataFrame, int]:
    """Hash each set to a ``tile`` among its group's ``n_tiles``; also return the largest ``n_tiles``."""
    tile_counts = groups.groupBy("group").agg(
        F.expr(f"ceil(sum(weight) / {join.tile_shingles}) n_tiles")
    )
    tiled = lookup_join(groups, tile_counts, "group").selectExpr(
        "*", "pmod(xxhash64(doc_id), n_tiles) tile"
    )
    tiled, (max_tiles,) = corpus.materialize_with_metrics(
        tiled, F.max("n_tiles"), within=scratch
    )
    return tiled, max_tiles or 0


def _star_tile_pairs(tiled: DataFrame) -> DataFrame:
    """Pair every tile of a multi-tile group with that group's first tile."""
    other_tile_sql = "explode(sequence(0, if(tile = 0, n_tiles - 1, 0))) AS other_tile"
    return tiled.where("n_tiles > 1").selectExpr(
        "doc_id", "group", "tile", "group other", other_tile_sql
    )


def _regroup_large_components(
    tiled: DataFrame, star_links: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Move each large component found so far to a ``connected`` group, which needs no self-join."""
    roots = connected_components(star_links.selectExpr("doc_id AS src", "root AS dst"))
    with_roots = tiled.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    with_roots = with_roots.withColumn("root", F.coalesce("root", "doc_id"))
    component_weights = with_roots.groupBy("root").agg(F.sum("weight").alias("total"))
    large_components = component_weights.where(F.col("total") > join.tile_shingles // 2)
    group_sql = (
        "if(total IS NULL, group, struct(true AS connected, root AS id)) AS group"
    )
    return lookup_join(with_roots, large_components, "root").selectExpr(
        "doc_id", "weight", group_sql
    )


def _candidate_tile_pairs(
    tiled: DataFrame, postings: DataFrame, scratch: str
) -> DataFrame:
    """Pair each tile with the tiles of every group that shares a prefix shingle with its group."""
    shingle_groups = (
        postings.join(tiled, "doc_id").select("shingle", "group", "n_tiles").distinct()
    )
    other_groups = shingle_groups.toDF("shingle", "other", "n_other_tiles")
    neighbours = corpus.store(
        shingle_groups.join(other_groups, "shingle")
        .where("NOT (group = other AND group.connected)")
        .select("group", "other", "n_other_tiles")
        .distinct(),
        scratch,
    )
    other_tile_sql = "explode(sequence(0, n_other_tiles - 1)) AS other_tile"
    with_neighbours = tiled.join(neighbours, "group")
    return with_neighbours.selectExpr(
        "doc_id", "group", "tile", "other", other_tile_sql
    )


def _compare(
    sets: DataFrame, meetings: DataFrame, join: JaccardJoinConfig
) -> DataFrame:
    """Shuffle the sets of each tile pair in ``meetings`` to one task and link the similar ones."""
    ratio, n_orders = join.ratio, join.n_orders

    def link_tile_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        sides = table["side"].to_numpy()
        left_indices = np.flatnonzero(sides <= 0)
        right_indices = np.flatnonzero(sides >= 0)
        left = Tile.of(table.take(left_indices))
        right = Tile.of(table.take(right_indices))
        candidate_mask = jaccard_tiles.find_candidate_pairs(
            left, right, ratio, n_orders
        )
        if not sides.any():
            candidate_mask = np.triu(candidate_mask, 1)
        src, dst = jaccard_tiles.verify_pairs(left, right, candidate_mask, ratio)
        src, dst = left_indices[src], right_indices[dst]
        doc_ids = table["doc_id"].to_numpy()
        n_copies = table["n_copies"].to_numpy()
        n_links = np.zeros(len(table), np.int64)
        np.add.at(n_links, src, n_copies[dst])
        np.add.at(n_links, dst, n_copies[src])
        roots = doc_ids[jaccard_tiles.find_component_roots(len(table), src, dst)]
        return pa.table({"doc_id": doc_ids, "root": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    tile_key = "struct(group, tile)"
    other_key = "struct(other AS group, other_tile AS tile)"
    # A tile paired with itself gets side 0, which counts as both left and right.
    assignments = meetings.selectExpr(
        "doc_id",
        f"least({tile_key}, {other_key}) AS left_tile",
        f"greatest({tile_key}, {other_key}) AS right_tile",
        f"int({tile_key} > {other_key}) - int({tile_key} < {other_key}) AS side",
    )
    return (
        assignments.join(
            sets.select("doc_id", "n_shingles", "n_copies", "shared"), "doc_id"
        )
        .groupBy("left_tile", "right_tile")
        .applyInArrow(link_tile_pair, "doc_id long, root long, n_links long")
    )
