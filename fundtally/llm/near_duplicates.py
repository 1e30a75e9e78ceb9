"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Sketch each text once, and deduplicate texts with identical shingle sets to a single representative.
2. Split the sketches into LSH bands. Texts that share a bucket in any band become candidates.
3. Compare each candidate with one other text: the most frequent centre of its buckets. This links a
   large cluster of near-duplicates with one comparison per member.
4. Buckets whose members now belong to one group are resolved. For members of the other buckets, exact
   overlap bounds (prefix filtering) prune pairs without enumerating them. Large clusters still split across
   many groups are merged around random leaders. Only the remaining cross-group pairs are compared exhaustively.

Every comparison uses the full shingle sets of both texts. Buckets are never capped or collected into a
single task, and no link between two members of a bucket is lost.
"""

from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from fundtally.llm.arrays import enumerate_runs
from fundtally.llm.side_tables import document_key, materialise_side_table
from fundtally.llm.sketching import Banding, compute_shingle_hashes, shingle_set
from fundtally.llm.workers import flat_map_texts, encode_utf8
from fundtally.operators.graph import connected_components
from fundtally.operators.joins import lookup_join
from fundtally.sources.scratch import materialize, materialize_with_metrics

# Skew threshold: a prefix shingle is hot above this many groups, and a group is large above this many members.
_CROWD = 32

# Keep resampling leaders while at least this fraction of their pairs meets the similarity threshold.
_MIN_PROGRESS_RATIO = 0.02

_CELL_KEY = ["shingle", "b_root", "b_size"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose `shingle_words`-word shingles have at least `percent`% Jaccard similarity.

    `miss_rate` is the LSH false negative rate: the probability that a pair exactly at the threshold shares
    no bucket. It drops sharply above the threshold.
    """

    percent: int = 75
    shingle_words: int = 5
    miss_rate: float = 3e-7

    def __post_init__(self) -> None:
        if not (
            1 <= self.percent <= 100
            and self.shingle_words >= 1
            and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "percent must be from 1 to 100, shingle_words positive and miss_rate between 0 and 1"
            )

    def could_link(self, overlap: str, size: str, other_size: str) -> str:
        """Return a SQL predicate for whether sets of these sizes sharing `overlap` shingles meet the threshold."""
        return f"{100 + self.percent} * {overlap} >= {self.percent} * ({size} + {other_size})"


def find_near_duplicate_groups(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `n_shingles`, `component_id` and `kept` flag for each row of `docs`.

    `component_id` is the smallest id in the connected component, and the document with that id is kept.
    Text is tokenised on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle yields a
    single shingle. A null text, or one without words, has no shingles and is never linked.

    Duplicate rows get the same result. Different texts with the same id are separate documents. Null ids
    sort last, so `component_id` is null only if the group has no other id. Other columns are ignored.
    """
    return _assign_groups(docs, likeness, id_column, text_column).select(
        col("key.id").alias(id_column),
        col("size").alias("n_shingles"),
        col("first_key.id").alias("component_id"),
        expr("key.id <=> first_key.id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group: the one with the smallest id.

    See `find_near_duplicate_groups` for the grouping. Ties on the id are broken by a content hash, and
    identical rows are deduplicated. Rows without words form singleton groups, so they are all kept.
    """
    key = document_key(docs, id_column, text_column)
    row_struct = struct(docs["*"])
    duplicates = _assign_groups(docs, likeness, id_column, text_column).filter(
        "node <> first_node"
    )
    duplicates = materialise_side_table(
        duplicates.selectExpr("key", "key = first_key AS repeats_first").distinct(),
        "surplus-documents",
    )
    unique_docs = docs.join(duplicates, key == duplicates["key"], "left_anti")
    tied_keys = duplicates.filter("repeats_first")
    if tied_keys.isEmpty():
        return unique_docs
    tied_rows = docs.join(tied_keys, key == tied_keys["key"], "left_semi").select(
        key.alias("key"), row_struct.alias("row")
    )
    return unique_docs.union(
        tied_rows.groupBy("key")
        .agg(expr("min_by(row, xxhash64(string(row))) AS row"))
        .select("row.*")
    )


def _assign_groups(
    docs: DataFrame, likeness: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's `key`, shingle set `size` and unique `node`, with its group's `first_key` and `first_node`."""
    texts = docs.select(
        document_key(docs, id_column, text_column).alias("key"),
        docs[text_column].alias("text"),
    )
    sketches = materialize(
        _sketch_texts(texts, likeness).withColumn(
            "node", monotonically_increasing_id()
        ),
        "sketches",
    )
    non_empty = sketches.filter("size > 0")
    canonical_nodes = non_empty.groupBy("digest").agg(
        F.min("node").alias("original"), F.count("*").alias("rows")
    )
    exact_duplicates = lookup_join(
        non_empty, canonical_nodes.filter("rows > 1"), ["digest"]
    ).filter("node <> original")
    exact_duplicates = materialise_side_table(
        exact_duplicates.select("node", "original"), "copies"
    )
    roots = _cluster_shingle_sets(
        non_empty.join(exact_duplicates, "node", "left_anti"), texts, likeness
    )
    assignments = sketches.join(exact_duplicates, "node", "left").withColumn(
        "original", coalesce("original", "node")
    )
    assignments = lookup_join(
        assignments, roots.toDF("original", "root"), ["original"], "left"
    )
    assignments = materialize(
        assignments.selectExpr(
            "key", "size", "node", "coalesce(root, original) AS root"
        ),
        "grouped-documents",
    )
    representatives = assignments.groupBy("root").agg(
        expr("min(struct(key.id IS NULL, key, node)) AS first")
    )
    return lookup_join(
        assignments,
        representatives.selectExpr(
            "root", "first.key AS first_key", "first.node AS first_node"
        ),
        ["root"],
    )


def _sketch_texts(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    banding = Banding.for_similarity(likeness.percent / 100, likeness.miss_rate)

    def sketch_batch(batch: list[bytes]) -> tuple:
        shingle_sets = compute_shingle_hashes(batch, likeness.shingle_words)
        digests = [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets]
        return (
            range(len(shingle_sets)),
            [len(hashes) for hashes in shingle_sets],
            digests,
            list(banding.buckets(shingle_sets)),
        )

    return flat_map_texts(
        texts,
        ["key"],
        "text",
        sketch_batch,
        "size long, digest binary, buckets array<long>",
    )


def _cluster_shingle_sets(
    sketches: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Cluster distinct shingle sets and return the `root` of each `node`, omitting nodes that are their own root."""
    members = materialize(_find_shared_buckets(sketches), "bucket-members")
    centrality = materialize(
        members.groupBy("node").agg(F.sum("crowd").alias("centrality")), "candidates"
    )
    candidate_keys = materialise_side_table(
        sketches.join(centrality, "node", "left_semi").select("key", "node"),
        "candidate-keys",
    )
    candidates = materialize(
        texts.join(candidate_keys, "key")
        .select("node", "text")
        .dropDuplicates(["node"]),
        "texts",
    )

    components = _ConnectedComponents(candidates, likeness)
    components.compare(_pair_with_bucket_centres(members, centrality))
    unresolved = materialise_side_table(
        _find_unresolved_nodes(components.with_roots(members)), "unsettled"
    )
    shingles = _explode_shingles(candidates.join(unresolved, "node"), likeness)
    prefixes = materialize(_build_prefix_index(shingles, likeness), "prefixes")
    for seed in count():
        if (
            components.compare(
                _pair_with_leaders(components.with_roots(prefixes), likeness, seed)
            )
            < _MIN_PROGRESS_RATIO
        ):
            break
    # Try the best pair first: one match merges two large groups and avoids enumerating their other pairs.
    components.compare(
        _select_top_candidate_pairs(components.with_roots(prefixes), likeness)
    )
    components.compare(
        _generate_all_candidate_pairs(
            components.with_roots(prefixes), components.with_roots(candidates), likeness
        )
    )
    return components.roots


class _ConnectedComponents:
    """Track the connected components of `texts` as links are confirmed. Each is identified by its root node."""

    def __init__(self, texts: DataFrame, likeness: SimilarityConfig):
        self._texts, self._likeness = texts, likeness
        self._tried = texts.selectExpr("node AS a", "node AS b").limit(0)
        self.roots = self._tried.toDF("node", "root")

    def with_roots(self, df: DataFrame) -> DataFrame:
        return _with_roots(df, self.roots, "node")

    def compare(self, pairs: DataFrame) -> float:
        """Compare new (`a`, `b`) node pairs, merge the components of matches and return the fraction that matched."""
        pairs, pair_metrics = materialize_with_metrics(
            pairs.join(self._tried, ["a", "b"], "left_anti"), "pairs", n="count(*)"
        )
        if not pair_metrics.n:
            return 0.0
        self._tried = self._tried.union(pairs)
        edges, edge_metrics = materialize_with_metrics(
            _confirmed(pairs, self._texts, self._likeness), "links", n="count(*)"
        )
        if edge_metrics.n:
            for endpoint in ("a", "b"):
                edges = (
                    _with_roots(edges, self.roots, endpoint)
                    .withColumn(endpoint, col("root"))
                    .drop("root")
                )
            merged = connected_components(edges)
            relabelled = _with_roots(
                self.roots.toDF("node", "old_root"), merged, "old_root"
            ).select("node", "root")
            self.roots = materialize(relabelled.union(merged), "roots")
        return edge_metrics.n / pair_metrics.n


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return `node`, `bucket` and bucket size (`crowd`) for buckets with at least two members."""
    members = sketches.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = (
        members.groupBy("bucket").agg(F.count("*").alias("crowd")).filter("crowd > 1")
    )
    return members.join(materialize(bucket_sizes, "shared-buckets"), "bucket")


def _pair_with_bucket_centres(members: DataFrame, centrality: DataFrame) -> DataFrame:
    """Pair each node `a` with the most frequent centre `b` of its buckets, excluding itself.

    A bucket's centre is the member with the highest centrality.
    """
    scored_members = members.join(centrality, "node")
    centres = scored_members.groupBy("bucket").agg(
        F.max(struct("centrality", "node")).alias("centre")
    )
    centre_counts_expr = "transform(centres, centre -> struct(size(filter(centres, other -> other = centre)), centre))"
    return (
        lookup_join(members, centres, ["bucket"])
        .filter("node <> centre.node")
        .groupBy("node")
        .agg(collect_list("centre").alias("centres"))
        .selectExpr("node AS a", f"array_max({centre_counts_expr}).centre.node AS b")
    )


def _confirmed(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the (`a`, `b`) node pairs whose exact Jaccard similarity meets the threshold."""

    def meets_threshold(left: pa.Array, right: pa.Array) -> pa.Array:
        get_shingles = lru_cache(maxsize=2)(
            partial(shingle_set, width=likeness.shingle_words)
        )
        results = []
        for a, b in zip(left, right):
            a = get_shingles(a.as_py())
            b = get_shingles(b.as_py())
            overlap = len(a & b)
            results.append(
                100 * overlap >= likeness.percent * (len(a) + len(b) - overlap)
            )
        return pa.array(results, pa.bool_())

    # Join the centre (`b`) last so its text is not shuffled once per pair and Spark can detect and split the skew.
    text_pairs = pairs.join(texts.toDF("a", "text_a"), "a").join(
        texts.toDF("b", "text_b"), "b"
    )
    is_similar = arrow_udf(meets_threshold, "boolean").asNondeterministic()(
        encode_utf8("text_a"), encode_utf8("text_b")
    )
    return (
        text_pairs.select("a", "b", is_similar.alias("alike"))
        .filter("alike")
        .drop("alike")
    )


def _with_roots(df: DataFrame, roots: DataFrame, node_column: str) -> DataFrame:
    return df.join(roots.toDF(node_column, "root"), node_column, "left").withColumn(
        "root", coalesce("root", node_column)
    )


def _find_cross_group_values(df: DataFrame, column: str) -> DataFrame:
    """Return the values of `column` that occur in more than one group, with their row count (`holders`)."""
    value_counts = df.groupBy(column).agg(
        F.count("*").alias("holders"), expr("min(root) < max(root) AS spans")
    )
    return value_counts.filter("spans").drop("spans")


def _find_unresolved_nodes(members: DataFrame) -> DataFrame:
    """Return `node` and `root` for nodes that share a bucket with a member of another group."""
    return (
        lookup_join(members, _find_cross_group_values(members, "bucket"), ["bucket"])
        .select("node", "root")
        .distinct()
    )


def _explode_shingles(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return one row per `node` and `shingle`, with the node's `root` and shingle set `size`."""

    def explode_batch(batch: list[bytes]) -> tuple:
        shingle_sets = compute_shingle_hashes(batch, likeness.shingle_words)
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        row_indices, _ = enumerate_runs(sizes)
        return (
            row_indices,
            sizes[row_indices],
            np.concatenate(shingle_sets).view(np.int64),
        )

    return flat_map_texts(
        texts, ["node", "root"], "text", explode_batch, "size long, shingle long"
    )


def _build_prefix_index(shingles: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Index each node by every `shingle` that could be the rarest it shares with a match in another group.

    Only shingles that occur in multiple groups can be shared. With these sorted by ascending frequency,
    `reach` counts the shingles from the current one onward, which is an upper bound on the overlap.
    """
    return (
        shingles.join(
            materialize(
                _find_cross_group_values(shingles, "shingle"), "shared-shingles"
            ),
            "shingle",
        )
        .groupBy("node", "size")
        .agg(sort_array(collect_list(struct("holders", "shingle"))).alias("shared"))
        .selectExpr(
            "node",
            "size",
            "bigint(size(shared)) AS number",
            "posexplode(shared.shingle) AS (place, shingle)",
        )
        .selectExpr("node", "size", "shingle", "number - place AS reach")
        .filter(f"100 * reach >= {likeness.percent} * size")
    )


def _filter_smaller_side_prefixes(
    prefixes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the prefix entries whose node `b` could match a node with at least as many shingles."""
    entries = prefixes.filter(likeness.could_link("reach", "size", "size"))
    return entries.selectExpr(
        "shingle", "node AS b", "root AS b_root", "size AS b_size", "reach AS b_reach"
    )


def _pair_with_leaders(
    prefixes: DataFrame, likeness: SimilarityConfig, seed: int
) -> DataFrame:
    """Pair each node with at most one leader.

    Each hot shingle samples one of its groups, and that group's node with the highest `reach` is the leader.
    """
    entry = struct(
        xxhash64("b_root", lit(seed)).alias("lot"), "b_reach", "b_size", "b_root", "b"
    )
    leaders = (
        _filter_smaller_side_prefixes(prefixes, likeness)
        .groupBy("shingle")
        .agg(count_distinct("b_root").alias("groups"), F.max(entry).alias("leader"))
        .filter(col("groups") > _CROWD)
    )
    return (
        lookup_join(prefixes, leaders.select("shingle", "leader.*"), ["shingle"])
        .filter(
            f"root <> b_root AND {likeness.could_link('least(reach, b_reach)', 'size', 'b_size')}"
        )
        .groupBy(col("node").alias("a"))
        .agg(max_by("b", "lot").alias("b"))
    )


def _find_candidate_cells(prefixes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Join prefix entries to cells that could contain a match, with each cell's `best` entry and `members` count.

    A cell aggregates all entries with the same shingle, group and size, so a large group takes only a few rows.
    """
    aggregations = (
        F.max(struct("b_reach", "b")).alias("best"),
        F.count("*").alias("members"),
    )
    cells = (
        _filter_smaller_side_prefixes(prefixes, likeness)
        .groupBy(*_CELL_KEY)
        .agg(*aggregations)
    )
    return (
        lookup_join(prefixes, cells, ["shingle"])
        .filter("root <> b_root AND (size > b_size OR size = b_size AND root > b_root)")
        .filter(likeness.could_link("least(reach, best.b_reach)", "size", "b_size"))
    )


def _select_top_candidate_pairs(
    prefixes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the node pair with the highest similarity upper bound for each pair of groups that could be linked."""
    pair_expr = "struct(least(reach, best.b_reach) / (size + b_size), reach + best.b_reach, node AS a, best.b AS b)"
    top_pairs = (
        _find_candidate_cells(prefixes, likeness)
        .groupBy("root", "b_root")
        .agg(expr(f"max({pair_expr}) AS pair"))
    )
    return top_pairs.select("pair.a", "pair.b")


def _prune_large_group_cells(
    cells: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Drop a large group's cells when the union of its shingles has too little overlap with the node to match."""
    node_group_pairs = (
        cells.filter(col("members") > _CROWD)
        .selectExpr("node", "b_root AS root")
        .distinct()
    )
    group_shingles = (
        _explode_shingles(texts.join(node_group_pairs, "root", "left_semi"), likeness)
        .select("root", "shingle")
        .distinct()
    )
    node_shingles = _explode_shingles(
        texts.drop("root").join(node_group_pairs, "node"), likeness
    )
    overlaps = (
        lookup_join(node_shingles, group_shingles, ["root", "shingle"])
        .groupBy("node", col("root").alias("b_root"))
        .count()
    )
    cells_with_overlap = cells.join(overlaps, ["node", "b_root"], "left")
    return cells_with_overlap.filter(
        likeness.could_link("coalesce(count, reach)", "size", "b_size")
    )


def _generate_all_candidate_pairs(
    prefixes: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return all cross-group node pairs that the overlap bounds do not prune."""
    has_large_cell_expr = f"any(members > {_CROWD})"
    cells, metrics = materialize_with_metrics(
        _find_candidate_cells(prefixes, likeness), "cells", crowded=has_large_cell_expr
    )
    if metrics.crowded:
        cells = _prune_large_group_cells(cells, texts, likeness)
    pairs = cells.join(_filter_smaller_side_prefixes(prefixes, likeness), _CELL_KEY)
    return (
        pairs.filter(likeness.could_link("b_reach", "size", "b_size"))
        .selectExpr("node AS a", "b")
        .distinct()
    )
