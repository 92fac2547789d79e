"""Exact Jaccard similarity self-join on word shingles, using a size-aware heavy-light strategy.

A set's *signature* is a prefix of its rarest shingles, two longer than the number of shingles a match may lack. Two
sets that meet the threshold share at least two signature shingles, which reduces the problem to an overlap join. The
join is planned by signature size, as in Deng, Tao and Li, "Overlap set similarity joins with theoretical guarantees"
(2018):

- A *light* set has a short signature. It enumerates its two-element subsets and joins other light sets on them.
- A *heavy* set would have too many subsets, so it scans each shingle's posting list, which also includes light sets.
- The boundary between the two is the signature size that minimizes the estimated total cost.

Posting lists are never expanded into pairs. Each list selects one member as its anchor, and lists with the same anchor
form a candidate group. Groups are verified in tiles of bounded size, which return one row per set. Exact duplicates are
collapsed into a single set. Counting the links among n distinct, mutually similar texts takes O(n^2) comparisons,
distributed across tiles. Deduplication needs no counts, so it skips comparisons between sets already linked to their
anchor, and a cluster of near-duplicates of one text takes O(n) comparisons.
"""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    IDENTITY_COLUMNS,
    NULL_KEY,
    null_safe_join,
    materialize_for_join,
    unpack_row,
    join_findings,
)
from tillhouse.llm.expressions import integer_divide, total, with_computed_columns
from tillhouse.llm.shingles import (
    COMMON_CLASS,
    HASH_BITS,
    compute_set_digests,
    find_shared_tokens,
)
from tillhouse.operators.graph import connected_components
from tillhouse.operators.merge import first_per_key
from tillhouse.sources.folders import Scratch

_SET_KEY_COLUMNS = ("set_key", "set_check")
_SUBSET_SIZE = 2
# Cost model: the cost of shuffling one subset (in scanned postings) and a common shingle's assumed posting list size.
_SUBSET_COST = 50
_COMMON_POSTING_LIST_SIZE = 256
# Longer signatures are never worth treating as light. This bounds the statistics collected to the driver.
_MAX_LIGHT_SIGNATURE_SIZE = 64
_BLOCK_SETS = 512
_BLOCK_TOKENS = 512_000
_PRODUCT_COLUMNS = 4096


def jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, boundary: int | None = None
) -> DataFrame:
    """Add ``n_shingles``, ``n_links`` and ``component_id``, the lowest id in the document's connected component.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``threshold``, evaluated in integer arithmetic. Signatures up to size ``boundary`` are light. The boundary defaults
    to a cost-based estimate and only affects performance. Shingles are compared by a 47-bit hash.

    Null texts and texts without words have no shingles and no links. Long texts are not truncated. Duplicate rows count
    as one document, and a component with only null ids has a null id. Empty input returns an empty DataFrame.
    """
    joined = join_findings(
        docs, _compute_components(docs, width, threshold, boundary, count_links=True)
    )
    component_id = F.nullif(F.col("leader.doc_key"), F.lit(NULL_KEY))
    return unpack_row(
        joined, n_shingles="n_shingles", component_id=component_id, n_links="n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate by ``jaccard_components``, keeping one unchanged row with the lowest id in each component."""
    components = _compute_components(docs, width, threshold, None, count_links=False)
    is_leader = F.col("leader") == F.struct(*IDENTITY_COLUMNS)
    duplicates = Scratch(docs.sparkSession, "duplicates").keep(
        components.filter(~is_leader | (F.col("rows") > 1)).select(
            *IDENTITY_COLUMNS, is_leader.alias("leads")
        )
    )
    unique_docs = unpack_row(
        join_findings(docs, duplicates.select(*IDENTITY_COLUMNS), "left_anti")
    )
    repeated_leaders = duplicates.filter("leads").select(*IDENTITY_COLUMNS)
    if repeated_leaders.isEmpty():
        return unique_docs
    deduped = first_per_key(
        join_findings(docs, repeated_leaders, "left_semi"),
        IDENTITY_COLUMNS,
        [F.col("row").cast("string")],
    )
    return unique_docs.union(unpack_row(deduped))


def choose_size_boundary(size_stats: Iterable[tuple[int, int, float]]) -> int:
    """Return the lowest-cost heavy-light boundary, given (signature size, set count, postings scanned) rows."""
    sorted_stats = sorted(size_stats)
    extra_costs = accumulate(
        n_sets * comb(size, _SUBSET_SIZE) * _SUBSET_COST - n_postings
        for size, n_sets, n_postings in sorted_stats
    )
    return min([(0, 0), *zip(extra_costs, (size for size, _, _ in sorted_stats))])[1]


def _compute_components(
    docs: DataFrame,
    width: int,
    threshold: float,
    boundary: int | None,
    count_links: bool,
) -> DataFrame:
    """Return each document's identity, ``rows``, ``n_shingles``, ``leader`` identity and, if requested, ``n_links``."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word or more, and the threshold must be above 0 and at most 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    scratch = Scratch(docs.sparkSession, "jaccard")
    doc_digests = scratch.keep(
        compute_set_digests(docs, width)
        .groupBy(*IDENTITY_COLUMNS, *_SET_KEY_COLUMNS, "n_shingles")
        .agg(F.count("*").alias("rows"))
    )
    sets = scratch.keep(
        doc_digests.filter("n_shingles > 0")
        .groupBy(*_SET_KEY_COLUMNS, "n_shingles")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct(*IDENTITY_COLUMNS)).alias("first"),
        )
    )
    n_postings = sets.agg(F.sum("n_shingles")).first()[0] or 0
    signatures = _build_signatures(
        sets, find_shared_tokens(docs, width, n_postings), min_jaccard, scratch
    )
    candidates = scratch.keep(
        _build_candidate_groups(
            signatures,
            _estimate_size_boundary(signatures) if boundary is None else boundary,
        )
    )
    links = scratch.keep(
        _verify_candidates(signatures, candidates, min_jaccard)
        if count_links
        else _find_spanning_edges(signatures, candidates, min_jaccard, scratch)
    )

    roots = connected_components(
        links.selectExpr("string(set_key) AS a", "string(root) AS b")
    )
    roots = roots.selectExpr("bigint(node) AS set_key", "bigint(component) AS root")
    degrees = links.groupBy("set_key").agg(F.sum("links").alias("links"))
    linked_sets = null_safe_join(
        null_safe_join(sets, degrees, ["set_key"]), roots, ["set_key"], "left"
    )
    linked_sets = scratch.keep(
        linked_sets.select(
            "set_key", "first", "links", F.coalesce("root", "set_key").alias("root")
        )
    )
    leaders = linked_sets.groupBy("root").agg(F.min("first").alias("leader"))
    near_duplicates = null_safe_join(linked_sets, leaders, ["root"]).select(
        "set_key", "links", "leader"
    )
    set_components = null_safe_join(
        sets.drop("n_shingles"), near_duplicates, ["set_key"], "left"
    )
    return null_safe_join(doc_digests, set_components, _SET_KEY_COLUMNS, "left").select(
        *IDENTITY_COLUMNS,
        "rows",
        "n_shingles",
        F.when(
            F.lit(count_links),
            F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("links"),
        ).alias("n_links"),
        F.coalesce("leader", "first", F.struct(*IDENTITY_COLUMNS)).alias("leader"),
    )


def _build_signatures(
    sets: DataFrame, shared_tokens: DataFrame, min_jaccard: Fraction, scratch: Scratch
) -> DataFrame:
    """Return the shared ``tokens`` and ``signature`` of each set with enough shared tokens to meet the threshold."""
    min_overlap = integer_divide(
        F.col("n_shingles") * min_jaccard.numerator + min_jaccard.denominator - 1,
        min_jaccard.denominator,
    )
    slack = (F.size("tokens") - min_overlap).cast("int")
    eligible_sets = scratch.keep(
        shared_tokens.join(
            sets.select("set_key", "n_shingles", "copies"), "set_key"
        ).filter(slack >= 0)
    )
    return with_computed_columns(
        eligible_sets,
        signature=F.slice("tokens", 1, slack + _SUBSET_SIZE),
        may_be_light=min_overlap >= _SUBSET_SIZE,
    )


def _estimate_size_boundary(signatures: DataFrame) -> int:
    def estimate_posting_list_size(token: Column) -> Column:
        frequency_class = F.shiftright(token, HASH_BITS)
        return F.when(
            frequency_class == COMMON_CLASS, _COMMON_POSTING_LIST_SIZE
        ).otherwise(F.pow(2, frequency_class + 0.5))

    short_signatures = signatures.filter(
        F.col("may_be_light") & (F.size("signature") <= _MAX_LIGHT_SIGNATURE_SIZE)
    )
    scan_cost = F.sum(total(F.transform("signature", estimate_posting_list_size)))
    return choose_size_boundary(
        short_signatures.groupBy(F.size("signature"))
        .agg(F.count("*"), scan_cost)
        .collect()
    )


def _build_candidate_groups(signatures: DataFrame, boundary: int) -> DataFrame:
    """Return a row per set, list type and ``anchor``, with its ``probes`` flag and ``earlier`` anchors of that type.

    A posting list's anchor is the probing member with the fewest unshared shingles, so most lists in a cluster select
    the same anchor.
    """
    signature = F.col("signature")
    is_light = F.col("may_be_light") & (F.size(signature) <= boundary)

    def hash_token_pairs(token: Column, index: Column) -> Column:
        return F.transform(
            F.slice(signature, index + 2, F.size(signature)),
            lambda other: F.xxhash64(token, other),
        )

    def build_postings(
        sets: DataFrame, keys: Column, by_subset: bool, is_probe: Column
    ) -> DataFrame:
        return (
            sets.select(
                "set_key",
                F.size("tokens").alias("load"),
                (F.col("n_shingles") - F.size("tokens")).alias("own"),
                F.lit(by_subset).alias("by_subset"),
                is_probe.alias("probes"),
                keys.alias("lists"),
            )
            .withColumn("list", F.explode_outer("lists"))
            .drop("lists")
        )

    token_postings = build_postings(signatures, signature, False, ~is_light)
    subset_postings = build_postings(
        signatures.filter(is_light),
        F.flatten(F.transform(signature, hash_token_pairs)),
        True,
        F.lit(True),
    )
    postings = token_postings.unionByName(subset_postings)
    anchor = F.min(F.when(F.col("probes"), F.struct("own", "set_key")))["set_key"]
    anchors = (
        postings.groupBy("by_subset", "list")
        .agg(anchor.alias("anchor"), F.count("*").alias("length"))
        .filter("length > 1 AND anchor IS NOT NULL")
    )
    return (
        null_safe_join(postings, anchors, ["by_subset", "list"])
        .groupBy("set_key", "by_subset", "probes", "load")
        .agg(F.sort_array(F.collect_set("anchor")).alias("anchors"))
        .select("*", F.posexplode("anchors").alias("place", "anchor"))
        .select(
            "set_key",
            "probes",
            "load",
            "anchor",
            F.slice("anchors", 1, F.col("place")).alias("earlier"),
        )
    )


def _count_blocks(condition: Column) -> Column:
    """Count the blocks needed for the members of a candidate group that satisfy ``condition``."""
    load = F.greatest("load", F.lit(_BLOCK_TOKENS // _BLOCK_SETS))
    return F.ceil(F.sum(F.when(condition, load).otherwise(0)) / _BLOCK_TOKENS)


def _find_spanning_edges(
    signatures: DataFrame,
    candidates: DataFrame,
    min_jaccard: Fraction,
    scratch: Scratch,
) -> DataFrame:
    """Return enough edges to produce the same components as ``_verify_candidates``, without complete link counts.

    In a candidate group that spans several blocks, each set is first compared with the anchor. Sets that match it are
    already in the same component, so comparing them with each other cannot change the result.
    """
    large_groups, n_large_groups = scratch.keep_and_count(
        candidates.groupBy("anchor")
        .agg(_count_blocks(F.lit(True)).alias("blocks"))
        .filter("blocks > 1")
    )
    if not n_large_groups:
        return _verify_candidates(signatures, candidates, min_jaccard)
    sets = signatures.select("set_key", "n_shingles", "tokens")
    members, anchors = (
        materialize_for_join(
            null_safe_join(df, large_groups, ["anchor"], "left_semi"), scratch
        )
        for df in (
            candidates.select("set_key", "anchor"),
            sets.toDF("anchor", "anchor_shingles", "anchor_tokens"),
        )
    )
    overlap = F.size(F.array_intersect("tokens", "anchor_tokens")).cast("long")
    combined_size = F.col("n_shingles") + F.col("anchor_shingles")
    anchor_edges = materialize_for_join(
        null_safe_join(null_safe_join(sets, members, ["set_key"]), anchors, ["anchor"])
        .filter(
            (
                overlap * (min_jaccard.denominator + min_jaccard.numerator)
                >= combined_size * min_jaccard.numerator
            )
            | F.expr("set_key = anchor")
        )
        .select("set_key", "anchor", F.col("anchor").alias("root")),
        scratch,
    )
    candidates_with_roots = scratch.keep(
        null_safe_join(candidates, anchor_edges, ["set_key", "anchor"], "left")
    )
    remaining_edges = _verify_candidates(
        signatures, candidates_with_roots, min_jaccard, settled=F.isnotnull("root")
    )
    return remaining_edges.unionByName(
        anchor_edges.drop("anchor"), allowMissingColumns=True
    )


def _verify_candidates(
    signatures: DataFrame,
    candidates: DataFrame,
    min_jaccard: Fraction,
    settled: Column | bool = False,
) -> DataFrame:
    """Split each candidate group into blocks and verify every pair of blocks, including each block against itself.

    Members flagged as ``settled`` go into separate blocks, which are only compared with blocks of unsettled members.
    """
    candidates = candidates.select(
        "set_key",
        "probes",
        "load",
        "anchor",
        "earlier",
        F.lit(settled).alias("settled"),
    )
    is_settled = F.col("settled")
    n_blocks = F.col("blocks")
    n_settled_blocks = F.col("settled_blocks")
    block_counts = (
        candidates.groupBy("anchor")
        .agg(
            _count_blocks(~is_settled).alias("blocks"),
            _count_blocks(is_settled).alias("settled_blocks"),
        )
        .filter(n_blocks > 0)
    )
    block = F.when(
        is_settled, n_blocks + F.pmod("set_key", n_settled_blocks)
    ).otherwise(F.pmod("set_key", n_blocks))
    n_paired_blocks = F.when(is_settled, n_blocks).otherwise(
        n_blocks + n_settled_blocks
    )
    sets = signatures.select("set_key", "n_shingles", "copies", "tokens")
    return (
        null_safe_join(
            sets, null_safe_join(candidates, block_counts, ["anchor"]), ["set_key"]
        )
        .withColumn("block", block)
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .withColumns(
            {
                "low": F.least("block", "other_block"),
                "high": F.greatest("block", "other_block"),
            }
        )
        .drop("load", "settled", "blocks", "settled_blocks")
        .groupBy("anchor", "low", "high")
        .applyInArrow(
            lambda tile: _verify_tile(tile, min_jaccard),
            "set_key long, root long, links long",
        )
    )


def _verify_tile(tile: pa.Table, min_jaccard: Fraction) -> pa.Table:
    """Return each linked set in a tile with its local component ``root`` and linked document count, ``links``.

    A pair of sets can appear under several anchors. Its link is only counted under the lowest one.
    """
    keys, sizes, copies, is_probe, blocks, other_blocks = (
        tile[name].to_numpy()
        for name in (
            "set_key",
            "n_shingles",
            "copies",
            "probes",
            "block",
            "other_block",
        )
    )
    overlaps = _count_overlaps(tile["tokens"], is_probe)
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[is_probe] = (
        (
            overlaps * min_jaccard.denominator
            >= (sizes[is_probe, None] + sizes - overlaps) * min_jaccard.numerator
        )
        & (other_blocks[is_probe, None] == blocks)
        & (_count_overlaps(tile["earlier"], is_probe) == 0)
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    link_counts = adjacency @ copies
    return pa.table(
        {
            "set_key": keys,
            "root": keys[_find_component_roots(adjacency)],
            "links": link_counts,
        }
    ).filter(link_counts > 0)


def _count_overlaps(lists: pa.ChunkedArray, is_probe: np.ndarray) -> np.ndarray:
    """Count the elements each probe list shares with every other list, using an incidence matrix product."""
    overlaps = np.zeros((is_probe.sum(), len(lists)), np.int64)
    row_indices = pc.list_parent_indices(lists).to_numpy()
    _, element_ids, counts = np.unique(
        pc.list_flatten(lists).to_numpy(), return_inverse=True, return_counts=True
    )
    col_indices = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[element_ids]
    n_columns = np.count_nonzero(counts > 1)
    for start in range(0, n_columns, _PRODUCT_COLUMNS):
        incidence = np.zeros(
            (len(lists), min(_PRODUCT_COLUMNS, n_columns - start)), np.float32
        )
        in_chunk = (col_indices >= start) & (col_indices < start + _PRODUCT_COLUMNS)
        incidence[row_indices[in_chunk], col_indices[in_chunk] - start] = 1
        overlaps += (incidence[is_probe] @ incidence.T).astype(np.int64)
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
