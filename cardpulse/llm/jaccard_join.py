"""An exact similarity self-join on sets of word n-grams, as a blocked sparse matrix product.

With one row per document and one column per n-gram, the product of the incidence matrix with its transpose holds
every intersection size. Almost none of it has to be computed:

1. A column with a single nonzero contributes to no pair and is dropped. Rows that are then identical and have the
   same set size, such as exact duplicates or pages from one template, are deduplicated before multiplying.
2. Prefix filtering: a row of size ``n`` must share ``ceil(threshold * n)`` columns with a match. So when columns are
   ordered by ascending frequency, two linked rows share one of their first ``n - ceil(threshold * n) + 1``, the
   *prefix* (stored as ``leading``). Boilerplate is frequent and sorts last, so it generates no candidate pairs.
3. Similar rows are assigned to the same blocks, of bounded size. Where they fill many blocks, those close to the
   group's centre form a *clique*: a lower bound proves that they all link, so they are counted, not multiplied.
4. A tile is the product of two blocks. A row is sent to a tile only if it shares a prefix column with the other block
   and their sizes allow a link.
5. A tile accumulates the overlaps over all columns and discards the pairs below the minimum overlap for their sizes.
   It returns one record per row, with a link count and one edge that preserves connectivity, never the pairs.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardpulse.functions.aggregates import row_count
from cardpulse.functions.numeric import null_to_false
from cardpulse.llm.components import connected_components
from cardpulse.llm.frames import (
    Materializer,
    salted_join,
    scratch_tables,
    unique_column_name,
)
from cardpulse.llm.shards import SHARD_BYTES, NgramEntries, Shards, hash_to_bucket
from cardpulse.llm.tiles import SparseBlock, count_overlaps, find_component_roots
from cardpulse.llm.words import (
    sizes_to_offsets,
    lookup_indices,
    rolling_hashes,
    split_words,
)
from cardpulse.sources.workspace import checkpointed

BLOCK_ROWS = 1024
# A longer row counts as several, which bounds a block's nonzeros as well as its row count.
_NONZEROS_PER_ROW = 512

_MATRIX_ROW_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_shingles", pa.int64()),
        ("digest", pa.binary()),
        ("reach", pa.int64()),
        ("anchor", pa.int64()),
        ("n_shared", pa.int64()),
        ("leading", pa.list_(pa.int64())),
        ("shared", pa.list_(pa.int64())),
    ]
)
_TILE_RESULT_SCHEMA = "node bigint, parent bigint, links bigint"


def _meets_threshold(overlap, size_sum, threshold: Fraction):
    """Check whether two sets with total size ``size_sum`` meet the Jaccard threshold. Accepts arrays or columns."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _build_shingle_sets(shard: pa.Table, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct n-gram hashes of each text. A text shorter than ``width`` words is one n-gram."""
    words = split_words(shard["text"], lower=True)
    is_short = (words.counts > 0) & (words.counts < width)
    starts = np.sort(
        np.concatenate([words.window_starts(width), words.bounds[:-1][is_short]])
    )
    ends = np.minimum(starts + width, words.bounds[words.owners[starts] + 1])
    hashes = rolling_hashes(words.hashes()[0], starts, ends)
    sorted_hashes = (
        np.sort(row)
        for row in np.split(hashes, np.searchsorted(starts, words.bounds[1:-1]))
    )
    return [
        np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]]) for row in sorted_hashes
    ]


def _count_doc_frequencies(shard: pa.Table, width: int, buckets: int) -> NgramEntries:
    """Count documents per n-gram under a 32-bit key. A hash collision can only overcount, so no link is lost."""
    hashes, doc_freqs = np.unique(
        np.concatenate(_build_shingle_sets(shard, width)), return_counts=True
    )
    return NgramEntries(
        hash_to_bucket(hashes, buckets), hashes.astype(np.int32), doc_freqs
    )


def _build_matrix_row(
    shingles: np.ndarray, doc_freqs: np.ndarray, threshold: Fraction
) -> dict:
    """Build the matrix row for a shingle set, given the corpus-wide document frequency of each n-gram.

    A set with too few shared n-grams to have any link gets only its size. ``reach`` is the highest document frequency
    in the prefix. ``anchor`` is the smallest n-gram hash of near-median frequency, which near duplicates tend to
    share; it is only a blocking key.
    """
    is_shared = doc_freqs > 1
    min_overlap = max(1, math.ceil(threshold * len(shingles)))
    if np.count_nonzero(is_shared) < min_overlap:
        return {"n_shingles": len(shingles)}
    order = np.argsort(doc_freqs[is_shared], kind="stable")
    shared = shingles.view(np.int64)[is_shared][order]
    doc_freqs = doc_freqs[is_shared][order]
    prefix_length = len(shared) - min_overlap + 1
    median_freq = doc_freqs[len(shared) // 2]
    return {
        "n_shingles": len(shingles),
        "digest": xxhash.xxh3_128_digest(shared, seed=len(shingles)),
        "reach": doc_freqs[prefix_length - 1],
        "anchor": shared[
            (2 * doc_freqs >= median_freq) & (doc_freqs <= 2 * median_freq)
        ].min(),
        "n_shared": len(shared),
        "leading": shared[:prefix_length],
        "shared": shared,
    }


def _build_matrix_rows(
    shard: pa.Table,
    frequent: NgramEntries,
    width: int,
    buckets: int,
    threshold: Fraction,
) -> pa.Table:
    def pack_keys(bucket_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return (bucket_ids.astype(np.int64) << 32) + keys.astype(np.int32)

    shingle_sets = _build_shingle_sets(shard, width)
    hashes = np.concatenate(shingle_sets)
    indices = lookup_indices(
        pack_keys(hash_to_bucket(hashes, buckets), hashes),
        pack_keys(frequent.buckets, frequent.keys),
    )
    doc_freqs = np.split(
        np.append(frequent.values, 1)[indices],
        sizes_to_offsets([len(s) for s in shingle_sets])[1:-1],
    )
    rows = zip(shard["doc_id"].to_pylist(), shingle_sets, doc_freqs)
    return pa.Table.from_pylist(
        [{"doc_id": id_} | _build_matrix_row(*row, threshold) for id_, *row in rows],
        _MATRIX_ROW_SCHEMA,
    )


def _build_incidence_matrix(
    docs: DataFrame, width: int, threshold: Fraction, shard_bytes: int
) -> DataFrame:
    """Build one matrix row per document. Only rows with enough shared n-grams to link list their columns."""
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    ).toDF("doc_id", "text")
    raw_shards = Shards.deal(
        texts.where(F.col("doc_id").isNotNull()),
        F.col("text"),
        F.col("doc_id"),
        shard_bytes,
    )
    shards = Shards(
        raw_shards.rows.groupBy("shard", "doc_id").agg(F.max("text").alias("text")),
        raw_shards.buckets,
    )
    doc_freqs = shards.tally(
        partial(_count_doc_frequencies, width=width, buckets=shards.buckets),
        "int",
        F.sum,
    )
    build_rows = partial(
        _build_matrix_rows, width=width, buckets=shards.buckets, threshold=threshold
    )
    return shards.revisit(
        doc_freqs.where(F.col("overall") > 1),
        build_rows,
        from_arrow_schema(_MATRIX_ROW_SCHEMA),
    )


def _deduplicate_matrix_rows(matrix: DataFrame) -> DataFrame:
    """Deduplicate linkable rows by digest, keeping the smallest id and a count of ``copies`` but no n-gram lists."""
    aggregates = (
        F.min(name).alias(name)
        for name in ("doc_id", "n_shingles", "n_shared", "reach", "anchor")
    )
    return (
        matrix.where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(row_count().alias("copies"), *aggregates)
    )


def _required_block_count(block_rows: int) -> Column:
    return F.ceil(
        F.sum(F.greatest("n_shared", F.lit(_NONZEROS_PER_ROW)))
        / (block_rows * _NONZEROS_PER_ROW)
    ).alias("blocks")


def _compute_clique_centres(hot_rows: DataFrame, matrix: DataFrame) -> DataFrame:
    """For each hot anchor, aliased as ``clique``, collect the columns found in a majority of its ``height`` rows."""
    return (
        hot_rows.join(matrix.select("doc_id", "shared"), "doc_id")
        .select("anchor", "height", F.explode("shared").alias("column"))
        .groupBy("anchor", "height", "column")
        .count()
        .where(2 * F.col("count") > F.col("height"))
        .groupBy(F.col("anchor").alias("clique"), "height")
        .agg(F.collect_list("column").alias("centre"))
    )


def _with_cliques(
    rows: DataFrame,
    matrix: DataFrame,
    threshold: Fraction,
    block_rows: int,
    store: Materializer,
) -> DataFrame:
    """Assign a ``clique`` to rows so close to the same centre that they are guaranteed to link with each other.

    Two rows with ``a`` and ``b`` of a centre's ``c`` columns share at least ``a + b - c``. If that bound meets the
    threshold for each row paired with itself, it does for the pair. Each row is compared with the centre that has the
    most rows among those containing its anchor.
    """
    anchors = rows.select("doc_id", "anchor")
    hot_anchors = (
        rows.groupBy("anchor")
        .agg(row_count().alias("height"), _required_block_count(block_rows))
        .where("blocks > 1")
    )
    hot_rows = store(salted_join(anchors, hot_anchors, "anchor", "doc_id"))
    if hot_rows.isEmpty():
        return rows.withColumn("clique", F.lit(None).cast("bigint"))

    centres = store(_compute_clique_centres(hot_rows, matrix))
    candidates = centres.select(
        F.explode("centre").alias("anchor"), F.struct("height", "clique").alias("offer")
    )
    largest_cliques = candidates.groupBy("anchor").agg(
        F.max("offer")["clique"].alias("clique")
    )
    assigned = salted_join(anchors, largest_cliques, "anchor", "doc_id").join(
        matrix.drop("anchor"), "doc_id"
    )
    overlap_lower_bound = 2 * F.size(F.array_intersect("shared", "centre")).cast(
        "bigint"
    ) - F.size("centre")
    is_near_centre = _meets_threshold(
        overlap_lower_bound, 2 * F.col("n_shingles"), threshold
    )
    clique_members = salted_join(assigned, centres, "clique", "doc_id").where(
        is_near_centre
    )
    return rows.join(store(clique_members.select("doc_id", "clique")), "doc_id", "left")


def _assign_blocks(rows: DataFrame, matrix: DataFrame, block_rows: int) -> DataFrame:
    """Attach each row's n-gram lists and assign it a ``block``, grouping by clique if it has one, else by anchor.

    For rows in a clique, ``parent`` is the clique's smallest id and ``links`` counts their matches within it.
    """
    group_key = F.xxhash64(F.coalesce("clique", "anchor"), F.col("clique").isNull())
    keyed = rows.select(
        "doc_id", "copies", "n_shared", "clique", group_key.alias("group")
    )
    aggregates = (
        _required_block_count(block_rows),
        F.min("doc_id").alias("parent"),
        F.sum("copies").alias("all_copies"),
    )
    assignments = salted_join(
        keyed, keyed.groupBy("group").agg(*aggregates), "group", "doc_id"
    ).select(
        *("doc_id", "copies", "clique", "parent"),
        (F.col("all_copies") - F.col("copies")).alias("links"),
        F.xxhash64("group", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))).alias(
            "block"
        ),
    )
    linkable_rows = matrix.where(F.col("digest").isNotNull()).drop(
        "digest", "reach", "anchor"
    )
    return linkable_rows.join(assignments, "doc_id")


def _tile_rows(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Replicate each row to the tiles in which it may have a link not already implied by its clique."""
    prefixes = rows.select(
        "doc_id",
        "block",
        "clique",
        "n_shingles",
        "n_shared",
        F.explode("leading").alias("column"),
    )
    prefix_index = prefixes.groupBy(
        "column", F.col("block").alias("other"), F.col("clique").alias("other_clique")
    ).agg(
        row_count().alias("holders"),
        F.min("n_shingles").alias("least_size"),
        F.max("n_shared").alias("most_shared"),
    )
    candidates = (
        salted_join(prefixes, prefix_index, "column", "block")
        .where((F.col("other") != F.col("block")) | (F.col("holders") > 1))
        .where(~null_to_false(F.col("clique") == F.col("other_clique")))
        .where(
            _meets_threshold(
                F.least("n_shared", "most_shared"),
                F.col("n_shingles") + F.col("least_size"),
                threshold,
            )
        )
    )
    return rows.join(candidates.select("doc_id", "other").distinct(), "doc_id").select(
        F.least("block", "other").alias("left_block"),
        F.greatest("block", "other").alias("right_block"),
        *("block", "doc_id", "copies", "n_shingles", "shared"),
    )


def _multiply_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked row's count of matching documents and smallest connected id within the tile."""
    tile = tile.sort_by("doc_id").combine_chunks()
    ids, copies, sizes, blocks = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "n_shingles", "block")
    )
    lengths = pc.list_value_length(tile["shared"]).to_numpy()
    encoded = tile["shared"].chunk(0).flatten().dictionary_encode()

    def extract_block(name: str) -> tuple[np.ndarray, SparseBlock]:
        in_block = blocks == tile[name][0].as_py()
        members = np.flatnonzero(in_block)
        rows = np.repeat(np.arange(len(members)), lengths[members])
        return members, SparseBlock(
            len(members), rows, encoded.indices.to_numpy()[np.repeat(in_block, lengths)]
        )

    (left, left_block), (right, right_block) = extract_block(
        "left_block"
    ), extract_block("right_block")
    overlaps = count_overlaps(left_block, right_block, len(encoded.dictionary))
    adjacency = _meets_threshold(
        overlaps, sizes[left, None] + sizes[right], threshold
    ) & (left[:, None] != right)

    link_counts = np.zeros(len(ids), np.int64)
    link_counts[left], link_counts[right] = (
        adjacency @ copies[right],
        copies[left] @ adjacency,
    )
    edge_src, edge_dst = np.nonzero(adjacency)
    parents = ids[find_component_roots(len(ids), left[edge_src], right[edge_dst])]
    return pa.table({"node": ids, "parent": parents, "links": link_counts}).filter(
        link_counts > 0
    )


def find_similarity_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_rows: int = BLOCK_ROWS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Link the documents whose sets of ``width``-word n-grams have a Jaccard similarity of ``threshold`` or more.

    Words are split on ASCII whitespace, with A-Z lowercased. Returns one row per document: ``doc_id``, its set size
    as ``n_shingles``, the smallest id in its connected component as ``component_id``, and the number of directly
    linked documents as ``n_links``. N-grams are compared by a 64-bit hash; apart from that, no link is missed or
    estimated. Exact, templated and very close duplicates take linear work. Only ``m`` borderline duplicates, whose
    pairs fall on both sides of the threshold, need ``(m / block_rows) ** 2 / 2`` tiles, spread over all tasks.

    A text shorter than ``width`` words is one n-gram, and long texts are not truncated. A null or wordless text has an
    empty set and no links. The threshold is inclusive. Rows with the same id are deduplicated to their maximum text,
    and rows with a null id are excluded. Other columns are ignored. Empty input gives empty output.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "An n-gram needs at least one word, and the threshold must be above 0 and at most 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    with scratch_tables(docs.sparkSession, "jaccard-join") as store:
        matrix = store(_build_incidence_matrix(docs, width, min_jaccard, shard_bytes))
        distinct = store(_deduplicate_matrix_rows(matrix))
        # A row whose prefix columns occur only in its own duplicates cannot match any other row.
        candidates = _with_cliques(
            distinct.where(F.col("reach") > F.col("copies")),
            matrix,
            min_jaccard,
            block_rows,
            store,
        )
        rows = store(_assign_blocks(candidates, matrix, block_rows))
        tiles = _tile_rows(rows, min_jaccard).groupBy("left_block", "right_block")
        tile_edges = tiles.applyInArrow(
            lambda tile: _multiply_tile(tile, min_jaccard), _TILE_RESULT_SCHEMA
        )
        edges = store(
            tile_edges.union(
                rows.where(F.col("clique").isNotNull()).select(
                    "doc_id", "parent", "links"
                )
            )
        )

        roots = connected_components(edges.select("node", "parent"), store)
        linked_nodes = (
            edges.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(roots, "node", "left")
        )
        duplicate_links = F.when(
            _meets_threshold(F.col("n_shared"), 2 * F.col("n_shingles"), min_jaccard),
            F.col("copies") - 1,
        )
        per_digest = distinct.join(
            linked_nodes, F.col("doc_id") == F.col("node"), "left"
        ).select(
            "digest",
            F.coalesce("parent", "doc_id").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + duplicate_links.otherwise(0)).alias(
                "n_links"
            ),
        )
        doc_digests = matrix.select("doc_id", "n_shingles", "digest")
        per_doc = salted_join(
            doc_digests,
            per_digest.where(F.col("n_links") > 0),
            "digest",
            "doc_id",
            "left",
        )
        defaults = {
            "component_id": F.coalesce("component_id", "doc_id"),
            "n_links": F.coalesce("n_links", F.lit(0)),
        }
        return checkpointed(per_doc.withColumns(defaults).drop("digest"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per ``find_similarity_groups`` component, by smallest id. Rows with a null id are all kept."""
    representatives = find_similarity_groups(docs, width, threshold).where(
        F.col("doc_id") == F.col("component_id")
    )
    row_number_col = unique_column_name(docs, "place")
    deduplicated = (
        docs.join(representatives.select("doc_id"), "doc_id", "left_semi")
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("text"))),
        )
        .where(F.col(row_number_col) == 1)
    )
    return docs.where(F.col("doc_id").isNull()).unionByName(
        deduplicated.drop(row_number_col)
    )
