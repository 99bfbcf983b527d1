"""Self-join documents on the Jaccard similarity of their word n-grams (shingles), using MinHash LSH.

1. Compute a MinHash signature per document and split it into bands. Deduplicate identical shingle sets.
2. Shuffle the band hashes. Sets that share a band hash fall into the same bucket and become candidates.
3. Verify candidates against their full shingle sets.

Candidate pairs are never materialized, since a bucket of near-duplicates has too many. Instead, sets are grouped into
cells by the minimum id across their buckets, and cells are split into tiles of bounded size. Two tiles are compared if
they share a bucket, and one matrix product computes all their intersections. Each pair of sets belongs to one tile
pair, so it is counted once however many bands it shares.

Exact link counts make the work for a hot bucket quadratic in its distinct sets, though it is spread over all tasks.
``drop_near_duplicates`` needs no counts, so it skips comparisons between sets already known to be connected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    length,
    lit,
    mode,
    pmod,
    size,
    sqrt,
    when,
    xxhash64,
)

from panelcast.functions.columns import alias_columns
from panelcast.llm.batches import (
    iter_chunks,
    expand_ranges,
    gathered,
    groups,
    list_array,
    lengths_to_offsets,
    parent_indices,
    sorted_unique,
    text_buffer,
)
from panelcast.llm.components import connected_components, find_component_roots
from panelcast.llm.frames import (
    prepare_documents,
    deduplicate_by_id,
    keep_ids,
    exclude_ids,
)
from panelcast.llm.words import mix64, span_hashes, split_words
from panelcast.operators.skew import salted_join, with_group_totals
from panelcast.workspace import checkpoint, repartition_across_cores

SMALLEST_TILE, LARGEST_TILE = 64, 2048  # sets per tile
TILE_SHINGLES = 1 << 20
MATRIX_CELLS = 1 << 22


def choose_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the band count and rows per band that detect a pair at ``threshold`` with probability at least ``recall``.

    More rows per band reduce collisions between dissimilar pairs, so use as many as ``max_hashes`` allows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1], and the recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose sets of ``ngram``-word shingles meet the Jaccard ``threshold``.

    Text is split on whitespace and lowercased. A text with fewer than ``ngram`` words is a single shingle, so short,
    empty and null texts only match exactly. ``recall`` applies to a pair exactly at the threshold, and rises steeply
    above it.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128

    def __post_init__(self):
        if self.ngram < 1:
            raise ValueError("an n-gram needs at least one word")
        choose_bands(self.threshold, self.recall, self.max_hashes)


def find_similarity_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return one row per document with its id, ``class_id``, ``n_links`` and ``kept``.

    A class is a connected component of the similarity graph. It is identified by its smallest id, whose document is
    marked ``kept``. ``n_links`` counts the other documents that meet the threshold with this one, including exact
    duplicates. Rows without an id are dropped, duplicate rows count once, and other columns are ignored.
    """
    members, tiled, shingled = _generate_candidates(
        prepare_documents(docs, id_col, text_col), similarity
    )
    links = checkpoint(
        _compute_links(_meetings(tiled, shingled, col("tiles")), similarity)
    )
    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    sets = link_counts.join(_find_roots(links), "set_id", "left")
    class_id = coalesce("root", "set_id")
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    return salted_join(members, sets, ["set_id"], "id", "left").select(
        col("id").alias(id_col),
        *alias_columns(class_id=class_id, n_links=n_links, kept=col("id") == class_id),
    )


def find_similar_pairs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return similar pairs as ``left_id``, a larger ``right_id``, and their exact ``jaccard`` similarity.

    Documents with identical shingle sets are represented by their smallest id. The others are paired only with that
    representative, with a similarity of 1.
    """
    members, tiled, shingled = _generate_candidates(
        prepare_documents(docs, id_col, text_col), similarity
    )
    links = _meetings(tiled, shingled, col("tiles")).mapInArrow(
        partial(_list_links, threshold=similarity.threshold),
        "left_id long, right_id long, jaccard double",
    )
    return links.union(members.filter("id != set_id").select("set_id", "id", lit(1.0)))


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return the documents that ``find_similarity_classes`` marks as ``kept``, with all their columns.

    The first pass compares each tile only with itself and the first tile of each of its buckets, which connects large
    groups of near-duplicates in linear time. Only sets left outside a bucket's largest class are then compared with
    all of its tiles.
    """
    docs = deduplicate_by_id(docs, id_col, text_col)
    members, tiled, shingled = _generate_candidates(
        prepare_documents(docs, id_col, text_col), similarity
    )
    tiles = col("tiles")
    first_tile = array_min("tiles")
    first_pass_tiles = when(col("tile") == first_tile, tiles).otherwise(
        array("tile", first_tile)
    )
    roots = checkpoint(
        _find_roots(
            _compute_links(_meetings(tiled, shingled, first_pass_tiles), similarity)
        )
    )

    unresolved = checkpoint(_unsettled(tiled, roots))
    if unresolved.count():
        second_pass_tiles = when(col("apart"), tiles).otherwise(col("tiles_apart"))
        links = _compute_links(
            _meetings(_assign_tiles(unresolved), shingled, second_pass_tiles),
            similarity,
        )
        roots = _find_roots(roots.union(links.drop("links")))
    duplicate_ids = members.filter("id != set_id").select("id")
    return exclude_ids(docs, id_col, duplicate_ids.union(roots.select("set_id")))


def _generate_candidates(
    rows: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each document's ``set_id`` and ``copies`` count, the candidates' tiles and buckets, and their shingles."""
    compute_signatures = partial(_minhash_batches, similarity=similarity)
    signatures = checkpoint(
        rows.mapInArrow(compute_signatures, "id long, digest binary, bands array<long>")
    )
    sets = with_group_totals(
        signatures.select("id", "digest"),
        ["digest"],
        "id",
        set_id=F.min("id"),
        copies=count("*"),
    )
    members = checkpoint(sets.drop("digest"))
    representatives = signatures.join(members.filter("id = set_id"), "id")
    banded = representatives.select("id", "copies", explode("bands").alias("bucket"))

    buckets = with_group_totals(
        banded, ["bucket"], "id", lead=F.min("id"), sets=count("*")
    ).filter("sets > 1")
    candidates = checkpoint(
        buckets.groupBy("id", "copies").agg(
            *alias_columns(cell=F.min("lead"), buckets=collect_list("bucket"))
        )
    )
    texts = keep_ids(rows, "id", candidates.select("id"))
    shingled = checkpoint(
        texts.mapInArrow(
            partial(_shingle_batches, ngram=similarity.ngram),
            "id long, shingles binary",
        )
    )
    sizes = shingled.select("id", (length("shingles") / 8).alias("size"))
    return (
        members,
        _assign_tiles(candidates.join(sizes, "id").withColumn("apart", lit(False))),
        shingled,
    )


def _assign_tiles(candidates: DataFrame) -> DataFrame:
    """Assign each candidate to a ``tile`` within its cell, returning one row per candidate and ``bucket``."""
    cells = with_group_totals(
        candidates, ["cell"], "id", sets=count("*"), shingles=F.sum("size")
    )
    # Tile size scales with the square root of cell size: larger tiles shuffle less, smaller ones add parallelism.
    sets_per_tile = least(
        greatest(2 * sqrt("sets"), lit(SMALLEST_TILE)), lit(LARGEST_TILE)
    )
    n_tiles = ceil(
        greatest(col("sets") / sets_per_tile, col("shingles") / TILE_SHINGLES)
    )
    tile = xxhash64("cell", pmod(F.hash("id"), n_tiles))
    assignment_cols = alias_columns(tile=tile, bucket=explode("buckets"))
    return checkpoint(
        cells.select("id", "copies", "size", "cell", "apart", *assignment_cols)
    )


def _meetings(tiled: DataFrame, shingled: DataFrame, visited: Column) -> DataFrame:
    """Return the candidates' shingles, partitioned and sorted by tile pair (``host``, ``guest``).

    For each bucket of a set, ``visited`` selects the tiles to compare it with, from ``tiles`` and ``tiles_apart``.
    """
    bucket_aggs = {
        "tiles": collect_set("tile"),
        "tiles_apart": collect_set(when(col("apart"), col("tile"))),
    }
    bucket_targets = with_group_totals(
        tiled, ["bucket"], "tile", **bucket_aggs
    ).withColumn("visited", visited)
    set_targets = bucket_targets.groupBy("id", "copies", "tile").agg(
        flatten(collect_set("visited")).alias("meets")
    )
    replicated = shingled.join(set_targets, "id").withColumn(
        "met", explode(array_distinct("meets"))
    )
    tile_pairs = replicated.select(
        "id",
        "copies",
        "shingles",
        "tile",
        *alias_columns(host=least("tile", "met"), guest=greatest("tile", "met")),
    )
    return repartition_across_cores(tile_pairs, "host", "guest").sortWithinPartitions(
        "host", "guest", "tile", "id"
    )


def _compute_links(tile_pairs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    count_links = partial(_count_links, threshold=similarity.threshold)
    return tile_pairs.mapInArrow(count_links, "set_id long, root long, links long")


def _find_roots(links: DataFrame) -> DataFrame:
    """Map each non-root set to the smallest set id in its connected component."""
    edges = links.filter("set_id != root").select("set_id", "root").distinct()
    return connected_components(edges).withColumnRenamed("node", "set_id")


def _unsettled(tiled: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the candidates in buckets that still have multiple classes and uncompared tile pairs.

    Candidates outside the largest class of any such bucket are flagged ``apart`` and assigned to separate cells.
    """
    with_roots = tiled.join(roots.toDF("id", "root"), "id", "left").withColumn(
        "root", coalesce("root", "id")
    )
    is_unresolved = (F.min("root") != F.max("root")) & (size(collect_set("tile")) > 2)
    buckets = with_group_totals(
        with_roots,
        ["bucket"],
        "id",
        main=mode("root", deterministic=True),
        open=is_unresolved,
    )
    sets = buckets.filter("open").groupBy("id", "copies", "size", "cell", "root")
    sets = sets.agg(
        *alias_columns(
            apart=F.max(col("root") != col("main")), buckets=collect_list("bucket")
        )
    )
    return sets.withColumn(
        "cell",
        xxhash64("apart", when(col("apart"), col("cell")).otherwise(col("root"))),
    )


def _shingle_sets(texts: pa.Array, ngram: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct n-grams."""
    words = split_words(texts)
    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - ngram + 1, 1)
    starts = expand_ranges(words.bounds[:-1], counts)
    shingles = span_hashes(
        words.hashes(), starts, starts + np.repeat(np.minimum(lengths, ngram), counts)
    )
    return [
        sorted_unique(shingles[start:end])
        for start, end in pairwise(lengths_to_offsets(counts))
    ]


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], ngram: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        packed = [
            shingles.tobytes() for shingles in _shingle_sets(chunk["text"], ngram)
        ]
        yield pa.record_batch({"id": chunk["id"], "shingles": packed})


def _minhash_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    bands, rows = choose_bands(
        similarity.threshold, similarity.recall, similarity.max_hashes
    )
    seeds = mix64(np.arange(1, bands * rows + 1, dtype=np.uint64))
    for chunk in iter_chunks(batches, "text"):
        sets = _shingle_sets(chunk["text"], similarity.ngram)
        values = np.concatenate(sets).astype(np.uint32)
        starts = lengths_to_offsets([len(shingles) for shingles in sets])[:-1]
        # The values are already hashed, so multiplying by an odd number is enough to get a new permutation.
        minhashes = [
            np.minimum.reduceat(values * factor, starts)
            for factor in seeds.astype(np.uint32) | 1
        ]
        band_hashes = (
            mix64(np.stack(minhashes, axis=1) + seeds)
            .reshape(-1, rows)
            .sum(axis=1)
            .view(np.int64)
        )
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "digest": digests,
                "bands": list_array(band_hashes, [bands] * len(sets)),
            }
        )


def _verify(
    meeting: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and Jaccard similarities of the pairs that meet the threshold.

    ``meeting`` holds the rows of one tile pair, with the ``host`` tile's rows first.
    """
    is_self_join = meeting["host"][0] == meeting["guest"][0]
    n_left = np.count_nonzero(meeting["tile"].to_numpy() == meeting["host"].to_numpy())
    right_start = 0 if is_self_join else n_left
    packed, offsets = text_buffer(meeting["shingles"])
    sizes = np.diff(offsets) // 8
    _, shingle_ids, counts = np.unique(
        packed.view(np.uint64), return_inverse=True, return_counts=True
    )

    # Only shingles shared by multiple sets get a column. Multiply one block of columns at a time to bound memory.
    shared = counts > 1
    rows = parent_indices(sizes)[shared[shingle_ids]]
    columns = (np.cumsum(shared) - 1)[shingle_ids[shared[shingle_ids]]]
    intersections = np.zeros((n_left, len(sizes) - right_start))
    n_columns = np.count_nonzero(shared)
    block_width = MATRIX_CELLS // len(sizes)
    for start in range(0, n_columns, block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        block = np.zeros((len(sizes), min(block_width, n_columns - start)), np.float32)
        block[rows[in_block], columns[in_block] - start] = 1
        intersections += block[:n_left] @ block[right_start:].T

    jaccard = intersections / (
        sizes[:n_left, None] + sizes[right_start:] - intersections
    )
    left, right = np.nonzero(
        np.triu(jaccard >= threshold, 1) if is_self_join else jaccard >= threshold
    )
    return left, right + right_start, jaccard[left, right]


@gathered
def _count_links(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[dict[str, np.ndarray]]:
    """For each tile pair, yield every linked set's count of linked documents and its smallest connected set id."""
    for tile_pair in groups(batches, ["host", "guest"]):
        left, right, _ = _verify(tile_pair, threshold)
        ids, nodes = np.unique(tile_pair["id"].to_numpy(), return_inverse=True)
        copies = tile_pair["copies"].to_numpy()
        link_counts = np.bincount(nodes[left], copies[right], len(ids)) + np.bincount(
            nodes[right], copies[left], len(ids)
        )
        roots = ids[find_component_roots(len(ids), nodes[left], nodes[right])]
        has_links = link_counts > 0
        yield {
            "set_id": ids[has_links],
            "root": roots[has_links],
            "links": link_counts[has_links].astype(np.int64),
        }


@gathered
def _list_links(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[dict[str, np.ndarray]]:
    for tile_pair in groups(batches, ["host", "guest"]):
        left, right, jaccard = _verify(tile_pair, threshold)
        pair_ids = tile_pair["id"].to_numpy()[np.stack([left, right])]
        yield {
            "left_id": pair_ids.min(axis=0),
            "right_id": pair_ids.max(axis=0),
            "jaccard": jaccard,
        }
