"""Cluster near-duplicate documents with b-bit MinHash and locality-sensitive hashing (LSH).

Documents with identical shingle sets are deduplicated first, and the rest become candidates if they share an LSH
bucket. Candidates are filtered by a popcount-based similarity estimate on their packed signatures. Text is shuffled
only for those that pass, and every edge is verified against the full shingle sets.

The pairs within a bucket are never materialised, and two passes keep the work linear for large near-duplicate clusters:

1. The most central document of each bucket is its leader. Each candidate is verified against one similar leader.
2. In buckets that still span several components, documents outside the largest component are compared with all others,
   block by block. Each block pair is compared once, regardless of how many buckets it shares.

The second pass skips only pairs that are already connected, so the components are unaffected. Its cost is quadratic in
the number of unconnected documents that share buckets, but is distributed across all tasks.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    max_by,
    mode,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from panelcast.functions.columns import with_columns_once, alias_columns, named_struct
from panelcast.llm.batches import (
    iter_chunks,
    expand_ranges,
    lengths_to_offsets,
    parent_indices,
    slices_by_weight,
)
from panelcast.llm.bit_signatures import SIGNATURE_FIELDS, BitMinHash, ShingleSets
from panelcast.llm.components import connected_components, find_component_roots
from panelcast.llm.frames import (
    prepare_documents,
    deduplicate_by_id,
    keep_ids,
    exclude_ids,
)
from panelcast.operators.skew import salted_join, with_group_totals
from panelcast.workspace import checkpoint, repartition_across_cores

BLOCK_TEXTS, BLOCK_SHINGLES = 256, 1 << 18

_PAIRS_PER_BATCH = 1 << 14
_WORDS_PER_BATCH = 1 << 20
_ASSIGNMENT_COLUMNS = ("meeting", "at_home", "guest")
_MEMBER_COLUMNS = ("id", "component", "size", "signature")


def compute_signatures(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    scheme: BitMinHash = BitMinHash(),
) -> DataFrame:
    """Return each document's id and the ``BitMinHash.sign`` fields. Compare signatures with ``scheme.similarity``."""
    return _minhash_texts(
        prepare_documents(docs, id_col, text_col), scheme
    ).withColumnRenamed("id", id_col)


def find_duplicate_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    scheme: BitMinHash = BitMinHash(),
) -> DataFrame:
    """Return one row per document with its id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents share an edge if their Jaccard similarity is at least the threshold. Each connected component is
    identified by its smallest document id, and that document is marked ``kept``.

    Null, empty and blank texts have no shingles and never match, not even each other. Long texts are not truncated.
    Rows with a null id are dropped, duplicate rows count once, and other columns are ignored. Empty input returns no
    rows.
    """
    texts = prepare_documents(docs, id_col, text_col)
    signatures = checkpoint(_minhash_texts(texts, scheme))
    digest_groups = with_group_totals(
        signatures.select("id", "size", "digest"), ["digest"], "id", first=F.min("id")
    )
    set_id = when(col("size") > 0, col("first")).otherwise(col("id"))
    members = checkpoint(digest_groups.select("id", "size", set_id.alias("node")))
    candidates = checkpoint(
        _generate_candidates(
            signatures.join(members.filter("id = node AND size > 0").select("id"), "id")
        )
    )
    texts = checkpoint(keep_ids(texts, "id", candidates.select("id")))

    roots = connected_components(
        _confirmed(_assign_to_leaders(candidates, scheme), texts, scheme)
    )
    merged = candidates.join(roots.toDF("id", "root"), "id", "left").withColumn(
        "component", coalesce("root", "id")
    )
    roots = connected_components(
        roots.union(
            _confirmed(_assign_to_candidate_blocks(merged, scheme), texts, scheme)
        )
    )

    component = coalesce("root", "node")
    output_cols = alias_columns(
        n_shingles=col("size"), component_id=component, kept=col("id") == component
    )
    return salted_join(members, roots, ["node"], "id", "left").select(
        col("id").alias(id_col), *output_cols
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    scheme: BitMinHash = BitMinHash(),
) -> DataFrame:
    """Return the documents that ``find_duplicate_components`` marks as ``kept``, with all their columns."""
    docs = deduplicate_by_id(docs, id_col, text_col)
    duplicates = find_duplicate_components(docs, id_col, text_col, scheme).filter(
        ~col("kept")
    )
    return exclude_ids(docs, id_col, duplicates.select(id_col))


def _minhash_texts(texts: DataFrame, scheme: BitMinHash) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"id": chunk["id"], **scheme.sign(chunk["text"])})
            for chunk in iter_chunks(batches, "text")
        )

    return texts.mapInArrow(hash_batches, f"id long, {SIGNATURE_FIELDS}")


def _generate_candidates(sets: DataFrame) -> DataFrame:
    """Return the shingle sets that share LSH ``buckets``, each initialised as its own ``component``.

    ``centrality`` is the total size of a set's shared buckets.
    """
    memberships = sets.select("id", explode("bands").alias("bucket"))
    collisions = with_group_totals(
        memberships, ["bucket"], "id", sets=count("*")
    ).filter("sets > 1")
    buckets_by_id = collisions.groupBy("id").agg(
        *alias_columns(buckets=collect_list("bucket"), centrality=F.sum("sets"))
    )
    return (
        sets.withColumn("component", col("id"))
        .select(*_MEMBER_COLUMNS)
        .join(buckets_by_id, "id")
    )


def _assign_blocks(sets: DataFrame, cell: Column) -> DataFrame:
    """Group the shingle sets by ``cell`` and hash-partition each group into blocks that fit in one task."""
    with_totals = with_group_totals(
        sets.withColumn("cell", cell),
        ["cell"],
        "id",
        texts=count("*"),
        total=F.sum("size"),
    )
    n_blocks = ceil(greatest(col("texts") / BLOCK_TEXTS, col("total") / BLOCK_SHINGLES))
    return with_totals.select(
        *sets.columns, xxhash64("cell", pmod(F.hash("id"), n_blocks)).alias("block")
    )


def _assign_to_leaders(candidates: DataFrame, scheme: BitMinHash) -> DataFrame:
    """Assign each candidate to one of its bucket leaders, and replicate each leader to all its followers' blocks.

    Choose the most central leader whose estimated similarity meets the threshold, falling back to the most similar.
    """
    memberships = candidates.select(
        "id", "centrality", explode("buckets").alias("bucket")
    )
    with_leader = with_group_totals(
        memberships, ["bucket"], "id", leader=F.max(struct("centrality", "id"))["id"]
    )
    leader_pairs = (
        with_leader.filter("id != leader")
        .select("id", "leader")
        .distinct()
        .join(candidates.select(*_MEMBER_COLUMNS), "id")
    )
    leaders = candidates.select(
        col("id").alias("leader"),
        "centrality",
        struct(*_MEMBER_COLUMNS).alias("theirs"),
    )
    estimate = scheme.similarity(col("signature"), col("theirs.signature"))
    similar_pairs = salted_join(
        checkpoint(leader_pairs), leaders, ["leader"], "id"
    ).filter(estimate >= scheme.least_estimate)
    rank_key = struct(least(estimate, lit(scheme.threshold)), "centrality", "leader")
    best_match = max_by(struct(*_MEMBER_COLUMNS, "theirs"), rank_key)
    followers = checkpoint(
        similar_pairs.groupBy("id").agg(best_match.alias("row")).select("row.*")
    )

    followers = _assign_blocks(followers, col("theirs.id"))
    group_cols = alias_columns(meeting=col("block"), at_home=lit(False))
    follower_assignments = followers.select(
        *group_cols, lit(True).alias("guest"), *_MEMBER_COLUMNS
    )
    return follower_assignments.union(
        followers.select(*group_cols, lit(False), "theirs.*").distinct()
    )


def _assign_to_candidate_blocks(candidates: DataFrame, scheme: BitMinHash) -> DataFrame:
    """Assign each candidate to the blocks it shares a bucket with.

    An assignment is kept only if that block has a member of another component that passes the signature filter.
    """
    memberships = candidates.select(
        "id", "component", explode("buckets").alias("bucket")
    )
    bucket_aggs = {
        "main": mode("component", deterministic=True),
        "mixed": F.min("component") != F.max("component"),
    }
    mixed_buckets = with_group_totals(
        memberships, ["bucket"], "id", **bucket_aggs, sets=count("*")
    ).filter("mixed")
    is_minority = col("component") != col("main")
    candidate_aggs = alias_columns(
        places=collect_list(named_struct(bucket=col("bucket"), apart=is_minority)),
        # Block by dominant component, since those sets share most candidates. Minority sets are blocked separately.
        home=xxhash64(F.max(is_minority), F.max(struct("sets", "main"))["main"]),
    )
    unresolved = checkpoint(
        mixed_buckets.groupBy("id")
        .agg(*candidate_aggs)
        .join(candidates.select(*_MEMBER_COLUMNS), "id")
    )
    memberships = _assign_blocks(
        unresolved.select("id", "size", "home", "places"), col("home")
    )
    assignments = checkpoint(
        _assign_within_buckets(memberships.select("id", "block", inline("places")))
    )
    assignments = salted_join(
        assignments, unresolved.select(*_MEMBER_COLUMNS), ["id"], "meeting"
    ).select(*_ASSIGNMENT_COLUMNS, *_MEMBER_COLUMNS)
    return _meetings(assignments).mapInArrow(
        partial(_filter_assignments, scheme=scheme), assignments.schema
    )


def _assign_within_buckets(memberships: DataFrame) -> DataFrame:
    """Pair each block that has sets outside a bucket's dominant component with every block in that bucket.

    Only the sets in a bucket shared by both blocks are assigned to the pair.
    """
    bucket_blocks = checkpoint(
        memberships.groupBy("bucket", "block", "apart").agg(
            collect_list("id").alias("ids")
        )
    )
    minority_blocks = bucket_blocks.filter("apart").select(
        "bucket", struct("block", "ids").alias("outer")
    )
    left, right = (func(struct("block", "ids"), "outer") for func in (least, greatest))
    group_cols = alias_columns(
        meeting=named_struct(host=left["block"], guest=right["block"]),
        at_home=left["block"] == right["block"],
    )
    block_pairs = salted_join(
        bucket_blocks, minority_blocks, ["bucket"], "block"
    ).groupBy(*group_cols)
    block_pairs = block_pairs.agg(
        *alias_columns(
            hosts=flatten(collect_set(left["ids"])),
            guests=flatten(collect_set(right["ids"])),
        )
    )
    block_pairs = with_columns_once(block_pairs, hosts=array_distinct("hosts"))
    assignments = block_pairs.select(
        "*", posexplode(array_union("hosts", "guests")).alias("seat", "id")
    )
    return assignments.withColumn(
        "guest", ~col("at_home") & (col("seat") >= F.size("hosts"))
    ).select(*_ASSIGNMENT_COLUMNS, "id")


def _meetings(visits: DataFrame) -> DataFrame:
    """Aggregate assignments into one row per comparison group (``meeting``), with left-side ``members`` first.

    ``guest`` flags right-side members, and ``at_home`` flags a block that is compared with itself.
    """
    grouped = repartition_across_cores(visits, "meeting").groupBy("meeting", "at_home")
    return grouped.agg(
        sort_array(
            collect_list(struct("guest", *visits.drop(*_ASSIGNMENT_COLUMNS).columns))
        ).alias("members")
    )


def _confirmed(visits: DataFrame, texts: DataFrame, scheme: BitMinHash) -> DataFrame:
    """Verify the candidate pairs in each comparison group and return the resulting edges between components."""
    groups = _meetings(salted_join(checkpoint(visits), texts, ["id"], "meeting"))
    return groups.mapInArrow(
        partial(_verify_candidates, scheme=scheme), "node long, other long"
    )


def _iter_candidate_pairs(
    groups: pa.RecordBatch, scheme: BitMinHash
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the member pairs of each group that are in different components and pass the size and signature filters."""
    members = groups["members"].flatten()
    counts = groups["members"].value_lengths().to_numpy()
    is_right, component, size = (
        np.asarray(members.field(name)) for name in ("guest", "component", "size")
    )
    left_indices = np.flatnonzero(~is_right)
    offsets = lengths_to_offsets(counts)
    group_indices = parent_indices(counts)[left_indices]
    right_starts = offsets[:-1] + np.bincount(group_indices, minlength=len(counts))
    pair_starts = np.where(
        np.asarray(groups["at_home"])[group_indices],
        left_indices + 1,
        right_starts[group_indices],
    )
    pair_counts = offsets[group_indices + 1] - pair_starts
    for chunk in slices_by_weight(pair_counts, _PAIRS_PER_BATCH):
        left = np.repeat(left_indices[chunk], pair_counts[chunk])
        right = expand_ranges(pair_starts[chunk], pair_counts[chunk])
        is_eligible = _meets_threshold(
            np.minimum(size[left], size[right]),
            np.maximum(size[left], size[right]),
            scheme,
        )
        is_eligible &= component[left] != component[right]
        left = left[is_eligible]
        right = right[is_eligible]
        is_similar = (
            scheme.similarities(members.field("signature"), left, right)
            >= scheme.least_estimate
        )
        yield left[is_similar], right[is_similar]


def _meets_threshold(
    numerator: np.ndarray, denominator: np.ndarray, scheme: BitMinHash
) -> np.ndarray:
    threshold = Fraction(scheme.threshold).limit_denominator(1 << 20)
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _filter_assignments(
    batches: Iterator[pa.RecordBatch], scheme: BitMinHash
) -> Iterator[pa.RecordBatch]:
    """Yield the assignments of members that appear in at least one candidate pair."""
    for batch in filter(len, batches):
        members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
        has_candidate = np.zeros(len(members), bool)
        for left, right in _iter_candidate_pairs(batch, scheme):
            has_candidate[left] = has_candidate[right] = True
        group_keys = batch.drop_columns("members").take(
            batch["members"].value_parent_indices()
        )
        names = group_keys.schema.names + members.schema.names
        yield pa.record_batch(group_keys.columns + members.columns, names).filter(
            has_candidate
        )


def _build_shingle_bitmaps(sets: ShingleSets) -> np.ndarray:
    """Build one bitmap per text, with a bit for each shingle that occurs in more than one text."""
    is_shared = np.bincount(sets.shingles) > 1
    mask = is_shared[sets.shingles]
    rows = parent_indices(sets.sizes)[mask]
    bit_indices = (np.cumsum(is_shared, dtype=np.uint64) - 1)[sets.shingles[mask]]
    bitmaps = np.zeros(
        (len(sets.sizes), np.count_nonzero(is_shared) // 64 + 1), np.uint64
    )
    np.add.at(
        bitmaps.ravel(),
        rows * bitmaps.shape[1] + (bit_indices >> 6).astype(np.int64),
        np.uint64(1) << (bit_indices & 63),
    )
    return bitmaps


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], scheme: BitMinHash
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        weights = np.maximum(
            batch["members"].flatten().field("size").to_numpy(),
            BLOCK_SHINGLES // BLOCK_TEXTS,
        )
        starts = lengths_to_offsets(batch["members"].value_lengths().to_numpy())[:-1]
        for rows in slices_by_weight(
            np.add.reduceat(weights, starts), BLOCK_SHINGLES // 4
        ):
            yield _build_verified_edges(batch[rows], scheme)


def _build_verified_edges(groups: pa.RecordBatch, scheme: BitMinHash) -> pa.RecordBatch:
    """Verify candidate pairs by exact Jaccard similarity and return at most one edge per member, to its local root."""
    members = groups["members"].flatten()
    sets = ShingleSets.of(members.field("text"), scheme.ngram)
    bitmaps = _build_shingle_bitmaps(sets)
    edges = [np.zeros((2, 0), np.int64)]
    for candidate_pairs in _iter_candidate_pairs(groups, scheme):
        n_chunks = len(candidate_pairs[0]) * bitmaps.shape[1] // _WORDS_PER_BATCH + 1
        for pairs in np.array_split(np.stack(candidate_pairs), n_chunks, axis=1):
            intersection = np.bitwise_count(bitmaps[pairs[0]] & bitmaps[pairs[1]]).sum(
                axis=1, dtype=np.int64
            )
            edges.append(
                pairs[
                    :,
                    _meets_threshold(
                        intersection,
                        sets.sizes[pairs].sum(axis=0) - intersection,
                        scheme,
                    ),
                ]
            )
    nodes = members.field("component").to_numpy()
    roots = nodes[find_component_roots(len(nodes), *np.hstack(edges))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
    )
