"""Exact deduplication that exchanges compressed fingerprints before shuffling any text.

Implements the distributed single-shot Bloom filter of Sanders, Schlag and Müller (2013):

1. Each partition sorts short fingerprints of its texts and sends them, Golomb-coded, to the tasks that own their
   hash ranges. This costs about two bytes per document.
2. Each owner responds to every message with a bitmap marking the fingerprints it received more than once.
3. Each partition reads its bitmaps. A text whose bit is unset is unique and is not shuffled. Only the remaining
   candidates are shuffled and compared byte for byte, so a hash collision adds traffic but never changes the result.

For a heavily duplicated text, a partition sends only two fingerprints and one copy. Texts are equal if they are
identical after removing spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    min_by,
    replace,
    spark_partition_id,
    struct,
)

from panelcast.functions.columns import alias_columns, temp_column_name
from panelcast.llm import golomb
from panelcast.llm.batches import iter_chunks, lengths_to_offsets, iter_rows, run_starts
from panelcast.llm.frames import (
    as_utf8_bytes,
    deduplicate_by_id,
    as_valid_text,
    limit_arrow_batch_size,
)
from panelcast.sources.filesystem import FileSystem, resolve_arrow_filesystem
from panelcast.workspace import checkpoint, make_run_path, task_count

WHITE_SPACE = b" \t\n\v\f\r"
FINGERPRINTS_PER_OWNER = 4_000_000
PILE_BYTES = 32 << 20

_GROUP_SCHEMA = (
    "id long, sha256 string, pile long, content binary, size long, length int"
)
_GROUP_ARROW_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "sha256": pa.string(),
        "pile": pa.int64(),
        "content": pa.binary(),
        "size": pa.int64(),
        "length": pa.int32(),
    }
)


def find_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    spare_bits: int = 10,
) -> DataFrame:
    """Return one row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Each duplicate group keeps the text with the most code points, breaking ties by smallest id. The digest is computed
    with whitespace removed. Null, empty and blank texts are all equal. Rows with a null id are dropped, and duplicate
    rows count once. About one in ``2 ** spare_bits`` unique texts is a false positive and is shuffled unnecessarily.
    """
    docs_df = deduplicate_by_id(docs.select(id_col, text_col), id_col, text_col).select(
        *alias_columns(
            id=col(id_col).cast("long"),
            length=F.length(as_valid_text(text_col)),
            text=as_utf8_bytes(text_col),
            sender=spark_partition_id(),
        )
    )
    exchange = _exchange_fingerprints(docs_df.select("text", "sender"), spare_bits)
    grouped_df = checkpoint(
        docs_df.mapInArrow(
            lambda batches: _group_local_duplicates(batches, exchange), _GROUP_SCHEMA
        )
    )

    content_window = Window.partitionBy("content")
    keep_id = min_by("id", struct(-col("length"), "id"))
    verified_df = grouped_df.filter("content IS NOT NULL").select(
        "pile",
        *alias_columns(
            keep_id=keep_id.over(content_window),
            group_size=F.sum("size").over(content_window),
        ),
    )
    membership_df = grouped_df.filter("content IS NULL").select("id", "sha256", "pile")
    unique_df = membership_df.filter("pile IS NULL").withColumns(
        {"keep_id": col("id"), "group_size": lit(1)}
    )
    return unique_df.unionByName(membership_df.join(verified_df, "pile")).select(
        col("id").alias(id_col),
        "keep_id",
        "group_size",
        *alias_columns(kept=col("id") == col("keep_id"), text_sha256=col("sha256")),
    )


def drop_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    spare_bits: int = 10,
) -> DataFrame:
    """Return the documents ``find_duplicate_groups`` marks as kept, with all columns. Only candidates are shuffled."""
    docs = deduplicate_by_id(docs, id_col, text_col)
    sender_col = temp_column_name("sender")
    flag_col = temp_column_name("suspect")
    with_sender_df = docs.withColumn(sender_col, spark_partition_id())
    exchange = _exchange_fingerprints(
        with_sender_df.select(
            *alias_columns(text=as_utf8_bytes(text_col), sender=col(sender_col))
        ),
        spare_bits,
    )

    @arrow_udf("boolean")
    def is_candidate(
        columns: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        batches = (
            pa.record_batch(list(pair), names=["text", "sender"]) for pair in columns
        )
        return (
            pa.array(candidate_mask)
            for _, _, candidate_mask in exchange.screen(batches)
        )

    flagged_df = with_sender_df.withColumn(
        flag_col, is_candidate(as_utf8_bytes(text_col), col(sender_col))
    )
    unique_df, candidates_df = (
        flagged_df.filter(col(flag_col) == value).drop(sender_col, flag_col)
        for value in (False, True)
    )
    content = as_utf8_bytes(text_col).cast("string")
    for character in WHITE_SPACE.decode():
        content = replace(content, lit(character))
    best_row = min_by(struct("*"), struct(-F.length(as_valid_text(text_col)), id_col))
    return unique_df.union(
        candidates_df.groupBy(content.alias("content"))
        .agg(best_row.alias("row"))
        .select("row.*")
    )


@dataclass(frozen=True)
class _FingerprintExchange:
    """Exchange of fingerprints partitioned into ``owners`` ranges of ``span`` values, with responses in ``folder``."""

    owners: int
    span: int
    folder: str

    def fingerprints(self, batch: pa.RecordBatch) -> tuple[list[bytes], np.ndarray]:
        contents = [
            text.translate(None, WHITE_SPACE) for text in batch["text"].to_pylist()
        ]
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, contents), np.uint64, len(contents)
        )
        return contents, (hashes % np.uint64(self.owners * self.span)).astype(np.int64)

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one partition's messages. Each fingerprint is sent at most twice, enough to flag it as a duplicate."""
        hashed_chunks = [
            (chunk["sender"][0], self.fingerprints(chunk)[1])
            for chunk in iter_chunks(batches, "text")
        ]
        if not hashed_chunks:
            return
        distinct, counts = np.unique(
            np.concatenate([values for _, values in hashed_chunks]), return_counts=True
        )
        owners, values = np.divmod(
            np.repeat(distinct, np.minimum(counts, 2)), self.span
        )
        starts = run_starts(owners)
        codes = [golomb.encode(part) for part in np.split(values, starts[1:])]
        yield pa.record_batch(
            {
                "sender": pa.repeat(hashed_chunks[0][0], len(codes)),
                "owner": owners[starts],
                "code": codes,
            }
        )

    def screen(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, list[bytes], np.ndarray]]:
        """Yield each chunk of a partition with its whitespace-free texts and a mask of duplicate candidates."""
        responses = None
        for chunk in iter_chunks(batches, "text"):
            responses = responses or self._inbox(chunk["sender"][0].as_py())
            sent_fingerprints, is_duplicate = responses
            contents, fingerprints = self.fingerprints(chunk)
            indices = np.searchsorted(sent_fingerprints, fingerprints)
            candidate_mask = is_duplicate[indices]
            is_missing = sent_fingerprints[indices] != fingerprints
            if is_missing.any():
                candidate_mask[is_missing] = self._ask_owners(fingerprints[is_missing])
            yield chunk, contents, candidate_mask

    def _answers(
        self, subpath: str, condition: ds.Expression | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        fs, path = resolve_arrow_filesystem(self.folder + subpath)
        if fs.get_file_info(path).type == pa.fs.FileType.NotFound:
            return
        for batch in ds.dataset(path, filesystem=fs).to_batches(
            filter=condition, use_threads=False
        ):
            for owner, code, bitmap in iter_rows(batch, "owner", "code", "bitmap"):
                values = golomb.decode(code) + owner * self.span
                yield values, np.unpackbits(
                    np.frombuffer(bitmap, np.uint8), count=len(values)
                ).view(bool)

    def _inbox(self, sender: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted fingerprints a partition sent, ending with a sentinel, and their duplicate flags."""
        sentinel = np.array([self.owners * self.span]), np.array([False])
        sent_fingerprints, is_duplicate = map(
            np.concatenate, zip(*self._answers(f"/sender={sender}"), sentinel)
        )
        order = np.argsort(sent_fingerprints)
        return sent_fingerprints[order], is_duplicate[order]

    def _ask_owners(self, fingerprints: np.ndarray) -> np.ndarray:
        """Look up duplicate flags by owner.

        This is the slow path for rows that changed partition after the exchange. Rows of a stored table do not move.
        """
        is_duplicate = np.zeros(len(fingerprints), bool)
        for values, flags in self._answers(
            "", ds.field("owner").isin(fingerprints // self.span)
        ):
            is_duplicate |= np.isin(fingerprints, values[flags])
        return is_duplicate


def _exchange_fingerprints(rows: DataFrame, spare_bits: int) -> _FingerprintExchange:
    """Send the fingerprints of ``text`` to their owners and write the responses partitioned by ``sender``.

    Tasks keep no state between stages, so each bitmap is stored with the message it responds to.
    """
    if spare_bits < 0:
        raise ValueError("spare_bits must not be negative")
    spark, n_rows = rows.sparkSession, rows.count()
    limit_arrow_batch_size(spark)
    n_owners = max(task_count(spark), -(-n_rows // FINGERPRINTS_PER_OWNER))
    folder = make_run_path(spark, "duplicate-bitmaps")
    exchange = _FingerprintExchange(
        n_owners,
        min(n_rows << spare_bits, 1 << 62) // n_owners + 1,
        FileSystem(spark, folder).uri(folder),
    )
    messages_df = rows.mapInArrow(exchange.send, "sender int, owner long, code binary")
    responses_df = messages_df.groupBy("owner").applyInArrow(
        _build_duplicate_bitmaps, "sender int, owner long, code binary, bitmap binary"
    )
    responses_df.repartition("sender").write.partitionBy("sender").parquet(folder)
    return exchange


def _build_duplicate_bitmaps(messages: pa.Table) -> pa.Table:
    decoded = [golomb.decode(code) for code in messages["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    is_duplicate = (counts > 1)[inverse]
    offsets = lengths_to_offsets([len(values) for values in decoded])
    bitmaps = [
        np.packbits(is_duplicate[start:end]).tobytes()
        for start, end in pairwise(offsets)
    ]
    return messages.append_column("bitmap", pa.array(bitmaps, pa.binary()))


def _group_local_duplicates(
    batches: Iterator[pa.RecordBatch], exchange: _FingerprintExchange
) -> Iterator[pa.RecordBatch]:
    """Group a partition's duplicate candidates by content, using each group's first document id as the group id.

    Yields one row per document, with the group id in ``pile`` if it is a candidate, and one row per group, with the
    ``content`` to compare across partitions, the group ``size``, and the ``id`` and ``length`` of its best document.
    """
    groups, buffered_bytes = {}, 0
    for chunk, contents, candidate_mask in exchange.screen(batches):
        rows = []
        for (doc_id, length), content, is_candidate in zip(
            iter_rows(chunk, "id", "length"), contents, candidate_mask
        ):
            rows.append({"id": doc_id, "sha256": hashlib.sha256(content).hexdigest()})
            if not is_candidate:
                continue
            if content not in groups:
                groups[content] = {
                    "pile": doc_id,
                    "content": content,
                    "size": 0,
                    "id": doc_id,
                    "length": length,
                }
                buffered_bytes += len(content) + 256
            group = groups[content]
            group["size"] += 1
            if (-length, doc_id) < (-group["length"], group["id"]):
                group.update(id=doc_id, length=length)
            rows[-1]["pile"] = group["pile"]
        if buffered_bytes > PILE_BYTES:
            rows.extend(groups.values())
            groups, buffered_bytes = {}, 0
        yield pa.RecordBatch.from_pylist(rows, _GROUP_ARROW_SCHEMA)
    yield pa.RecordBatch.from_pylist(list(groups.values()), _GROUP_ARROW_SCHEMA)
