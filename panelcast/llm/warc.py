"""Write and read WARC web archives, and assemble their records into captures.

A crawler stores one fetch as several records that reference each other through ``WARC-Concurrent-To``, in any order
and possibly in different files. ``assemble_captures`` joins them into one nested row. Tasks stream the files through
PyArrow's file systems, one record at a time.
"""

import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    length,
    min_by,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.functions.columns import alias_columns, named_struct
from panelcast.llm import warc_format
from panelcast.llm.batches import iter_chunks, iter_rows
from panelcast.llm.frames import (
    as_utf8_bytes,
    broadcast_if_small,
    deduplicate_by_id,
    as_valid_text,
)
from panelcast.operators.skew import salted_join, with_group_totals
from panelcast.sources.filesystem import FileSystem, resolve_arrow_filesystem
from panelcast.workspace import checkpoint, task_count

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE_TYPES = ("response", "revisit", "resource")
BATCH_BYTES = 4 << 20

_FIELDS_TYPE = pa.list_(pa.struct({"name": pa.string(), "value": pa.string()}))
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_no": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "target_uri": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "declared_digest": pa.string(),
        "start_line": pa.string(),
        "fields": _FIELDS_TYPE,
        "payload_bytes": pa.int64(),
        "payload_sha256": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_HOST_AND_TARGET = re.compile(r"(?:[^:/?#]+:)?(?://([^/?#]*))?([^#]*)")


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 256 << 20,
    level: int = 3,
) -> DataFrame:
    """Write every page as a request, a response and a metadata record to ``.warc.gz`` files under ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets the
    response, and the others get a revisit record that refers to it. The metadata holds the ``page-id``. A null payload
    is written as empty, and a missing URL as ``about:blank``. Rows with a null id are dropped, and duplicate rows are
    written once.

    Returns a manifest with the ``path``, ``records`` and ``bytes`` of each file. Read from the manifest rather than
    listing the folder: each task attempt writes its own files, so a failed attempt may leave orphaned files behind.
    """
    unique_pages = deduplicate_by_id(
        pages.select(id_col, url_col, payload_col), id_col, payload_col
    ).select(
        *alias_columns(
            id=col(id_col).cast("long"),
            url=as_valid_text(url_col),
            payload=as_utf8_bytes(payload_col),
        )
    )
    revisit_candidates = unique_pages.where(length("payload") >= min_revisit_bytes)
    digests = checkpoint(
        revisit_candidates.select(
            "id", "url", unhex(sha2("payload", 256)).alias("digest")
        )
    )
    with_originals = with_group_totals(
        digests, ["digest"], "id", first_id=F.min("id"), first_url=min_by("url", "id")
    )
    revisits = with_originals.where("id != first_id").select(
        "id", "first_id", "first_url"
    )
    write_partition = partial(
        _write_files,
        folder=FileSystem(pages.sparkSession, folder).uri(folder),
        crawl=uuid.uuid4().urn,
        date=(captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ"),
        file_bytes=file_bytes,
        level=level,
    )
    with_revisits = unique_pages.join(
        broadcast_if_small(revisits, 32 + octet_length("first_url")), "id", "left"
    )
    return checkpoint(
        with_revisits.mapInArrow(
            write_partition, "path string, records long, bytes long"
        )
    )


def read_records(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the plain or gzipped archives listed in the ``path`` column of ``files``, returning one row per record.

    ``fields`` holds the HTTP headers, or the contents of a metadata record. ``payload_bytes`` and ``payload_sha256``
    are computed from the data read; the ``payload`` itself is null unless ``payloads`` is set. A corrupt file yields
    the records before the corruption, followed by a row with only its location and an ``error``.
    """
    paths = (
        files.select("path")
        .dropna()
        .distinct()
        .repartition(task_count(files.sparkSession))
    )
    return paths.mapInArrow(
        partial(_read_files, payloads=payloads), from_arrow_schema(RECORD_SCHEMA)
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records into one row per capture.

    The result has ``capture_id``, ``target_uri``, ``request``, ``response``, ``metadata`` and ``original`` columns.

    A capture is a response, revisit or resource record together with its concurrent request and metadata records.
    Either side may reference the other, and metadata may also reference the request. ``metadata`` is an array. If there
    are several requests, the first is returned and ``n_requests`` counts them. A revisit's ``original`` is the record
    it refers to, with that capture's ``metadata``, or null if it is missing. An orphaned request or metadata record
    gets a row with a null ``response``. Duplicate records count once, and a missing record id is derived from the path
    and record number. Other record types and error rows are dropped.
    """
    supported = records.where(
        col("record_type").isin(*CAPTURE_TYPES, "request", "metadata")
    )
    supported = supported.withColumn(
        "record_id", coalesce("record_id", concat_ws("#", "path", "record_no"))
    )
    checkpointed = checkpoint(
        supported.select(*(name for name in RECORD_SCHEMA.names if name != "error"))
    )
    is_capture = col("record_type").isin(*CAPTURE_TYPES)
    record_structs = checkpointed.withColumn("body", struct("*"))
    related_records = (
        record_structs.where(~is_capture)
        .groupBy("record_id")
        .agg(F.min("body").alias("body"))
    )
    related_records = related_records.join(
        _link_records_to_captures(checkpointed), "record_id", "left"
    )
    capture_records = related_records.select(
        coalesce("capture_id", "record_id").alias("capture_id"), "body"
    )
    capture_records = capture_records.union(
        record_structs.where(is_capture).select("record_id", "body")
    )

    def body_if_type(*record_types: str) -> Column:
        return when(col("body.record_type").isin(*record_types), col("body"))

    captures = capture_records.groupBy("capture_id").agg(
        *alias_columns(
            target_uri=coalesce(
                F.min(body_if_type(*CAPTURE_TYPES))["target_uri"],
                F.min("body.target_uri"),
            ),
            request=F.min(body_if_type("request")),
            n_requests=count(body_if_type("request")),
            response=F.min(body_if_type(*CAPTURE_TYPES)),
            metadata=sort_array(collect_list(body_if_type("metadata"))),
        )
    )
    return _resolve_revisits(checkpoint(captures))


def metadata_field(metadata: Column, name: str) -> Column:
    """Return the first value of the field ``name`` in a capture's metadata records."""
    fields = flatten(transform(metadata, lambda record: record["fields"]))
    return get(F.filter(fields, lambda field: field["name"] == name), 0)["value"]


def _link_records_to_captures(records: DataFrame) -> DataFrame:
    """Map each request and metadata record to its ``capture_id``, if it has one. Only ids are joined here."""
    headers = records.select("record_id", "record_type", "concurrent_to")
    references = headers.select(
        "record_id", "record_type", explode("concurrent_to").alias("target")
    )
    is_capture = col("record_type").isin(*CAPTURE_TYPES)
    from_captures = (
        references.where(is_capture)
        .select("target", "record_id")
        .toDF("record_id", "capture_id")
    )
    capture_ids = headers.where(is_capture).select(col("record_id").alias("target"))
    to_captures = (
        references.where(~is_capture)
        .join(capture_ids, "target")
        .select("record_id", "target")
    )
    direct_links = from_captures.union(to_captures)
    request_links = direct_links.join(
        headers.where("record_type = 'request'"), "record_id"
    ).select(col("record_id").alias("target"), "capture_id")
    indirect_links = references.where("record_type = 'metadata'").join(
        request_links, "target"
    )
    return direct_links.union(
        indirect_links.select("record_id", "capture_id")
    ).distinct()


def _resolve_revisits(captures: DataFrame) -> DataFrame:
    """Join each revisit to its original. Many revisits may refer to one response, so the join is salted for skew."""
    refers_to = when(
        col("response.record_type") == "revisit", col("response.refers_to")
    )
    original = named_struct(response=col("response"), metadata=col("metadata"))
    originals = captures.where("response.record_type != 'revisit'").select(
        *alias_columns(refers_to=col("capture_id"), original=original)
    )
    revisits = captures.withColumn("refers_to", refers_to).dropna(subset="refers_to")
    resolved = salted_join(
        revisits, originals, ["refers_to"], "capture_id", "left"
    ).drop("refers_to")
    return captures.where(refers_to.isNull()).unionByName(
        resolved, allowMissingColumns=True
    )


def _sanitise_uri(url: str) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url) or "about:blank"


def _build_page_records(
    page: tuple, crawl: str, date: str
) -> Iterator[tuple[dict, bytes]]:
    """Yield the header fields and content block of each of a page's three records.

    Record ids are derived from the page id, so any task can reference them.
    """
    page_id, url, payload, first_id, first_url = page
    url = _sanitise_uri(url)

    def build_record_id(record_type: str, source_page_id: int) -> str:
        return f"<{crawl}#{record_type}:{source_page_id}>"

    def build_header(record_type: str, record_id: str, content_type: str) -> dict:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": url,
            "Content-Type": content_type,
        }

    capture_id = build_record_id("response", page_id)
    concurrent_to = {"WARC-Concurrent-To": capture_id}
    host, target = _HOST_AND_TARGET.match(url).groups("")
    request_block = (
        f"GET /{target.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    )
    yield build_header(
        "request",
        build_record_id("request", page_id),
        "application/http; msgtype=request",
    ) | concurrent_to, request_block

    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    response_fields = build_header(
        "response", capture_id, "application/http; msgtype=response"
    )
    response_fields["WARC-Payload-Digest"] = (
        f"sha256:{hashlib.sha256(payload).hexdigest()}"
    )
    if first_id is None:
        yield response_fields, http_header + payload
    else:
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": IDENTICAL_PAYLOAD,
            "WARC-Refers-To": build_record_id("response", first_id),
            "WARC-Refers-To-Target-URI": _sanitise_uri(first_url),
            "WARC-Refers-To-Date": date,
        }
        yield response_fields | revisit_fields, http_header

    metadata_block = warc_format.format_fields([("page-id", page_id)])
    yield build_header(
        "metadata", build_record_id("metadata", page_id), "application/warc-fields"
    ) | concurrent_to, metadata_block


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    crawl: str,
    date: str,
    file_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Write WARC files, rolling over at ``file_bytes``. By convention, in-progress files have an ``.open`` suffix."""
    fs, base_path = resolve_arrow_filesystem(folder)
    columns = "id", "url", "payload", "first_id", "first_url"
    pages = (
        page
        for chunk in iter_chunks(batches, "payload")
        for page in iter_rows(chunk, *columns)
    )
    page = next(pages, None)
    while page:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        n_records = 1
        fs.create_dir(base_path)
        with fs.open_output_stream(
            f"{base_path}/{filename}.open", buffer_size=1 << 20
        ) as stream:
            stream.write(
                warc_format.pack_record(*_build_file_header(filename, date), level)
            )
            while page and (n_records == 1 or stream.tell() < file_bytes):
                for fields, block in _build_page_records(page, crawl, date):
                    stream.write(warc_format.pack_record(fields, block, level))
                    n_records += 1
                page = next(pages, None)
            bytes_written = stream.tell()
        fs.move(f"{base_path}/{filename}.open", f"{base_path}/{filename}")
        yield pa.record_batch(
            {
                "path": [f"{folder}/{filename}"],
                "records": [n_records],
                "bytes": [bytes_written],
            }
        )


def _build_file_header(filename: str, date: str) -> tuple[dict, bytes]:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return fields, warc_format.format_fields(
        [("software", "panelcast"), ("format", "WARC File Format 1.1")]
    )


def _record_to_row(record: warc_format.Record, payloads: bool) -> dict:
    header = dict(record.fields)
    content_type = header.get("content-type", "").lower()
    start_line = None
    fields = []
    payload = record.block
    if content_type.startswith("application/http"):
        start_line, fields, payload = warc_format.parse_http(record.block)
    elif content_type.startswith("application/warc-fields"):
        fields = warc_format.parse_fields(record.block)
        payload = b""
    return {
        "record_id": header.get("warc-record-id", "").strip("<>") or None,
        "record_type": header.get("warc-type", "").lower(),
        "date": header.get("warc-date"),
        "target_uri": header.get("warc-target-uri", "").strip("<>") or None,
        "concurrent_to": [
            value.strip("<>")
            for name, value in record.fields
            if name == "warc-concurrent-to"
        ],
        "refers_to": header.get("warc-refers-to", "").strip("<>") or None,
        "declared_digest": header.get("warc-payload-digest"),
        "start_line": start_line,
        "fields": fields,
        "payload_bytes": len(payload),
        "payload_sha256": hashlib.sha256(payload).hexdigest(),
        "payload": payload if payloads else None,
    }


def _read_file_rows(path: str, payloads: bool) -> Iterator[dict]:
    fs, fs_path = resolve_arrow_filesystem(path)
    with io.BufferedReader(
        fs.open_input_stream(fs_path, compression=None), 1 << 20
    ) as stream:
        record_no = 0
        try:
            for record in warc_format.read_records(stream):
                yield {
                    "path": path,
                    "record_no": record_no,
                    **_record_to_row(record, payloads),
                }
                record_no += 1
        except ValueError as exc:
            yield {"path": path, "record_no": record_no, "error": str(exc)}


def _read_files(
    batches: Iterator[pa.RecordBatch], payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path in batch["path"].to_pylist():
            for row in _read_file_rows(path, payloads):
                rows.append(row)
                buffered_bytes += 1024 + len(row.get("payload") or b"")
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
