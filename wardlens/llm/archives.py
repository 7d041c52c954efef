"""Write pages to WARC archives, read their records, and assemble the records into captures.

Executors stream the files through PyArrow, so they must be on a file system that both PyArrow and
Spark can access: a shared mount, HDFS, or an object store under its standard URI scheme.
"""

import hashlib
import io
import uuid
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    convert_timezone,
    count,
    date_format,
    explode,
    isnull,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardlens.llm.columns import null_to_empty
from wardlens.llm.staging import resolve_filesystem, stage_to_storage
from wardlens.llm.warc_format import (
    Record,
    compress_record,
    format_fields,
    parse_records,
)
from wardlens.operators.skew import join_dimension, skew_join
from wardlens.sources.files import list_names

# Record types that hold a server response, and the auxiliary types associated with them.
RESPONSE_RECORD_TYPES = ("response", "revisit", "resource")
AUXILIARY_RECORD_TYPES = ("request", "metadata")

PAGE_ID_FIELD = "page-id"

# The standard WARC profile for a revisit whose payload is identical to that of the referenced record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_FIELD_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_FIELD_COLUMNS, pa.string()),
        "concurrent_to": pa.list_(pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
_BATCH_BYTES = 8 * 2**20
_RECORD_OVERHEAD_BYTES = 1024
_BATCH_ROWS = 256


def write_archives(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 100
) -> DataFrame:
    """Archive `pages` (page_id, url, html, fetched_at) in a new `folder`, and return `path` and `n_pages` per file.

    Each page produces a response record with its UTF-8 HTML and a metadata record with its ID. An optional
    `request` column produces a request record. Payloads of at least `min_revisit_bytes` are deduplicated: the page
    with the smallest ID is written as a response, and the others as revisits that refer to it. Each task writes
    one temporary file and renames it on completion, so task retries do not create duplicate output.

    Null HTML is treated as empty. A null URL, ID, timestamp or request is omitted, and null IDs sort last. Duplicate
    rows produce duplicate records with the same IDs. Other columns are ignored. Empty input produces an empty folder.
    """
    if list_names(pages.sparkSession, folder):
        raise FileExistsError(f"{folder} is not empty")
    payload = null_to_empty("html").cast("binary")
    fetched_at_utc = convert_timezone(
        None, lit("UTC"), col("fetched_at").cast("timestamp_ntz")
    )
    captures = pages.select(
        "page_id",
        col("url").cast("string"),
        date_format(fetched_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        (col("request") if "request" in pages.columns else lit(None))
        .cast("string")
        .alias("request"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    page_key = struct(isnull("page_id").alias("has_no_id"), "page_id", "url", "date")
    originals = (
        captures.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(page_key).alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
        .select("digest", "original")
    )
    annotated = join_dimension(
        captures, stage_to_storage(originals), "digest", "left", spread_by="page_id"
    )
    annotated = annotated.withColumn(
        "original", when(col("original") != page_key, col("original"))
    )
    filesystem, path = resolve_filesystem(folder)
    filesystem.create_dir(path)
    return stage_to_storage(
        annotated.mapInArrow(
            partial(_write_file, folder=folder), "path string, n_pages long"
        )
    )


def read_records(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Recursively read the `.warc` and `.warc.gz` files in `folder`, returning one row per record.

    The columns are `record_id`, `record_type`, `target_uri`, `date`, `refers_to`, `concurrent_to`, `http_head`,
    `payload`, and the `payload_bytes` and hex SHA-256 `payload_digest` of the bytes that were read. If
    `with_payloads` is false, `payload` is null for response, revisit and resource records. A corrupt file fails
    the job with an error that names the file.
    """
    listing = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    read_partition = partial(_read_files, with_payloads=with_payloads)
    return listing.select("path").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records into one nested row per capture: `capture_id`, `response`, and `requests` and `metadata` arrays.

    An auxiliary (request or metadata) record is assigned to the response linked to it by WARC-Concurrent-To in
    either direction, falling back to the response of a linked record. Linked records may be in different files.
    If several responses match, the smallest ID is used. If none match, it forms a capture with a null `response`.

    Duplicate responses produce duplicate rows. Auxiliary records are deduplicated by ID and dropped if it is null.
    """
    records = stage_to_storage(records.select(*_RECORD_SCHEMA.names))
    record_type = col("record_type")
    record_id = col("record_id")
    record = struct(*(name for name in _RECORD_SCHEMA.names if name != "concurrent_to"))
    responses = records.where(record_type.isin(*RESPONSE_RECORD_TYPES)).select(
        record_id.alias("capture_id"), record.alias("response")
    )
    directed_links = records.select(
        "record_id", explode("concurrent_to").alias("other")
    )
    links = directed_links.union(directed_links.select("other", "record_id"))

    def propagate_capture_ids(assignments: DataFrame, output_col: str) -> DataFrame:
        neighbours = links.join(assignments.toDF("other", "capture_id"), "other")
        return neighbours.groupBy("record_id").agg(
            F.min("capture_id").alias(output_col)
        )

    direct_matches = propagate_capture_ids(
        responses.select("capture_id", "capture_id").distinct(), "direct"
    )
    auxiliary_records = (
        records.where(record_type.isin(*AUXILIARY_RECORD_TYPES) & record_id.isNotNull())
        .dropDuplicates(["record_id"])
        .join(direct_matches, "record_id", "left")
        .join(propagate_capture_ids(direct_matches, "indirect"), "record_id", "left")
        .groupBy(coalesce("direct", "indirect", "record_id").alias("capture_id"))
        .agg(sort_array(collect_list(record)).alias("parts"))
    )
    parts = coalesce("parts", array())
    return responses.join(auxiliary_records, "capture_id", "full").select(
        "capture_id",
        "response",
        F.filter(parts, lambda part: part["record_type"] == "request").alias(
            "requests"
        ),
        F.filter(parts, lambda part: part["record_type"] == "metadata").alias(
            "metadata"
        ),
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an `original` column with the `response` and `metadata` of the capture each revisit refers to, if found."""
    captures = stage_to_storage(captures)
    originals = captures.where(col("response.record_type") != "revisit").dropDuplicates(
        ["capture_id"]
    )
    originals = originals.select("capture_id", struct("response", "metadata")).toDF(
        "target", "original"
    )
    is_revisit = col("response.record_type").eqNullSafe("revisit")
    revisits = captures.where(is_revisit).withColumn(
        "target", col("response.refers_to")
    )
    resolved = skew_join(
        revisits, originals, "target", "left", spread_by="capture_id"
    ).drop("target")
    return resolved.unionByName(captures.where(~is_revisit), allowMissingColumns=True)


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, _BATCH_ROWS)
        for batch in batches
        for start in range(0, len(batch), _BATCH_ROWS)
    )
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    if (first_page := next(pages, None)) is None:
        return
    filesystem, path = resolve_filesystem(folder)
    file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    temp_path = f"{path}/_{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        for n_pages, page in enumerate(chain([first_page], pages), start=1):
            stream.write(b"".join(map(compress_record, _build_page_records(page))))
    filesystem.move(temp_path, f"{path}/{file_name}")
    yield pa.record_batch({"path": [f"{folder}/{file_name}"], "n_pages": [n_pages]})


def _make_record_id(role: str, page: Mapping, digest: str) -> str:
    """Build a deterministic record ID, so that a revisit can reference a response written by another task."""
    record_key = repr((role, page["page_id"], page["url"], page["date"], digest))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"


def _build_page_records(page: Mapping) -> Iterator[Record]:
    digest = page["digest"]
    original = page["original"]
    response_id = _make_record_id("answer", page, digest)

    def build_record(
        warc_type: str,
        record_id: str,
        content_type: str,
        block: bytes,
        *fields: tuple[str, str],
    ) -> Record:
        base_fields = [
            ("WARC-Date", page["date"]),
            ("WARC-Target-URI", page["url"]),
            ("Content-Type", content_type),
        ]
        return Record(
            [
                ("WARC-Type", warc_type),
                ("WARC-Record-ID", record_id),
                *base_fields,
                *fields,
            ],
            block,
        )

    def build_aux_record(warc_type: str, content_type: str, block: bytes) -> Record:
        return build_record(
            warc_type,
            _make_record_id(warc_type, page, digest),
            content_type,
            block,
            ("WARC-Concurrent-To", response_id),
        )

    if page["request"] is not None:
        yield build_aux_record(
            "request", "application/http;msgtype=request", page["request"].encode()
        )
    http_headers = [
        ("Content-Type", "text/html; charset=utf-8"),
        ("Content-Length", len(page["payload"])),
    ]
    http_head = b"HTTP/1.1 200 OK\r\n" + format_fields(http_headers) + b"\r\n"
    warc_type, block, fields = (
        "response",
        http_head + page["payload"],
        [("WARC-Payload-Digest", f"sha256:{digest}")],
    )
    if original is not None:
        warc_type, block = "revisit", http_head
        fields += [
            ("WARC-Profile", _IDENTICAL_PAYLOAD_PROFILE),
            ("WARC-Refers-To", _make_record_id("answer", original, digest)),
            ("WARC-Refers-To-Target-URI", original["url"]),
            ("WARC-Refers-To-Date", original["date"]),
        ]
    yield build_record(
        warc_type, response_id, "application/http;msgtype=response", block, *fields
    )
    yield build_aux_record(
        "metadata",
        "application/warc-fields",
        format_fields([(PAGE_ID_FIELD, page["page_id"])]),
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], with_payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        for record in _read_file_records(uri):
            rows.append(_record_to_row(record, with_payloads))
            buffered_bytes += len(record.block) + _RECORD_OVERHEAD_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_file_records(uri: str) -> Iterator[Record]:
    filesystem, path = resolve_filesystem(uri)
    try:
        with filesystem.open_input_stream(path, compression="detect") as stream:
            yield from parse_records(io.BufferedReader(stream, 2**20))
    except (OSError, ValueError) as error:
        error.add_note(f"while reading {uri}")
        raise


def _record_to_row(record: Record, with_payloads: bool) -> dict:
    fields = {name.lower(): value for name, value in record.fields}
    row = {column: fields.get(name) for column, name in _FIELD_COLUMNS.items()}
    http_head, payload = record.http_parts()
    return row | {
        "concurrent_to": record.all("WARC-Concurrent-To"),
        "http_head": None if http_head is None else http_head.decode(errors="replace"),
        "payload": (
            payload
            if with_payloads or row["record_type"] not in RESPONSE_RECORD_TYPES
            else None
        ),
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
    }
