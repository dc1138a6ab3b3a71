"""The `warc` data source, which exposes web archives as a table of records.

    read_warc(spark, path, "record_type = 'response' AND http_status = 200")

The path can be a file or directory on any file system supported by pyarrow. Files are packed into
partitions of about `partitionBytes`. They are not splittable, as records must be read sequentially.
Header predicates are pushed down: the WARC header is parsed first, then the HTTP header, and the
payload is read only if both match. Payloads are skipped if the `payload` option is false or the
schema omits that column. A corrupt file fails the job unless `ignoreCorruptFiles` is true, in which
case the records before the corruption are kept. Names starting with "_" or "." are skipped.

Payloads are returned as stored by default. The `decode` option dechunks and decompresses them. If a
payload is corrupt, uses an unknown encoding or decompresses to more than `maxDecodedBytes`, it is
returned as stored, with the reason in `decode_error`.

The writer accepts the same columns and requires record_type, record_id and date. It appends gzipped
files of about `fileBytes` to a directory. They become visible only after the whole job succeeds.
"""

import io
import operator
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.http_codings import BodyDecodeError, decode_body
from tallyhouse.llm.warc_format import (
    MalformedArchiveError,
    WarcRecord,
    compress_record,
    serialize_header,
    read_records,
)

# Maps column names to WARC header fields.
WARC_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
}
# Columns available once the HTTP header is parsed. `http_length` is the declared Content-Length;
# `payload_length` is the size actually stored, which is zero for a revisit record.
_HTTP_COLUMNS = {
    "http_status": "int",
    "media_type": "string",
    "http_length": "long",
    "payload_length": "long",
}
_COLUMNS = {
    "file": "string",
    **dict.fromkeys(WARC_FIELDS, "string"),
    **_HTTP_COLUMNS,
    "warc_headers": "map<string, string>",
    "http_headers": "map<string, string>",
    "payload": "binary",
    "decode_error": "string",
}
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 512
_READ_AHEAD_BYTES = 1 << 20


def register_warc(spark: SparkSession) -> None:
    """Register the `warc` format and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession, path: str, where: Column | str = "true", **options: object
) -> DataFrame:
    """Read the WARC records matching `where`, pushing down any header predicates.

    Spark 4.1 caches the filters last pushed into a Python source and applies them to every other
    query over the same `load`, which drops rows. The source therefore accepts filters only when the
    `pushFilters` option is set, and this function adds a generator to block later pushdown.
    """
    register_warc(spark)
    reader = spark.read.format("warc").options(**options, pushFilters=True)
    return reader.load(path).where(where).select(F.inline(F.array(F.struct("*"))))


class WarcSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        enabled = {
            "payload": _get_bool_option(self.options, "payload", default=True),
            "decode_error": _get_bool_option(self.options, "decode"),
        }
        return ", ".join(
            f"{name} {_COLUMNS[name]}" for name in _COLUMNS if enabled.get(name, True)
        )

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are never overwritten; write with mode 'append'")
        if missing := {"record_type", "record_id", "date"} - set(schema.names):
            raise ValueError(f"records need the columns {sorted(missing)}")
        return WarcWriter(self.options)


class WarcReader(api.DataSourceReader):
    def __init__(self, schema: StructType, options: Mapping[str, str]):
        if unknown := set(schema.names) - set(_COLUMNS):
            raise ValueError(f"records have no columns {sorted(unknown)}")
        self._schema = to_arrow_schema(schema)
        self._path = options["path"]
        self._partition_bytes = int(options.get("partitionBytes", 128 << 20))
        self._is_lenient = _get_bool_option(options, "ignoreCorruptFiles")
        self._decodes = _get_bool_option(options, "decode")
        self._max_decoded_bytes = int(options.get("maxDecodedBytes", 256 << 20))
        self._takes_filters = _get_bool_option(options, "pushFilters")
        self._filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        pushdown_columns = (
            {"file", *WARC_FIELDS, *_HTTP_COLUMNS} if self._takes_filters else ()
        )
        self._filters = [
            f for f in filters if _get_predicate_column(f) in pushdown_columns
        ]
        return [f for f in filters if _get_predicate_column(f) not in pushdown_columns]

    def partitions(self) -> list[api.InputPartition]:
        """Pack files into partitions, largest first, pruning them with any predicates on `file`."""
        filesystem, root = _resolve_path(self._path)
        entry = filesystem.get_file_info(root)
        entries = [entry]
        if not entry.is_file:
            all_entries = filesystem.get_file_info(
                fs.FileSelector(root, recursive=True)
            )
            entries = [entry for entry in all_entries if _is_archive(entry, root)]
        file_filter = self._test(["file"])
        file_groups, group_bytes = [[]], 0
        for entry in sorted(entries, key=lambda entry: (-entry.size, entry.path)):
            if file_filter({"file": entry.path}):
                if group_bytes and group_bytes + entry.size > self._partition_bytes:
                    file_groups.append([])
                    group_bytes = 0
                file_groups[-1].append(entry.path)
                group_bytes += entry.size
        return [api.InputPartition(group) for group in file_groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows_of, partition.value)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows_of(self, path: str) -> Iterator[dict]:
        warc_filter = self._test(WARC_FIELDS)
        http_filter = self._test(_HTTP_COLUMNS)
        include_payload = "payload" in self._schema.names
        filesystem, _ = _resolve_path(self._path)
        try:
            with filesystem.open_input_file(path) as file:
                for record in read_records(io.BufferedReader(file, _READ_AHEAD_BYTES)):
                    headers = record.headers
                    row = {
                        name: headers.get(key.lower())
                        for name, key in WARC_FIELDS.items()
                    }
                    if warc_filter(row) and http_filter(
                        http := _parse_http_columns(record)
                    ):
                        row |= {"file": path, "warc_headers": headers, **http}
                        if include_payload:
                            row |= self._payload_columns(
                                record.read_rest(), http["http_headers"]
                            )
                        yield row
        except MalformedArchiveError as error:
            if not self._is_lenient:
                raise MalformedArchiveError(f"{path}: {error}") from error

    def _payload_columns(self, raw_payload: bytes, headers: Mapping[str, str]) -> dict:
        if not self._decodes:
            return {"payload": raw_payload}
        try:
            return {
                "payload": decode_body(raw_payload, headers, self._max_decoded_bytes)
            }
        except BodyDecodeError as error:
            return {"payload": raw_payload, "decode_error": str(error)}

    def _test(self, columns: Iterable[str]) -> Callable[[Mapping], bool]:
        filters = [f for f in self._filters if _get_predicate_column(f) in columns]
        return lambda row: all(
            _evaluate_predicate(f, row[_get_predicate_column(f)]) for f in filters
        )


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes to hidden staging files, which are renamed only for committed task attempts."""

    def __init__(self, options: Mapping[str, str]):
        self._path = options["path"]
        self._file_bytes = int(options.get("fileBytes", 128 << 20))
        self._level = int(options.get("compressionLevel", 3))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, root = _resolve_path(self._path)
        filesystem.create_dir(root)
        chunks = (
            batch.slice(start, _BATCH_ROWS)
            for batch in iterator
            for start in range(0, batch.num_rows, _BATCH_ROWS)
        )
        records = (self._encoded(row) for chunk in chunks for row in chunk.to_pylist())
        names = []
        for first_record in records:
            names.append(f"{uuid.uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                f"{root}/_{names[-1]}", None, _READ_AHEAD_BYTES
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self._file_bytes:
                        break
        return _WarcCommitMessage(names)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, root = _resolve_path(self._path)
        filesystem.create_dir(root)
        for name in _written_file_names(messages):
            filesystem.move(f"{root}/_{name}", f"{root}/{name}")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, root = _resolve_path(self._path)
        for name in _written_file_names(messages):
            filesystem.delete_file(f"{root}/_{name}")

    def _encoded(self, row: Mapping) -> bytes:
        fields = {key: row.get(name) for name, key in WARC_FIELDS.items()}
        block = row.get("payload") or b""
        if row.get("http_status") is None:
            fields["Content-Type"] = row.get("media_type")
        else:
            fields["Content-Type"] = "application/http; msgtype=response"
            length = (
                len(block) if row.get("http_length") is None else row["http_length"]
            )
            http_headers = {
                "Content-Type": row.get("media_type"),
                "Content-Length": length,
            }
            block = (
                serialize_header(f"HTTP/1.1 {row['http_status']} ", http_headers)
                + block
            )
        return compress_record(fields, block, self._level)


def _get_bool_option(
    options: Mapping[str, str], name: str, default: bool = False
) -> bool:
    return str(options.get(name, default)).lower() == "true"


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a pyarrow file system and a path within it."""
    if path.startswith("file:") or "://" not in path:
        local_path = os.path.abspath(path.removeprefix("file:"))
        return fs.LocalFileSystem(), f"/{local_path.lstrip('/')}"
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _is_archive(entry: fs.FileInfo, root: str) -> bool:
    path_parts = entry.path.removeprefix(root).split("/")
    is_hidden = any(part.startswith(("_", ".")) for part in path_parts)
    return (
        entry.is_file and entry.path.endswith((".warc", ".warc.gz")) and not is_hidden
    )


def _written_file_names(messages: list[_WarcCommitMessage | None]) -> list[str]:
    return [name for message in messages if message for name in message.names]


def _parse_http_columns(record: WarcRecord) -> dict:
    start_line, headers = record.read_http_header()
    status = start_line.partition(" ")[2][:3] if start_line.startswith("HTTP/") else ""
    length = headers.get("content-length", "")
    return {
        "http_status": int(status) if status.isdecimal() else None,
        "media_type": (headers if start_line else record.headers).get("content-type"),
        "http_length": int(length) if length.isdecimal() and len(length) < 19 else None,
        "payload_length": record.unread,
        "http_headers": headers,
    }


def _get_predicate_column(predicate: api.Filter) -> str | None:
    """Return the predicate's column, or None if `_evaluate_predicate` doesn't support its type."""
    if isinstance(predicate, api.Not):
        return _get_predicate_column(predicate.child)
    supported_types = (
        *_COMPARISONS,
        api.IsNull,
        api.IsNotNull,
        api.EqualNullSafe,
        api.In,
    )
    return (
        ".".join(predicate.attribute)
        if isinstance(predicate, supported_types)
        else None
    )


def _evaluate_predicate(predicate: api.Filter, value: object) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where None means unknown."""
    match predicate:
        case api.Not(child):
            child_result = _evaluate_predicate(child, value)
            return None if child_result is None else not child_result
        case api.IsNull():
            return value is None
        case api.IsNotNull():
            return value is not None
        case api.EqualNullSafe():
            return value == predicate.value
        case _ if value is None or predicate.value is None:
            return None
        case api.In():
            return value in predicate.value or (
                None if None in predicate.value else False
            )
    return _COMPARISONS[type(predicate)](value, predicate.value)
