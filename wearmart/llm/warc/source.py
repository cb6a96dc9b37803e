"""The ``warc`` Spark data source, for any filesystem supported by PyArrow."""

import io
import operator
import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain, pairwise

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearmart.llm.warc.records import Record, compress_record, read_records

SCHEMA = (
    "file string, record_type string, record_id string, target_uri string, date string, "
    "content_type string, payload_digest string, refers_to string, content_length long, "
    "http_status int, media_type string, payload_length long, "
    "headers map<string,string>, http_headers map<string,string>, payload binary"
)

# Columns populated directly from WARC headers.
_COLUMN_TO_HEADER = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_WARC_FILTER_COLUMNS = {"file", "content_length", *_COLUMN_TO_HEADER}
_HTTP_FILTER_COLUMNS = {"http_status", "media_type", "payload_length"}

_FILTER_OPERATORS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}

_SUFFIXES = (".warc", ".warc.gz")
_PENDING_PREFIX = "_pending-"
_FILE_BYTES = 128 << 20
_BATCH_BYTES = 8 << 20
_ROW_BYTES = 2048
_BUFFER_BYTES = 1 << 20
_PARALLEL_RENAMES = 32


class WarcSource(ds.DataSource):
    """Reads one row per record, and writes one record per row of ``headers`` (a map) and ``block``.

    Read options: ``payloads`` (``false`` skips them and returns null) and ``partitionBytes``.
    Write options: ``fileBytes`` (the file rollover size) and ``compressionLevel``.
    Call ``load`` again for each distinct filter, or use ``read_warc``, whose result is safe to reuse.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are never overwritten; use mode('append')")
        return WarcWriter(self.options)


class WarcReader(ds.DataSourceReader):
    """Evaluates pushed filters as early as possible and skips the rest of non-matching records."""

    def __init__(self, options: Mapping[str, str], schema: StructType) -> None:
        self._path = options["path"]
        self._payloads = options.get("payloads", "true").lower() == "true"
        self._partition_bytes = int(options.get("partitionBytes", _FILE_BYTES))
        self._schema = to_arrow_schema(schema)
        self._before_block: list[ds.Filter] = []
        self._before_payload: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterator[ds.Filter]:
        for predicate in filters:
            if _get_filter_column(predicate) in _WARC_FILTER_COLUMNS:
                self._before_block.append(predicate)
            elif _get_filter_column(predicate) in _HTTP_FILTER_COLUMNS:
                self._before_payload.append(predicate)
            else:
                yield predicate

    def partitions(self) -> list[ds.InputPartition]:
        """Bin-pack files into partitions, largest first. Files are never split."""
        file_filters = [
            predicate
            for predicate in self._before_block
            if _get_filter_column(predicate) == "file"
        ]
        files = [
            file
            for file in _list_archives(self._path)
            if _matches_all_filters(file_filters, {"file": file.path})
        ]
        file_groups, group_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if group_bytes and group_bytes + file.size > self._partition_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return [ds.InputPartition(paths) for paths in file_groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += _ROW_BYTES + len(row["payload"] or b"")
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, path: str) -> Iterator[dict]:
        filesystem, _ = _resolve_filesystem(self._path)
        with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as file:
            try:
                yield from filter(
                    None, (self._row(path, record) for record in read_records(file))
                )
            except (EOFError, ValueError, zlib.error) as exc:
                raise ValueError(f"{path} is damaged: {exc}") from exc

    def _row(self, path: str, record: Record) -> dict | None:
        row = {
            column: record.headers.get(header)
            for column, header in _COLUMN_TO_HEADER.items()
        }
        row.update(file=path, content_length=record.unread, headers=record.headers)
        if not _matches_all_filters(self._before_block, row):
            return None
        row.update(_read_http_columns(record), payload_length=record.unread)
        if not _matches_all_filters(self._before_payload, row):
            return None
        return row | {"payload": record.read_rest() if self._payloads else None}


@dataclass
class WarcCommitMessage(ds.WriterCommitMessage):
    """Names of the files written by a successful task attempt."""

    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes hidden staging files, then renames those of one attempt per task on job commit.

    Files orphaned by a lost executor stay hidden, so retries never expose duplicate records.
    """

    def __init__(self, options: Mapping[str, str]) -> None:
        self._path = options["path"]
        self._file_bytes = int(options.get("fileBytes", _FILE_BYTES))
        self._level = int(options.get("compressionLevel", 3))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        members, file_names = self._members(iterator), []
        for first_member in members:
            file_names.append(f"part-{uuid.uuid4().hex}.warc.gz")
            staging_path = f"{output_dir}/{_PENDING_PREFIX}{file_names[-1]}"
            with filesystem.open_output_stream(
                staging_path, None, _BUFFER_BYTES
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self._file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += file.write(member)
        return WarcCommitMessage(file_names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, output_dir = _resolve_filesystem(self._path)

        def commit_file(name: str) -> None:
            filesystem.move(
                f"{output_dir}/{_PENDING_PREFIX}{name}", f"{output_dir}/{name}"
            )

        with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
            list(
                pool.map(
                    commit_file,
                    (name for message in messages for name in message.names),
                )
            )

    def _members(self, batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            headers = batch["headers"]
            fields = list(
                zip(headers.keys.to_pylist(), headers.items.to_pylist(), strict=True)
            )
            bounds = pairwise(headers.offsets.to_pylist())
            for (start, end), block in zip(bounds, batch["block"], strict=True):
                yield compress_record(
                    fields[start:end], block.as_py() or b"", self._level
                )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    uri = re.sub("^s3a:", "s3:", path) if ":/" in path else os.path.abspath(path)
    return fs.FileSystem.from_uri(uri)


def _list_archives(path: str) -> list[fs.FileInfo]:
    """Return the file at ``path``, or recursively list the non-hidden archives under it."""
    filesystem, root = _resolve_filesystem(path)
    root_info = filesystem.get_file_info(root)
    if root_info.is_file:
        return [root_info]
    entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    visible = (file for file in entries if not file.base_name.startswith(("_", ".")))
    return [file for file in visible if file.is_file and file.path.endswith(_SUFFIXES)]


def _read_http_columns(record: Record) -> dict:
    """Parse the HTTP start line and headers, if any. Otherwise the whole block is the payload."""
    status = ""
    headers = None
    content_type = record.headers.get("content-type", "")
    if content_type.startswith("application/http"):
        start_line, headers = record.read_http_head()
        status = (
            start_line.partition(" ")[2][:3] if start_line.startswith("HTTP/") else ""
        )
        content_type = headers.get("content-type", "")
    return {
        "http_status": int(status) if status.isdecimal() else None,
        "media_type": content_type.partition(";")[0].strip().lower() or None,
        "http_headers": headers,
    }


def _get_filter_column(predicate: ds.Filter) -> str:
    return (
        _get_filter_column(predicate.child)
        if isinstance(predicate, ds.Not)
        else predicate.attribute[0]
    )


def _matches_all_filters(predicates: list[ds.Filter], row: dict) -> bool:
    return all(
        _evaluate_filter(predicate, row[_get_filter_column(predicate)])
        for predicate in predicates
    )


def _evaluate_filter(predicate: ds.Filter, value: object) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where comparing with null yields ``None``."""
    match predicate:
        case ds.Not(child):
            child_result = _evaluate_filter(child, value)
            return None if child_result is None else not child_result
        case ds.IsNull():
            return value is None
        case ds.IsNotNull():
            return value is not None
        case ds.EqualNullSafe():
            return value == predicate.value
        case _ if value is None:
            return None
        case ds.In():
            return value in predicate.value or (
                None if None in predicate.value else False
            )
    return _FILTER_OPERATORS[type(predicate)](value, predicate.value)
