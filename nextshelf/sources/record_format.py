"""Spark data source ``tfrecord`` for TFRecord files of ``Example`` messages.

    register(spark)
    df.write.format("tfrecord").mode("overwrite").save(folder)
    spark.read.format("tfrecord").load(folder)

Supported column types are integer, float, string and binary, or arrays of those. The format stores only
64-bit integers and 32-bit floats, and has no nulls: null values and null array elements are omitted.
The save modes are ``append`` and ``overwrite``. A write is committed once it is recorded in the ``manifests``.

Write option ``fileColumn``: a column that supplies each row's file name prefix and is not itself stored.
The prefix may include a subfolder, which then has its own manifests. Consecutive rows with the same
prefix are written to one file.
Read options: ``skipDamaged`` (default true), ``pathColumn`` for a column with each record's source path,
and ``taskBytes``, the maximum bytes per task. Large files are split across tasks. A file shorter than
the size in its manifest is treated as corrupt, even if it is truncated at a record boundary.

Spark starts a Python process for each planning and commit step of a registered format, which adds
seconds on first use. ``load`` and ``save`` use the same data source but run those steps in the calling process.
"""

from __future__ import annotations

import json
import logging
import math
import re
import weakref
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator, AccumulatorParam, TaskContext, cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema

from nextshelf import files
from nextshelf.files import resolve_arrow_path
from nextshelf.functions import arrow
from nextshelf.runtime import TASK_BYTES, cores
from nextshelf.session import session_settings
from nextshelf.sources import framing
from nextshelf.sources.manifests import (
    Manifest,
    RecordFile,
    RecordFolder,
    file_name,
    matching_files,
    new_id,
)
from nextshelf.sources.messages import Kind, Messages, encode

logger = logging.getLogger(__name__)

FORMAT = "tfrecord"
# Output schema for the ``describe`` read option, which returns each observed (field, type) pair instead of records.
DESCRIPTION_SCHEMA = StructType().add("name", StringType()).add("type", StringType())

# Maps each element type name to (Spark type on read, feature list kind, Spark types accepted on write).
# Schema inference uses the first entry for each kind.
_ELEMENT_TYPES = {
    "bigint": (LongType(), Kind.INT64, IntegralType),
    "float": (FloatType(), Kind.FLOAT, (FloatType, DoubleType)),
    "string": (StringType(), Kind.BYTES, StringType),
    "binary": (BinaryType(), Kind.BYTES, BinaryType),
}
# Approximate ratio of decoding memory usage to input size.
_DECODE_EXPANSION_FACTOR = 32
_MIN_TASK_BYTES = 2**18
_DEFAULT_TASK_BYTES = TASK_BYTES.default
# Give a local table one partition per row and no size estimate, which could make Spark broadcast the loaded records.
_TASK_PER_ROW_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
    "spark.sql.execution.arrow.localRelationThreshold": "0",
}

_RUN_ID = new_id()
_registered_sessions: weakref.WeakSet[SparkSession] = weakref.WeakSet()
_source_classes: weakref.WeakKeyDictionary[SparkSession, type[_RecordSource]] = (
    weakref.WeakKeyDictionary()
)


@dataclass(frozen=True)
class _ApplicationContext:
    """Application state that the data source needs in processes without a SparkSession."""

    run: str
    root: str
    working_folder: str
    cores: int
    skipped: Accumulator

    def absolute(self, path: str) -> str:
        if re.match(r"[A-Za-z][\w+.-]*:/", path):
            return path
        return (
            self.root + path
            if path.startswith("/")
            else f"{self.working_folder}/{path}"
        )


def register(spark: SparkSession) -> None:
    """Register the data source with a session. Idempotent."""
    if spark not in _registered_sessions:
        spark.dataSource.register(_get_source_class(spark))
        _registered_sessions.add(spark)


def load(
    spark: SparkSession, paths: Sequence[str], schema: StructType, **options
) -> DataFrame:
    """Read TFRecord files, returning the same rows as ``spark.read`` with these paths and options."""
    reader = _source(spark, paths=json.dumps(list(paths)), **options).reader(schema)
    try:
        splits = pa.table({"share": list(map(cloudpickle.dumps, reader.partitions()))})
    except OSError as error:
        raise AnalysisException(str(error)) from error

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch["share"].to_pylist():
                yield from reader.read(cloudpickle.loads(split))

    with session_settings(spark, _TASK_PER_ROW_SETTINGS):
        splits_df = spark.createDataFrame(splits)
    return splits_df.mapInArrow(read_splits, schema)


def save(df: DataFrame, path: str, overwrite: bool, **options) -> None:
    """Write and commit ``df``, equivalent to ``df.write`` with these options."""
    writer = _source(df.sparkSession, path=path, **options).writer(df.schema, overwrite)
    column_names = df.columns

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        commit_message = writer.write(
            batch.rename_columns(column_names) for batch in batches
        )
        yield pa.record_batch({"files": [json.dumps(commit_message.files)]})

    # Use positional column names, because mapInArrow parses a dot in a name as struct field access.
    positional_df = df.toDF(*map(str, range(len(column_names))))
    try:
        task_results = positional_df.mapInArrow(
            write_partition, "files string"
        ).collect()
    except BaseException:
        writer.abort([])
        raise
    writer.commit(
        [_WriteCommitMessage(json.loads(files_json)) for (files_json,) in task_results]
    )


def _get_source_class(spark: SparkSession) -> type[_RecordSource]:
    if spark not in _source_classes:
        base_dirs = (
            files.absolute(spark, path).removesuffix("/") for path in ("/", ".")
        )
        app_context = _ApplicationContext(
            _RUN_ID,
            *base_dirs,
            cores(spark),
            spark.sparkContext.accumulator([], _SkippedRangeLogger()),
        )
        _source_classes[spark] = type(
            "RecordSource", (_RecordSource,), {"application": app_context}
        )
    return _source_classes[spark]


def _source(spark: SparkSession, **options) -> _RecordSource:
    return _get_source_class(spark)(
        {name: str(value) for name, value in options.items() if value is not None}
    )


def stored_type(field: StructField) -> str:
    """Return the name of the type that a column has when it is read back."""
    element_type = (
        field.dataType.elementType
        if isinstance(field.dataType, ArrayType)
        else field.dataType
    )
    for name, (_, _, accepted_types) in _ELEMENT_TYPES.items():
        if isinstance(element_type, accepted_types):
            return name if element_type is field.dataType else f"array<{name}>"
    raise TypeError(
        f"column {field.name!r} has type {field.dataType.simpleString()}, which a record cannot hold"
    )


def merge_schema(field_types: Iterable[tuple[str, str]]) -> StructType:
    """Merge (name, ``stored_type``) pairs into a schema sorted by name. Array types take precedence over scalars."""
    schema = StructType()
    for name, group in groupby(sorted(set(field_types)), lambda field: field[0]):
        types = [type_name for _, type_name in group]
        element_names = {_get_element_type_name(type_name) for type_name in types}
        if len(set(map(_get_list_kind, types))) > 1:
            raise ValueError(f"field {name!r} is stored as more than one type: {types}")
        element_type = _ELEMENT_TYPES[
            "binary" if "binary" in element_names else element_names.pop()
        ][0]
        schema.add(
            name,
            (
                element_type
                if set(types) <= set(_ELEMENT_TYPES)
                else ArrayType(element_type)
            ),
        )
    return schema


def _get_element_type_name(stored: str) -> str:
    return stored.removeprefix("array<").removesuffix(">")


def _get_list_kind(stored: str) -> Kind:
    return _ELEMENT_TYPES[_get_element_type_name(stored)][1]


class _RecordSource(DataSource):
    application: _ApplicationContext

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        """Infer the merged schema of all files. Runs in a single process and scans only files without a manifest schema."""
        reader = self._reader(None)
        input_files = reader.files()
        files_to_scan = [file for file in input_files if file.fields is None]
        if sum(file.size for file in files_to_scan) > reader.task_bytes:
            raise ValueError(
                "give a schema for these files, or use read_examples, which infers one in a Spark job"
            )
        schema = merge_schema(
            [
                *_get_declared_types(input_files),
                *reader.types_in([(file, 0, file.size) for file in files_to_scan]),
            ]
        )
        return (
            schema.add(reader.path_column, "string") if reader.path_column else schema
        )

    def reader(self, schema: StructType) -> DataSourceReader:
        return self._reader(None if self._is_on("describe", False) else schema)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        (path,), file_column, run_id = (
            self._paths(),
            self.options.get("fileColumn"),
            self.application.run,
        )
        fields = {
            field.name: stored_type(field)
            for field in schema
            if field.name != file_column
        }
        return _RecordWriter(
            path, fields, file_column, overwrite, run_id, run_id + new_id()
        )

    def _reader(self, schema: StructType | None) -> _RecordReader:
        skip_damaged = self._is_on("skipDamaged", True)
        path_column = self.options.get("pathColumn")
        task_bytes = int(self.options.get("taskBytes", _DEFAULT_TASK_BYTES))
        return _RecordReader(
            self._paths(),
            schema,
            skip_damaged,
            path_column,
            task_bytes,
            self.application,
        )

    def _is_on(self, option: str, default: bool) -> bool:
        return self.options.get(option, str(default)).lower() == "true"

    def _paths(self) -> list[str]:
        paths = (
            [self.options["path"]]
            if "path" in self.options
            else json.loads(self.options.get("paths", "[]"))
        )
        if not paths:
            raise ValueError(f"the {FORMAT} format needs a path")
        return list(map(self.application.absolute, paths))


@dataclass
class _WriteCommitMessage(WriterCommitMessage):
    """The folder, name, record count and size in bytes of each file written by a task."""

    files: list[tuple[str, str, int, int]]


@dataclass(frozen=True)
class _RecordWriter(DataSourceArrowWriter):
    path: str
    fields: Mapping[str, str]
    file_column: str | None
    overwrite: bool
    run: str
    write_id: str

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WriteCommitMessage:
        written_files = []
        for prefix, chunks in groupby(self._runs(iterator), lambda chunk: chunk[0]):
            folder, _, prefix = f"{self.path}/{prefix}".rpartition("/")
            name = file_name(prefix, self.write_id)
            record_count = 0
            with RecordFolder(folder).open_file(name) as stream:
                for _, batch in chunks:
                    stream.write(framing.frame(self._messages(batch)))
                    record_count += batch.num_rows
                written_files.append((folder, name, record_count, stream.tell()))
        return _WriteCommitMessage(written_files)

    def _messages(self, batch: pa.RecordBatch) -> pa.Array:
        return encode(
            {
                name: (_get_list_kind(stored), _to_list_array(batch[name]))
                for name, stored in self.fields.items()
            }
        )

    def _runs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            if self.file_column is None:
                yield f"examples-{TaskContext.get().partitionId():05d}", batch
                continue
            runs = pc.run_end_encode(batch[self.file_column])
            run_ends = runs.run_ends.to_pylist()
            for prefix, start, stop in zip(
                runs.values.to_pylist(), [0, *run_ends], run_ends
            ):
                if any(part[:1] in "._" for part in (prefix or "").split("/")):
                    raise ValueError(
                        f"{prefix!r} cannot start the name of a record file"
                    )
                yield prefix, batch[start:stop]

    def commit(self, messages: Sequence[_WriteCommitMessage | None]) -> None:
        """Commit the files and delete this run's unreferenced ones. Files from other runs stay on disk."""
        for path, written_files in self._by_folder(messages).items():
            folder = RecordFolder(path)
            run_write_ids = {
                manifest.write
                for manifest in folder.manifests()
                if manifest.write.startswith(self.run)
            }
            folder.commit(
                Manifest(self.write_id, written_files, self.fields, self.overwrite)
            )
            folder.remove_unlisted({self.write_id, *run_write_ids})

    def abort(self, messages: Sequence[_WriteCommitMessage | None]) -> None:
        """Delete this write's files. Failed tasks send no commit message, so file names are matched by write ID."""
        pending_folders = [RecordFolder(self.path)]
        while pending_folders:
            folder = pending_folders.pop()
            folder.remove_unlisted({self.write_id})
            if self.file_column is not None:
                pending_folders += [
                    RecordFolder(f"{folder.path}/{name}")
                    for name in folder.subfolders()
                ]

    def _by_folder(
        self, messages: Sequence[_WriteCommitMessage | None]
    ) -> dict[str, dict[str, list[int]]]:
        files_by_folder = defaultdict(dict, {self.path: {}})
        for folder, name, *file_stats in (
            file for message in messages if message for file in message.files
        ):
            files_by_folder[folder][name] = file_stats
        return files_by_folder


def _to_list_array(column: pa.Array) -> pa.Array:
    lengths, values = (
        arrow.unnest(column)
        if pa.types.is_list(column.type)
        else (np.ones(len(column), int), column)
    )
    non_null_counts = np.bincount(
        arrow.parent_indices(lengths)[arrow.numbers(values.is_valid())],
        minlength=len(column),
    )
    offsets = pa.array(arrow.offsets(non_null_counts), pa.int32())
    return pa.ListArray.from_arrays(offsets, values.drop_null(), mask=column.is_null())


_FileRange = tuple[RecordFile, int, int]


@dataclass(frozen=True)
class _RecordReader(DataSourceReader):
    """TFRecord reader. If ``schema`` is None, it returns field names and types as ``DESCRIPTION_SCHEMA`` rows."""

    paths: Sequence[str]
    schema: StructType | None
    skip_damaged: bool
    path_column: str | None
    task_bytes: int
    application: _ApplicationContext

    def files(self) -> list[RecordFile]:
        return list(
            {
                file.path: file for path in self.paths for file in matching_files(path)
            }.values()
        )

    def partitions(self) -> list[InputPartition]:
        """Divide the input into splits of equal byte size. A split may span several files."""
        input_files = self.files()
        fully_truncated_ranges = [
            (file, 0, 0) for file in input_files if file.lost_bytes and not file.size
        ]
        total_bytes = sum(file.size for file in input_files)
        split_bytes = min(
            self.task_bytes,
            max(_MIN_TASK_BYTES, math.ceil(total_bytes / self.application.cores)),
        )
        splits = [[] for _ in range(max(1, math.ceil(total_bytes / split_bytes)))]
        offset = 0
        for file in input_files:
            for split_index in range(
                offset // split_bytes, math.ceil((offset + file.size) / split_bytes)
            ):
                start = split_index * split_bytes - offset
                splits[split_index].append(
                    (file, max(start, 0), min(start + split_bytes, file.size))
                )
            offset += file.size
        return list(
            map(InputPartition, [fully_truncated_ranges + splits[0], *splits[1:]])
        )

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if self.schema is None:
            if field_types := {
                *_get_declared_types(file for file, _, _ in partition.value),
                *self.types_in(partition.value),
            }:
                yield pa.record_batch(
                    list(map(pa.array, zip(*field_types))), DESCRIPTION_SCHEMA.names
                )
            return
        fields = list(
            zip(
                to_arrow_schema(self.schema.toNullable()), map(stored_type, self.schema)
            )
        )
        for path, messages in self._messages(partition.value, self.application.skipped):
            columns = [
                (
                    pa.repeat(path, messages.readable.sum())
                    if field.name == self.path_column
                    else _decode_column(messages, field, stored)
                )
                for field, stored in fields
            ]
            yield pa.record_batch(columns, self.schema.names)

    def types_in(self, ranges: Sequence[_FileRange]) -> Iterator[tuple[str, str]]:
        """Infer field types from the records alone. A field is a scalar if each occurrence has exactly one value."""
        for _, messages in self._messages(ranges):
            for name, kind in messages.kinds():
                element_name = next(
                    type_name
                    for type_name in _ELEMENT_TYPES
                    if _get_list_kind(type_name) == kind
                )
                is_list = (
                    arrow.unnest(messages.column(name, kind).drop_null())[0] != 1
                ).any()
                yield name, f"array<{element_name}>" if is_list else element_name

    def _messages(
        self, ranges: Sequence[_FileRange], skipped: Accumulator | None = None
    ) -> Iterator[tuple[str, Messages]]:
        chunk_bytes = max(1, self.task_bytes // _DECODE_EXPANSION_FACTOR)

        def handle_corruption(path: str, error_message: str, size: int) -> None:
            if not self.skip_damaged:
                raise framing.DamagedRecords(f"{path}: {error_message}")
            if skipped:
                skipped.add([(path, size)])

        for file, range_start, range_end in ranges:
            filesystem, path = resolve_arrow_path(file.path)
            with filesystem.open_input_file(path) as stream:
                for start in range(range_start, range_end, chunk_bytes):
                    stop = min(start + chunk_bytes, range_end)
                    messages, error_message, valid_bytes = _read_range(
                        stream, file.size, start, stop
                    )
                    if error_message:
                        handle_corruption(
                            file.path, error_message, max(1, stop - start - valid_bytes)
                        )
                    yield file.path, messages
            if range_end == file.size and file.lost_bytes:
                handle_corruption(
                    file.path,
                    f"its last {file.lost_bytes} bytes are missing",
                    file.lost_bytes,
                )


def _get_declared_types(input_files: Iterable[RecordFile]) -> set[tuple[str, str]]:
    return {field for file in input_files for field in (file.fields or {}).items()}


def _read_range(
    stream: pa.NativeFile, *bounds: int
) -> tuple[Messages, str | None, int]:
    """Return the messages that start in a byte range, an error message if any, and the byte size of the valid records."""
    try:
        (data, starts, ends), error_message = (
            framing.read_range(stream, *bounds, strict=True),
            None,
        )
    except framing.DamagedRecords as error:
        (data, starts, ends), error_message = framing.read_range(stream, *bounds), str(
            error
        )
    messages = Messages(data, starts, ends)
    if not messages.readable.all():
        error_message = error_message or "a record is not an Example"
    return (
        messages,
        error_message,
        int(
            (ends - starts + framing.HEADER_BYTES + framing.FOOTER_BYTES)[
                messages.readable
            ].sum()
        ),
    )


def _decode_column(messages: Messages, field: pa.Field, stored: str) -> pa.Array:
    list_array = messages.column(field.name, _get_list_kind(stored))
    if pa.types.is_list(field.type):
        return list_array.cast(field.type)
    lengths, values = arrow.unnest(list_array)
    if lengths.max(initial=0) > 1:
        raise ValueError(
            f"field {field.name!r} holds {lengths.max()} values, but the schema says {field.type}"
        )
    return values.take(pa.array(arrow.offsets(lengths)[:-1], mask=lengths == 0)).cast(
        field.type
    )


class _SkippedRangeLogger(AccumulatorParam):
    """Accumulates a task's skipped byte ranges and logs them on the driver when the task ends."""

    def zero(self, value: list) -> list:
        return []

    def addInPlace(self, acc: list, updates: list) -> list:
        if TaskContext.get():
            return acc + updates
        for path, size in updates:
            logger.warning("skipped about %d unreadable bytes of %s", size, path)
        return acc
