"""Read the CSV files of ZIP archives, each member in a task of its own.

Every member of an archive starts with the same four bytes. Spark's text reader can end records
at any bytes, so with these it hands each member to the task that owns its place in the file, and
a large archive is split between tasks like any text. Compressed data can hold the four bytes by
chance, about once in four gigabytes. A member that is cut short by them is noticed, and its
archive is read whole instead.
"""

from __future__ import annotations

import csv
import io
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SIGNATURE = "PK\x03\x04"
#: Version, flags, method, time, checksum, both sizes and the lengths of name and extra fields.
_HEADER = struct.Struct("<HHHIIIIHH")
_DEFLATED, _SIZE_FOLLOWS, _UTF8_NAME, _LARGE = 8, 8, 0x800, 0xFFFFFFFF
#: Lines or rows that are held at once.
BATCH_ROWS = 20_000


class _Member(io.RawIOBase):
    """The content of one member, unpacked as it is read. ``whole`` is set at its proper end."""

    def __init__(self, piece: memoryview):
        _, flags, self._method, _, _, size, _, name, extra = _HEADER.unpack_from(piece)
        start = _HEADER.size + name
        self.name = bytes(piece[_HEADER.size:start]).decode("utf-8" if flags & _UTF8_NAME else "cp437")
        self._rest = piece[start + extra:]
        self._known = not flags & _SIZE_FOLLOWS and size != _LARGE
        self.whole = self._known and len(self._rest) >= size
        if self._known:
            self._rest = self._rest[:size]
        self._unpack = zlib.decompressobj(-15)

    @property
    def complete(self) -> bool:
        """Whether the piece holds the whole member; unpacks it where no size is given."""
        if not self._known and self._method == _DEFLATED:
            while self.read(1 << 20):
                pass
        return self.whole

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        if self._method != _DEFLATED:
            data = self._rest[:len(buffer)]
            self._rest = self._rest[len(data):]
        else:
            data = b""
            while not data and not self._unpack.eof and (self._unpack.unconsumed_tail or self._rest):
                packed = self._unpack.unconsumed_tail or self._rest[:1 << 16]
                if not self._unpack.unconsumed_tail:
                    self._rest = self._rest[1 << 16:]
                data = self._unpack.decompress(packed, len(buffer))
            self.whole |= self._unpack.eof
        buffer[:len(data)] = data
        return len(data)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Member]]:
    for batch in batches:
        for path, piece in zip(batch.column(0), batch.column(1)):
            content = memoryview(piece.as_buffer()).cast("B")
            if len(content) > _HEADER.size:
                yield path.as_py(), _Member(content)


def _cut_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, member in _pieces(batches):
        if not member.complete:
            yield pa.RecordBatch.from_pydict({"path": [path]})


def _is_csv(name: str) -> bool:
    return name.lower().endswith(".csv") and not name.rsplit("/", 1)[-1].startswith("._")


def _read(spark: SparkSession, paths: str | list[str], schema: str,
          parse: Callable[[str, io.BufferedIOBase], Iterator[pa.RecordBatch]]) -> DataFrame:
    """What ``parse(name, content)`` makes of every CSV member of the archives."""
    def from_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, member in _pieces(batches):
            if _is_csv(member.name):
                yield from parse(member.name.rsplit("/", 1)[-1], io.BufferedReader(member))

    def from_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                with zipfile.ZipFile(io.BytesIO(content.as_py())) as archive:
                    for name in filter(_is_csv, archive.namelist()):
                        yield from parse(name.rsplit("/", 1)[-1], archive.open(name))

    pieces = spark.read.option("lineSep", _SIGNATURE).text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary").alias("piece"))
    broken = [r.path for r in pieces.mapInArrow(_cut_short, "path string").distinct().collect()]
    found = pieces.where(~F.col("path").isin(broken)).mapInArrow(from_pieces, schema)
    if broken:
        whole = spark.read.format("binaryFile").load([unquote(p) for p in broken])
        found = found.union(whole.select("content").mapInArrow(from_archives, schema))
    return found


def read_trip_archives(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line of every CSV member of the archives: ``line_id, file_name, line_no, text``.

    ``line_id`` is unique but not consecutive. Only a line feed ends a line.
    """
    schema = pa.schema([("file_name", pa.string()), ("line_no", pa.int32()), ("text", pa.string())])

    def parse(name: str, content: io.BufferedIOBase) -> Iterator[pa.RecordBatch]:
        text, first = io.TextIOWrapper(content, "utf-8-sig", newline="\n"), 0
        while lines := [x.rstrip("\n").removesuffix("\r") for x in islice(text, BATCH_ROWS)]:
            yield pa.RecordBatch.from_pydict(
                {"file_name": [name] * len(lines), "line_no": range(first, first + len(lines)),
                 "text": lines}, schema)
            first += len(lines)

    lines = _read(spark, paths, "file_name string, line_no int, text string", parse)
    return lines.select(F.monotonically_increasing_id().alias("line_id"), "*")


def read_archived_rows(spark: SparkSession, paths: str | list[str],
                       columns: tuple[str, ...]) -> DataFrame:
    """The rows of every CSV member as text: ``source_file`` and the named ``columns``.

    Columns are found by each file's header; one that a file lacks is null. Quoted fields may hold
    line breaks; a doubled quote stands for one, and a backslash for itself.
    """
    names = ["source_file", *columns]
    schema = pa.schema([(c, pa.string()) for c in names])

    def parse(name: str, content: io.BufferedIOBase) -> Iterator[pa.RecordBatch]:
        rows = csv.reader(io.TextIOWrapper(content, "utf-8-sig", newline=""))
        header = {c: i for i, c in enumerate(next(rows, []))}
        width = max(header.values(), default=-1) + 1
        places = [header.get(c, width) for c in columns]
        while some := list(islice(rows, BATCH_ROWS)):
            filled = [[*r[:width], *[None] * (width + 1 - len(r[:width]))] for r in some if r]
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(filled), pa.string()),
                 *(pa.array([r[i] for r in filled], pa.string()) for i in places)], schema=schema)

    return _read(spark, paths, ", ".join(f"{c} string" for c in names), parse)
