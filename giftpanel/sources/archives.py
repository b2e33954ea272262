"""Read zip archives that arrive as rows of ``archive_id``, ``file_name`` and ``zip_bytes`` or ``zip_path``.

An archive is intact if it is a complete zip file whose members all pass their checksums. Members are
streamed, so a task never holds an unpacked member. An archive that is given by its path may have any size.
"""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator, Mapping
from fnmatch import fnmatchcase
from functools import reduce
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from giftpanel.operators.flat_map import flat_map
from giftpanel.operators.joins import repartition_by_keys
from giftpanel.operators.ordered import number_rows
from giftpanel.runtime.session import register_module_by_value
from giftpanel.runtime.task_files import open_seekable
from giftpanel.schemas import LONG, TEXT, TIMESTAMP, build_schema
from giftpanel.sources.csv_blocks import BLOCK_BYTES, split_into_blocks
from giftpanel.sources.csv_files import (
    BLOCK_SCHEMA,
    parse_block_values,
    missing_headers,
)
from giftpanel.sources.listing import list_files

# The bytes of an archive, or where they lie.
ArchiveSource = bytes | str

MAX_BROADCAST_IDS = 4_000_000

_INSPECTION_SCHEMA = build_schema(
    archive_id=LONG, file_name=TEXT, damage=TEXT, member_name=TEXT, header=TEXT
)
_MEMBER_BLOCKS_SCHEMA = StructType(
    [*build_schema(archive_id=LONG, file_name=TEXT, member_name=TEXT), *BLOCK_SCHEMA]
)
_HEADER_BYTES = 4096

# What the zip reader and its decompressors raise for bytes that are cut off, garbled or encrypted.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def read_zip_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The ``.zip`` files below a folder as archive rows, numbered in the order they were saved."""
    numbered = number_rows(
        list_files(spark, folder, "*.zip"), [], ["modified_ms", "path"], "archive_id"
    )
    return repartition_by_keys(numbered, "archive_id").select(
        "archive_id",
        F.substring_index("path", "/", -1).alias("file_name"),
        F.timestamp_millis("modified_ms").cast(TIMESTAMP).alias("fetched_at"),
        F.col("path").alias("zip_path"),
    )


def get_archive_source_column(archives: DataFrame) -> str:
    """The name of the column whose values :func:`open_packed` takes."""
    return "zip_path" if "zip_path" in archives.columns else "zip_bytes"


def open_archive_source(packed: ArchiveSource) -> BinaryIO:
    """An archive as a file."""
    return open_seekable(packed) if isinstance(packed, str) else io.BytesIO(packed)


def select_archives(
    archives: DataFrame, chosen: DataFrame, max_ids: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """The archives whose ``archive_id`` is in ``chosen``.

    The ids travel to the archives and never the other way. They are counted and broadcast in parts of about
    ``max_ids``, and each part takes one scan.
    """
    ids = chosen.select("archive_id")
    n_parts = ids.count() // max_ids + 1
    parts = (
        ids.filter(F.pmod(F.xxhash64("archive_id"), F.lit(n_parts)) == part)
        for part in range(n_parts)
    )
    return reduce(
        DataFrame.union,
        (archives.join(F.broadcast(part), "archive_id", "left_semi") for part in parts),
    )


def inspect_archives(
    archives: DataFrame, members: str, headers: Mapping[str, str]
) -> DataFrame:
    """Check every archive, and the header of each member whose name matches the glob ``members``.

    There is a row per such member, with its ``missing_headers``. An archive that has none, or that is
    damaged, gives one row without a ``member_name``; ``damage`` then says what is wrong with it.
    """

    def expand(
        archive_id: int, file_name: str, packed: ArchiveSource
    ) -> Iterator[tuple]:
        damage = detect_corruption(packed)
        found = (
            []
            if damage
            else [
                (name, _read_header(stream))
                for name, stream in open_members(packed, members)
            ]
        )
        yield from (
            (archive_id, file_name, damage, *member)
            for member in found or [(None, None)]
        )

    inspected = flat_map(
        archives.select("archive_id", "file_name", get_archive_source_column(archives)),
        expand,
        _INSPECTION_SCHEMA,
    )
    lacking = F.when(
        F.col("member_name").isNotNull(),
        missing_headers(F.col("header"), headers.values()),
    )
    return inspected.withColumn("missing_headers", lacking).drop("header")


def _read_header(stream: io.BufferedIOBase) -> str | None:
    _, header, _ = next(split_into_blocks(stream, _HEADER_BYTES))
    return header


def read_members(
    archives: DataFrame,
    members: str,
    headers: Mapping[str, str],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The records of the CSV members that match the glob ``members`` and have all ``headers``.

    The archives must be intact. A short record gets nulls, and surplus fields are ignored.
    """

    def expand(
        archive_id: int, file_name: str, packed: ArchiveSource
    ) -> Iterator[tuple]:
        for name, stream in open_members(packed, members):
            yield from (
                (archive_id, file_name, name, *block)
                for block in split_into_blocks(stream, block_bytes)
            )

    blocks = flat_map(
        archives.select("archive_id", "file_name", get_archive_source_column(archives)),
        expand,
        _MEMBER_BLOCKS_SCHEMA,
    )
    return parse_block_values(blocks, headers)


def detect_corruption(packed: ArchiveSource) -> str | None:
    """Say why an archive is not intact, or return None if it is."""
    with open_archive_source(packed) as file:
        try:
            with zipfile.ZipFile(file) as archive:
                for entry in archive.infolist():
                    with archive.open(entry) as stream:
                        while stream.read(BLOCK_BYTES):
                            pass
        except _CORRUPTION_ERRORS as error:
            return str(error) or type(error).__name__
    return None


def get_file_entries(archive: zipfile.ZipFile) -> dict[str, zipfile.ZipInfo]:
    """An archive's files by name, without folder entries; of entries with one name the last counts."""
    return {
        entry.filename: entry
        for entry in archive.infolist()
        if not entry.filename.endswith("/")
    }


def open_members(
    packed: ArchiveSource, members: str
) -> Iterator[tuple[str, io.BufferedIOBase]]:
    """Yield the name and an open stream for each file whose name matches the glob ``members``."""
    with open_archive_source(packed) as file, zipfile.ZipFile(file) as archive:
        for name, entry in get_file_entries(archive).items():
            if fnmatchcase(name, members):
                with archive.open(entry) as stream:
                    yield name, stream


register_module_by_value(__name__)
