"""Write plain files from executors: downloads, archive members and string column values."""

import hashlib
import io
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from pathlib import PurePosixPath
from urllib.parse import urlsplit
from urllib.request import urlopen
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.operators.flat_map import flat_map
from giftpanel.runtime.paths import SharedPath
from giftpanel.runtime.session import register_module_by_value
from giftpanel.runtime.task_files import AtomicFileWriter
from giftpanel.runtime.workspace import materialise
from giftpanel.schemas import LONG, TEXT, build_schema
from giftpanel.sources.archives import (
    ArchiveSource,
    get_file_entries,
    detect_corruption,
    open_archive_source,
    get_archive_source_column,
)

EXTRACTED_FILES_SCHEMA = build_schema(
    archive_id=LONG,
    member_name=TEXT,
    status=TEXT,
    n_bytes=LONG,
    sha256=TEXT,
    path=TEXT,
    damage=TEXT,
)
_WRITTEN_FILES_SCHEMA = build_schema(path=TEXT, n_bytes=LONG, sha256=TEXT)

_TIMEOUT_SECONDS = 120
_DIGEST_LENGTH = 16
_RENAMED_DIR = "_renamed"
_MAX_NAME_BYTES = 255
_MAX_PATH_BYTES = 768


def download_files(
    spark: SparkSession, urls: Sequence[str], output_dir: str
) -> DataFrame:
    """Stream the URLs into a new subdirectory of ``output_dir``, one task per URL, and return a file manifest.

    Earlier downloads are retained, so a refresh can fall back on them if a new one is corrupt.
    """
    file_names = [PurePosixPath(urlsplit(url).path).name for url in urls]
    if "" in file_names or len(set(file_names)) < len(file_names):
        raise ValueError("every URL must end in a file name of its own")
    paths_by_url = dict(zip(urls, sanitise_member_paths(file_names).values()))
    url_column = F.get(F.lit(list(urls)), F.col("id").cast("int"))
    urls_df = spark.range(len(urls), numPartitions=len(urls)).select(
        url_column.alias("url")
    )
    writer = _create_file_writer(urls_df, output_dir)
    batch_id = uuid4().hex

    def download_file(url: str) -> Iterator[tuple]:
        with urlopen(url, timeout=_TIMEOUT_SECONDS) as response:
            yield writer.write(f"{batch_id}/{paths_by_url[url]}", response)

    return materialise(flat_map(urls_df, download_file, _WRITTEN_FILES_SCHEMA))


def extract_archives(archives: DataFrame, output_dir: str) -> DataFrame:
    """Return a manifest that, when evaluated, extracts each valid archive to ``output_dir/<archive_id>/<digest>/``.

    The manifest has one row per file and one per corrupt archive; corrupt archives are not extracted.
    Files from earlier runs are overwritten. The path includes the archive's digest, so if an ID is
    reused for different content, stale members do not mix with the new ones.
    """
    writer = _create_file_writer(archives, output_dir)

    def extract_archive(archive_id: int, source: ArchiveSource) -> Iterator[tuple]:
        if corruption := detect_corruption(source):
            yield archive_id, None, "damaged", None, None, None, corruption
            return
        with open_archive_source(source) as file, zipfile.ZipFile(file) as archive:
            entries = get_file_entries(archive)
            file.seek(0)
            archive_dir = f"{archive_id}/{hashlib.file_digest(file, 'sha256').hexdigest()[:_DIGEST_LENGTH]}"
            for name, path in sanitise_member_paths(entries).items():
                with archive.open(entries[name]) as stream:
                    url, n_bytes, sha256 = writer.write(f"{archive_dir}/{path}", stream)
                yield archive_id, name, "ok", n_bytes, sha256, url, None

    return flat_map(
        archives.select("archive_id", get_archive_source_column(archives)),
        extract_archive,
        EXTRACTED_FILES_SCHEMA,
    )


def write_text_files(
    df: DataFrame, name: Column, text: Column, output_dir: str
) -> None:
    """Write each row's ``text`` to the UTF-8 file ``name`` in ``output_dir``; names must be path-safe and unique."""
    writer = _create_file_writer(df, output_dir)

    def write_file(file_name: str, content: str) -> Iterator[tuple]:
        yield writer.write(
            sanitise_member_paths([file_name])[file_name], io.BytesIO(content.encode())
        )

    files_df = df.select(name.alias("name"), text.alias("text"))
    flat_map(files_df, write_file, _WRITTEN_FILES_SCHEMA).write.format("noop").mode(
        "append"
    ).save()


def sanitise_member_paths(names: Iterable[str]) -> dict[str, str]:
    """Map each member name to a relative path, preventing path traversal and collisions.

    Safe names are unchanged. A name is replaced with its hash if it escapes the directory (``../x``),
    is absolute, is too long, or is also a parent directory of another member.
    """
    names = list(names)
    parent_dirs = {
        str(parent) for name in names for parent in PurePosixPath(name).parents
    }

    def is_safe(name: str) -> bool:
        parts = name.split("/")
        return (
            name not in parent_dirs
            and parts[0] != _RENAMED_DIR
            and "\\" not in name
            and len(name.encode()) <= _MAX_PATH_BYTES
            and all(
                part not in ("", ".", "..") and len(part.encode()) <= _MAX_NAME_BYTES
                for part in parts
            )
        )

    return {
        n: (
            n
            if is_safe(n)
            else f"{_RENAMED_DIR}/{hashlib.sha256(n.encode()).hexdigest()}"
        )
        for n in names
    }


def _create_file_writer(df: DataFrame, output_dir: str) -> AtomicFileWriter:
    target = SharedPath(df.sparkSession, output_dir)
    target.make_folder()
    return AtomicFileWriter(target.url())


register_module_by_value(__name__)
