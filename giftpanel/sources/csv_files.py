"""Read headered CSV files whose columns may differ from file to file, keeping every field as text.

Spark's CSV reader binds columns by position, from one file's header, and does not tell how many fields
a record had. Here each file is cut into blocks (:mod:`giftpanel.sources.csv_blocks`), and built-in
expressions split the blocks into records and bind their fields by the file's own header. Where only
the values are wanted, Arrow's reader takes the blocks instead, which is several times faster.
"""

import io
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from giftpanel.operators.flat_map import flat_map
from giftpanel.runtime.session import register_module_by_value
from giftpanel.runtime.task_files import open_file
from giftpanel.schemas import LONG, TEXT, build_schema
from giftpanel.sources.csv_blocks import (
    BLOCK_BYTES,
    QUOTED_FIELD_PATTERN,
    RECORD_PATTERN,
    split_into_blocks,
)

BLOCK_SCHEMA = build_schema(block_no=LONG, header=TEXT, block=TEXT)

_FIELD_AND_COMMA_PATTERN = rf"((?:{QUOTED_FIELD_PATTERN})?[^,]*+),"
_LONE_CARRIAGE_RETURN_RE = re.compile(rb"\r(?!\n)")


def read_csv(
    spark: SparkSession, location: str, headers: Mapping[str, str]
) -> DataFrame:
    """A text column for each entry of ``headers``, from a ``.csv`` file or a folder of them.

    A short record gets nulls and surplus fields are ignored. The job fails on a file that lacks a header.
    """
    lacking = missing_headers(F.col("header"), headers.values())
    complaint = F.concat(
        "path", F.lit(" lacks the headers "), F.array_join(lacking, ", ")
    )
    checked = read_csv_blocks(spark, location).filter(
        F.assert_true(F.size(lacking) == 0, complaint).isNull()
    )
    return parse_block_values(
        checked.withColumn("path", F.xxhash64("path")), headers
    ).drop("path")


def read_csv_blocks(
    spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The blocks of a folder's ``.csv`` files, with their ``path``. Files are streamed and may be any size."""

    def expand(path: str) -> Iterator[tuple]:
        with open_file(path) as stream:
            yield from (
                (path, *block) for block in split_into_blocks(stream, block_bytes)
            )

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .load(folder)
        .select("path")
    )
    return flat_map(files, expand, StructType([*files.schema, *BLOCK_SCHEMA]))


def split_text_into_blocks(
    files: DataFrame, origin: str, text: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The blocks of the whole files in column ``text``, each with its file's ``origin`` column."""

    def expand(name: object, content: str) -> Iterator[tuple]:
        yield from (
            (name, *block)
            for block in split_into_blocks(io.BytesIO(content.encode()), block_bytes)
        )

    return flat_map(
        files.select(origin, text),
        expand,
        StructType([files.schema[origin], *BLOCK_SCHEMA]),
    )


def parse_blocks(blocks: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """One row per record, with the blocks' origin columns and a text column for each entry of ``headers``.

    An empty field is null, as is one that the record or the header lacks; of two equal headers the first
    counts. To let callers check what they got, each row also has the raw ``record``, its ``n_fields``,
    the header's ``n_columns`` and the ``missing_headers``. A block without records gives one row whose
    ``record`` is null, so that no file goes unnoticed.
    """
    origin = [name for name in blocks.columns if name not in BLOCK_SCHEMA.names]
    names = F.col("names")
    positions = [
        F.array_position(names, header).cast("int").alias(name)
        for name, header in headers.items()
    ]
    # Without a key, Spark would first sort a whole file's blocks in the one task that cuts them.
    spread = blocks.hint("rebalance", *origin, "block_no").withColumn(
        "names", _parse_header_names(F.col("header"))
    )
    described = spread.select(
        *origin,
        "block",
        F.size(names).alias("n_columns"),
        _find_missing_names(names, headers.values()).alias("missing_headers"),
        F.struct(*positions).alias("position"),
    )
    records = described.withColumn(
        "record",
        F.explode_outer(F.regexp_extract_all("block", F.lit(RECORD_PATTERN), 0)),
    )
    return records.withColumn("fields", _split_fields(F.col("record"))).select(
        *origin,
        *(
            _unquote(F.get("fields", F.col(f"position.{name}") - 1)).alias(name)
            for name in headers
        ),
        "record",
        F.array_size("fields").alias("n_fields"),
        "n_columns",
        "missing_headers",
    )


def parse_block_values(blocks: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Like :func:`parse_blocks`, but only the origin and values of the records whose file has all ``headers``."""
    origin = [field for field in blocks.schema if field.name not in BLOCK_SCHEMA.names]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, header in enumerate(batch["header"].to_pylist()):
                names = _parse_record_fields(header or "")
                if set(names) >= set(headers.values()):
                    positions = [names.index(name) for name in headers.values()]
                    values = _parse_block_columns(
                        batch["block"][at].as_buffer().to_pybytes(),
                        len(names),
                        positions,
                    )
                    repeated = [
                        pa.repeat(batch[field.name][at], len(values[0]))
                        for field in origin
                    ]
                    yield from pa.table([*repeated, *values], schema.names).to_batches()

    schema = StructType([*origin, *build_schema(**dict.fromkeys(headers, TEXT))])
    return blocks.hint(
        "rebalance", *(field.name for field in origin), "block_no"
    ).mapInArrow(read, schema)


def _parse_block_columns(
    block: bytes, n_columns: int, positions: list[int]
) -> list[pa.Array]:
    """Arrow reads well-formed blocks. The patterns take those with ragged records, a stray quote or a lone CR."""
    if block.count(b'"') % 2 == 0 and not _LONE_CARRIAGE_RETURN_RE.search(block):
        names = list(map(str, range(n_columns)))
        wanted = {names[position]: pa.string() for position in positions}
        reading = csv.ReadOptions(
            column_names=names, use_threads=False, block_size=len(block) + 2
        )
        as_text = csv.ConvertOptions(
            column_types=wanted,
            include_columns=list(wanted),
            null_values=[""],
            strings_can_be_null=True,
        )
        with suppress(pa.ArrowInvalid):
            # After a line break, a leading U+FEFF is text and no byte-order mark.
            source = pa.BufferReader(b"\n" + block)
            table = csv.read_csv(
                source, reading, csv.ParseOptions(newlines_in_values=True), as_text
            )
            return [table[names[position]] for position in positions]
    records = [
        _parse_record_fields(record) + [None] * n_columns
        for record in re.findall(RECORD_PATTERN, block.decode())
    ]
    return [
        pa.array([record[position] for record in records], pa.string())
        for position in positions
    ]


def _parse_record_fields(record: str) -> list[str | None]:
    fields = re.findall(_FIELD_AND_COMMA_PATTERN, f"{record},")
    return [
        (f[1:-1].replace('""', '"') if len(f) > 1 and f[0] == f[-1] == '"' else f)
        or None
        for f in fields
    ]


def missing_headers(header: Column, needed: Iterable[str]) -> Column:
    """Those of the ``needed`` names that a header record does not have."""
    return _find_missing_names(_parse_header_names(header), needed)


def _find_missing_names(names: Column, needed: Iterable[str]) -> Column:
    return F.array_except(F.lit(list(needed)), names)


def _parse_header_names(header: Column) -> Column:
    return F.coalesce(F.transform(_split_fields(header), _unquote), F.array())


def _split_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN), 1
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inside = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.isin("", '""'), None).when(is_quoted, inside).otherwise(field)


register_module_by_value(__name__)
