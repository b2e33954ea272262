"""Helpers for building small test inputs and comparing results."""

import csv
import io
import math
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from giftpanel.register import CONTRIBUTION_HEADERS
from giftpanel.schemas import TEXT, build_schema

ESTIMATES_SCHEMA = build_schema(ref_date=TEXT, geo=TEXT, estimate=TEXT)
HEADER = list(CONTRIBUTION_HEADERS.values())


def create_arrow_table(
    schema: StructType, rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Build an Arrow table from dicts (missing columns become null) or sequences in schema order."""
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_input(
    folder: Path, name: str, schema: StructType, rows: Iterable, part: str | None = None
) -> None:
    """Write an input dataset as a single Parquet file, or as a part file in its directory if ``part`` is set."""
    path = (
        folder / f"{name}.parquet"
        if part is None
        else folder / f"{name}.parquet" / f"{part}.parquet"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), path)


def read_input(folder: Path, name: str) -> list[dict]:
    return pq.read_table(folder / f"{name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def iter_plan_nodes(df: DataFrame) -> Iterator:
    """Execute a query and yield the nodes of its final physical plan."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += (node.children().apply(i) for i in range(node.children().size()))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""

    def sort_key(row: Sequence) -> tuple:
        non_float_key = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    def values_match(a: object, b: object) -> bool:
        both_float = isinstance(a, float) and isinstance(b, float)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if both_float else a == b

    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else map(tuple, actual),
        key=sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def gift(record_id: int, **fields: object) -> dict:
    """Return a valid raw record for a fictional contributor, with ``fields`` overriding the defaults."""
    return {
        "record_id": record_id,
        "recipient_id": 1,
        "political_entity": "party office",
        "recipient_party": "Lake Party",
        "electoral_district": "Eastmere",
        "fiscal_date": "2016-12-31",
        "contributor_name": "Ada Example",
        "contributor_city": "Eastmere",
        "contributor_province": "ON",
        "postal_code": "A1B2D3",
        "received_date": "2016-05-01",
        "monetary_amount": "100.00",
        "filed_at": datetime(2017, 1, 1),
    } | fields


def make_amendment(
    amendment_id: int, record_id: int, kind: str, amended_at: datetime, **fields: object
) -> dict:
    new_record = {} if kind == "withdraw" else gift(record_id, **fields)
    return new_record | {
        "amendment_id": amendment_id,
        "record_id": record_id,
        "change_kind": kind,
        "amended_at": amended_at,
    }


def csv_text(records: Iterable[Sequence], line_terminator: str = "\r\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue()


def make_csv_extract(*amounts: str, received_date: str = "2016-05-01") -> str:
    """Return a CSV extract with one record per amount."""
    return csv_text(
        [
            HEADER,
            *(
                [received_date, "", "ON", "Eastmere", "Lake Party", amount]
                for amount in amounts
            ),
        ]
    )


def make_zip(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_download_row(archive_id: int, file_name: str, zip_bytes: bytes) -> tuple:
    return archive_id, file_name, datetime(2019, 11, 1), zip_bytes
