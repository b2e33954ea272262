"""Pure-Python reference implementations of the Spark jobs, for use on small inputs."""

import csv
import io
import re
import zipfile
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations
from os.path import commonprefix

from giftpanel.register import CONTRIBUTION_HEADERS, ESTIMATE_HEADERS, PROVINCE_CODES

_WHITESPACE = " \t\n\r\f\v"


def to_date(text: str | None) -> date | None:
    match = re.fullmatch(
        r"(?as)(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?",
        (text or "").strip(_WHITESPACE),
    )
    try:
        return date(*(int(part or 1) for part in match.groups())) if match else None
    except ValueError:
        return None


def to_amount(text: str | None) -> Decimal | None:
    number = (text or "").strip(_WHITESPACE)
    if (
        not re.fullmatch(r"(?a)[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", number)
        or abs(Decimal(number)) >= 10**17
    ):
        return None
    amount = Decimal(number).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
    return amount if abs(amount) < 10**16 else None


def to_integer(text: str | None) -> int | None:
    digits = (text or "").strip(_WHITESPACE)
    return (
        int(digits)
        if re.fullmatch(r"(?a)[+-]?\d+", digits) and -(2**63) <= int(digits) < 2**63
        else None
    )


def to_code(text: str | None) -> str | None:
    return text and re.sub(r"(?a)[^\w\s]", "", text.lower()).strip(" ")


def cleaned(record: dict) -> dict:
    """Return the raw record with its cleaned fields added."""
    received_date, name, postal_code = (
        record.get(key) for key in ("received_date", "contributor_name", "postal_code")
    )
    contribution_date = to_date(
        record.get("fiscal_date") if received_date is None else received_date
    )
    contributor_key = (
        (name or "").strip(" ").lower(),
        (postal_code or "").replace(" ", "").upper(),
    )
    party = record.get("recipient_party")
    district = record.get("electoral_district")
    return record | {
        "year": contribution_date and contribution_date.year,
        "code": to_code(record.get("contributor_province")),
        "district": district and district.strip(" "),
        "party": party and party.strip(" "),
        "amount": to_amount(record.get("monetary_amount")),
        "contributor": contributor_key if all(contributor_key) else None,
    }


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def sum_amounts(rows: Iterable[dict]) -> Decimal | None:
    amounts = [row["amount"] for row in rows if row["amount"] is not None]
    return sum(amounts) if amounts else None


def compute_totals(records: Iterable[dict], *keys: str) -> list[tuple]:
    return [
        (*key, len(rows), sum_amounts(rows))
        for key, rows in group_rows(map(cleaned, records), *keys).items()
    ]


def compute_panel(records: Iterable[dict]) -> list[tuple]:
    return [
        (*row[:4], row[5])
        for row in compute_totals(records, "year", "code", "district", "party")
    ]


def apply_amendments(records: Iterable[dict], amendments: Iterable[dict]) -> list[dict]:
    sorted_amendments = sorted(
        amendments, key=lambda row: (row["amended_at"], row["amendment_id"])
    )
    latest_by_id = {row["record_id"]: row for row in sorted_amendments}
    unamended = [row for row in records if row["record_id"] not in latest_by_id]
    return unamended + [
        row for row in latest_by_id.values() if row["change_kind"] != "withdraw"
    ]


def compute_population(estimates: Iterable[dict]) -> list[tuple]:
    rows = [
        {
            "year": int(period[:4]) if re.match(r"(?a)\d{4}", period or "") else None,
            "code": PROVINCE_CODES.get(geo, geo),
            "month": (period is not None, (period or "")[5:12]),
            "population": to_integer(population),
        }
        for period, geo, population in (
            map(row.get, ESTIMATE_HEADERS) for row in estimates
        )
        if geo not in (None, "Canada")
    ]
    return [
        (*key, row["population"])
        for key, group in group_rows(rows, "year", "code").items()
        for row in group
        if row["month"] == max(other["month"] for other in group)
    ]


def csv_records(text: str) -> tuple[list[str], list[list[str]]]:
    """Parse CSV text into a header and a list of records."""
    records = [
        record
        for record in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if record
    ]
    return (records[0], records[1:]) if records else ([], [])


def map_fields_by_header(
    header: list[str], record: list[str], header_mapping: dict[str, str]
) -> dict:
    padded = record + [""] * len(header)
    return {
        column: padded[header.index(source_column)] or None
        for column, source_column in header_mapping.items()
    }


def read_archive_members(zip_bytes: bytes) -> dict[str, bytes] | None:
    """Return the archive's file contents by name, or None if the archive is unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(zip_bytes)) as archive:
            return {
                entry.filename: archive.read(entry)
                for entry in archive.infolist()
                if not entry.is_dir()
            }
    except Exception:
        return None


def get_valid_downloads(archives: Iterable[dict]) -> dict[str, list[dict]]:
    """Return each file's valid downloads, oldest first."""
    sorted_archives = sorted(archives, key=lambda row: row["archive_id"])
    valid_archives = [
        row
        for row in sorted_archives
        if read_archive_members(row["zip_bytes"]) is not None
    ]
    return {
        name: rows for (name,), rows in group_rows(valid_archives, "file_name").items()
    }


def read_archive_records(
    archive: dict,
    suffix: str = ".csv",
    header_mapping: dict[str, str] = CONTRIBUTION_HEADERS,
) -> list[dict]:
    rows = []
    for name, content in read_archive_members(archive["zip_bytes"]).items():
        header, records = csv_records(content.decode(errors="replace"))
        if name.endswith(suffix) and set(header_mapping.values()) <= set(header):
            lineage = {"archive_id": archive["archive_id"], "member_name": name}
            rows += [
                lineage | map_fields_by_header(header, record, header_mapping)
                for record in records
            ]
    return rows


def get_current_records(archives: Iterable[dict]) -> list[dict]:
    return [
        record
        for downloads in get_valid_downloads(archives).values()
        for record in read_archive_records(downloads[-1])
    ]


def edit_distance(a: str, b: str) -> int:
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        previous, row = row, [i]
        for j, right in enumerate(b, 1):
            row.append(
                min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (left != right))
            )
    return row[-1]


def find_similar_pairs(texts: Iterable[str]) -> list[tuple[str, str]]:
    return [
        (a, b)
        for a, b in combinations(texts, 2)
        if abs(len(a) - len(b)) <= 2 and edit_distance(a, b) <= 2
    ]


def find_components(
    nodes: Iterable[Hashable], edges: Iterable[Sequence]
) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(members) for members in component_by_node.values()}
