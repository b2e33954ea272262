"""Split a CSV byte stream into record-aligned blocks within a task.

A quoted field may contain a line break, so a CSV file cannot be split at arbitrary lines, and Spark reads
such a file in a single task. Finding record boundaries is much cheaper than parsing, so here one task
only splits the file into blocks, and the blocks are parsed in parallel across the cluster.
"""

import codecs
import re
from collections.abc import Iterator
from typing import BinaryIO

from giftpanel.runtime.session import register_module_by_value

BLOCK_BYTES = 1 << 20
# A quote that is not closed within this many bytes is treated as unterminated.
MAX_RECORD_BYTES = 128 << 20

# These patterns behave the same in Python and Java. A quote opens a quoted field only at the start of a field.
QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_RECORD_TOKEN_PATTERN = (
    rf'[^"\r\n]++|(?<![^,\n]){QUOTED_FIELD_PATTERN}|(?<=[^,\n])"|\r(?!\n)'
)
# In a complete block, an unterminated quote is treated as a literal character.
RECORD_PATTERN = rf'(?:{_RECORD_TOKEN_PATTERN}|")++'

_RECORD_RE = re.compile(RECORD_PATTERN)
_FIRST_RECORD_RE = re.compile(rf"{RECORD_PATTERN}(?:\r?\n)?".encode())
_COMPLETE_RECORDS_RE = re.compile(rf"(?:(?:{_RECORD_TOKEN_PATTERN})*+\r?\n)*+".encode())
# After a quote that neither starts a field nor is doubled, no quoted field is open, regardless of earlier input.
_CLOSING_QUOTE_RE = re.compile(rb'[^,\n"]"(?=[^"])')
_TAIL_SCAN_DIVISOR = 32


def split_into_blocks(
    stream: BinaryIO, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, str | None, str]]:
    """Yield ``(block_no, header, records)`` at least once per file. The header is None for an empty file.

    Invalid UTF-8 bytes are decoded as replacement characters.
    """
    header = None
    for block_no, block in enumerate(_iter_record_aligned_blocks(stream, block_bytes)):
        text = block.decode(errors="replace")
        if header is None:
            header_match = _RECORD_RE.search(text)
            if not header_match:
                continue
            header = header_match.group()
            text = text[header_match.end() :]
        yield block_no, header, text
    if header is None:
        yield 0, None, ""


def _iter_record_aligned_blocks(stream: BinaryIO, block_bytes: int) -> Iterator[bytes]:
    """Yield blocks, doubling the search window until a record ends or its open quote is treated as unterminated."""
    buffer = bytearray(stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8))
    window_bytes = block_bytes
    while True:
        while len(buffer) <= window_bytes and (chunk := stream.read(block_bytes)):
            buffer += chunk
        if len(buffer) <= block_bytes:
            yield bytes(buffer)
            return
        end = _find_last_record_end(buffer[:window_bytes])
        if not end and window_bytes < min(len(buffer), MAX_RECORD_BYTES):
            window_bytes *= 2
            continue
        end = end or _FIRST_RECORD_RE.match(buffer, 0, window_bytes).end()
        window_bytes = block_bytes
        yield bytes(buffer[:end])
        del buffer[:end]


def _find_last_record_end(data: bytes) -> int:
    """Return the end offset of the last complete record, or 0 if there is none.

    Scans from a closing quote near the end if a record ends after one, and otherwise from the start.
    """
    quote_match = _CLOSING_QUOTE_RE.search(
        data, len(data) - len(data) // _TAIL_SCAN_DIVISOR
    )
    if (
        quote_match
        and (
            records_match := _COMPLETE_RECORDS_RE.match(data, quote_match.end())
        ).group()
    ):
        return records_match.end()
    return _COMPLETE_RECORDS_RE.match(data).end()


register_module_by_value(__name__)
