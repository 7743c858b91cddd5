"""Find split points in a large file without reading it sequentially.

The text at an offset may belong to a record, comment or CDATA section that started arbitrarily far
back. This is resolved in two steps:

1. :func:`scan_block` speculatively scans a block once per section type it could start in. Each scan
   collects the offsets that would be outside all records, for every possible initial nesting depth.
2. :func:`chain_blocks` processes these results, a few numbers per block, in file order. It selects
   the scan that matches the actual parser state, which gives the first offset in each block that
   is outside all records and sections.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np

from treemill import raw_files
from treemill.frames import Record
from treemill.sources.files import FILES_SCHEMA
from treemill.sources.row_tags import SECTION_DELIMITERS, TAG_BOUNDARY, find_tokens
from treemill.storage import MB

MAX_RANGE_BYTES = 1024 * MB

# ``doctype`` is the byte range of a DOCTYPE declaration to replace with whitespace on read.
READABLE_FILES_SCHEMA = f"""{FILES_SCHEMA}, encoding_name string, codec string, is_supported boolean,
    doctype array<bigint>"""
SCANS_SCHEMA = f"""{READABLE_FILES_SCHEMA}, block_no bigint, end bigint, scans array<struct<
    entry: string, exit: string, depth: bigint, records: bigint, first_record: bigint,
    landings: array<struct<offset: bigint, records: bigint>>>>"""
SPANS_SCHEMA = f"""{READABLE_FILES_SCHEMA}, span_no bigint, start bigint, end bigint,
    records_before bigint, swallowed_from bigint"""

_BOUNDARY_SEARCH_BYTES = 16 * 1024


def read_range(file: Record, start: int, end: int) -> bytes:
    """Read a byte range of a listed file, masking its ``doctype`` range with spaces."""
    if end - start > MAX_RANGE_BYTES:
        raise ValueError(
            f"{file['path']}: a record or section near byte {start} is too long for one row;"
            " close it, or choose a deeper row tag"
        )
    with raw_files.open_file(file["path"]) as stream:
        data = stream.read_at(end - start, start)
    low, high = (
        min(max(offset - start, 0), len(data)) for offset in file["doctype"] or (0, 0)
    )
    space = " ".encode(file["codec"])
    return (
        data[:low] + space * ((high - low) // len(space)) + data[high:]
        if low < high
        else data
    )


def scan_block(block: Record, row_tag: str, block_bytes: int) -> Record:
    """Scan a block from each possible initial state and add its ``end`` and ``scans`` fields.

    A scan's ``entry`` and ``exit`` are the closing delimiters, such as ``-->``, pending at the start
    and end of the block, or "" for none. ``records`` counts the records started and ``depth`` the
    row tags left open. ``landings[d]`` holds the first offset outside all records given an initial
    depth of ``d``, and the number of nested row elements miscounted as records up to that offset.
    ``first_record`` is the offset of the first row element.
    """
    block_no = block["block_no"]
    codec = block["codec"]
    start, end = (
        _find_next_boundary(block, index * block_bytes)
        for index in (block_no, block_no + 1)
    )
    text = decode_code_units(read_range(block, start, end), codec)
    tag = decode_code_units(row_tag.encode(codec, "xmlcharrefreplace"), codec)
    tokens = _TokenCache(text, tag)
    unit_size = get_code_unit_size(codec)

    def scan(entry: str) -> Record:
        if entry not in text:
            return dict(entry=entry, exit=entry, depth=0, records=0, landings=[])
        position = text.index(entry) + len(entry)
        split_points = [(start + position * unit_size, 0)]
        pending_delimiter = ""
        depth = 0
        record_count = 0
        first_record = None
        for kind, token_end in tokens.after(position):
            if kind in SECTION_DELIMITERS:
                pending_delimiter = SECTION_DELIMITERS[kind]
            elif kind == "end" and not depth:
                split_points.append((start + token_end * unit_size, record_count))
            elif kind != "section":
                if not record_count:
                    first_record = (
                        start + text.rindex(f"<{tag}", 0, token_end) * unit_size
                    )
                record_count += not depth
                depth += (kind == "start") - (kind == "end")
        stats = dict(depth=depth, records=record_count, first_record=first_record)
        return dict(entry=entry, exit=pending_delimiter, landings=split_points, **stats)

    return {
        **block,
        "end": end,
        "scans": [scan(entry) for entry in ("", *SECTION_DELIMITERS.values())],
    }


def chain_blocks(blocks: Iterator[Record]) -> Iterator[Record]:
    """Convert scanned blocks, sorted by file and block number, into spans in constant memory."""
    for _, file_blocks in groupby(blocks, lambda block: block["source_file"]):
        pending_delimiter, depth, record_count, last_split_block_end = "", 0, 0, 0
        span = dict(span_no=0, start=0, records_before=0)
        for block in file_blocks:
            scan = next(
                scan for scan in block["scans"] if scan["entry"] == pending_delimiter
            )
            split_points = scan["landings"]
            if depth < len(split_points):
                offset = split_points[depth]["offset"]
                if span["start"] < offset < block["size"]:
                    yield {**block, **span, "end": offset}
                    span = dict(
                        span_no=span["span_no"] + 1,
                        start=offset,
                        records_before=record_count,
                    )
                record_count += scan["records"] - split_points[depth]["records"]
                last_split_block_end = block["end"]
            closed_count = max(len(split_points) - 1, 0)
            pending_delimiter, depth = (
                scan["exit"],
                max(depth - closed_count, 0) + scan["depth"],
            )
        tail_start = last_split_block_end if depth or pending_delimiter else None
        yield {**block, **span, "end": block["size"], "swallowed_from": tail_start}


def chain_damaged_blocks(blocks: Iterator[Record]) -> Iterator[Record]:
    """Like :func:`chain_blocks`, but also split between the records that follow an unclosed one.

    A missing end tag increases the depth permanently, so an offset is outside all closed records
    if the depth never drops lower after it. Record numbering restarts in each span.
    """
    for _, file_blocks in groupby(blocks, lambda block: block["source_file"]):
        pending_delimiter, depth, last_split_block_end = "", 0, 0
        candidates: list[tuple[int, int]] = []
        for block in file_blocks:
            scan = next(
                scan for scan in block["scans"] if scan["entry"] == pending_delimiter
            )
            if split_points := scan["landings"]:
                closed_count = min(depth, len(split_points) - 1)
                # A split at the very start of the block could fall inside the unclosed record itself.
                in_record = depth and not closed_count
                offset = (
                    scan["first_record"]
                    if in_record
                    else split_points[closed_count]["offset"]
                )
                depth -= closed_count
                while candidates and candidates[-1][0] > depth:
                    candidates.pop()
                if offset and offset < block["size"]:
                    candidates.append((depth, offset))
                last_split_block_end = block["end"]
            pending_delimiter, depth = scan["exit"], depth + scan["depth"]
        offsets = sorted({0, *(offset for _, offset in candidates), block["size"]})
        for span_no, (start, end) in enumerate(pairwise(offsets)):
            span = dict(span_no=span_no, start=start, end=end, records_before=0)
            ends_in_section = pending_delimiter and end == block["size"]
            yield {
                **block,
                **span,
                "swallowed_from": last_split_block_end if ends_in_section else None,
            }


class _TokenCache:
    """Cache of a block's token kinds and end positions.

    An unclosed section's kind is its opening delimiter. Scans that start at different positions
    converge at their first common token, so the block is fully tokenized only once.
    """

    def __init__(self, text: str, row_tag: str) -> None:
        self._text, self._row_tag = text, row_tag
        self._kinds, self._ends = [], []
        for kind, end in self._search(0):
            self._kinds.append(kind)
            self._ends.append(end)

    def after(self, position: int) -> Iterator[tuple[str, int]]:
        for kind, end in self._search(position):
            yield kind, end
            next_index = bisect_right(self._ends, end)
            if next_index and self._ends[next_index - 1] == end:
                yield from zip(self._kinds[next_index:], self._ends[next_index:])
                return

    def _search(self, position: int) -> Iterator[tuple[str, int]]:
        for token in find_tokens(self._text, self._row_tag, position):
            kind = token.lastgroup
            yield f"<{token[kind]}" if kind == "unclosed" else kind, token.end()


def _find_next_boundary(file: Record, offset: int) -> int:
    """Advance an offset to the next tag boundary; adjacent blocks resolve to the same one."""
    if not 0 < offset < file["size"]:
        return min(offset, file["size"])
    end = offset
    while end < file["size"]:
        end = min(
            file["size"], offset + max(_BOUNDARY_SEARCH_BYTES, 4 * (end - offset))
        )
        boundary = TAG_BOUNDARY.search(
            decode_code_units(read_range(file, offset, end), file["codec"])
        )
        if boundary:
            return offset + boundary.end() * get_code_unit_size(file["codec"])
    return end


def get_code_unit_size(codec: str) -> int:
    """Return the size of a codec's code unit in bytes."""
    return len("<".encode(codec))


def decode_code_units(data: bytes, codec: str) -> str:
    """Decode bytes as one character per code unit, so string positions map to byte offsets."""
    if get_code_unit_size(codec) == 1:
        return data.decode("latin-1")
    code_units = np.frombuffer(
        data, "<u2" if codec.endswith("le") else ">u2", len(data) // 2
    )
    return code_units.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
