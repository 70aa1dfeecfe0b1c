"""Parse .xlsx files inside Spark tasks. Cell values are interpreted downstream in SQL.

This module is pickled by value for the executors, so it must not import the rest of the package.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Collection, Iterable, Iterator
from itertools import islice
from xml.etree.ElementTree import Element, iterparse

import pyarrow as pa

ROW_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("modified_at", pa.timestamp("us")),
        ("error", pa.string()),
        ("sheet_no", pa.int32()),
        ("sheet", pa.string()),
        ("row_no", pa.int32()),
        ("cells", pa.list_(pa.string())),
        ("is_number", pa.list_(pa.bool_())),
        ("header", pa.list_(pa.string())),
    ]
)

# Maximum sheet dimensions allowed by the .xlsx format.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384

_ROWS_PER_BATCH = 4096
_ESCAPED_CHARACTERS = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")


def decode_workbooks(
    files: Iterable[pa.RecordBatch],
    sheets: Collection[str | int] | None,
    header_row: int | None,
) -> Iterator[pa.RecordBatch]:
    """Decode batches of (file_name, modified_at, content) into batches with ``ROW_SCHEMA``.

    Rows are buffered until a file is fully parsed, so a corrupt file yields only an error row.
    """
    for batch in files:
        for index in range(batch.num_rows):
            file_record = batch.slice(index, 1).to_pylist()[0]
            rows = (
                file_record | row
                for row in _iter_workbook_rows(
                    file_record.pop("content"), sheets, header_row
                )
            )
            decoded_batches = []
            try:
                while chunk := list(islice(rows, _ROWS_PER_BATCH)):
                    decoded_batches.append(
                        pa.RecordBatch.from_pylist(chunk, ROW_SCHEMA)
                    )
            except MemoryError:
                raise
            except Exception as error:
                # Decompressors and parsers raise many exception types; none should fail the job.
                decoded_batches, file_record["error"] = (
                    [],
                    f"{type(error).__name__}: {error}",
                )
            yield from decoded_batches or [
                pa.RecordBatch.from_pylist([file_record], ROW_SCHEMA)
            ]


def _iter_workbook_rows(
    content: bytes, sheets: Collection[str | int] | None, header_row: int | None
) -> Iterator[dict]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts_by_id, shared_strings = {}, []
        for relationship in _iter_elements(
            archive, "xl/_rels/workbook.xml.rels", "Relationship"
        ):
            part = posixpath.normpath(
                posixpath.join("/xl", relationship.attrib["Target"])
            ).lstrip("/")
            parts_by_id[relationship.get("Id")] = part
            if relationship.get("Type", "").endswith("/sharedStrings"):
                shared_strings = [
                    _extract_rich_text(item)
                    for item in _iter_elements(archive, part, "si")
                ]

        for sheet_no, sheet_element in enumerate(
            _iter_elements(archive, "xl/workbook.xml", "sheet"), 1
        ):
            attributes = {
                _local_name(key): value for key, value in sheet_element.items()
            }
            if (
                sheets is not None
                and attributes["name"] not in sheets
                and sheet_no not in sheets
            ):
                continue
            sheet_metadata = {
                "sheet_no": sheet_no,
                "sheet": attributes["name"],
                "header": [],
            }
            for row in _iter_sheet_rows(
                archive, parts_by_id[attributes["id"]], shared_strings
            ):
                if row["row_no"] == header_row:
                    sheet_metadata["header"] = row["cells"]
                yield sheet_metadata | row
            yield sheet_metadata


def _iter_sheet_rows(
    archive: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[dict]:
    """Yield the non-empty rows. A row or cell without an address takes the next position."""
    row_no = 0
    for row in _iter_elements(archive, part, "row"):
        row_no = int(row.get("r") or row_no + 1)
        namespace = row.tag.removesuffix("row")
        values, numeric_columns, column_no = {}, set(), 0
        for cell in row.iter(namespace + "c"):
            address = cell.get("r")
            cell_type = cell.get("t", "n")
            column_no = _parse_column_number(address) if address else column_no + 1
            if cell_type == "inlineStr":
                value = "".join(map(_extract_rich_text, cell.findall(namespace + "is")))
            else:
                value = cell.findtext(namespace + "v")
                if value and cell_type in ("s", "str"):
                    value = (
                        shared_strings[int(value)]
                        if cell_type == "s"
                        else _unescape(value)
                    )
            if value:
                values[column_no] = value
                if cell_type in ("n", "d"):
                    numeric_columns.add(column_no)
        if values:
            if not (0 < row_no <= MAX_ROWS and max(values) <= MAX_COLUMNS):
                raise ValueError(f"row {row_no} lies outside the sheet")
            columns = range(1, max(values) + 1)
            yield {
                "row_no": row_no,
                "cells": [values.get(column) for column in columns],
                "is_number": [column in numeric_columns for column in columns],
            }


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Stream the ``tag`` elements of one XML part, clearing each after use to free memory."""
    tag_suffix = "}" + tag
    with archive.open(part) as stream:
        for _, element in iterparse(stream):
            if element.tag.endswith(tag_suffix) or element.tag == tag:
                yield element
                element.clear()


def _extract_rich_text(item: Element) -> str:
    """Concatenate the text of a string item and its rich text runs, skipping phonetic hints."""
    text = ""
    for child in item:
        tag = _local_name(child.tag)
        if tag == "t" and child.text:
            text += _unescape(child.text)
        elif tag == "r":
            text += _extract_rich_text(child)
    return text


def _unescape(text: str) -> str:
    """Decode ``_xHHHH_`` escapes as UTF-16 code units. Unpaired surrogates become U+FFFD."""

    def decode_match(match: re.Match) -> str:
        return bytes.fromhex(re.sub("[_x]", "", match[0])).decode(
            "utf-16-be", "replace"
        )

    return _ESCAPED_CHARACTERS.sub(decode_match, text)


def _parse_column_number(address: str) -> int:
    column_no = 0
    for letter in address.rstrip("0123456789"):
        column_no = column_no * 26 + ord(letter) % 32
    return column_no


def _local_name(qualified_name: str) -> str:
    return qualified_name.rpartition("}")[2]
