"""A minimal .xlsx writer and a reference reader independent of the library's implementation."""

import html
import io
import random
import re
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from string import ascii_uppercase

from tallyport.schemas import EXPORT_COLUMNS, LEGACY_EXPORT_COLUMNS

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_COLUMN_LETTERS = [
    first + second for first in ("", *ascii_uppercase) for second in ascii_uppercase
]


def build_workbook(
    sheets: Mapping[str, Sequence[Sequence] | str], shared_strings: Iterable[str] = ()
) -> bytes:
    """Build a workbook from row lists or raw XML, numbering sheet parts in reverse tab order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        sheets_xml, rels_xml = (
            "",
            f'<Relationship Id="s" Type="{_RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="/xl/texts.xml"/>',
        )
        for position, (name, rows) in enumerate(sheets.items()):
            sheet_id = len(sheets) - position
            part = f"worksheets/sheet{sheet_id}.xml"
            sheets_xml += f'<sheet name="{html.escape(name)}" sheetId="{sheet_id}" r:id="r{sheet_id}"/>'
            rels_xml += f'<Relationship Id="r{sheet_id}" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="{part}"/>'
            sheet_data = (
                rows
                if isinstance(rows, str)
                else "".join(map(_row_xml, range(1, len(rows) + 1), rows))
            )
            archive.writestr(
                f"xl/{part}",
                f"<worksheet {_MAIN_XMLNS}><sheetData>{sheet_data}</sheetData></worksheet>",
            )
        workbook_xml = f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr(
            "xl/texts.xml",
            f"<sst {_MAIN_XMLNS}>{''.join(f'<si>{s}</si>' for s in shared_strings)}</sst>",
        )
    return buffer.getvalue()


def _row_xml(row_no: int, values: Sequence) -> str:
    cells = ""
    for letters, value in zip(_COLUMN_LETTERS, values):
        if isinstance(value, str):
            cells += f'<c r="{letters}{row_no}" t="inlineStr"><is><t>{html.escape(value)}</t></is></c>'
        elif value is not None:
            cells += f'<c r="{letters}{row_no}"><v>{value}</v></c>'
    return f'<row r="{row_no}">{cells}</row>'


def make_corrupted_copies(content: bytes, count: int) -> dict[str, bytes]:
    """Return workbook copies with a corrupted first ZIP member, cycling through compression methods."""
    rng, copies = random.Random(3), {}
    for index in range(count):
        compression = (zipfile.ZIP_LZMA, zipfile.ZIP_BZIP2, zipfile.ZIP_DEFLATED)[
            index % 3
        ]
        buffer = io.BytesIO()
        source = zipfile.ZipFile(io.BytesIO(content))
        with source, zipfile.ZipFile(buffer, "w", compression) as target:
            for name in source.namelist():
                target.writestr(name, source.read(name))
            first_member = target.infolist()[0]
        buffer.seek(
            len(first_member.FileHeader())
            + rng.randrange(first_member.compress_size // 2)
        )
        buffer.write(rng.randbytes(16))
        copies[f"damaged-{index}.xlsx"] = buffer.getvalue()
    return copies


def make_workbook_file(name: str, content: bytes, day: int = 1) -> dict:
    return {
        "file_name": name,
        "modified_at": datetime(2021, 8, day),
        "content": content,
    }


def make_export_file(
    name: str, lines: Iterable[dict], day: int = 1, columns=EXPORT_COLUMNS
) -> dict:
    rows = [
        ["Banner"],
        list(columns),
        *([line.get(column) for column in columns] for line in lines),
    ]
    return make_workbook_file(name, build_workbook({"Sheet1": rows}), day)


def reference_parse_sheets(
    content: bytes,
) -> dict[str, dict[int, dict[int, tuple[str, bool]]]]:
    """Map sheet, row and column to (value, is_numeric). Only supports simple workbooks like the samples."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml: str) -> str:
        return html.unescape(re.sub("<[^>]*>", "", xml))

    shared_strings = [
        extract_text(item)
        for item in re.findall(
            "(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
        )
    ]
    targets = dict(
        re.findall(
            'Id="(.*?)".*?Target="(?:/xl/)?(.*?)"', parts["xl/_rels/workbook.xml.rels"]
        )
    )
    sheets = {}
    for name, rel_id in re.findall(
        '<sheet name="(.*?)".*?r:id="(.*?)"', parts["xl/workbook.xml"]
    ):
        rows = sheets[extract_text(name)] = {}
        cells = re.findall(
            r'(?s)<c r="(\D+)(\d+)"([^>]*)>(.*?)</c>', parts[f"xl/{targets[rel_id]}"]
        )
        for letters, row_no, attributes, body in cells:
            if value := (
                shared_strings[int(extract_text(body))]
                if 't="s"' in attributes
                else extract_text(body)
            ):
                rows.setdefault(int(row_no), {})[_COLUMN_LETTERS.index(letters) + 1] = (
                    value,
                    "t=" not in attributes,
                )
    return sheets


def reference_export_lines(file: dict) -> list[dict]:
    """Parse the raw lines from one sample export file."""
    rows = reference_parse_sheets(file["content"]).get("Sheet1", {})
    columns = {47: EXPORT_COLUMNS, 45: LEGACY_EXPORT_COLUMNS}.get(
        max(rows.get(2, [0])), ()
    )
    lines = []
    for row_no, cells in sorted(rows.items()):
        cells_by_column = {
            column: cells[col_no]
            for col_no, column in enumerate(columns, 1)
            if col_no in cells
        }
        line = dict.fromkeys(EXPORT_COLUMNS) | {
            column: value for column, (value, _) in cells_by_column.items()
        }
        if cells_by_column.get("entry_date", ("", False))[1]:
            line["entry_date"] = (
                f"{date(1899, 12, 30) + timedelta(int(float(line['entry_date']))):%d.%m.%Y}"
            )
        if cells_by_column and row_no > 2:
            lines.append({"file_name": file["file_name"], "row_no": row_no} | line)
    return lines
