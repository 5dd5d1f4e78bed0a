"""Parser that extracts one sheet's cell text from an .xlsx file, which Spark cannot unzip natively."""

import functools
import io
import posixpath
import zipfile
import zlib
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Raised by the zip and XML readers when a file is truncated, encrypted, malformed or missing a part.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    SyntaxError,
    LookupError,
    ValueError,
    EOFError,
    OSError,
    RuntimeError,
)

# Sentinel prepended to an error cell's code. This character is illegal in XML, so it cannot collide with cell text.
ERROR_CELL_PREFIX = "\x01"


class Sheet(NamedTuple):
    """A parsed sheet: the requested headers it contains and their rows, or the read error in `problem`."""

    problem: str | None = None
    counts_days_from_1904: bool = False
    header: tuple[str, ...] = ()
    rows: tuple[list[str | None], ...] = ()


def read_sheet(
    content: bytes,
    sheet_names: Sequence[str],
    selected_headers: Collection[str] | None = None,
) -> Sheet:
    """Read the first of `sheet_names` that exists, by default including every column that has a header.

    Corruption anywhere in the sheet discards all of its rows. The format caps a sheet at about a million rows.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return _read_sheet(archive, sheet_names, selected_headers)
    except _CORRUPT_FILE_ERRORS:
        return Sheet("unreadable")


def _read_sheet(
    archive: zipfile.ZipFile,
    sheet_names: Sequence[str],
    selected_headers: Collection[str] | None,
) -> Sheet:
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    ns = workbook.tag.removesuffix("workbook")
    sheets = list(workbook.iter(f"{ns}sheet"))
    sheet = next(
        (
            sheet
            for name in sheet_names
            for sheet in sheets
            if sheet.get("name") == name
        ),
        None,
    )
    if sheet is None:
        return Sheet("missing_sheet")

    parts, shared_strings = {}, []
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        part = parts[rel.get("Id")] = posixpath.normpath(
            posixpath.join("xl", rel.attrib["Target"])
        ).lstrip("/")
        if rel.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _extract_text(item, ns)
                for item in _iter_elements(archive, part, f"{ns}si")
            ]

    rel_id = {name.rpartition("}")[2]: value for name, value in sheet.items()}["id"]
    rows = filter(
        None,
        (
            _parse_row_cells(row, shared_strings, ns)
            for row in _iter_elements(archive, parts[rel_id], f"{ns}row")
        ),
    )
    header = {
        column: text
        for column, text in next(rows, {}).items()
        if text and not text.startswith(ERROR_CELL_PREFIX)
    }
    if selected_headers is not None:
        header = {
            column: text for column, text in header.items() if text in selected_headers
        }
    uses_1904_epoch = any(
        props.get("date1904") in ("1", "true")
        for props in workbook.iter(f"{ns}workbookPr")
    )
    return Sheet(
        None,
        uses_1904_epoch,
        tuple(header.values()),
        tuple(list(map(row.get, header)) for row in rows),
    )


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag == tag:
                yield element
                element.clear()


def _parse_row_cells(
    row: Element, shared_strings: list[str], ns: str
) -> dict[int, str]:
    """Return the row's populated cells, keyed by column number."""
    cells, column = {}, 0
    for cell in row:
        column_letters = cell.get("r", "").rstrip("0123456789")
        column = (
            functools.reduce(
                lambda acc, letter: acc * 26 + ord(letter) - 64, column_letters, 0
            )
            or column + 1
        )
        cell_type = cell.get("t")
        raw_value = cell.findtext(f"{ns}v")
        if (
            cell_type == "inlineStr"
            and (inline_string := cell.find(f"{ns}is")) is not None
        ):
            cells[column] = _extract_text(inline_string, ns)
        elif raw_value:
            cells[column] = _decode_cell_value(cell_type, raw_value, shared_strings)
    return cells


def _decode_cell_value(
    cell_type: str | None, raw_value: str, shared_strings: list[str]
) -> str:
    match cell_type:
        case "s":
            return shared_strings[int(raw_value)]
        case "e":
            return ERROR_CELL_PREFIX + raw_value
        case "b":
            return "TRUE" if raw_value == "1" else "FALSE"
        case "d":
            return raw_value.partition("T")[0]
        case _:
            return raw_value


def _extract_text(item: Element, ns: str) -> str:
    """Return a string item's plain text or concatenated rich text runs, ignoring phonetic hints."""
    return "".join(
        run.findtext(f"{ns}t", "") for run in (item, *item.findall(f"{ns}r"))
    )
