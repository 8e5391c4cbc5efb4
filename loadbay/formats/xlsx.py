"""Read XLSX cells as text and append sheets to existing workbooks."""

import posixpath
import re
import zipfile
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import count, islice
from typing import BinaryIO
from xml.dom import minidom
from xml.etree import ElementTree
from xml.parsers.expat import ExpatError

from loadbay.formats import xlsx_parts
from loadbay.formats.zips import DAMAGE_ERRORS

# Exceptions raised when reading a corrupt or invalid workbook.
WORKBOOK_ERRORS = (*DAMAGE_ERRORS, ElementTree.ParseError, ExpatError, LookupError)

_CHUNK_BYTES = 2**18
_ROWS_START = re.compile(rb"<(?P<prefix>(?:\w+:)?)sheetData>")
_NUMBERED_ROWS = re.compile(rb"sheetData>\s*<(?:\w+:)?row\b[^>]*\sr=")
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


class Workbook:
    """An open workbook. Sheets are zero-indexed in tab order and parsed lazily."""

    def __init__(self, stream: BinaryIO) -> None:
        self._package = zipfile.ZipFile(stream)
        self._main_part = dict(self._relations("").values())["officeDocument"]
        self._targets = self._relations(self._main_part)
        self._tabs = self._root(self._main_part).findall("{*}sheets/{*}sheet")
        self.sheet_names = [sheet.attrib["name"] for sheet in self._tabs]

    def sheet_size(self, sheet_index: int) -> int:
        """Return the uncompressed size of a sheet's XML in bytes."""
        return self._package.getinfo(self._sheet_part(sheet_index)).file_size

    def rows(
        self, sheet_index: int, split_index: int = 0, num_splits: int = 1
    ) -> Iterator[tuple[int, list[str]]]:
        """Yield ``(row number, cells)`` for each non-empty row, omitting trailing empty cells.

        To read a large sheet in parallel, each task can read one of ``num_splits`` disjoint splits.
        """
        with self._package.open(self._sheet_part(sheet_index)) as stream:
            row_no = 0
            for document in _select_chunks(stream, split_index, num_splits):
                sheet, namespace = _parse(document)
                for row in sheet.iter(namespace + "row"):
                    row_no = int(row.get("r", row_no + 1))
                    if not 0 < row_no <= xlsx_parts.MAX_ROWS:
                        raise ValueError(f"row {row_no} is outside the sheet")
                    if cells := self._cells(row, namespace):
                        yield row_no, cells

    def check(self) -> None:
        """Read all sheets, raising one of ``WORKBOOK_ERRORS`` if any is corrupt."""
        for sheet_index in range(len(self.sheet_names)):
            deque(self.rows(sheet_index), maxlen=0)

    def save_with_sheet(
        self, stream: BinaryIO, name: str, sheet_xml: Iterable[bytes]
    ) -> None:
        """Write a copy with a new sheet. A duplicate name gets the first unused numeric suffix."""
        used_names = {existing.casefold() for existing in self.sheet_names}
        name = _first_unused_name(
            (_add_sheet_suffix(name, str(n or "")) for n in count()), used_names
        )
        rel_id = _first_unused_name(
            (f"rId{n}" for n in count(1)), set(map(str.casefold, self._targets))
        )
        parts = dict.fromkeys(self._package.namelist())
        base_dir = posixpath.dirname(self._main_part)
        part = _first_unused_name(
            (posixpath.join(base_dir, f"worksheets/sheet{n}.xml") for n in count(1)),
            set(map(str.casefold, parts)),
        )
        sheet_id = 1 + max(
            (int(sheet.get("sheetId", 0)) for sheet in self._tabs), default=0
        )
        sheet_attributes = {
            "name": name,
            "sheetId": str(sheet_id),
            "xmlns:r": xlsx_parts.RELATIONSHIPS_NS,
            "r:id": rel_id,
        }
        relationship = {
            "Id": rel_id,
            "Type": f"{xlsx_parts.RELATIONSHIPS_NS}/worksheet",
            "Target": part.removeprefix(f"{base_dir}/"),
        }
        content_type = {
            "PartName": f"/{part}",
            "ContentType": xlsx_parts.SHEET_CONTENT_TYPE,
        }
        new_elements = {
            self._main_part: ("sheets", "sheet", sheet_attributes),
            _rels_path(self._main_part): (
                "Relationships",
                "Relationship",
                relationship,
            ),
            "[Content_Types].xml": ("Types", "Override", content_type),
        }
        with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED) as output_zip:
            for existing in parts:
                xml = self._package.read(existing)
                if existing in new_elements:
                    xml = _append_element(xml, *new_elements[existing])
                output_zip.writestr(existing, xml)
            with output_zip.open(part, "w") as sheet_stream:
                sheet_stream.writelines(sheet_xml)

    def _sheet_part(self, sheet_index: int) -> str:
        attributes = self._tabs[sheet_index].attrib.items()
        rel_id = {name.rpartition("}")[2]: value for name, value in attributes}["id"]
        return self._targets[rel_id][1]

    def _cells(self, row: ElementTree.Element, namespace: str) -> list[str]:
        values, column_no = {}, 0
        for cell in row.findall(namespace + "c"):
            address, cell_type = cell.get("r"), cell.get("t")
            column_no = _column_number(address) if address else column_no + 1
            text = cell.findtext(namespace + "v")
            if text and cell_type == "s":
                text = self._shared_strings[int(text)]
            elif (inline := cell.find(namespace + "is")) is not None:
                text = _extract_rich_text(inline, namespace)
            if text:
                values[column_no] = text
        return [values.get(n, "") for n in range(1, max(values, default=0) + 1)]

    @cached_property
    def _shared_strings(self) -> list[str]:
        root, namespace = _parse(
            self._package.read(dict(self._targets.values())["sharedStrings"])
        )
        return [
            _extract_rich_text(item, namespace)
            for item in root.findall(namespace + "si")
        ]

    def _relations(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each of a part's relationship IDs to its type and target part."""
        base_dir = "/" + posixpath.dirname(part)
        return {
            rel.attrib["Id"]: (
                rel.attrib["Type"].rpartition("/")[2],
                posixpath.normpath(
                    posixpath.join(base_dir, rel.attrib["Target"])
                ).lstrip("/"),
            )
            for rel in self._root(_rels_path(part))
        }

    def _root(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._package.read(part))


def _parse(document: bytes) -> tuple[ElementTree.Element, str]:
    """Return the root element and its namespace as a ``{uri}`` tag prefix."""
    root = ElementTree.fromstring(document)
    return root, root.tag[: root.tag.find("}") + 1]


def _select_chunks(
    sheet: BinaryIO, split_index: int, num_splits: int
) -> Iterable[bytes]:
    """Return the chunks assigned to a split in round-robin order.

    Unnumbered rows must be counted sequentially, so in that case the first split reads them all.
    """
    if num_splits > 1:
        has_row_numbers = _NUMBERED_ROWS.search(sheet.read(_CHUNK_BYTES))
        sheet.seek(0)
        if not has_row_numbers:
            return () if split_index else _iter_sheet_chunks(sheet)
    return islice(_iter_sheet_chunks(sheet), split_index, None, num_splits)


def _iter_sheet_chunks(sheet: BinaryIO) -> Iterator[bytes]:
    """Split a sheet's XML at row boundaries into documents of bounded size."""
    buffer = sheet.read(_CHUNK_BYTES)
    open_tag = _ROWS_START.search(buffer)
    if open_tag is None or len(buffer) < _CHUNK_BYTES:
        yield buffer + sheet.read()
        return
    header = buffer[: open_tag.end()]
    buffer = buffer[open_tag.end() :]
    prefix = open_tag["prefix"]
    while block := sheet.read(_CHUNK_BYTES):
        rows, row_end, buffer = (buffer + block).rpartition(b"</%brow>" % prefix)
        yield header + rows + row_end + b"</%bsheetData></%bworksheet>" % (
            prefix,
            prefix,
        )
    yield header + buffer


def _extract_rich_text(item: ElementTree.Element, namespace: str) -> str:
    """Concatenate plain text and rich text runs, excluding phonetic hints."""
    runs = [item, *item.findall(namespace + "r")]
    text = "".join([run.findtext(namespace + "t", "") for run in runs])
    if "_x" not in text:
        return text
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 < number <= xlsx_parts.MAX_COLUMNS:
        raise ValueError(f"cell {address} is outside the sheet")
    return number


def _rels_path(part: str) -> str:
    base_dir, name = posixpath.split(part)
    return posixpath.join(base_dir, "_rels", f"{name}.rels")


def _add_sheet_suffix(name: str, suffix: str) -> str:
    return name[: xlsx_parts.MAX_SHEET_NAME - len(suffix)] + suffix


def _first_unused_name(candidates: Iterator[str], used_names: set[str]) -> str:
    return next(
        candidate for candidate in candidates if candidate.casefold() not in used_names
    )


def _append_element(
    xml: bytes, parent_name: str, name: str, attributes: dict[str, str]
) -> bytes:
    """Append an element. Uses minidom to preserve unused namespace prefixes that Excel requires."""
    document = minidom.parseString(xml)
    parent = document.getElementsByTagNameNS("*", parent_name)[0]
    element = document.createElement(
        f"{parent.prefix}:{name}" if parent.prefix else name
    )
    for attribute, value in attributes.items():
        element.setAttribute(attribute, value)
    parent.appendChild(element)
    return document.toxml("UTF-8")
