"""Simple, unoptimized reference file parsers that share no code with the library."""

import io
import re
import zipfile
import zlib
from xml.dom import minidom

ACCOUNT_COLUMNS = [
    "AccountNumber",
    "Billingcycle",
    "FirstName",
    "LastName",
    "Address",
    "Balance",
]


class MalformedFileError(Exception):
    pass


def split_records(text, delimiter=","):
    """Parse delimited text into records, one character at a time."""
    records = []
    fields = []
    field = ""
    state = "line start"
    pos = 0
    while pos < len(text):
        char, pos = text[pos], pos + 1
        if state == "quoted":
            if char != '"':
                field += char
            elif text.startswith('"', pos):
                field, pos = field + '"', pos + 1
            else:
                state = "plain"
        elif char == "\r" and text.startswith("\n", pos):
            continue
        elif char == "\n":
            if state != "line start":
                records.append([*fields, field])
            fields, field, state = [], "", "line start"
        elif char == delimiter:
            fields = [*fields, field]
            field = ""
            state = "cell start"
        elif char == '"' and state != "plain":
            state = "quoted"
        else:
            field, state = field + char, "plain"
    if state == "quoted":
        raise MalformedFileError
    return records if state == "line start" else [*records, [*fields, field]]


def strip_banner_and_trailer(text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)[2:]
    while lines and lines[-1] in ("\n", "\r\n"):
        lines.pop()
    return "".join(lines[:-1])


def read_zip(content):
    """Return (path, bytes) for each file in the archive, or None if the archive is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        return [
            (e.filename, archive.read(e)) for e in archive.infolist() if not e.is_dir()
        ]
    except (zipfile.BadZipFile, zlib.error):
        return None


def read_workbook(content):
    """Return non-empty cells as {sheet name: {(row, column): text}}, or None if unreadable."""
    parts = dict(read_zip(content) or ())
    if not parts:
        return None

    def find_elements(part, tag):
        return minidom.parseString(parts[part]).getElementsByTagName(tag)

    def get_text(element, tag):
        nodes = element.getElementsByTagName(tag)
        return "".join(child.data for node in nodes for child in node.childNodes)

    targets, shared_strings, sheets = {}, [], {}
    for relationship in find_elements("xl/_rels/workbook.xml.rels", "Relationship"):
        part = "xl/" + relationship.getAttribute("Target").removeprefix("/xl/")
        targets[relationship.getAttribute("Id")] = part
        if relationship.getAttribute("Type").endswith("sharedStrings"):
            shared_strings = [get_text(item, "t") for item in find_elements(part, "si")]
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        cells = sheets[sheet.getAttribute("name")] = {}
        for cell in find_elements(targets[sheet.getAttribute("r:id")], "c"):
            letters, row = re.fullmatch(r"(\D+)(\d+)", cell.getAttribute("r")).groups()
            column = sum((ord(c) - 64) * 26**n for n, c in enumerate(reversed(letters)))
            raw_value = get_text(cell, "v") or get_text(cell, "t")
            if text := (
                shared_strings[int(raw_value)]
                if cell.getAttribute("t") == "s"
                else raw_value
            ):
                cells[int(row), column] = text
    return sheets


def group_cells_by_row(cells):
    """Map each non-empty row's number to its values, through the last non-empty cell."""
    widths = {row: column for row, column in sorted(cells)}
    return {
        r: [cells.get((r, c + 1), "") for c in range(width)]
        for r, width in widths.items()
    }


def read_account_file(layout, content):
    """Return the header and a list of record dicts, or None if the file is malformed."""
    try:
        rows = _rows(layout, content.removeprefix(b"\xef\xbb\xbf"))
    except (MalformedFileError, UnicodeDecodeError):
        return None
    if (
        not rows
        or len(set(rows[0])) < len(rows[0])
        or max(map(len, rows)) > len(rows[0])
    ):
        return None
    header, *records = rows
    return header, [
        dict(zip(header, fields + [""] * len(header))) for fields in records
    ]


def _rows(layout, content):
    if layout == "comma":
        return split_records(content.decode())
    if layout == "pipe":
        return split_records(strip_banner_and_trailer(content.decode("latin-1")), "|")
    if layout == "workbook":
        sheets = read_workbook(content)
        return sheets and list(group_cells_by_row(next(iter(sheets.values()))).values())
    lines = [line for line in re.split(r"\r?\n", content.decode()) if line]
    if layout == "tab":
        return [ACCOUNT_COLUMNS, *(line.split("\t") for line in lines)]
    if layout == "fixed" and lines:
        spans = [(0, 16), (16, 29), (29, 43), (43, 67), (67, 115), (115, 129)]
        return [
            ACCOUNT_COLUMNS,
            *(
                [line[start:end].strip(" ") for start, end in spans]
                for line in lines[1:]
            ),
        ]
    raise MalformedFileError
