"""XML templates and the cell style table for an XLSX package (ECMA-376).

Templates use ``%s`` placeholders, which are filled by Spark's ``format_string``.
"""

from dataclasses import dataclass
from xml.sax.saxutils import quoteattr

MAX_ROWS = 1_048_576
MAX_SHEET_NAME = 31
MAX_COLUMNS = 16_384

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_PROLOG = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'

SHEET_CONTENT_TYPE = f"{_CONTENT_TYPE_PREFIX}.worksheet+xml"
SHEET_PART = "xl/worksheets/sheet%s.xml"
SHEET_START = f'{_PROLOG}<worksheet xmlns="{MAIN_NS}">%s<sheetData>'
SHEET_END = "</sheetData></worksheet>"
NO_GRIDLINES = (
    '<sheetViews><sheetView showGridLines="0" workbookViewId="0"/></sheetViews>'
)

# Maps each part that lists sheets to (part template, per-sheet entry template). The entry
# arguments are the sheet's part number (1), name (2) and tab position (3).
SHEET_LISTS = {
    "[Content_Types].xml": (
        f'{_PROLOG}<Types xmlns="{_PACKAGE_NS}/content-types"><Default Extension="rels" '
        'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/>%s</Types>',
        f'<Override PartName="/xl/worksheets/sheet%1$s.xml" ContentType="{SHEET_CONTENT_TYPE}"/>',
    ),
    "xl/workbook.xml": (
        f'{_PROLOG}<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}">'
        "<bookViews><workbookView/></bookViews><sheets>%s</sheets></workbook>",
        '<sheet name="%2$s" sheetId="%3$s" r:id="rId%1$s"/>',
    ),
    "xl/_rels/workbook.xml.rels": (
        f'{_PROLOG}<Relationships xmlns="{_PACKAGE_NS}/relationships">'
        f'<Relationship Id="styles" Type="{RELATIONSHIPS_NS}/styles" Target="styles.xml"/>'
        "%s</Relationships>",
        f'<Relationship Id="rId%1$s" Type="{RELATIONSHIPS_NS}/worksheet" '
        'Target="worksheets/sheet%1$s.xml"/>',
    ),
}
_ROOT_RELS_XML = (
    f'{_PROLOG}<Relationships xmlns="{_PACKAGE_NS}/relationships">'
    f'<Relationship Id="rId1" Type="{RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>'
    "</Relationships>"
)

BORDER_SIDES = ("left", "right", "top", "bottom")


@dataclass(frozen=True)
class CellStyle:
    """Cell formatting. Colors are ``RRGGBB``, and ``borders`` is a subset of ``BORDER_SIDES``."""

    number_format: str | None = None
    bold: bool = False
    font_color: str = "000000"
    fill: str | None = None
    borders: frozenset[str] = frozenset()
    align: str = "general"
    indent: int = 0


class StyleSheet:
    """Assigns an index to each distinct cell style. Index 0 is the default style."""

    def __init__(self) -> None:
        self._styles = {CellStyle(): 0}

    def index(self, style: CellStyle) -> int:
        """Return the index of a style, registering the style if it is new."""
        return self._styles.setdefault(style, len(self._styles))

    def fixed_parts(self) -> dict[str, str]:
        """Return the package parts shared by all workbooks that use these styles."""
        return {"_rels/.rels": _ROOT_RELS_XML, "xl/styles.xml": self._xml()}

    def _xml(self) -> str:
        formats = {}
        fonts = {}
        borders = {}
        cell_formats = []
        fills = {
            _fill_xml(None): 0,
            '<fill><patternFill patternType="gray125"/></fill>': 1,
        }
        for style in self._styles:
            code = style.number_format
            format_id = formats.setdefault(code, 164 + len(formats)) if code else 0
            font_id = fonts.setdefault(_font_xml(style), len(fonts))
            fill_id = fills.setdefault(_fill_xml(style.fill), len(fills))
            border_id = borders.setdefault(_border_xml(style.borders), len(borders))
            cell_formats.append(
                f'<xf numFmtId="{format_id}" fontId="{font_id}" fillId="{fill_id}" '
                f'borderId="{border_id}" xfId="0" applyNumberFormat="1" applyFont="1" '
                'applyFill="1" applyBorder="1" applyAlignment="1">'
                f'<alignment horizontal="{style.align}" indent="{style.indent}"/></xf>'
            )
        sections = {
            "numFmts": [
                f'<numFmt numFmtId="{num_fmt_id}" formatCode={quoteattr(code)}/>'
                for code, num_fmt_id in formats.items()
            ],
            "fonts": fonts,
            "fills": fills,
            "borders": borders,
            "cellStyleXfs": ['<xf numFmtId="0" fontId="0" fillId="0" borderId="0"/>'],
            "cellXfs": cell_formats,
            "cellStyles": ['<cellStyle name="Normal" xfId="0" builtinId="0"/>'],
        }
        body = "".join(
            f'<{name} count="{len(items)}">{"".join(items)}</{name}>'
            for name, items in sections.items()
            if items
        )
        return f'{_PROLOG}<styleSheet xmlns="{MAIN_NS}">{body}</styleSheet>'


def _font_xml(style: CellStyle) -> str:
    bold = "<b/>" if style.bold else ""
    color = f'<color rgb="FF{style.font_color}"/>'
    return f'<font>{bold}<sz val="11"/>{color}<name val="Calibri"/></font>'


def _fill_xml(color: str | None) -> str:
    if color is None:
        return '<fill><patternFill patternType="none"/></fill>'
    foreground = f'<fgColor rgb="FF{color.upper()}"/>'
    return f'<fill><patternFill patternType="solid">{foreground}</patternFill></fill>'


def _border_xml(sides: frozenset[str]) -> str:
    elements = (
        (
            f'<{side} style="thin"><color rgb="FF000000"/></{side}>'
            if side in sides
            else f"<{side}/>"
        )
        for side in BORDER_SIDES
    )
    return f"<border>{''.join(elements)}<diagonal/></border>"
