"""A small ``.xlsx`` writer for tests: sheets of cells, as Excel lays them out.

Cells are given per row as ``{column: value}`` (1-based columns), where a
value is a str, float/int, bool, datetime, or ``("error", "#DIV/0!")``.
Text alternates between shared and inline strings, and timestamps alternate
between a built-in and a custom date format, so both decoding paths run.
"""

from __future__ import annotations

import datetime as _dt
import zipfile
from xml.sax.saxutils import escape, quoteattr

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOC_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"
EPOCH = _dt.datetime(1899, 12, 30)

STYLES = f"""<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<styleSheet xmlns="{MAIN}">
<numFmts count="2"><numFmt numFmtId="164" formatCode="yyyy/m/d\\ h:mm;@"/><numFmt numFmtId="165" formatCode="&quot;day&quot;\\ 0.00"/></numFmts>
<cellXfs count="4"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


def column_letters(n: int) -> str:
    out = ""
    while n:
        n, r = divmod(n - 1, 26)
        out = chr(65 + r) + out
    return out


def write_xlsx(path: str, sheets: list[tuple[str, dict[int, dict[int, object]]]], shared_first: bool = True) -> None:
    """Write ``sheets`` (name, {row number: {column: value}}) to ``path``."""
    shared: list[str] = []
    index: dict[str, int] = {}
    toggle = [shared_first]
    date_style = [1]

    def cell_xml(ref: str, value) -> str:
        if isinstance(value, tuple) and value[0] == "error":
            return f'<c r="{ref}" t="e"><v>{escape(value[1])}</v></c>'
        if isinstance(value, bool):
            return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
        if isinstance(value, _dt.datetime):
            serial = (value - EPOCH) / _dt.timedelta(days=1)
            date_style[0] = 3 - date_style[0]
            return f'<c r="{ref}" s="{date_style[0]}"><v>{serial!r}</v></c>'
        if isinstance(value, (int, float)):
            return f'<c r="{ref}" s="3"><v>{float(value)!r}</v></c>'
        toggle[0] = not toggle[0]
        if toggle[0]:
            return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        if value not in index:
            index[value] = len(shared)
            shared.append(value)
        return f'<c r="{ref}" t="s"><v>{index[value]}</v></c>'

    sheet_parts = []
    for _, rows in sheets:
        body = []
        for r in sorted(rows):
            cells = "".join(cell_xml(f"{column_letters(c)}{r}", v) for c, v in sorted(rows[r].items()))
            body.append(f'<row r="{r}">{cells}</row>')
        sheet_parts.append(f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN}"><sheetData>{"".join(body)}</sheetData></worksheet>')

    book_sheets = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (name, _) in enumerate(sheets)
    )
    rels = "".join(
        f'<Relationship Id="rId{i + 1}" Type="{DOC_REL}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
        for i in range(len(sheets))
    )
    strings = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        zf.writestr("xl/workbook.xml", f'<?xml version="1.0"?><workbook xmlns="{MAIN}" xmlns:r="{DOC_REL}"><sheets>{book_sheets}</sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", f'<?xml version="1.0"?><Relationships xmlns="{PKG_REL}">{rels}</Relationships>')
        zf.writestr("xl/styles.xml", STYLES)
        zf.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst xmlns="{MAIN}">{strings}</sst>')
        for i, part in enumerate(sheet_parts):
            zf.writestr(f"xl/worksheets/sheet{i + 1}.xml", part)
