"""Minimal ``.xlsx`` writer for tests (no spreadsheet library is needed).

Cells are given per row as ``{column letter: value}``: ``str`` values become
shared strings (or inline strings when ``inline``), numbers become number
cells, and ``("f", text)`` a formula with a cached string result.
"""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _sheet_xml(rows: dict[int, dict[str, object]], strings: list[str], inline: bool, omit_refs: bool) -> str:
    out = [f'<worksheet xmlns="{NS}"><sheetData>']
    for r in sorted(rows):
        out.append(f'<row r="{r}">' if not omit_refs else "<row>")
        for col, value in sorted(rows[r].items()):
            ref = "" if omit_refs else f' r="{col}{r}"'
            if value is None:
                out.append(f"<c{ref}/>")
            elif isinstance(value, tuple):
                out.append(f'<c{ref} t="str"><f>X</f><v>{escape(value[1])}</v></c>')
            elif isinstance(value, str):
                if inline:
                    out.append(f'<c{ref} t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>')
                else:
                    strings.append(value)
                    out.append(f'<c{ref} t="s"><v>{len(strings) - 1}</v></c>')
            else:
                out.append(f"<c{ref}><v>{value!r}</v></c>")
        out.append("</row>")
    out.append("</sheetData></worksheet>")
    return "".join(out)


def make_workbook(sheets: list[dict[int, dict[str, object]]], inline: bool = False, omit_refs: bool = False) -> bytes:
    """Bytes of a workbook with the given sheets (the first is read)."""
    strings: list[str] = []
    sheet_parts = [_sheet_xml(rows, strings, inline, omit_refs) for rows in sheets]
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("_rels/.rels", (
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{REL}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
        ))
        sheet_entries = "".join(
            f'<sheet name="S{i + 1}" sheetId="{i + 1}" r:id="rId{i + 10}"/>' for i in range(len(sheets))
        )
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{NS}" xmlns:r="{REL}"><sheets>{sheet_entries}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i + 10}" Type="{REL}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(sheets))
        )
        rels += f'<Relationship Id="rId2" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/>'
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for i, part in enumerate(sheet_parts):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", part)
        sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{NS}">{sst}</sst>')
    return buf.getvalue()
