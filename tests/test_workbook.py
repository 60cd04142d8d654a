"""Reading .xlsx workbooks built by the test with the standard library."""

import zipfile

from pyspark.sql import functions as F
from lakecurate.plans.workbook_job import retail_from_workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def write_xlsx(path, sheets):
    """A minimal workbook; ``sheets`` maps a sheet name to rows of cell XML."""
    shared = ["Invoice", "StockCode", "Customer ID", "InvoiceDate", "Mug"]
    with zipfile.ZipFile(path, "w") as zf:
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
        zf.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets>{entries}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(sheets)))
        zf.writestr("xl/_rels/workbook.xml.rels",
                    f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
                    '</Relationships>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        zf.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
        for i, rows in enumerate(sheets.values()):
            body = "".join(f'<row r="{r + 1}">{cells}</row>' for r, cells in enumerate(rows))
            zf.writestr(f"xl/worksheets/sheet{i + 1}.xml", f"<worksheet {NS}><sheetData>{body}</sheetData></worksheet>")


def test_retail_lines_from_uploads(spark, scratch_dir):
    # Made-up workbooks: one uploaded twice, one cut off.
    text = lambda ref, v: f'<c r="{ref}" t="inlineStr"><is>{v}</is></c>'
    names = ["invoice ", "STOCKCODE", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]
    header = "".join(text(f"{c}1", f"<t>{n}</t>") for c, n in zip("ABCDEFGH", names))
    line = ('<c r="A2"><v>1.7000003E7</v></c><c r="B2"><v>21018</v></c>'
            + text("C2", '<r><t>blue </t></r><r><t>mug</t></r><rPh><t>aid</t></rPh>')
            + '<c r="D2"><v>3.0</v></c><c r="E2"><v>45321.4375</v></c><c r="F2"><v>2.5</v></c><c r="G2"><v>1004</v></c>')
    free = '<c r="A3"><v>9</v></c><c r="D3"><v>0</v></c><c r="F3"><v>1</v></c>'
    write_xlsx(f"{scratch_dir}/a.xlsx", {"Notes": [line], "Year A": [header, line, free], "Year B": [header, line]})
    content = open(f"{scratch_dir}/a.xlsx", "rb").read()
    uploads = spark.createDataFrame(
        [("a", content), ("b", content), ("c", content[: len(content) // 2]), ("d", None)], "path string, content binary")
    run = retail_from_workbooks(spark, uploads, "uploads_test.lines", f"{scratch_dir}/staging")
    rows = [tuple(r) for r in spark.table("uploads_test.lines").withColumn("invoice_date", F.col("invoice_date").cast("string")).collect()]
    assert rows == [("17000003", "21018", "blue mug", 3, "2024-01-30 10:30:00", 2.5, "1004", 7.5, None)]
    assert run.retail.counts == {"raw": 6, "distinct": 2, "clean": 1, "published": 1}
    assert sorted(r[0] for r in run.unreadable.collect()) == ["c", "d"]
    assert sorted(map(tuple, run.sheet_rows.collect())) == [
        ("a", "Year A", 2), ("a", "Year B", 1), ("b", "Year A", 2), ("b", "Year B", 1)]
