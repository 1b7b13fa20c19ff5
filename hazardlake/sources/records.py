"""Records inside JSON, XML and HTML payload bodies.

Every extractor is a column expression over the body, so a payload's records
are produced in the task that read it: JSON with ``from_json`` and a declared
schema, XML elements with a regular expression plus ``from_xml``, HTML table
cells with nested regular expressions. Nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.sources.framed import explode_numbered


def json_array(body: Column, path: list[str], item_schema: str) -> Column:
    """The array at ``path`` (e.g. ``["content"]`` or ``["forecast", "forecastday"]``)
    of a JSON body, items typed by ``item_schema``; NULL when the body is
    malformed or has no such array."""
    schema = f"array<{item_schema}>"
    for key in reversed(path):
        schema = f"struct<`{key}`: {schema}>"
    parsed = F.from_json(body, schema)
    for key in path:
        parsed = parsed.getField(key)
    return parsed


def scan_json_records(payloads: DataFrame, path: list[str], item_schema: str,
                 keep: list[str] = ("payload_id", "fetched_at")) -> DataFrame:
    """One row per item of the array at ``path``, with its 1-based position."""
    items = json_array(F.col("body"), path, item_schema)
    return explode_numbered(payloads, list(keep), items, "item", "item_no")


def xml_well_formed(body: Column) -> Column:
    """True when the body parses as one XML document."""
    parsed = F.from_xml(body, F.lit("_corrupt_record string"),
                        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    return body.isNotNull() & parsed.isNotNull() & parsed.getField("_corrupt_record").isNull()


def xml_elements(body: Column, tag: str) -> Column:
    """Text of every ``<tag>`` element at any depth, as an array."""
    return F.regexp_extract_all(body, F.lit(rf"(?s)<{tag}(?:\s[^>]*)?>.*?</{tag}>"), 0)


def scan_xml_records(payloads: DataFrame, tag: str, fields: list[str],
                keep: list[str] = ("payload_id", "fetched_at"), skip_malformed: bool = True) -> DataFrame:
    """One row per ``<tag>`` element with its child texts as string columns.

    A missing child is NULL. Documents that do not parse are skipped whole,
    as an XML parser would refuse them.
    """
    p = payloads.where(xml_well_formed(F.col("body"))) if skip_malformed else payloads
    schema = ", ".join(f"`{f}` string" for f in fields)
    rows = explode_numbered(p, list(keep), xml_elements(F.col("body"), tag), "el", "item_no")
    return rows.select(*keep, "item_no", F.from_xml("el", F.lit(schema)).alias("x")).select(
        *keep, "item_no", *[F.col("x").getField(f).alias(f) for f in fields])


def html_table(body: Column, element_id: str) -> Column:
    """Inner markup of the table with the given id ('' when absent)."""
    return F.regexp_extract(body, rf'(?s)<table[^>]*\bid\s*=\s*["\']{element_id}["\'][^>]*>(.*?)</table>', 1)


def html_section(table: Column, section: str) -> Column:
    return F.regexp_extract(table, rf"(?s)<{section}(?:\s[^>]*)?>(.*?)</{section}>", 1)


def html_rows(markup: Column) -> Column:
    return F.regexp_extract_all(markup, F.lit(r"(?s)<tr(?:\s[^>]*)?>(.*?)</tr>"), 1)


def html_cells(row: Column) -> Column:
    """Cell texts of one table row, trimmed."""
    cells = F.regexp_extract_all(row, F.lit(r"(?s)<t[dh](?:\s[^>]*)?>(.*?)</t[dh]>"), 1)
    return F.transform(cells, lambda c: F.regexp_replace(c, r"^\s+|\s+$", ""))


def html_cell(body: Column, element_id: str, section: str, row: int, col: int) -> Column:
    """Trimmed text of one cell by table id, section, row and column (1-based)."""
    rows = html_rows(html_section(html_table(body, element_id), section))
    return F.try_element_at(html_cells(F.try_element_at(rows, F.lit(row))), F.lit(col))


def html_row_cells(body: Column, element_id: str, section: str, row: int) -> Column:
    rows = html_rows(html_section(html_table(body, element_id), section))
    return html_cells(F.try_element_at(rows, F.lit(row)))


def scan_html_cells(payloads: DataFrame, element_id: str, section: str) -> DataFrame:
    """Trimmed cells of one table section as (payload_id, row, col, text),
    rows and columns numbered from 1."""
    rows = html_rows(html_section(html_table(F.col("body"), element_id), section))
    r = explode_numbered(payloads, ["payload_id"], rows, "tr", "row")
    return explode_numbered(r.withColumn("cells", html_cells(F.col("tr"))), ["payload_id", "row"],
                            F.col("cells"), "text", "col").select("payload_id", "row", "col", "text")
