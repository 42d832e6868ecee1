"""Folders of text files and HTML tables, read as rows."""

from __future__ import annotations

import html
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_labelled_folder(spark: SparkSession, path: str, suffix: str = ".txt") -> DataFrame:
    """One row per file: ``label`` is its folder's name, ``name`` the file name without suffix."""
    raw = (spark.read.option("wholetext", True).option("recursiveFileLookup", True)
           .option("pathGlobFilter", f"*{suffix}").text(path)
           .select(F.col("value").alias("text"), F.col("_metadata.file_path").alias("_p")))
    parts = F.split(F.col("_p"), "/")
    stem = F.expr(f"substring(element_at(split(_p, '/'), -1), 1, length(element_at(split(_p, '/'), -1)) - {len(suffix)})")
    return raw.select(F.element_at(parts, -2).alias("label"), stem.alias("name"), "text")


class _Cells(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.cells: list[tuple[int, int, int, str]] = []
        self.table = -1
        self.depth = 0
        self.row = -1
        self.col = -1
        self.text: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.depth += 1
            if self.depth == 1:
                self.table += 1
                self.row = -1
        elif self.depth == 1 and tag == "tr":
            self.row += 1
            self.col = -1
        elif self.depth == 1 and tag in ("td", "th"):
            self._close_cell()
            self.col += 1
            self.text = []

    def handle_endtag(self, tag):
        if self.depth == 1 and tag in ("td", "th", "tr"):
            self._close_cell()
        if tag == "table" and self.depth:
            self._close_cell()
            self.depth -= 1

    def handle_data(self, data):
        if self.text is not None:
            self.text.append(data)

    def _close_cell(self):
        if self.text is not None:
            self.cells.append((self.table, self.row, self.col, "".join(self.text).strip()))
            self.text = None


def _parse_pages(batches):
    for pdf in batches:
        rows = []
        for page_id, doc in zip(pdf["page_id"], pdf["html"]):
            if doc is None:
                continue
            p = _Cells()
            p.feed(doc)
            p.close()
            p._close_cell()
            rows += [(page_id, t, r, c, txt) for t, r, c, txt in p.cells]
        yield pd.DataFrame(rows, columns=["page_id", "table_no", "row_no", "col_no", "text"])


def html_table_cells(pages: DataFrame) -> DataFrame:
    """One row per cell of each top-level ``<table>`` in the ``html`` column, entities decoded.

    Each page is parsed by the task that holds it.
    """
    return pages.select("page_id", "html").mapInPandas(
        _parse_pages, "page_id long, table_no int, row_no int, col_no int, text string")


def escape_cell(text: str | None) -> str:
    return "" if text is None else html.escape(text)
