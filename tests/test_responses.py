"""Responses written as JSON lines or Parquet read back into the same fetch tables and picks."""

import os

import pytest

from jobscope.operators.ingest import pick_responses
from jobscope.sources.responses import read_responses, split_responses, write_responses
from jobscope.sources.tables import read_table
from tests.conftest import data_root


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("fmt", ["json", "parquet"])
def test_round_trip(spark, tmp_path, fmt):
    tables = os.path.join(data_root(), "odd")
    pages, details = read_table(spark, tables, "page_fetches"), read_table(spark, tables, "detail_fetches")
    path = str(tmp_path / f"responses-{fmt}")
    write_responses(pages, details, path, fmt)
    back_pages, back_details = split_responses(read_responses(spark, path, fmt))
    assert _same(back_pages, pages) and _same(back_details, details)
    assert _same(pick_responses(back_pages, back_details), pick_responses(pages, details))
