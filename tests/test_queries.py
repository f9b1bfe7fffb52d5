"""Tests that each built-in query returns the same rows as its reference SQL, if it has any."""

from __future__ import annotations

import importlib.util
import math
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from blotter import settings
from blotter.cli import QUERIES
from blotter.sources.tables import messages_path
from tests.comparing import assert_matches_sql
from tests.odd_tables import write_edge_case_tables

SAMPLE = "sample tables"
ODD = "edge cases with split groups"
NUM_MICRO_BATCHES = 4

REFERENCE_SQL = {
    name: getattr(
        importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
    )
    for name, query in QUERIES.items()
    if importlib.util.find_spec(f"{query.__module__}_sql")
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_tables, tmp_path_factory):
    """Run the selected comparisons concurrently, since no single one saturates the CPU cores."""
    edge_case_dir = write_edge_case_tables(tmp_path_factory.mktemp("odd"))
    slice_bytes = math.ceil(
        os.path.getsize(messages_path(edge_case_dir)) / NUM_MICRO_BATCHES
    )

    # Prefer the sample variant with nulls and duplicate keys, if present, as it is a stricter test.
    dirty_dir = os.path.join(os.path.dirname(sample_tables(0.001)), "odd")
    sample_dir = dirty_dir if os.path.isdir(dirty_dir) else sample_tables(0.001)

    def compare(name: str, tables: str) -> None:
        session, data_dir = spark.newSession(), sample_dir
        if tables == ODD:
            data_dir = edge_case_dir
            session.conf.set(settings.ROWS_PER_TASK, 40)
            session.conf.set(settings.REPLAY_SLICE_BYTES, slice_bytes)
        assert_matches_sql(
            QUERIES[name](session, data_dir), REFERENCE_SQL[name], data_dir
        )

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        test.name: pool.submit(compare, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", [SAMPLE, ODD])
@pytest.mark.parametrize("name", [name for name, sql in REFERENCE_SQL.items() if sql])
def test_query_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node.name].result()
