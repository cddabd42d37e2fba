"""Validate each plan against its SQL statement, a row-by-row reference model or its invariants."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import duckdb
import pytest

from boxledger.plans.directory import get_all_plans
from boxledger.plans.statements import load_all_statements
from tests.support import properties
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import COLUMN_TYPES, as_if_large, write_data_folder

PLANS = get_all_plans()
STATEMENTS = load_all_statements()

# Plans whose output has a defined sort order.
ORDERED_PLANS = {
    *(
        "split_counts",
        "top_breeds_by_images",
        "top_breeds_by_box_area",
        "split_imbalance",
        "image_listing",
    ),
    *(
        "split_summary",
        "breed_summary_top",
        "preview_breeds",
        "preview_images",
        "preview_splits",
        "preview_boxes",
    ),
}


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir",
            metafunc.config.getoption("--data").split(","),
            indirect=True,
            scope="module",
        )


@pytest.fixture(scope="module")
def data_dir(request, tmp_path_factory) -> str:
    if request.param == "empty":
        return write_data_folder(tmp_path_factory.mktemp("empty"))
    if request.param.startswith("awkward"):
        seed = int(request.param.removeprefix("awkward") or 0)
        return write_data_folder(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed)
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected plan. Plans run concurrently because a single plan uses few cores on small data."""
    selected_plans = {
        item.callspec.params.get("plan")
        for item in request.session.items
        if hasattr(item, "callspec")
    }

    def run_plan(name: str):
        return PLANS[name](spark, data_dir).toArrow()

    with as_if_large(spark) if "awkward" in data_dir else nullcontext():
        pool = ThreadPoolExecutor(max_workers=6)
        yield {
            name: pool.submit(run_plan, name)
            for name in PLANS
            if name in selected_plans
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def database(data_dir):
    with duckdb.connect() as connection:
        for table_name in COLUMN_TYPES:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        yield connection


def test_every_sql_statement_has_a_plan():
    assert set(STATEMENTS) <= set(PLANS)
