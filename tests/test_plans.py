"""Every plan with an exact result matches its reference SQL query in DuckDB."""

import importlib
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from millrace.plans.cli import discover_plans
from tests.support import assert_matches_sql

PLANS = discover_plans()

# These are approximate, model-based or partly unspecified. Other modules test their guarantees.
PLANS_WITHOUT_SQL = {
    "approx_active_users",
    "approx_activity_quantiles",
    "approx_heavy_users",
    "countries_inbox_intake",
    "country_activity_forecast",
    "events_stream_watermark_dedup",
    "purchase_propensity",
    "purchase_reach_probability",
    "stream_approx_active_users",
    "user_behaviour_segments",
    "user_churn_risk",
    "user_drop_preview",
}


def statement(name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{PLANS[name].__module__}_sql"), name.upper(), None
    )


@pytest.fixture(scope="module")
def results(request, spark, export_dir):
    """Return a future per selected plan, run concurrently since one small plan leaves cores idle."""
    test_cases = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    plan_names = sorted({case.callspec.params["name"] for case in test_cases})

    def run_plan(name: str):
        return PLANS[name](spark, export_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_plan, name) for name in plan_names}


@pytest.mark.parametrize("name", sorted(PLANS.keys() - PLANS_WITHOUT_SQL))
def test_plan_matches_reference_sql(name, results, export_dir):
    assert_matches_sql(results[name].result(), export_dir, statement(name))


def test_only_inexact_plans_lack_reference_sql():
    assert {name for name in PLANS if statement(name) is None} == PLANS_WITHOUT_SQL


def test_every_plan_is_documented():
    docs = (Path(__file__).parents[1] / "docs/plans.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", docs, re.MULTILINE)) == sorted(PLANS)
