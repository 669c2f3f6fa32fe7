"""Compare every job that can be expressed in SQL with its reference query on four datasets."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from debitwatch.operators import card_history
from debitwatch.plans.catalog import JOBS
from tests.compare import assert_same_table, run_sql
from tests.hostile import generate_adversarial_tables
from tests.tables import deliver

JOBS_TESTED_ELSEWHERE = {
    "files_to_fraud_report",
    "late_office_replay",
    "read_terminal_workbooks",
    "read_blacklist_workbooks",
    "approx_active_cards",
    "approx_amount_quantiles",
    "approx_heavy_cards",
    "learned_fraud_scores",
    "card_behaviour_segments",
    "unusual_debit_discovery",
}


def get_reference_sql(job_name):
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


@pytest.fixture(
    scope="module", params=["sample", "hostile", "hostile_with_busy_cards", "empty"]
)
def data_dir(request, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp(request.param)
    with pytest.MonkeyPatch.context() as patch:
        if request.param == "sample":
            yield request.getfixturevalue("sample_dir")
        elif request.param == "hostile":
            yield deliver(tmp_dir, **generate_adversarial_tables(seed=2))
        elif request.param == "hostile_with_busy_cards":
            patch.setattr(card_history, "BUSY_CARD_ROWS", 30)
            yield deliver(tmp_dir, **generate_adversarial_tables(seed=3))
        else:
            yield deliver(tmp_dir)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected job. Jobs run concurrently as they mostly wait on small inputs."""
    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    selected_jobs = {
        item.callspec.params["name"]
        for item in module_tests
        if hasattr(item, "callspec")
    }
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda job=job: job(spark, data_dir).toArrow())
        for name, job in JOBS.items()
        if name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_TESTED_ELSEWHERE]
)
def test_job_matches_reference_sql(name, results, data_dir):
    assert_same_table(
        results[name].result(), run_sql(data_dir, get_reference_sql(name))
    )


def test_only_jobs_tested_elsewhere_lack_reference_sql():
    assert {
        name for name in JOBS if get_reference_sql(name) is None
    } == JOBS_TESTED_ELSEWHERE
