"""Compare each report that has reference SQL against it, on sample and edge-case data."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest

from liftledger import queries
from liftledger.scaling import checkpoint, written_copy
from tests.comparing import assert_matches_sql

# Operators that compute a Cartesian product or collect all values of a group in a single task.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "percentile(",
    "BatchEvalPython",
)


def reports_with_sql():
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module.name.endswith("_sql") and not module.name.endswith("shared_sql"):
            reports = vars(importlib.import_module(module.name.removesuffix("_sql")))
            for name, sql in vars(importlib.import_module(module.name)).items():
                if name.isupper() and callable(reports.get(name.lower())):
                    yield pytest.param(reports[name.lower()], sql, id=name.lower())


def require_scalable(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in plan
    ], "the plan does not scale"
    return df


@pytest.fixture(scope="module")
def guarded(spark):
    """Check every checkpointed or written plan, since truncated lineage hides it from the final plan."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    get_writer = df_class.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "checkpoint", lambda df: original_checkpoint(require_scalable(df))
        )
        patch.setattr(
            df_class, "write", property(lambda df: get_writer(require_scalable(df)))
        )
        yield


def check(spark, report, sql, data_dir):
    assert_matches_sql(require_scalable(report(spark, data_dir)), sql, data_dir)


@pytest.fixture(scope="module")
def checks(spark, request, awkward_dir, sample_dir, guarded):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    data_dirs = {"awkward": awkward_dir, "sample": sample_dir}
    selected_tests = [
        test for test in request.session.items if "checks" in test.fixturenames
    ]
    cases = [test.callspec.params for test in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        (report, data): pool.submit(check, spark, report, sql, data_dirs[data])
        for report, sql, data in map(itemgetter("report", "sql", "data"), cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["awkward", "sample"])
@pytest.mark.parametrize(("report", "sql"), list(reports_with_sql()))
def test_report_matches_reference_sql(checks, report, sql, data):
    checks[report, data].result()


@pytest.mark.parametrize("store_rows", [checkpoint, written_copy])
def test_plan_check_detects_cross_join_before_materialization(
    spark, guarded, store_rows
):
    with pytest.raises(AssertionError, match="does not scale"):
        store_rows(spark.range(3).crossJoin(spark.range(3).toDF("other")))
