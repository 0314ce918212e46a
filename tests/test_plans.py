"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

import re

import pytest

from ticklake.operators.slices import DEFAULT_SLICE_ROWS, SLICE_ROWS_SETTING
from ticklake.plans.catalog import discover_jobs
from ticklake.session import temporary_settings

# These jobs need a recurrence or matrix arithmetic, which they run on Arrow batches.
JOBS_WITH_PYTHON_STAGES = {"gold_exponential_average", "gold_return_correlation"}
JOBS_WITH_SINGLE_PARSE = [
    "contract_change_impact",
    "dead_letter_causes",
    "gate_comparison",
    "latest_price_by_symbol",
    "propose_new_columns",
    "registry_validate",
    "registry_version_usage",
    "schema_adoption",
]
JOBS_WITH_ORDERED_ROWS = [
    "consumer_lag",
    "evolution_log_summary",
    "gold_best_quote",
    "gold_daily_risk",
    "gold_execution_quality",
    "gold_exponential_average",
    "gold_moving_averages",
    "gold_order_flow",
    "gold_running_vwap",
    "gold_time_weighted_spread",
    "gold_volume_bars",
    "offset_gaps",
    "out_of_order_ticks",
]


@pytest.fixture(params=["sf0.01", "sf0.1"])
def plan(request, spark, data_root, capsys):
    """Return a function that explains a job, using small slices on sf0.01 and the default size on sf0.1."""
    settings = (
        {SLICE_ROWS_SETTING: str(DEFAULT_SLICE_ROWS)}
        if request.param == "sf0.1"
        else {}
    )

    def explain(name, mode="simple"):
        with temporary_settings(spark, settings):
            discover_jobs()[name](spark, str(data_root / request.param)).explain(mode)
        plan_text = capsys.readouterr().out
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan_text
        )
        assert name in JOBS_WITH_PYTHON_STAGES or not re.search(
            "InArrow|InPandas", plan_text
        )
        return plan_text

    return explain


@pytest.mark.parametrize("name", JOBS_WITH_SINGLE_PARSE)
def test_each_payload_is_parsed_once(plan, name):
    from_json_calls = plan(name).split("from_json(")[1:]
    assert (
        sum(
            bool(re.search("_document#|msg_value#", call.splitlines()[0]))
            for call in from_json_calls
        )
        == 1
    )


@pytest.mark.parametrize("name", JOBS_WITH_ORDERED_ROWS)
def test_row_level_windows_are_partitioned_by_slice(plan, name):
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan(name))
    row_level_windows = [
        window
        for window in windows
        if re.search(r"\b(tick_id|kafka_offset|id|_tie)#", window)
    ]
    assert row_level_windows and all(
        "slice_no" in window for window in row_level_windows
    )


@pytest.mark.parametrize(
    "name", ["registry_validate", "union_evolved_tables", "recent_rejects"]
)
def test_row_level_jobs_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


@pytest.mark.parametrize(
    "name", ["recent_silver_events", "recent_rejects", "recent_schema_changes"]
)
def test_previews_use_top_n_without_global_sort(plan, name):
    plan_text = plan(name)
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


def test_partial_deduplication_runs_before_shuffle(plan):
    plan_text = plan("recent_silver_events")
    assert re.search(
        r"Exchange hashpartitioning\(batch_id.*\n.*WindowGroupLimit.*Partial", plan_text
    )


def test_correlation_plan_has_no_join(plan):
    assert "Join" not in plan("gold_return_correlation")


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("gold_top_movers", "formatted")
    assert re.search(r"PushedFilters: .*GreaterThan\(price,0.0\)", plan_text)
    assert (
        "ReadSchema: struct<tick_id:bigint,symbol:string,price:double,event_ts:timestamp>"
        in plan_text
    )


@pytest.mark.parametrize("name", ["offset_gaps", "consumer_lag"])
def test_topic_audits_do_not_read_payload(plan, name):
    assert "msg_value" not in plan(name, "formatted")
