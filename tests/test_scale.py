"""Scalability tests: query plans must avoid bottlenecks, and results must stay exact for skewed keys."""

import random
import re
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql import DataFrameWriter

from adtally.analysis import champions
from adtally.analysis.lifecycle import group_creative_families
from adtally.analysis.revisions import find_restatements
from adtally.functions.dates import utc_now
from adtally.operators.components import connected_components
from adtally.operators.lookup import join_lookup
from adtally.operators.merge import get_upserted_rows
from adtally.operators.pages import flatten
from adtally.operators.records import (
    ad_records,
    with_derived_report_columns,
    with_derived_columns,
)
from adtally.operators.reports import AD_REPORT
from adtally.operators.running import magnitude_bucket, with_running_totals
from adtally.plans import loads, publishing, sql, streams, upkeep
from adtally.schemas import AD_FEED_SCHEMA, AD_KEY, EXPORTED_AD_DAY_SCHEMA
from adtally.sources.tables import Tables
from adtally.store.load import Load
from adtally.store.store import Store
from tests.support import (
    assert_same_rows,
    make_df,
    discover_queries,
    assign_positions,
    make_raw_row,
    sql_settings,
    make_stored_row,
    values,
)

QUERIES = discover_queries()

# Queries in these modules are excluded because they do their work in writes and return only a scan of the output.
WRITING_MODULES = {module.__name__ for module in (loads, publishing, streams, upkeep)}
READ_ONLY_QUERIES = sorted(
    name for name, query in QUERIES.items() if query.__module__ not in WRITING_MODULES
)

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000


def assert_compilable(generated_code: str) -> None:
    method_sizes = [
        int(size) for size in re.findall(r"maxMethodCodeSize:(-?\d+)", generated_code)
    ]
    assert method_sizes and all(
        0 <= size <= MAX_COMPILED_METHOD_BYTES for size in method_sizes
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def large_inputs(spark):
    """Disable AQE and automatic broadcast joins so Spark plans as if every table were large."""
    with sql_settings(
        spark, {"adaptive.enabled": "false", "autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plans_have_no_bottleneck(spark, data_dirs, large_inputs, plan_of, name):
    result_df = QUERIES[name](spark, data_dirs["sf0.001"])
    plan = plan_of(result_df)
    assert not re.search("Cartesian|Broadcast|EvalPython", plan)
    for exchange_child in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert (
            "Aggregate(keys=[]" in exchange_child
        ), "only a finished aggregate may be gathered in one task"
    assert_compilable(plan_of(result_df, "codegen"))


def test_widest_load_steps_stay_within_jit_method_size_limit(
    spark, data_dirs, large_inputs, plan_of
):
    tables = Tables(spark, data_dirs["sf0.001"])
    stored_df = loads.create_store(tables).ad_table.read()
    screened_df = AD_REPORT.screen(
        flatten(tables.read("ad_pages"), AD_REPORT, keep_unreadable=True)
    )
    upserted_df = get_upserted_rows(
        stored_df, ad_records(tables.ad_rows(), tables.roster()), AD_KEY, utc_now()
    )
    for df in (
        with_derived_columns(tables.ad_days(), tables.roster()),
        screened_df,
        upserted_df,
    ):
        assert_compilable(plan_of(df, "codegen"))


def test_validation_casting_and_derived_columns_require_no_shuffle(
    spark, data_dirs, plan_of
):
    tables = Tables(spark, data_dirs["sf0.001"])
    assert "Exchange" not in plan_of(
        with_derived_report_columns(tables.ad_rows(), tables.roster())
    )


@pytest.mark.parametrize(
    "name", ["ad_daily_records", "account_daily_records", "top_champions_per_account"]
)
def test_partial_window_group_limit_runs_before_shuffle(
    spark, data_dirs, plan_of, name
):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        plan_of(QUERIES[name](spark, data_dirs["sf0.001"])),
    )


def test_merge_joins_latest_and_stored_rows_without_extra_shuffle(
    spark, data_dirs, large_inputs, plan_of
):
    assert (
        plan_of(QUERIES["merge_preview"](spark, data_dirs["sf0.001"])).count("Exchange")
        == 2
    )


def test_summary_scans_each_fact_table_once_and_prunes_name_columns(
    spark, data_dirs, plan_of
):
    plan = plan_of(QUERIES["monthly_summary"](spark, data_dirs["sf0.001"]))
    assert plan.count("FileScan") == 2 and "_name" not in plan


def test_month_filter_is_pushed_down_to_scan(spark, data_dirs, plan_of):
    tables = Tables(spark, data_dirs["sf0.001"])
    unpartitioned_plan, partitioned_plan = (
        plan_of(
            champions.get_champions_for_month(ad_days_df, date(2025, 3, 5)), "formatted"
        )
        for ad_days_df in (tables.ad_days(), loads.create_store(tables).ad_days())
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date_start,2025-03-01\)",
        unpartitioned_plan,
    )
    assert re.search(r"PartitionFilters: .*month_year#\d+ = 2025-03", partitioned_plan)


def test_restatements_are_correct_when_one_key_spans_partitions(spark, large_inputs):
    rng = random.Random(2)
    spends = [rng.choice([1, 1, 1, 2]) for _ in range(400)]
    rows = (
        make_raw_row(spend=str(spend), fetched_at=f"2025-02-02T{i // 20:02d}")
        for i, spend in enumerate(spends)
    )
    feed_df = make_df(spark, AD_FEED_SCHEMA, assign_positions(*rows) * 2)
    expected_deltas = [
        current - previous
        for previous, current in zip(spends, spends[1:])
        if current != previous
    ]
    assert values(find_restatements(feed_df), "revision", "spend_delta") == list(
        enumerate(expected_deltas, start=1)
    )


def test_only_duplicate_pages_are_shuffled(spark, data_dirs, plan_of):
    plan = plan_of(QUERIES["scan_ad_pages"](spark, data_dirs["rough"]))
    unique_branch, duplicate_branch = plan.split("Exchange hashpartitioning")
    assert re.search("BroadcastHashJoin.*LeftAnti", unique_branch) and re.search(
        "BroadcastHashJoin.*LeftSemi", duplicate_branch
    )


def test_lookup_uses_skew_join_for_hot_key(spark, plan_of):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS name"
    )
    scaled_down_conf = {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "32",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with sql_settings(spark, scaled_down_conf):
        joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert sum(row["count"] == 20_000 for row in joined_df.collect()) == 20_000
        assert "skew=true" in plan_of(joined_df)


def test_running_totals_match_cumulative_sum(spark):
    amounts = sorted(random.Random(4).sample(range(1, 3000), 600))
    amounts_df = make_df(
        spark,
        {"g": "string", "n": "bigint"},
        [{"g": g, "n": n} for g in (None, "a") for n in amounts],
    )
    totals_df = with_running_totals(
        amounts_df, ["g"], magnitude_bucket("n"), ["n"], ["n"]
    )
    expected = [
        (n, running_total - n, sum(amounts))
        for n, running_total in zip(amounts, accumulate(amounts))
    ]
    assert_same_rows(
        totals_df.collect(), [(g, *row) for g in (None, "a") for row in expected]
    )


def test_connected_components_on_long_random_chain_and_large_star(spark):
    chain = random.Random(6).sample(range(500), 500)
    edges = [
        *zip(chain, chain[1:]),
        *((2999, leaf) for leaf in range(1000, 2999)),
        (5000, 5000),
    ]
    edges_df = make_df(
        spark, {"a": "bigint", "b": "bigint"}, [{"a": a, "b": b} for a, b in edges]
    )
    expected = [
        *((node, 0) for node in range(1, 500)),
        *((node, 1000) for node in range(1001, 3000)),
    ]
    assert values(connected_components(edges_df), "node", "root") == expected


def test_chained_renames_form_one_creative_family(spark):
    rows = [
        make_stored_row(
            date(2025, 1, 1 + day_offset),
            ad_id=f"{i:03d}",
            ad_name=f"take {i + day_offset}",
            spend=1,
        )
        for i in range(120)
        for day_offset in (0, 1)
    ]
    families_df = group_creative_families(make_df(spark, EXPORTED_AD_DAY_SCHEMA, rows))
    assert (
        values(families_df, "family_id", "family_ads", "family_spend")
        == [("000", 120, 240)] * 120
    )


@pytest.fixture
def written_frames(monkeypatch):
    """Capture each DataFrame written to Parquet, in write order."""
    captured_dfs = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        captured_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return captured_dfs


def test_write_fills_missing_columns_after_sort(
    spark, tmp_path, written_frames, plan_of
):
    table = Store(spark, tmp_path, "month").ad_table
    table.insert(
        make_df(
            spark,
            {name: EXPORTED_AD_DAY_SCHEMA[name] for name in AD_KEY},
            [make_stored_row(), make_stored_row(ad_id="B")],
        )
    )
    [sort_input_columns] = re.findall(
        r"\) Sort\nInput \[\d+\]: (.*)", plan_of(written_frames[0], "formatted")
    )
    assert re.findall(r"(\w+)#", sort_input_columns) == [*AD_KEY, "month_year"]
    assert values(table.read(), "length(id)", "ad_name", "spend") == [(36, None, 0)] * 2


@pytest.mark.parametrize("grain, gathered", [("month", False), ("day", True)])
def test_load_rebalances_only_when_writing_many_partitions(
    spark, tmp_path, written_frames, plan_of, grain, gathered
):
    store = Store(spark, tmp_path, grain)
    Load(store).ads(
        make_df(
            spark,
            AD_FEED_SCHEMA,
            assign_positions(
                *(make_raw_row(f"2025-01-{day}") for day in range(10, 30))
            ),
        )
    )
    assert ("REBALANCE" in plan_of(written_frames[0])) == gathered
    assert store.ad_days().count() == 20
    assert {file.suffixes[-2] for file in tmp_path.rglob("*.parquet")} == {".zstd"}


def test_read_by_key_merges_revisions_without_key_hash_shuffle(
    spark, tmp_path, large_inputs, plan_of
):
    table = Store(spark, tmp_path, "month").ad_table
    for spend in (1, 2):
        table.append(
            make_df(
                spark,
                EXPORTED_AD_DAY_SCHEMA,
                [make_stored_row(ad_id=ad_id, spend=spend) for ad_id in "AB"],
            ),
            checked=True,
        )
    filtered_df = table.read(
        keys=make_df(spark, {"ad_id": "string"}, [{"ad_id": "A"}, {"ad_id": None}])
    )
    assert "Exchange hashpartitioning(key_hash" not in plan_of(filtered_df)
    assert values(filtered_df, "ad_id", "spend") == [("A", 2)]
