"""Tests for the store's SQL views and functions."""

import pytest

from adtally.functions.champion import ChampionRule
from adtally.plans.champions import champion_ads
from adtally.schemas import ACCOUNT_FEED_SCHEMA, AD_FEED_SCHEMA, EXPORTED_AD_DAY_SCHEMA
from adtally.sinks.table import GRAINS
from adtally.store.load import Load
from adtally.store.store import Store
from adtally.store.views import register_catalog_views, register_temp_views
from tests.support import (
    Stop,
    assert_same_rows,
    entries,
    make_df,
    assign_positions,
    make_raw_row,
    crash_before_write,
    make_stored_row,
    values,
)


def load(store, run_id, **revenue_by_ad):
    rows = assign_positions(
        *(
            make_raw_row(
                ad_id=ad_id,
                run_id=run_id,
                spend="2000",
                action_values=entries(("purchase", str(revenue))),
            )
            for ad_id, revenue in revenue_by_ad.items()
        )
    )
    Load(store).run(
        make_df(store.spark, AD_FEED_SCHEMA, rows),
        make_df(store.spark, ACCOUNT_FEED_SCHEMA, rows),
    )


def test_champion_view_matches_query_schema_rows_and_order(spark, data_dirs):
    champions_df = champion_ads(spark, data_dirs["rough"], min_roas=5, min_spend="99.5")
    assert spark.table("champion_ads").dtypes == champions_df.dtypes
    assert spark.sql("SELECT * FROM champion_ads").collect() == champions_df.collect()


def test_view_over_exported_files_includes_appended_files(spark, tmp_path):
    def export_ad(ad_id):
        df = make_df(
            spark.newSession(),
            EXPORTED_AD_DAY_SCHEMA,
            [make_stored_row(ad_id=ad_id, spend=2000, purchase_value=20000)],
        )
        df.write.mode("append").parquet(str(tmp_path / "stored_ad_days.parquet"))

    export_ad("A")
    champion_ads(spark, tmp_path)
    assert values(spark.table("champion_ads"), "ad_id") == ["A"]
    export_ad("B")
    assert values(spark.table("champion_ads"), "ad_id") == ["A", "B"]


def test_temp_views_reflect_writes_from_any_session(spark, tmp_path):
    store = Store(spark, tmp_path)
    register_temp_views(store, ChampionRule(min_roas=9))
    assert spark.table("champion_ads").isEmpty()
    load(store, 1, A=20000, B=12000)
    assert values(spark.table("champion_ads"), "ad_id") == ["A"]
    load(Store(spark.newSession(), tmp_path), 2, A=0, B=30000)
    assert values(spark.table("champion_ads"), "ad_id") == ["B"]
    assert values(spark.table("monthly_summary"), "total_purchase_value") == [30000]

    operands = ("sum(purchase_value), sum(spend)", "1, 0", "1, NULL", "1, -2")
    divide_exprs = ", ".join(f"safe_divide({pair})" for pair in operands)
    assert tuple(spark.sql(f"SELECT {divide_exprs} FROM ad_days").first()) == (
        7.5,
        None,
        None,
        -0.5,
    )
    near_threshold_expr = "safe_divide(55000000000000.06, 10000000000000.01)"
    assert tuple(
        spark.sql(
            f"SELECT safe_divide(5500.22, 1000.04) = 5.5, {near_threshold_expr} > 5.5"
        ).first()
    ) == (True, True)

    store.ad_table.compact()
    assert spark.table("ad_days").dtypes == store.ad_days().dtypes
    assert_same_rows(spark.table("ad_days").collect(), store.ad_days().collect())


@pytest.mark.parametrize("grain", GRAINS)
def test_catalog_views_reflect_loads_from_other_sessions(spark, tmp_path, grain):
    database = f"ads_by_{grain}"
    reader_session = spark.newSession()
    store = Store(spark, tmp_path, grain)
    register_catalog_views(store, database)
    assert reader_session.table(f"{database}.champion_ads").isEmpty()
    load(store, 1, A=20000)
    assert values(reader_session.table(f"{database}.champion_ads"), "ad_id") == ["A"]
    assert values(
        reader_session.table(f"{database}.monthly_summary"), "total_spend"
    ) == [2000]

    load(Store(spark, tmp_path), 2, A=0, B=30000)
    with crash_before_write("ad_days"), pytest.raises(Stop):
        load(store, 3, unfinished=50000)
    assert values(reader_session.table(f"{database}.champion_ads"), "ad_id") == ["B"]
    assert values(
        reader_session.table(f"{database}.monthly_summary"),
        f"{database}.safe_divide(total_spend, 2)",
    ) == [2000]
