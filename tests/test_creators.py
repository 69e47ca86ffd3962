"""Tests for creator tagging with both inline and join-based alias matching."""

import pytest

from adtally.analysis.creators import audit_creator_tags
from adtally.operators.creators import MAX_INLINE_ALIASES, Roster
from adtally.schemas import ROSTER_SCHEMA
from adtally.sources.tables import Tables
from tests.support import assert_same_rows, make_df

TAG_CASES = [
    ("OTTO broad", "Otto", None),
    ("rene + otto", "Otto", "René"),
    ("Marlene promo", "Marlene", None),
    ("marl_ida", "Marlene", "Ida"),
    ("Rene Ida Otto", "Otto", "Ida"),
    ("RENÉ video", "René", None),
    ("holiday sale", "Ida", None),
    ("k.m+", "Kim", None),
    ("kxmm", None, None),
    ("weiss", "Weiß", None),
    ("", None, None),
    (None, None, None),
]


@pytest.fixture
def names(spark):
    return make_df(
        spark,
        {"adset_name": "string"},
        [{"adset_name": name} for name, _, _ in TAG_CASES] * 2,
    )


@pytest.mark.parametrize("inline_limit", [MAX_INLINE_ALIASES, 0])
def test_tags_follow_roster_order_and_ignore_case(
    spark, data_dirs, names, inline_limit
):
    roster = Roster(
        Tables(spark, data_dirs["rough"]).read("creator_roster"), inline_limit
    )
    assert_same_rows(roster.tag(names).collect(), TAG_CASES * 2)


def test_empty_roster_assigns_no_tags(spark, names):
    assert (
        Roster(make_df(spark, ROSTER_SCHEMA, []))
        .tag(names)
        .where("creator_1 IS NOT NULL")
        .isEmpty()
    )


@pytest.mark.parametrize("inline_limit", [MAX_INLINE_ALIASES, 0])
def test_empty_alias_matches_all_non_empty_names(spark, names, inline_limit):
    roster = Roster(
        make_df(
            spark, ROSTER_SCHEMA, [{"priority": 1, "alias": "", "creator": "House"}]
        ),
        inline_limit,
    )
    assert all(
        (row.creator_1 == "House") == bool(row.adset_name)
        for row in roster.tag(names).collect()
    )


@pytest.mark.parametrize("data", ["rough", "sf0.01"])
def test_join_and_inline_matching_produce_same_audit(spark, data_dirs, data):
    tables = Tables(spark, data_dirs[data])
    join_roster = Roster(tables.read("creator_roster"), inline_limit=0)
    assert_same_rows(
        *(
            audit_creator_tags(tables.ad_days(), roster).collect()
            for roster in (join_roster, tables.roster())
        )
    )
