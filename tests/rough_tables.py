"""Input tables full of edge cases: nulls, ties, boundary values, malformed text, duplicates and late-arriving data.

All data, including the malformed JSON, is synthetic. IDs and dates are drawn from small pools so that
keys collide often.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from adtally.schemas import (
    RAW_ACCOUNT_SCHEMA,
    RAW_AD_SCHEMA,
    SUMMARY_MEASURES_SCHEMA,
    THRUPLAYS_COLUMN,
    VIDEO_VIEWS_COLUMN,
)
from tests.support import (
    at,
    entries,
    assign_positions,
    make_raw_row,
    make_stored_row,
    write_tables,
)

ALIASES = [
    ("Otto", "Otto"),
    ("Marlene", None),
    ("Marl", "Marlene"),
    ("Ida", "Ida"),
    ("René", None),
    ("Rene", "René"),
    ("Kim", "kim"),
    ("K.m+", "Kim"),
    ("Weiß", None),
    (r"\E(x", "Slash"),
    ("Юля", "Юля"),
    ("O'Neil", None),
]
ADSET_NAMES = [
    None,
    "",
    " ",
    "OTTO broad",
    "kim + otto",
    "Marlene promo",
    "marl_kim",
    "Kim Rene Otto",
    "RENÉ video",
    "holiday sale",
    "holiday Ida",
    "retargeting",
    "k.m+ 9ida9",
    "kxm",
    "WEISS\nline two",
    r"a \e(x b",
    "юля🔥otto",
    "𝐀otto",
    "otto𝐀",
    "éotto",
    'o\'neil "quoted"\t',
    "x" * 1200 + " Kim",
]
AD_NAMES = [
    None,
    "",
    "  ",
    "lamp",
    " LAMP ",
    "lamp\t",
    "Straße",
    "STRASSE",
    "é",
    "É",
    "😀",
    "￮",
    "a",
    "b",
    "c",
    "d",
]
ACCOUNTS = ["act_1", "act_1", "act_2", "ACT_2", ""]
ADS = ["", " ", *(f"ad{number}" for number in range(26))]

VALID_COUNTS = [
    None,
    "",
    "0",
    "1",
    "3",
    "128",
    " 640 ",
    "+7",
    "-5",
    "000012",
    "20000",
    "999999999999",
]
VALID_AMOUNTS = [
    None,
    "0",
    "-0",
    "0.01",
    "0.005",
    "0.0000004",
    "0.0000005",
    "2.999",
    "2.9999996",
    "-2.9",
    " 12.5 ",
    "+200.01",
    "0.00499951",
    "1.000049996",
    "400",
    "700",
    "2200",
    "6000",
    "-10",
    "3." + "3" * 50,
    "2147483648",
    "10000000000",
]
INVALID_NUMBERS = [
    " ",
    "abc",
    "1,5",
    "1e3",
    ".5",
    "5.",
    "1.2.3",
    "7\n",
    "\t7",
    "٣",
    "1234567890123",
    "- 1",
    "NaN",
]
INVALID_DATES = [
    None,
    "",
    "2025-02-30",
    "2025-3-1",
    "0000-01-01",
    "2025-03-30T00:00",
    "2025-03-30\n",
    "20250330",
]
ACTION_TYPES = [
    "purchase",
    "purchase",
    "purchase",
    "video_view",
    "video_view",
    "Purchase",
    "purchase ",
    "",
    None,
    "link_click",
    "landing_page_view",
    "add_to_cart",
    "initiate_checkout",
]
CREATION_TIMES = [
    None,
    "",
    "unknown",
    "2025-01-31T23:30:00-0300",
    "2025-02-30T10:00:00+0000",
    " 2025-01-05",
    "2025-03-01",
]
UNREADABLE_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    '[{"data":[]}]',
    '{"data":null}',
    '{"data":{}}',
    '{"data":"[]"}',
    '{"data":[{"ad_id":',
    '{"data":[]} x',
    '{"data":[]}{"data":[]}',
    '{"data":[]},{"data":[]}',
    "{'data':[]}",
    '{"error":{"code":429}}',
]
TIMES_OF_DAY = [
    timedelta(hours=hours, microseconds=micros)
    for hours, micros in ((0, 0), (6, 0), (6, 1), (24, -1))
]


class DirtyDataGenerator(random.Random):
    def rarely(self, probability: float, edge_cases: list, default):
        return self.choice(edge_cases) if self.random() < probability else default

    def day(self) -> date:
        """Return a random date near one of the cutoff dates used by the queries."""
        cutoff = self.choice(
            ["2025-03-01", "2025-03-26", "2025-04-01", "2025-04-30", "2025-05-08"]
        )
        return date.fromisoformat(cutoff) + timedelta(days=self.randint(-1, 2))

    def moment_after(self, day: date) -> datetime:
        return (
            at(str(day))
            + timedelta(days=self.choice([-1, 0, 1, 1, 2, 7, 7, 15, 40]))
            + self.choice(TIMES_OF_DAY)
        )

    def identity(self, ad_id: str) -> dict:
        return {
            "ad_id": ad_id,
            "ad_name": self.rarely(0.5, AD_NAMES, f"name {self.randrange(40)}"),
            "adset_id": self.choice([None, "", "s1", "s2"]),
            "adset_name": self.choice(ADSET_NAMES),
            "campaign_id": self.choice([None, "", "c1", "c2", "C2", "c3"]),
            "campaign_name": self.choice([None, "spring"]),
            "account_id": self.rarely(0.15, [None], self.choice(ACCOUNTS)),
        }

    def stored_ad_days(self, ad_id: str) -> list[dict]:
        rows, initial_identity = [], self.identity(ad_id)
        identity = initial_identity
        roas = self.choice([0, 4, Decimal("5.5"), 6, 6, 9])
        null_column = self.rarely(
            0.25,
            [
                "spend",
                "purchase_value",
                "impressions",
                VIDEO_VIEWS_COLUMN,
                "ad_created_time",
            ],
            None,
        )
        day = date(2024, 11, 1) + timedelta(days=self.randrange(120))
        while day < date(2025, 4, 3):
            identity = self.rarely(
                0.04, [self.identity(ad_id), initial_identity], identity
            )
            for stop_offset in {0, *self.rarely(0.1, [[1], [3, 9], [-2], [40]], [])}:
                spend = self.rarely(
                    0.2,
                    [0, Decimal("0.02"), -60, 1000, Decimal("333.34")],
                    self.choice([50, 100]),
                )
                measures = {
                    "impressions": self.choice([0, -3, 128, 1000, 5000, 20001]),
                    "spend": spend,
                    "clicks": self.randrange(60),
                    "purchases": self.choice([0, 0, 0, -1, 3]),
                    "purchase_value": self.rarely(0.03, [0, -50, 9000], spend * roas),
                    THRUPLAYS_COLUMN: self.choice([0, 7, 40]),
                    VIDEO_VIEWS_COLUMN: self.choice([0, 16, 300]),
                    "outbound_ctr": self.choice([None, 0, "0.3333", "2.5"]),
                    "ad_created_time": self.rarely(0.01, ["2024-10-20"], "2025-01-15"),
                    "fetched_at": self.moment_after(day),
                    "created_at": "2025-01-01",
                    "updated_at": "2025-01-02",
                }
                with_nulls = {
                    name: self.rarely(0.03, [None], v)
                    for name, v in measures.items()
                    if name != null_column
                }
                rows.append(
                    make_stored_row(
                        day,
                        date_stop=day + timedelta(days=stop_offset),
                        **identity,
                        **with_nulls,
                    )
                )
            day += timedelta(days=self.rarely(0.08, [2, 5, 9, 35], 1))
        return rows

    def stored_account_days(self) -> list[dict]:
        days = [date(2024, 10, 25) + timedelta(days=offset) for offset in range(160)]
        return [
            make_stored_row(
                day,
                account_id=account,
                frequency=(
                    None
                    if day.month == 10
                    else self.choice([None, 0, -1, "0.1", "1.25", "1.2499", "2.0001"])
                ),
                impressions=self.choice([None, 0, 1000, 5000]),
                reach=(
                    None
                    if day.month == 11
                    else self.choice([None, 0, -1, 1, 800, 1000])
                ),
                fetched_at=self.rarely(0.1, [None], self.moment_after(day)),
            )
            for account in sorted({*ACCOUNTS, "act_without_ads"})
            for day in days
            if day.month != 1 and self.random() < 0.8
        ]

    def action_list(self) -> list | None:
        pairs = (
            (
                self.choice(ACTION_TYPES),
                self.rarely(0.03, ["", *INVALID_NUMBERS], self.choice(VALID_AMOUNTS)),
            )
            for _ in range(self.choice([0, 1, 3, 8]))
        )
        return self.rarely(
            0.1, [None], entries(*(self.rarely(0.05, [None], pair) for pair in pairs))
        )

    def report_row(self, day: date) -> dict:
        """Generate a raw row with the fields of both the ad and account reports."""
        date_stop = day + timedelta(days=self.rarely(0.1, [1, -2], 0))
        return {
            **self.identity(self.rarely(0.02, [None], self.choice(ADS[:9]))),
            **{
                name: self.rarely(
                    0.02, INVALID_DATES, self.rarely(0.1, [f" {value} "], str(value))
                )
                for name, value in (("date_start", day), ("date_stop", date_stop))
            },
            **{
                name: self.rarely(
                    0.02, ["2.9", *INVALID_NUMBERS], self.choice(VALID_COUNTS)
                )
                for name in ("impressions", "clicks", "reach")
            },
            **{
                name: self.rarely(
                    0.03, ["", *INVALID_NUMBERS], self.choice(VALID_AMOUNTS)
                )
                for name in ("spend", "frequency")
            },
            **{
                name: self.action_list()
                for name, dtype in RAW_AD_SCHEMA.items()
                if dtype != "string"
            },
            "created_time": self.choice(CREATION_TIMES),
        }

    def responses(self, runs: list[dict]):
        """Yield ``(envelope, rows, copies)`` per page. Some runs have no pages, and some pages are duplicated."""
        for run in runs:
            for page_number in self.rarely(
                0.25, [[], [2], [0, 1], [1, 3]], range(1, self.randint(2, 3))
            ):
                fetched_at = run["started_at"] + timedelta(
                    hours=self.rarely(0.1, [1], 0)
                )
                rows = [
                    self.report_row(self.rarely(0.3, [self.day()], run["day"]))
                    for _ in range(self.randrange(9))
                ]
                yield {
                    **run,
                    "fetched_at": fetched_at,
                    "page": page_number,
                }, rows, self.rarely(0.15, [2, 3], 1)

    def feed(self, runs: list[dict]) -> list[dict]:
        feed = [
            {**envelope, "pos": pos * 21, **row}
            for envelope, rows, copies in self.responses(runs)
            for pos, row in list(enumerate(rows)) * copies
        ]
        return self.sample(feed, len(feed))

    def element(self, row: dict, schema: dict):
        mistyped_values = {"string": [12, -3, True, 2.5, {"a": 1}, [1]]}
        malformed_lists = [
            "0.5",
            "",
            "[]",
            3,
            {"value": "1"},
            [{}],
            [7, {"value": 4, "extra": []}],
        ]
        element = {
            name: self.rarely(
                0.01, mistyped_values.get(dtype, malformed_lists), row[name]
            )
            for name, dtype in schema.items()
            if row[name] is not None or self.random() < 0.5
        }
        return self.rarely(
            0.03,
            [None, 5, "text", [element], json.dumps(element)],
            {**element, "unknown": {"x": [1]}},
        )

    def pages(self, runs: list[dict], schema: dict) -> list[dict]:
        pages = []
        for envelope, rows, copies in self.responses(runs):
            has_next = self.rarely(0.3, [True, "false", None, 0], False)
            payload = {
                "data": [self.element(row, schema) for row in rows],
                "has_next": has_next,
            }
            body = json.dumps(
                payload, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
            )
            pages += [
                {**envelope, "body": self.rarely(0.2, UNREADABLE_BODIES, f" {body}\n")}
            ] * copies
        return self.sample(pages, len(pages))

    def run(self, run_id: int) -> dict:
        day = self.day()
        return {
            "run_id": run_id,
            "day": day,
            "request_account_id": self.choice(ACCOUNTS),
            "started_at": self.moment_after(day),
            "days_back": self.rarely(0.03, [30], self.choice([None, -1, 0, 1, 1, 3])),
            "landed_as": self.rarely(0.2, ["pages", "Feed"], "feed"),
        }


def write_dirty_tables(folder: Path, seed: int = 1) -> str:
    generator = DirtyDataGenerator(seed)
    runs = [generator.run(run_id) for run_id in range(150)]
    rows_in_months_without_ads = assign_positions(
        make_raw_row("2024-10-05", run_id=-1), make_raw_row("2023-01-05", run_id=-1)
    )
    months = ["2024-09", "2024-10", "2024-12", "2025-03", "2025-3", "2025-09"]
    return write_tables(
        folder,
        ad_feed=generator.feed(runs),
        account_feed=[*generator.feed(runs), *rows_in_months_without_ads],
        ad_pages=generator.pages(runs, RAW_AD_SCHEMA),
        account_pages=generator.pages(runs, RAW_ACCOUNT_SCHEMA),
        load_runs=runs[5:],
        stored_ad_days=[
            row for ad_id in ADS for row in generator.stored_ad_days(ad_id)
        ],
        stored_account_days=generator.stored_account_days(),
        stored_summary=[
            make_stored_row(
                month_year=month,
                **{
                    name: generator.choice([None, 5])
                    for name in SUMMARY_MEASURES_SCHEMA
                },
            )
            for month in months
        ],
        creator_roster=[
            {"priority": priority, "alias": alias, "creator": creator}
            for priority, (alias, creator) in reversed(
                list(enumerate(ALIASES, start=-3))
            )
        ],
    )
