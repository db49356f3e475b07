"""Synthetic test data for a small dealer network, covering the edge cases that the inputs can contain."""

from __future__ import annotations

from datetime import timedelta
from random import Random

from sparecast.settings import BACKTEST_RUNS, LAST_WEEK, SALE_ORDER_TYPES
from tests.tables import day, parse_utc_timestamp

# Maps each dealer ID to its first and last trading dates.
DEALERS = {
    "0700": ("2021-10-01", "2024-03-10"),
    "700": ("2023-05-01", "2024-03-10"),
    "x1": ("2023-08-01", "2024-01-10"),
    "X1": ("2023-11-20", "2024-03-10"),
    "": ("2023-09-01", "2024-03-10"),
    "a/b %41+é='*": ("2023-06-01", "2024-03-10"),
    "a_M1": ("2024-01-22", "2024-03-10"),
    "late": ("2024-02-12", "2024-03-10"),
}
PARTS = (
    "LU1000450",
    "lu1000450",
    "LU1000450 ",
    "007",
    "7",
    "1E07",
    "",
    "a,b",
    'say "hi"',
    "two\r\nlines",
    "７",
    "😀",
)
_QUANTITIES = (
    1,
    1,
    2,
    2,
    3,
    4,
    5,
    6,
    8,
    12,
    0,
    -1,
    -3,
    0.25,
    0.5,
    -0.5,
    1.25,
    40,
    None,
)
_DELAY_HOURS = (1, 2, 3, 5, 8, 13, 30, 200, 721, 722, 1500)
_CELLS = (
    "0",
    "2.9",
    "5",
    "7.5",
    "12.01",
    "30",
    "-2.9",
    "3.5e-06",
    "1.2E1",
    "",
    " 4",
    "4.",
    "+4",
    "NaN",
    "1e15",
)
_NUMBERS = (
    "0",
    "-0",
    "2.9",
    "5",
    "5.0",
    "12",
    "-3.5",
    "99999",
    "n/a",
    "NaN",
    "12,5",
    "1e3",
    " 4",
    "",
    None,
)


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[tuple]]:
    """Generate rows for all six input tables."""
    rng = Random(seed)
    lines, headers = _orders(rng)
    return {
        "order_lines": lines,
        "order_headers": headers,
        "billing_lines": _generate_billing_rows(rng),
        "dealer_master": _build_master_rows(),
        "forecast_sheets": _generate_sheet_rows(rng),
        "planner_forecasts": _generate_planner_rows(rng),
    }


def _orders(rng: Random) -> tuple[list[tuple], list[tuple]]:
    def sample_sync_time(order_date):
        return parse_utc_timestamp(str(order_date)) + timedelta(
            hours=rng.choice(_DELAY_HOURS)
        )

    lines, headers = [], []
    for dealer, (start_date, end_date) in DEALERS.items():
        for day_offset in range((day(end_date) - day(start_date)).days + 1):
            order_date = day(start_date) + timedelta(days=day_offset)
            if rng.random() < 0.25 or (dealer == "700" and order_date.month == 10):
                continue
            key = [dealer, rng.choice(["B1", "b1"]), day_offset // 2]
            if rng.random() < 0.03:
                key[rng.randrange(3)] = None
            dates = [order_date] * 30 + [
                None,
                day("1900-01-01"),
                day("2042-02-14"),
                order_date + timedelta(days=3),
            ]
            headers += [
                (*key, rng.choice(dates), sample_sync_time(order_date))
                for _ in range(rng.choice([0, 2] + [1] * 15))
            ]
            parts = rng.choices([*PARTS, None], k=rng.randrange(8))
            lines += [
                (*key, part, rng.choice(_QUANTITIES), sample_sync_time(order_date))
                for part in parts
            ]
    skewed_key = ("0700", "B9", 2**40)
    skewed_date = day("2024-02-06")
    headers += [(*skewed_key, skewed_date, parse_utc_timestamp("2024-02-06T09:00"))] * 3
    lines += [
        (*skewed_key, rng.choice(PARTS), 1, sample_sync_time(skewed_date))
        for _ in range(len(lines) // 2)
    ]
    return lines + lines[::40], headers


def _generate_billing_rows(rng: Random) -> list[tuple]:
    dates = (
        "2021-12-30",
        "2021-12-31",
        "2022-07-01",
        "2023-03-01",
        "2023-11-30",
        "2024-03-01",
        "2024-03-02",
        None,
    )
    lines = [
        (
            rng.choice([*DEALERS, "0700", "0700", "unlisted", None]),
            rng.choice([*PARTS, *PARTS[:4], None]),
            rng.choice(dates),
            rng.choice([*SALE_ORDER_TYPES, "YRTN", "zccp", "ZCCP ", None]),
            rng.choice([0, 0.1, 0.2, 10, 10, 55.55, 900, -20, None]),
            rng.choice([1, 2.5, -1, None]),
            rng.choice(
                ["2023-01-01", "2023-11-30T23:59:59", "2023-12-01", "2024-03-05"]
            ),
        )
        for _ in range(900)
    ]
    totals = [
        ("even", "p", 5),
        ("even", "q", -5),
        ("credit", "p", -9),
        ("credit", "q", 2),
        ("single", "p", 1),
    ]
    return lines + [
        (dealer, part, "2023-01-01", "ZSTK", value, 1, "2023-01-02")
        for dealer, part, value in totals
    ]


def _build_master_rows() -> list[tuple]:
    dealer_rows = [
        (dealer, dealer, f"Outlet {dealer}")
        for dealer in (*DEALERS, "even", "credit", "single", "idle")
    ]
    return [
        *dealer_rows,
        *dealer_rows[:2],
        ("700", "0700", "OUTLET 0700 "),
        (None, None, None),
        ("0700", None, "Ñandú, S.A."),
    ]


def _generate_sheet_rows(rng: Random) -> list[tuple]:
    part_columns = [part for part in PARTS if "," not in part and "\n" not in part] + [
        "007",
        "never sold",
    ]
    sheets = []
    for dealer in list(DEALERS)[:-1]:
        for run in BACKTEST_RUNS:
            weeks = [
                str(run.origin + timedelta(weeks=step + 1))
                for step in range(run.horizon)
            ]
            row_labels = [*weeks, weeks[0], "2024-02-30", "2024-02-05", "total", ""]
            widths = [
                len(part_columns) + rng.choice([0, 0, 0, -2, 1]) for _ in row_labels
            ]
            lines = [["", *part_columns]] + [
                [label, *rng.choices(_CELLS, k=k)]
                for label, k in zip(row_labels, widths)
            ]
            text = rng.choice(["\n", "\r\n"]).join(",".join(line) for line in lines)
            sheets.append((f"forecast_{dealer}_{run.name}.csv", text))
    ignored_names = (
        "forecast_700_M1.csv.tmp",
        "forecast_700_M4.csv",
        "Forecast_700_M1.csv",
        "../notes.csv",
        "_hidden.csv",
    )
    empty_sheets = [("forecast_late_M2.csv", ""), ("forecast_late_M3.csv", ",007,7\n")]
    return sheets + empty_sheets + [(name, sheets[0][1]) for name in ignored_names]


def _generate_planner_rows(rng: Random) -> list[tuple]:
    def sample_date_string(value):
        return rng.choice(
            [str(value)] * 6
            + [f"{value:%Y%m%d}"] * 6
            + [f"{value:%d/%m/%Y}", "2024-02-30", None]
        )

    rows = []
    for _ in range(2500):
        origin = rng.choice(
            [run.origin for run in BACKTEST_RUNS] * 5
            + [day("2020-01-05"), day("2024-01-31")]
        )
        week = min(origin + timedelta(weeks=rng.randint(1, 5)), LAST_WEEK)
        series_key = rng.choice([*DEALERS, None]), rng.choice(
            [*PARTS, "never sold", None]
        )
        rows.append(
            (
                *series_key,
                sample_date_string(origin),
                sample_date_string(week),
                *rng.choices(_NUMBERS + _NUMBERS[:7] * 3, k=3),
            )
        )
    return rows + rows[::25]
