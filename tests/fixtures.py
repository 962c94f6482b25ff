"""A hand-built sales model exercising dirty rows: padded, cased, hyphenated and null
stages, null values, orphan and null keys, a shared program name, shared rep names,
null dates and a leap day.  Every company, person and note here is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from dealscope.model import ACCOUNTS, DEALS, PROGRAMS, SALES_REPS, TARGETS, SalesModel

D = dt.date
AS_OF = D(2024, 6, 15)

PROGRAM_ROWS = [(1, "Alpha", Decimal("100.00"), "A"), (2, "Beta", Decimal("200.00"), "B"),
                (3, "Gamma", None, None), (4, "Alpha", Decimal("50.00"), "A")]
REP_ROWS = [(1, "Kim", None, None, None), (2, "Kim", None, None, None), (3, "Lee", None, None, None),
            (4, "Noor", None, None, None)]
ACCOUNT_ROWS = [
    (1, "Acme", "Tech", "East", "NY", "USA", D(2023, 11, 5), True),
    (2, "Birch", "Retail", "West", "CA", "USA", D(2024, 1, 10), False),
    (3, "Cedar", "Tech", "East", "NJ", "USA", D(2024, 1, 20), True),
    (4, "Dune", None, None, None, None, None, False),
]
DEAL_ROWS = [
    (1, 1, 1, 1, Decimal("1000.00"), "Closed Won", D(2023, 12, 31), D(2023, 11, 10), None),
    (2, 1, 1, 1, Decimal("1122.50"), " closed won ", D(2024, 1, 1), D(2023, 12, 1), None),
    (3, 2, 2, 2, Decimal("0.00"), "CLOSED WON", D(2024, 2, 29), D(2024, 1, 15), None),
    (4, 2, 2, 2, Decimal("2000.00"), "Closed Won", D(2024, 4, 10), D(2024, 2, 1), None),
    (5, 3, 2, 1, None, "Closed Won", D(2024, 4, 20), D(2024, 3, 1), None),
    (6, 99, None, None, Decimal("500.00"), "Closed Won", D(2024, 11, 30), D(2024, 5, 1), None),
    (7, 4, 4, 2, Decimal("300.50"), "Closed Won", None, D(2024, 5, 2), None),
    (8, 3, 3, 2, Decimal("700.00"), "Closed Lost", D(2024, 3, 15), D(2024, 1, 25), None),
    (9, 1, 3, 3, Decimal("400.00"), "Lead", None, D(2024, 6, 1), None),
    (10, 2, 3, 3, Decimal("600.00"), "In Progress", D(2024, 7, 1), D(2024, 6, 2), None),
    (11, 1, 2, 3, Decimal("900.00"), "Proposal", D(2024, 7, 1), D(2024, 4, 2), None),
    (12, 4, 1, 1, Decimal("50.00"), None, None, D(2024, 6, 3), None),
    (13, 1, 1, 4, Decimal("800.00"), "Closed-Won", D(2024, 5, 5), D(2024, 5, 1), "made-up note, ünïcode ✓"),
]
TARGET_ROWS = [(D(2024, 1, 1), Decimal("1000.00")), (D(2024, 2, 1), Decimal("0.00")),
               (D(2024, 4, 1), Decimal("1500.00"))]


def edge_model(spark) -> SalesModel:
    return SalesModel(
        deals=spark.createDataFrame(DEAL_ROWS, DEALS),
        accounts=spark.createDataFrame(ACCOUNT_ROWS, ACCOUNTS),
        programs=spark.createDataFrame(PROGRAM_ROWS, PROGRAMS),
        reps=spark.createDataFrame(REP_ROWS, SALES_REPS),
        targets=spark.createDataFrame(TARGET_ROWS, TARGETS),
    )
