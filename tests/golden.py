"""A hand-sized set of made-up shop rows that trips every check, with
padding, NULLs, repeated rows, orphans and future dates."""

import datetime as dt
from decimal import Decimal

from shopstar import schemas

D = dt.date
M = Decimal

AS_OF = D(2025, 1, 1)

CUSTOMERS = [
    (1, " Ana Li ", "ANA@example.com ", " port-au-prince", D(2024, 1, 5)),
    (2, "Bo Ray", "ana@example.com", "PORT-AU-PRINCE", D(2024, 1, 20)),
    (3, "Cy Dao", None, "oslo", D(2024, 2, 1)),
    (4, "Di Eng", None, None, None),
    (5, "Ed Fox", "ed@example.com", "Oslo", D(2099, 1, 1)),
]
PRODUCTS = [
    (1, "Lamp", "Home", M("10.00")),
    (2, "Lamp", "Home", M("10.00")),
    (3, " Mug ", " HOME", M("2.50")),
    (4, "Pen", "office", M("0.00")),
]
ORDERS = [
    (1, 1, 1, 2, D(2024, 1, 10), "completed"),
    (2, 1, 2, 1, D(2024, 4, 9), " Returned"),
    (3, 1, 3, 0, D(2024, 7, 9), "pending"),
    (4, 2, 3, 20, D(2024, 1, 15), "Completed "),
    (5, 3, 4, 1, D(2024, 2, 1), "completed"),
    (6, 9, 8, 1, D(2099, 1, 1), None),
    (7, 9, 8, 1, D(2099, 1, 1), None),
    (8, 2, None, -1, D(2024, 1, 16), "cancelled"),
]
PAYMENTS = [
    (1, 1, D(2024, 1, 11), M("10.00"), "Card"),
    (2, 1, D(2024, 1, 11), M("10.00"), "Card"),
    (3, 4, D(2024, 1, 14), M("0.00"), "cash"),
    (4, 5, D(2099, 1, 1), M("5.00"), None),
    (5, 99, None, M("3.00"), " Cash"),
]


def write_golden(spark, folder: str) -> str:
    """Store the rows as a source folder and return it."""
    for spec, rows in (
        (schemas.CUSTOMERS, CUSTOMERS),
        (schemas.PRODUCTS, PRODUCTS),
        (schemas.ORDERS, ORDERS),
        (schemas.PAYMENTS, PAYMENTS),
    ):
        spark.createDataFrame(rows, spec.schema).coalesce(1).write.parquet(f"{folder}/{spec.source}.parquet")
    return folder
