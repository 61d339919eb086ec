"""Small tables of edge-case values. All data is synthetic, including the malformed text."""

import math
import random
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_feed, make_lines
from tillsight.runtime import create_small_table
from tillsight.schema import LINE_COLUMNS

_EDGE_CASE_LABELS = (
    "North",
    "north",
    "North ",
    "",
    "NA",
    "é",
    "é",
    "￮",
    "\U0001f6d2",
    None,
)
_EDGE_CASE_NAMES = (
    "Ada",
    " Ada",
    'Bo "B", Jr',
    "back\\slash\\",
    "two\nlines",
    "#first",
    "x" * 5000,
    "",
    None,
)
_EDGE_CASE_DATES = (
    *(
        "2023-04-03",
        "2023-04-09",
        " 2024-02-29 ",
        "4/3/2023",
        "12/31/2021",
        "03/04/2023",
    ),
    *(
        "2023-03-12 02:30:00",
        "2023-04-03 23:00:00",
        "2023-04-04 01:00:00",
        "2023-04-03 00:00:00",
    ),
    *(
        "2023-02-29",
        "13/4/2023",
        "0001-01-01",
        "2023-4-3",
        "45019",
        "pending",
        "",
        None,
    ),
)
_VALUES_BY_COLUMN = {
    "order_id": (*(f"O{number}" for number in range(40)), "", None),
    "order_date": _EDGE_CASE_DATES,
    "ship_date": _EDGE_CASE_DATES,
    "customer_id": ("C1", "C2", "c1", "", None),
    "customer_name": _EDGE_CASE_NAMES,
    "product_id": ("P1", "P2", "", None),
    "product_name": _EDGE_CASE_NAMES,
    "segment": _EDGE_CASE_LABELS[:4] + (None,),
    **dict.fromkeys(
        ("ship_mode", "state_province", "region", "category", "sub_category"),
        _EDGE_CASE_LABELS,
    ),
    "sales": (0.0, 0.1, 0.2, -0.3, 19.99, 250.0, -250.0, 1234.5678, math.nan, None),
    "quantity": (1, 1, 2, 3, 5, 0, -2, 90, None),
    "discount": (
        0.0,
        -0.0,
        0.1,
        0.1001,
        0.2,
        0.3,
        0.8,
        0.81,
        1.0,
        -0.001,
        math.nan,
        None,
    ),
    "profit": (
        0.0,
        1.005,
        7.25,
        12.5,
        33.3333,
        -4.75,
        -612.3457,
        905.125,
        math.nan,
        None,
    ),
    "year": (2022, 2023, 2023, 987, None),
    "month": (1, 4, 12, 123, None),
    "shipping_days": (0, 1, 2, 3, 4, -6, 30, None),
}

HEADER = "Order ID,Customer ID,Customer Name,Segment,Sales,Quantity,Discount,Profit"
_QUOTED_HEADER = ",".join(f'"{name}"' for name in HEADER.split(","))
EDGE_CASE_EXPORTS = (
    b"",
    b"\xef\xbb\xbf",
    b"\r\n\n",
    HEADER.encode(),
    f"{HEADER}\nO1,C1,Ada,Home,1.5,3.0,0.1,-2\n\nO1,C1,Ada,Home,1.5,3.0,0.1,-2".encode(),
    f"{HEADER}\r\nO2,C2,Zoë,NA,tbd,3.5,1e-1,$14.99\r\nO3,C3\r\nO4,C4,Al,Home,1,1,0,0,extra\r\n".encode(
        "latin-1"
    ),
    f'﻿ Year ,Note,{HEADER}\n2023,"a,\r\nb",O5,007,"5"" x, y\\","",12,"2",.5,"12,50"\n,,,,,,,,,\n'.encode(),
    f'\n{_QUOTED_HEADER}\nO6,C6, ロム ,null, 7 ,+4,nan,1.\n \n""\n'.encode(),
    b"Order ID,sales,Profit\nO7,1,2\nO8,1,2,3\nO9\n",
    b"Row ID\n99999999999999999999\n-007\n",
    b"Year\n12E3456\n",
)


def make_edge_case_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Build the four source tables. A third of the order lines are duplicates of a single row."""
    rng = random.Random(7)

    def make_random_line(row_id: int | None) -> dict:
        return {
            "row_id": row_id,
            **{name: rng.choice(values) for name, values in _VALUES_BY_COLUMN.items()},
        }

    random_lines = [
        make_random_line(rng.choice([None, *range(300)])) for _ in range(400)
    ]
    lines_df = make_lines(
        spark,
        *random_lines,
        *random_lines[:9],
        *[dict.fromkeys(LINE_COLUMNS)] * 2,
        *[{"row_id": 1}] * 200,
    )
    messages = [
        (feed_id, rng.randrange(0, 96, 12), make_random_line(rng.randrange(250, 350)))
        for feed_id in range(150)
    ]
    outlet_columns = {
        "city": F.col("region"),
        "weight_kg": F.col("sales") / 10,
        "gift_wrap": F.col("quantity") > 1,
        "paid_date": F.col("ship_date"),
        "updated_by": F.col("ship_mode"),
    }
    file_rows = (
        (file_id, "export.csv", datetime(2025, 1, 1), content)
        for file_id, content in enumerate(EDGE_CASE_EXPORTS, -1)
    )
    return {
        "order_lines": lines_df,
        "order_feed": make_feed(
            spark, *messages, *messages[:20], (999, 0, make_random_line(1))
        ),
        "order_files": create_small_table(
            spark,
            file_rows,
            "file_id bigint, file_name string, received_at timestamp_ntz, content binary",
        ),
        "outlet_lines": lines_df.withColumns(outlet_columns).drop(
            "ship_date", "ship_mode", "postal_code", "year", "month", "shipping_days"
        ),
    }
