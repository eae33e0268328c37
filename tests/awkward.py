"""Small test tables covering edge cases and invalid data.

All data is synthetic, including the names and the deliberately malformed CSV lines.
"""

from __future__ import annotations

from itertools import product
from math import nan
from random import Random

from tabcast.sources.schemas import SCHEMAS

HUGE_ID = 2**40 + 1

DATES = [
    *("01.01.2021", "2.3.2021", "29.02.2024", "31.10.2023", "15.06.2022", "05.10.1582"),
    *(
        "29.02.2021",
        "31.04.2022",
        "00.01.2021",
        "01.01.0000",
        "001.01.2021",
        "01.01.21",
    ),
    *("2021-01-01", " 01.01.2021", "01.01.2021\n", "٠١.٠١.٢٠٢١", "", None),
]

TEXTS = [
    *("plain", "Plain", "plain ", " lead", "café", "café", "🙂", "～", "#hash"),
    *(
        'say "hi", then',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "a\r\nb",
        "a\rb",
        ",",
    ),
    *("null", "NaN", "\t", "long " * 3000, "", None),
]

NUMBER_FIELDS = [
    *(
        "",
        '""',
        "0",
        "-3",
        "+4",
        "007",
        '"12"',
        "1.5",
        ".5",
        "5.",
        "1e3",
        "-2E-2",
        '"1,5"',
        "?",
    ),
    *(" 1", "1 ", "1f", "0x1F", "NaN", "Infinity", "١", ".", "e5", "1_000"),
    *("9223372036854775807", "9223372036854775808", "-9223372036854775808"),
]

TEXT_FIELDS = [
    "",
    '""',
    "x",
    " x ",
    '"a, b"',
    '"a ""b"" c"',
    '""""',
    "é",
    'a"b',
    '"a"b',
    '"open',
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every declared table. Only primary keys are always non-null and unique."""
    rng = Random(seed)
    return {
        **_make_retail_tables(rng),
        **_make_passenger_tables(rng),
        **_make_delivery_tables(rng),
    }


def _make_retail_tables(rng: Random) -> dict[str, list[tuple]]:
    pick = rng.choice
    shop_ids = [0, 1, 2, 3, -4, HUGE_ID]
    item_ids = [*range(len(TEXTS) - 1), HUGE_ID]
    prices = [9.99, 10.0, 250.5, 7000.0] * 3 + [
        0.0,
        -0.0,
        -1.0,
        -2.5,
        99999.5,
        1e5,
        3e5,
        nan,
        None,
    ]
    counts = [*(1.0, 1.0, 2.0) * 3, 0.0, 0.5, 10.0, -1.0, 999.0, 1000.0, nan, None]
    sales = []
    for _ in range(1500):
        month = pick([0, 1, 2, 31, 32, 33, 33, 34, -1, None])
        group_key = (month, pick([*shop_ids, 77, None]), pick([*item_ids, 88, None]))
        # Add skew: a third of the rows share one (month, shop, item) key.
        group_key = pick([group_key, group_key, (33, 1, 2)])
        sales.append((pick(DATES), *group_key, pick(prices), pick(counts)))
    sales += sales[:40]
    correction_keys = [(row[0], row[2], row[3]) for row in sales[:25]] + [
        ("09.09.2019", 1, 1)
    ]
    fix_kinds = ["patch", "patch", "patch", "patch", "drop", "DROP", None]
    all_pairs = product([*shop_ids[1:], 77], [*item_ids[2:], 88])
    pairs = rng.sample(list(all_pairs), 60)

    def make_forecasts(mean: float) -> list[float | None]:
        """Generate forecasts with one constant model, one duplicate and an all-null last model."""
        values = [pick([mean + rng.gauss(0, 3)] * 30 + [nan, None]) for _ in range(12)]
        return [*values[:4], 0.1, values[2], *values[4:], None]

    return {
        "daily_sales": sales,
        "shops": list(zip(shop_ids, ["Север", "Север", "север", "Север ", None, ""])),
        "item_categories": [
            (0, "Игры"),
            (1, "Игры"),
            (2, None),
            (3, "Кино"),
            (4, "Unused"),
        ],
        "item_catalog": [
            (item_id, name, [0, 1, 3, 2, 3, 99, None][index % 7])
            for index, (item_id, name) in enumerate(zip(item_ids, TEXTS))
        ],
        "sales_corrections": [
            (
                correction_id,
                *pick(correction_keys),
                pick(fix_kinds),
                pick([5.0, 6.5, -1.0, nan, None]),
            )
            for correction_id in rng.sample(range(1000), 60)
        ],
        "forecast_keys": [(100 + index, *pair) for index, pair in enumerate(pairs)],
        "model_forecasts": [
            (key, *make_forecasts(rng.uniform(-5, 25))) for key in range(105, 170)
        ],
    }


def _make_passenger_tables(rng: Random) -> dict[str, list[tuple]]:
    pick = rng.choice

    def make_passenger_fields(ports: list[str | None]) -> tuple:
        return (
            pick([1, 2, 3, 3, 3, None]),
            pick(TEXTS),
            pick([*("male", "female") * 4, "Male", "female ", None]),
            pick(
                [0.42, 16.0, 16.5, 30.0, 32.0, 48.0, 64.0, 80.0, 41.3, None, None, nan]
            ),
            pick([0, 0, 0, 0, 2, 10, None]),
            pick([0, 0, 0, 0, 1, None]),
            pick(["T1", "T2", "t1", None]),
            pick(
                [0.0, -0.0, 7.25, 8.05, 102.0, 102.5, 204.0, 409.0, 512.33, nan, None]
            ),
            pick(["C1", None]),
            pick(ports),
        )

    ports = ["S", "S", "S", "C", "s", "S ", "a.b`c", "", None]
    scores = [0.0, 0.2, 0.5, 0.50001, 0.9, nan, None]
    return {
        "passengers_train": [
            (
                passenger_id,
                pick([0, 0, 0, 1, 1, 1, 2, None]),
                *make_passenger_fields(ports),
            )
            for passenger_id in rng.sample(range(-5, 300), 305)
        ],
        # The first IDs overlap with the training table.
        "passengers_test": [
            (passenger_id, *make_passenger_fields([*ports, "V"]))
            for passenger_id in range(290, 400)
        ],
        "passenger_labels": [
            (
                passenger_id,
                pick([0.0, 0.0, -0.0, 1.0, 1.0, 2.0, nan, None]),
                pick(scores),
            )
            for passenger_id in rng.sample(range(280, 420), 120)
        ],
    }


def _make_delivery_tables(rng: Random) -> dict[str, list[tuple]]:
    pick = rng.choice
    lines = []
    feeds = {
        "sales": "daily_sales",
        "train": "passengers_train",
        "test": "passengers_test",
    }
    for feed, table_name in feeds.items():
        schema = SCHEMAS[table_name]
        header = ",".join(schema.names)
        valid_row = [
            "02.01.2021" if column == "sale_date" else "1" for column in schema.names
        ]
        texts = [
            header,
            "",
            ",".join(valid_row[:-1]),
            ",".join([*valid_row, ""]),
            "," * (len(valid_row) - 1),
        ]
        for position, field in enumerate(schema):
            choices = (
                TEXT_FIELDS
                if field.dataType.simpleString() == "string"
                else NUMBER_FIELDS
            )
            for text in DATES[:-1] if field.name == "sale_date" else choices:
                texts.append(
                    ",".join([*valid_row[:position], text, *valid_row[position + 1 :]])
                )
        for start in range(0, len(texts), 4):
            file_header = pick([header] * 6 + ["", '"open', 'a,"",c'])
            for line_no, text in enumerate([file_header, *texts[start : start + 4]], 1):
                lines.append((len(lines), feed, f"{feed}_{start}.csv", line_no, text))
    log_rows = [
        (run, epoch, batch, pick([rng.random()] * 4 + [nan, None]))
        for run in (1, HUGE_ID)
        for epoch in (0, 1)
        for batch in rng.sample(range(45), 36)
    ]
    return {"csv_lines": lines, "training_log": log_rows + log_rows[:30]}
