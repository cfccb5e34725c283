"""Small input tables full of edge cases: nulls, ties, duplicates, hot keys and special characters.

All names, addresses and malformed CSV content are synthetic test data.
"""

import random
from datetime import datetime, timedelta

from dialtally.schemas import (
    ACTIVITY,
    CSV_SCHEMAS,
    DATASETS,
    DELIVERIES,
    PROFILE,
    RULES,
    SALES,
    UPDATES,
)

MAX_INT32 = 2**31 - 1
IDS = [None, -5, 0, 2**40, 2**62, *range(1, 150)]
AREAS = [
    None,
    "",
    "IT",
    "IT",
    "IT",
    "it",
    "IT ",
    "Marketing",
    "Marketing",
    "Café",
    "Cafe\u0301",
    'R&D, "new"',
]
CALLS = [None, -4, 0, 1, 3, 4, 4, 8, 8, 25, 32, 32, MAX_INT32]
NAMES = [
    None,
    "",
    "  ",
    "Ann",
    "ann",
    " Ann",
    "ANN",
    "Bo",
    "Éva",
    "éva",
    'Cy "C", jr',
    "\U0001f600",
    "￮",
    "a\\",
]
ADDRESSES = [
    None,
    "",
    " ",
    ",, ,",
    "Molenweg, 8, 2011 KL",
    "Molenweg, 8, 2011 KL",
    "Molenweg,8,2011\tKL",
    "Molenweg, 8, 2011\x0bKL",
    "Molenweg, 8, 2011\u00a0KL",
    "Molenweg 8a, 2011kl, Haarlem",
    "Dijk, 1, 3022 MN, 2011 KL, Delft",
    "Dijk, 1, 13022 MNO",
    "4033 PQ, Delft",
    "4033 PQ\u2028",
    "Kade, 2, 5044 RS,\nupstairs,\n",
    "١٢٣٤ AB",
]
AMOUNTS = [
    None,
    -1.5,
    0.0,
    -0.0,
    3.125,
    10.0,
    10.0,
    12345678.9,
    *(float(value) for value in range(100, 160)),
]
COMPANIES = [
    None,
    "",
    "--------",
    "---------",
    "Acme",
    "ACME.",
    "Acne",
    "Northwind B.V.",
    "northwind bv",
    "Nortwind BV",
    "Nortwand BV",
    "Nörtwand BV",
    "Norhtwind BV",
    "abcdefg",
    "abcdefgh",
    "abcdefg\U0001f600",
    "long" * 30,
    "long" * 30 + "s",
]
COUNTRIES = [
    None,
    "",
    " ",
    "netherlands",
    " Belgium",
    "Belgium",
    "a/b=c%",
    "..",
    "Österreich",
    "x\ny",
    "z" * 300,
]
PRODUCTS = [None, "", "Lamp", "Lamp", "lamp ", "Desk", "Chair", 'Monitor 27"', "Sofa"]
TIMES = [
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 3, 9, 2, 30),  # Falls in New York's daylight saving time gap.
    *(datetime(2025, month, 1) for month in (1, 2, 5, 7, 9, 10, 12)),
    *(datetime(2025, 8, day, 10) for day in range(1, 30)),
]
DELAYS = [
    *(timedelta(hours=hours) for hours in (0, -1, 168)),
    timedelta(days=7, microseconds=1),
    timedelta(days=130),
]
NUMBER_FIELDS = [
    "",
    '""',
    "007",
    "+7",
    "-1",
    '"3"',
    " 7",
    "2.0",
    "5.",
    ".5",
    "1e3",
    "1d",
    "NaN",
    "n/a",
]
NUMBER_FIELDS += [str(2**31), str(2**63)]
TEXT_FIELDS = [
    "",
    '""',
    " x ",
    '"a,b"',
    r'"say \"hi\", then go"',
    r"back\slash",
    "é",
    "a\rb",
    '27"',
]
TYPICAL_FIELD_VALUES = {
    "area": ["IT", "Marketing"],
    "country": ["Netherlands"],
    "address": ['"Dijk, 1, 3022 MN"'],
}

QUALITY_RULES = [
    (ACTIVITY, "not_null", "area", "ignored", None),
    (ACTIVITY, "not_null", "area", None, 3),
    (ACTIVITY, "not_null", "Area", None, 0),
    (ACTIVITY, "not_null", None, None, 0),
    (ACTIVITY, "row_count", "ignored", None, 220),
    (ACTIVITY, "at_most", "calls_made", "id", 0),
    (ACTIVITY, "at_most", "area", "area", 0),
    (ACTIVITY, "at_most", "calls_made", None, 0),
    (ACTIVITY, "references", "calls_made", "employee_profile.sales_amount", 0),
    (ACTIVITY, "references", "area", "employee_profile.id", 0),
    (ACTIVITY, "references", "area", "phone_sales.country", 0),
    (ACTIVITY, "references", "id", "employee_activity.id", 0),
    (ACTIVITY, "references", "id", "employee_profile", 0),
    (PROFILE, "unique", "sales_amount", None, 0),
    (PROFILE, "non_negative", "name", None, 0),
    (PROFILE, "non_negative", "sales_amount", None, 0),
    (PROFILE, "matches", "name", "^[A-Z]", 0),
    (PROFILE, "matches", "name", "", 0),
    (PROFILE, "matches", "name", "(", 0),
    (PROFILE, "matches", "name", None, 0),
    (PROFILE, "matches", "id", "1", 0),
    (SALES, "at_most", "sold_at", "received_at", 0),
    (SALES, "at_most", "sold_at", "age", 0),
    (SALES, "Unique", "id", None, 0),
    (UPDATES, "row_count", None, None, 0),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for all six input tables, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def pick_skewed(hot_key, other_keys):
        return hot_key if rng.random() < 1 / 3 else pick(other_keys)

    def make_activity() -> tuple:
        return pick(AREAS), pick(CALLS), pick(CALLS)

    def make_profile() -> tuple:
        return pick(NAMES), pick(ADDRESSES), pick(AMOUNTS)

    def make_sale() -> tuple:
        sold_at = pick(TIMES)
        return (
            pick_skewed(7, [None, 2**45, *range(3_000_000_000, 3_000_000_300)]),
            pick_skewed(1, IDS),
            pick(COMPANIES),
            pick(NAMES),
            pick([None, -1, 0, 1, 9, 10, 45, 120, 121, 999]),
            pick_skewed("Netherlands", COUNTRIES),
            pick(PRODUCTS),
            pick([None, -3, 0, *[1, 2, 3] * 20, 40, 900, MAX_INT32]),
            pick([None, *[sold_at] * 15]),
            sold_at + pick(DELAYS),
        )

    activity = [(pick(IDS), *make_activity()) for _ in range(200)]
    profile = [(pick(IDS), *make_profile()) for _ in range(200)]
    profile += [
        (activity[index][0], "Odd", None, float(text))
        for index, text in enumerate(["nan", "inf", "-inf"])
    ]
    sales = [make_sale() for _ in range(900)]
    ops = ["upsert", "upsert", "upsert", "delete", "DELETE"]
    updates = [
        (
            index,
            pick_skewed(1, range(100, 190)),
            pick(ops),
            *make_activity(),
            *make_profile(),
            pick(TIMES),
            pick(TIMES),
        )
        for index in range(200)
    ]
    return {
        ACTIVITY: activity + activity[:19] + [(None,) * 4],
        PROFILE: profile + profile[:20] + [(None,) * 4],
        SALES: sales + sales[:50] + sales[:1] * 300 + [(None,) * 9 + (TIMES[0],)] * 40,
        UPDATES: updates + updates[:20],
        DELIVERIES: _generate_deliveries(rng),
        RULES: [
            (rule_id, *rule)
            for rule_id, rule in enumerate(QUALITY_RULES, start=2**31 - 5)
        ],
    }


def _generate_deliveries(rng: random.Random) -> list[tuple]:
    files = [
        (
            batch,
            dataset,
            _generate_csv_text(
                rng, dataset, damage=rng.choice([0, 0, 0.1, 0.3]) if batch > 1 else 0
            ),
        )
        for batch in range(16)
        for dataset in DATASETS
        if batch < 12 or rng.random() < 0.7
    ]
    files += files[3:9]
    files += [
        (20, SALES, text)
        for text in (
            "",
            "\n",
            "  ",
            " \r\n\n",
            "\t\nx",
            "id",
            "id\n1\r",
            "id,id\n1,2\nid,id",
        )
    ]
    files += [(21, "invoices", "id\n1\n")]
    return [
        (
            file_id,
            batch,
            dataset,
            f"{dataset}.csv",
            rng.choice(TIMES),
            rng.choice([None, *[6] * 9, 7]),
            text,
        )
        for file_id, (batch, dataset, text) in enumerate(files, start=-3)
    ]


def _generate_csv_text(rng: random.Random, dataset: str, damage: float) -> str:
    schema = CSV_SCHEMAS[dataset]
    string_cols = {
        field.name for field in schema if field.dataType.simpleString() == "string"
    }

    def should_corrupt() -> bool:
        return rng.random() < damage

    def make_field(name: str, row_number: int) -> str:
        if should_corrupt():
            return rng.choice(TEXT_FIELDS if name in string_cols else NUMBER_FIELDS)
        return rng.choice(TYPICAL_FIELD_VALUES.get(name, [str(row_number)]))

    header = rng.sample(schema.names, len(schema))
    if should_corrupt():
        header = header[1:]
    if should_corrupt():
        header += [rng.choice(["id", "Id", "note", ""])]
    lines = ["  "] * should_corrupt() + [
        ",".join(f'"{name}"' if should_corrupt() else name for name in header)
    ]
    for row_number in range(1, 7):
        fields = [make_field(name, row_number) for name in header] + [
            "surplus"
        ] * should_corrupt()
        lines += [",".join(fields[:-1] if should_corrupt() else fields)] + [
            ""
        ] * should_corrupt()
    line_end = rng.choice(["\n", "\r\n"])
    return line_end.join(lines) + rng.choice(["", line_end])
