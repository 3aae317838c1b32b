"""Small source tables for tests. All names, numbers and malformed lines are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from smelthouse.schemas import (
    BRONZE_SCHEMAS,
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from smelthouse.sources.archive import ARCHIVE, ARCHIVE_SCHEMA

Rows = Sequence[tuple]

# Valid baseline data: two customers, two versions of one product and three order lines.
CLEAN_FEEDS = {
    CUSTOMERS: [
        (1, "KD1", "Ada", "Quill", "M", "F", date(2023, 1, 5)),
        (2, "KD2", "Bo", "Marsh", "S", "M", date(2023, 2, 6)),
    ],
    PRODUCTS: [
        (
            10,
            "SH-DT-TENT-1",
            "Dome Tent",
            50,
            "M",
            datetime(2022, 1, 1),
            datetime(2022, 12, 31),
        ),
        (11, "SH-DT-TENT-1", "Dome Tent", 60, "M", datetime(2023, 1, 1), None),
    ],
    SALES: [
        ("ON1", "TENT-1", 1, 20220301, 20220303, 20220315, 100, 1, 100),
        ("ON2", "TENT-1", 2, 20230401, 20230402, 20230415, 240, 2, 120),
        ("ON3", "TENT-1", 2, 20230501, 20230502, 20230515, 120, 1, 120),
    ],
    DEMOGRAPHICS: [
        ("NASKD1", date(1980, 5, 5), "Female"),
        ("NASKD2", date(1990, 6, 6), "M"),
    ],
    LOCATIONS: [("KD-1", "DE"), ("KD-2", "Norway")],
    CATEGORIES: [("SH_DT", "Shelter", "Dome Tents", "Yes")],
}


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write all source tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in {**BRONZE_SCHEMAS, ARCHIVE: ARCHIVE_SCHEMA}.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def csv_line(row: tuple) -> str:
    return ",".join("" if value is None else str(value) for value in row)


def write_csv(path: Path, lines: Iterable[str], header: str = "any header") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\r\n" for line in (header, *lines)).encode())


def write_delivery(folder: Path, **overrides: Rows) -> str:
    """Write ``CLEAN_FEEDS`` as CSV files, replacing the rows of any feed in ``overrides``."""
    for feed, rows in (CLEAN_FEEDS | overrides).items():
        write_csv(folder / feed / "export.csv", map(csv_line, rows))
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write tables sampled from a few edge-case values to produce many nulls, ties, duplicates and near matches."""
    rng = random.Random(seed)
    archive = []
    for feed_idx, (feed, rows) in enumerate(_generate_edge_case_feeds(rng, 50).items()):
        for part in (0, 1):
            lines = [csv_line(row) for row in rows[part::2]]
            malformed = [
                "",
                " ",
                "END OF FILE",
                lines[0] + ",",
                lines[0].replace(",", ",+" + "x" * 50, 1),
            ]
            header = ",".join(BRONZE_SCHEMAS[feed].names)
            file_lines = [
                header,
                *rng.sample(
                    [*lines, *malformed, header], len(lines) + len(malformed) + 1
                ),
            ]
            archive += [
                (feed, feed_idx // 2 * 2 + part, 3 + 2 * i, line)
                for i, line in enumerate(file_lines)
            ]
    rng.shuffle(archive)
    return write_tables(
        folder, **_generate_edge_case_feeds(rng, 40), **{ARCHIVE: archive}
    )


def _generate_edge_case_feeds(rng: random.Random, n_customers: int) -> dict[str, Rows]:
    def pick_or_null(*values):
        return None if rng.random() < 0.07 else rng.choice(values)

    def perturb_key(key: str):
        return pick_or_null(*[key] * 9, key.lower(), f"{key} ", f" {key}", f"{key}\t")

    def make_customer():
        customer_id = rng.randrange(n_customers)
        return (
            pick_or_null(*[customer_id] * 30, -customer_id, 2**40 + customer_id),
            perturb_key(f"KD{customer_id - rng.choice([0] * 9 + [1])}"),
            pick_or_null(
                "Ada", "ADA ", " Adda", "Åda", "Аня", "A\U0001d11ea", "", "Ada Q"
            ),
            pick_or_null("Quill", "quill", "Quil", "Qiull", '"Quill"', "uill", "  "),
            pick_or_null("M", "s", " M ", "Married", ""),
            pick_or_null("F", "m ", "Male", "\tF"),
            pick_or_null(date(2020, 1, 1), date(2020, 1, 2), date(2024, 2, 29)),
        )

    def make_product():
        start_dates = (
            datetime(2021, 1, 1),
            datetime(2021, 1, 1, 9, 30),
            datetime(2022, 3, 1),
            datetime(2023, 7, 1),
        )
        key = f"{rng.choice(['SH-DT'] * 4 + ['GA-GR', 'XX-YY'])}{rng.choice('------_')}P{rng.randrange(9)}"
        return (
            pick_or_null(*range(80)),
            perturb_key(rng.choice([key] * 15 + ["SH", "SH-DT-"])),
            pick_or_null("Crag Tent", " Lane Grill", "Écru 7 ", ""),
            pick_or_null(0, -3, 10, 25),
            pick_or_null("M ", "r", "S", "T ", "Z"),
            pick_or_null(*start_dates),
            pick_or_null(*start_dates, None, datetime(2022, 2, 28)),
        )

    def make_order_line():
        base_date = date(2021, 1, 1) + timedelta(days=rng.randrange(0, 1277, 11))
        edge_case_dates = (
            0,
            -2023011,
            2023011,
            20230231,
            20241301,
            19991231,
            20000101,
            20500101,
            20990101,
        )
        valid_dates = [
            int(f"{base_date + timedelta(days=rng.randrange(limit)):%Y%m%d}")
            for limit in (2, 9, 12)
        ]
        quantity = pick_or_null(1, 1, 1, 2, 3, 0, -2)
        price = pick_or_null(20, 20, 20, 25, 200, 2, 0, -25)
        return (
            perturb_key(f"ON{rng.choice([0, *[rng.randrange(4 * n_customers)] * 2])}"),
            perturb_key(rng.choice(["P0", *[f"P{rng.randrange(11)}"] * 3, ""])),
            pick_or_null(1, *[rng.randrange(n_customers + 8)] * 2),
            *[
                pick_or_null(*[valid_date] * 60, *edge_case_dates)
                for valid_date in valid_dates
            ],
            pick_or_null(*[(quantity or 0) * (price or 0)] * 6, 0, -7, 50),
            quantity,
            price,
        )

    def make_demographics():
        birthdates = (
            *[date(1980, 1, 1)] * 9,
            date(1924, 12, 31),
            date(1925, 1, 1),
            date(2025, 1, 1),
            date(2025, 1, 2),
        )
        prefix = rng.choice(["NAS", "NAS", "NAS", "nas", "", "NASNAS"])
        return (
            perturb_key(f"{prefix}KD{rng.randrange(n_customers)}"),
            pick_or_null(*birthdates),
            pick_or_null("F", " male", "Female", " ", "U"),
        )

    def make_location():
        country = pick_or_null(
            "DE",
            "us ",
            " USA",
            "Österreich",
            "ÖSTERREICH",
            "日本",
            "  ",
            "Chile\t",
            "n/a",
        )
        return (
            perturb_key(f"KD{rng.choice('-----–')}{rng.randrange(n_customers)}"),
            country,
        )

    def generate_with_duplicates(make_row, n: int) -> Rows:
        rows = [make_row() for _ in range(n)]
        return rows + rng.choices(rows, k=n // 8)

    categories = [
        ("SH_DT", "Shelter", " Dome Tents", "Yes"),
        ("sh_dt ", "SHELTER ", None, "yes"),
        ("GA_GR", "Galley", "Grills", None),
        ("NV_CP", "Navigation", "Compasses", "No "),
        (None, "Services", "Unsorted", None),
    ]
    return {
        CUSTOMERS: generate_with_duplicates(make_customer, 120),
        PRODUCTS: generate_with_duplicates(make_product, 50),
        SALES: generate_with_duplicates(make_order_line, 500),
        DEMOGRAPHICS: generate_with_duplicates(make_demographics, 70),
        LOCATIONS: generate_with_duplicates(make_location, 50),
        CATEGORIES: categories + categories[2:4],
    }
