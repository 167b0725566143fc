"""Small marketplace datasets for tests. All ids, names, comments and corrupt records are synthetic."""

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.sources.schemas import (
    CSV_RECORDS,
    EXTRACT_TABLES,
    LANDED_TABLES,
    LOADABLE_TABLES,
)

SCHEMAS = {
    **EXTRACT_TABLES,
    "csv_records": CSV_RECORDS,
    "csv_later_records": CSV_RECORDS,
}

STATUSES = ["delivered"] * 8 + ["Delivered", "delivered ", "shipped"]
STATUSES += ["canceled", "CANCELLED", "cancel_requested", "", None]
CITIES = [
    "São Zé",
    "sao ze",
    " SÃO ZÉ ",
    "São Zé",
    "são  zé",
    'vila "a", b',
    "",
    "  ",
    "NA",
    None,
]
STATES = ["AA", "AA", "aa", " AA", "BB", "ÇC", "", None]
ZIPS = [
    "01037",
    "1037",
    "00007",
    "7",
    "55555",
    "99999",
    "123456",
    " 1037",
    "x",
    "",
    None,
]
CATEGORIES = ["beds", "toys", "Toys", "água", "zinc", "😀", "ｚ", "", None]
MEASURES = [
    "3",
    "250",
    " 4 ",
    "7.25",
    ".5",
    "5.",
    "-3",
    "0",
    "1e3",
    "1e999",
    "inf",
    "-Infinity",
]
MEASURES += ["", " ", "NA", "nan", "12,5", "1d", "0x1A", "350g", "4\n", "\t4", None]
COMMENTS = [
    "Ótimo produto, ótimo preço",
    "ÓTIMO produto",
    'veio "quebrado", péssimo',
    "linha\num\r\ndois\rtrês",
]
COMMENTS += [
    "barra \\ final \\",
    " 😀 ",
    "\t",
    "NA",
    "null",
    "#nota",
    "nul\0 dentro, aqui",
    "",
    "",
    None,
]
PRICES = [
    "10.00",
    "10.00",
    "10.00",
    "10.01",
    "2.00",
    "50.00",
    "50.01",
    "1.99",
    "0.00",
    "-5.00",
    "9999999999.99",
    None,
]

# A synthetic shop with one order: three items in three categories, two reviews and one payment.
MINIMAL_MARKET_CSV = {
    "orders": ["o1,c1,delivered,2023-01-05 10:00:00,2023-01-05 11:00:00,,,"],
    "order_items": [
        "o1,1,p1,s1,,10.00,1.00",
        "o1,2,p2,s1,,20.00,1.00",
        "o1,3,p3,s1,,30.00,1.00",
    ],
    "order_payments": ["o1,1,voucher,1,63.00"],
    "order_reviews": ["r1,o1,5,,,,", 'r2,o1,2,,"two\nlines",,'],
    "customers": ["c1,u1,01037,city,AA"],
    "sellers": ["s1,00007,town,BB"],
    "products": ["p1,beds,1,1,1,1,1,1,1", "p2,toys,,,,,,,", "p3,,NA,1,1,1,1,1,1"],
}


def parse_timestamp(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def to_decimal(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def write_table(path: Path | str, schema: StructType, rows: list) -> None:
    """Write tuples or dicts to a single Parquet file. Columns missing from a dict are written as null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_extract(folder: Path, **tables: list) -> str:
    """Write an extract with the given rows and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_table(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def to_csv_record(row: tuple, quote_all: bool = False) -> str:
    """Serialize a row as a standard CSV record."""

    def format_field(value) -> str:
        text = (
            ""
            if value is None
            else str(
                value.replace(microsecond=0)
                if isinstance(value, dt.datetime)
                else value
            )
        )
        needs_quotes = quote_all or any(char in text for char in '",\r\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(map(format_field, row))


def make_landed_records(
    table: str, csv_rows: list[str], folder: str = "drop", name: str | None = None
) -> list[tuple]:
    """Build the records for one landing file, starting with the header."""
    header = ",".join(LOADABLE_TABLES[table].names)
    return [
        (folder, name or f"shop_{table}_dataset.csv", index, text)
        for index, text in enumerate([header, *csv_rows])
    ]


def write_files(folder: Path, records: list[tuple], line_end: str = "\n") -> str:
    """Append each record to its landing file under `folder` and return the folder path."""
    for drop_folder, name, _, text in sorted(records):
        (folder / drop_folder).mkdir(parents=True, exist_ok=True)
        with open(
            folder / drop_folder / name, "a", encoding="utf-8", newline=""
        ) as file:
            file.write(text + line_end)
    return str(folder)


def make_edge_case_market(seed: int) -> dict[str, list]:
    """Generate tables with ties, nulls, duplicate rows, orphaned foreign keys and skew, but no primary key conflicts."""
    rng = random.Random(seed)
    tables = _tables(rng)
    return {
        **tables,
        "csv_records": _make_dirty_landing_records(rng, _tables(rng)),
        "csv_later_records": _make_schema_drift_records(rng, _tables(rng)),
    }


def _tables(rng: random.Random) -> dict[str, list]:
    def random_key(prefix: str, count: int, nullable: bool = True) -> str | None:
        """Return a skewed foreign key: about a third reference one hot key, and a few have no parent row."""
        draw = rng.random()
        if draw < 0.03:
            return rng.choice([None, ""]) if nullable else ""
        return f"{prefix}{0 if draw < 0.36 else rng.randrange(count + 2)}"

    def random_timestamp(base_time: dt.datetime | None = None) -> dt.datetime | None:
        """Return a nullable, low-cardinality timestamp. Some are exactly 90 days apart, and some fall in a DST gap."""
        if rng.random() < 0.07:
            return None
        if base_time:
            days = rng.choice([-1, 0, 0, 1, 3, 4, 7, 8, 30])
            return base_time + dt.timedelta(
                days=days, microseconds=rng.choice([0, 0, 250])
            )
        days = rng.choice([-180, -90, -7, -1, 0, 1, 6, 27, 90, 130, 180, 300])
        return parse_timestamp("2023-03-12 02:30:00") + dt.timedelta(days=days)

    def random_price() -> Decimal | None:
        return to_decimal(rng.choice(PRICES))

    def make_order(order_id: str) -> tuple:
        purchased_at = random_timestamp()
        base_time = purchased_at or parse_timestamp("2023-01-01")
        return (
            order_id,
            random_key("c", 60),
            rng.choice(STATUSES),
            purchased_at,
            *(random_timestamp(base_time) for _ in range(4)),
        )

    def add_duplicates(rows: list) -> list:
        all_rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 5
        rng.shuffle(all_rows)
        return all_rows

    def random_location() -> tuple:
        return rng.choice(ZIPS), rng.choice(CITIES), rng.choice(STATES)

    headers = [make_order(f"o{n}") for n in range(150)]
    items = [
        (
            random_key("o", 150, False),
            n,
            random_key("p", 90),
            random_key("s", 12),
            random_timestamp(),
            random_price(),
            random_price(),
        )
        for n in range(700)
    ]
    payment_types = ["voucher", " Voucher ", "credit_card", "unknown", "", None]
    payments = [
        (
            f"o{rng.randrange(155)}",
            n,
            rng.choice(payment_types),
            rng.choice([0, 1, 3, None]),
            random_price(),
        )
        for n in range(220)
    ]
    scores = [1, 1, 2, 3, 4, 5, 5, 0, None]
    reviews = [
        (
            rng.choice([f"r{rng.randrange(400)}"] * 20 + [""]),
            random_key("o", 150, False) if n % 4 == 0 else f"o{rng.randrange(152)}",
            rng.choice(scores),
            rng.choice(COMMENTS),
            rng.choice(COMMENTS),
            random_timestamp(),
            random_timestamp(),
        )
        for n in range(220)
    ]
    export_times = [
        parse_timestamp("2023-12-31 23:59:59"),
        parse_timestamp("2024-01-01"),
        parse_timestamp("2024-02-01"),
    ]
    updates = [
        (n, rng.choice(export_times), *make_order(random_key("o", 160, False)))
        for n in range(120)
    ]
    updates += [(200 + n, export_times[2], *headers[n]) for n in range(20, 26)]
    coordinates = [
        0.0,
        -0.0,
        -23.5,
        -23.25,
        -22.0,
        10.125,
        90.0,
        91.0,
        -181.0,
        float("nan"),
        None,
    ]
    return {
        "order_headers": headers,
        "order_items": add_duplicates(items),
        "order_payments": add_duplicates(payments),
        "order_reviews": add_duplicates(reviews),
        "order_updates": add_duplicates(updates),
        "customers": [
            (f"c{n}", random_key("u", 60), *random_location()) for n in range(60)
        ]
        + [("idle", None, *random_location())],
        "sellers": [
            (seller_id, *random_location())
            for seller_id in [*(f"s{n}" for n in range(12)), "idle"]
        ],
        "products": [
            (f"p{n}", rng.choice(CATEGORIES), *rng.choices(MEASURES, k=7))
            for n in range(90)
        ],
        "geolocation": [
            (rng.choice(ZIPS), *rng.choices(coordinates, k=2), *random_location()[1:])
            for _ in range(400)
        ],
        "category_translation": [
            ("beds", "furniture"),
            ("toys", "furniture"),
            ("zinc", None),
        ],
    }


def _make_schema_drift_records(
    rng: random.Random, tables: dict[str, list]
) -> list[tuple]:
    """Build CSV records for the tables and order updates with reordered, extra, duplicate, missing or unparsable columns."""
    records = []
    for table in [*LANDED_TABLES, "order_updates"]:
        columns, rows = (
            LOADABLE_TABLES[table].names,
            tables["order_headers" if table == "orders" else table],
        )
        for offset, folder in enumerate(
            ["shuffled", "marked", "short", "broken", "headless"]
        ):
            column_indices = rng.sample(
                range(len(columns)), len(columns) - (folder == "short")
            )
            header = [
                *(f" {columns[i].upper()}" for i in column_indices),
                'a "b", c',
                columns[column_indices[0]],
            ]
            file_rows = [
                header,
                *(
                    [*(row[i] for i in column_indices), "x", "y"]
                    for row in rows[offset::5]
                ),
            ]
            csv_rows = [
                to_csv_record(row, quote_all=folder == "marked") for row in file_rows
            ] + ["a,b", 'a"b', "," * 21_000]
            csv_rows[0] = {"marked": chr(0xFEFF), "broken": 'a"b,'}.get(
                folder, ""
            ) + csv_rows[0]
            file_records = [
                (folder, f"shop_{table}_dataset.csv", *record)
                for record in enumerate(csv_rows)
            ]
            records += file_records[folder == "headless" :]
    return records


def _make_dirty_landing_records(
    rng: random.Random, tables: dict[str, list]
) -> list[tuple]:
    """Build CSV records split across two folders, with duplicate keys in every table and some malformed records."""
    corruptions = [
        lambda text: text + ",extra",
        lambda text: text.partition(",")[2],
        lambda text: 'a"b' + text,
        lambda text: '"a"b,' + text,
        lambda text: text.replace("-0", "-3", 1),
        lambda text: text.replace(".", ".000", 1),
        lambda text: "",
    ]
    records = []
    for table in LANDED_TABLES:
        rows = tables["order_headers" if table == "orders" else table]
        conflicting_rows = [
            (row[0], *other[1:]) for row, other in zip(rows[:6], rng.sample(rows, 6))
        ]
        for folder, file_rows in (
            ("first", rows[::2] + rows[:4]),
            ("second", rows[1::2] + conflicting_rows),
        ):
            csv_rows = [
                to_csv_record(row, quote_all=folder == "second") for row in file_rows
            ]
            single_line_rows = [
                text for text in csv_rows if "\n" not in text and "\r" not in text
            ]
            records += make_landed_records(
                table,
                csv_rows
                + [corrupt(rng.choice(single_line_rows)) for corrupt in corruptions],
                folder,
            )
    return [
        *records,
        *make_landed_records(
            "order_reviews",
            [to_csv_record(tables["order_reviews"][0])],
            "second",
            "shop_order_reviews_dataset.CSV",
        ),
        *make_landed_records("sellers", [], "only a header+1"),
        *make_landed_records(
            "orders", ["half"], "no csv", "shop_orders_dataset.csv.tmp"
        ),
        *make_landed_records(
            "geolocation",
            ["1,2", "01037,-23.5,1e-05,a,", "7,,-46,,AA", "7,nan,1,a,b", "7,1,2d,a,b"],
            "extras",
        ),
        *make_landed_records(
            "category_translation",
            ["a,b"],
            "extras",
            "product_category_name_translation.csv",
        ),
        *make_landed_records(
            "sellers", ["x"], "extras", "shop_Big_dashop_taset.csv.csv"
        ),
        *make_landed_records("sellers", ["x"], "extras", "ORDERS_old.csv"),
    ]
