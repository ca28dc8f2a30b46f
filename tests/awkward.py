"""Generate synthetic input tables covering the edge cases their schemas allow.

Values are drawn from small pools to produce frequent ties, duplicates and conflicts. All columns
except row identifiers are nullable, one hot customer key accounts for a third of the rows, and
some text is deliberately malformed.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

from tests.support import HEADER, make_export_rows, row
from tillbook.schema import SALES_COLUMNS
from tillbook.sources.csv_files import EXPORT_HEADERS

VALUE_POOLS = {
    "ship_mode": ["Ground", "ground", ""],
    "customer_name": [
        "Ada Elm",
        "ADA\xa0ELM",
        "Elm, Ada",
        "",
        " ",
        'Bo "B"\nFir',
        "Çy\\",
        "Ωdi😀",
    ],
    "segment": ["Household", "Business"],
    "country": ["Velmorand"],
    "city": ["Alder", "Birch", " Birch"],
    "state": ["Alderia"],
    "region": ["East", "West", ""],
    "category": ["Interiors", "Stationery"],
    "sub_category": ["Desks", "Pens", "Clips", "pens"],
    "product_name": ["Desk", '14" frame, oak', "Pen\r\nset", "#1", "é" * 2000, "", '"'],
    "sales": [
        "0",
        "1.005",
        "1.0049",
        "1.01",
        "-1.005",
        "50",
        "50.0001",
        "-50",
        "700",
        "2500.75",
    ],
    "quantity": [-1, 0, 1, 3],
    "discount": ["0", "0.125", "0.13", "1", "15", "-0.0001"],
    "profit": ["0", "-0.005", "7.5", "-20"],
}
DIRTY_VALUES = [
    *[
        "",
        " ",
        " 12 ",
        "-0",
        "3.0",
        "two",
        "$12.5",
        "1,204.50",
        "1.2E+3",
        "NaN",
        "15%",
        "12\n",
    ],
    *[
        "9" * 18,
        "9" * 19,
        "0." + "3" * 18,
        "0." + "3" * 19,
        "9" * 14 + ".995",
        ".5",
        "5.",
        "+5",
    ],
    *[
        "2/30/2016",
        "7/4/16",
        "02/09/2016",
        " 11/8/2015",
        "2015-2-1",
        "2016-02-29",
        "2015-02-29",
    ],
]


def _random_sales_row(rng, years):
    order_date = date(
        rng.choice(years), rng.choice([1, 2, 6, 12]), rng.choice([1, 2, 28])
    )
    customer_id = "HOT" if rng.random() < 1 / 3 else f"C{int(rng.expovariate(1 / 25))}"
    values = {name: rng.choice(pool) for name, pool in VALUE_POOLS.items()} | {
        "order_id": f"O{rng.randrange(90)}",
        "order_date": order_date,
        "ship_date": order_date + timedelta(rng.choice([-1, 0, 2, 9])),
        "customer_id": rng.choice([customer_id] * 30 + [customer_id.lower(), ""]),
        "postal_code": rng.choice(["", f"{rng.randrange(60):05d}"]),
        "product_id": f"P{int(rng.expovariate(1 / 20))}",
    }
    null_overrides = {name: None for name in values if rng.random() < 0.08}
    return row(row_id=rng.randrange(900), **values | null_overrides)


def _add_duplicates(rng, rows):
    duplicates = rng.sample(rows, len(rows) // 8)
    resent_rows = rng.sample(rows, len(rows) // 8)
    return (
        rows
        + duplicates
        + [record | {"row_id": rng.randrange(900)} for record in resent_rows]
    )


def _to_dirty_strings(rng, record):
    fields = {
        name: "" if record[name] is None else str(record[name])
        for name in SALES_COLUMNS
    }
    return fields | {
        name: rng.choice(DIRTY_VALUES) for name in rng.sample(SALES_COLUMNS, 4)
    }


def _random_csv_record(rng, fields):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerow(
        fields
    )
    record = (
        buffer.getvalue()
        .removesuffix("\r\n")
        .encode("latin-1", "replace")
        .decode("latin-1")
    )
    malformed = [
        record[: rng.randrange(len(record))],
        record + ",",
        "",
        HEADER,
        'x"' + record,
    ]
    return rng.choice(malformed) if rng.random() < 0.15 else record


def _generate_exports(rng, rows):
    reversed_columns = SALES_COLUMNS[::-1]
    layouts = [
        (HEADER, SALES_COLUMNS),
        (
            ",".join(f'" {name.upper()} "' for name in reversed_columns),
            reversed_columns,
        ),
        (HEADER + ',"Till, No",', (*SALES_COLUMNS, "city", "state")),
        (HEADER + ",order-id,x,x", (*SALES_COLUMNS, "city", "city", "city")),
        (HEADER.removesuffix(",Profit"), SALES_COLUMNS[:-1]),
        ("\xef\xbb\xbf" + HEADER, SALES_COLUMNS),
        ('"' + HEADER, SALES_COLUMNS),
        ("", SALES_COLUMNS),
    ]
    records = make_export_rows(0, HEADER)
    for file_id, (header, columns) in enumerate(layouts, start=1):
        dirty_rows = [
            _to_dirty_strings(rng, record)
            for record in rng.sample(rows, len(rows) // (2 * file_id))
        ]
        body = [
            _random_csv_record(rng, [fields[name] for name in columns])
            for fields in dirty_rows
        ]
        records += make_export_rows(file_id, header, *body)
    return [record | {"record_no": 3 * record["record_no"] + 4} for record in records]


def _generate_feed(rng, rows):
    deliveries = []
    for delivery_id, record in enumerate(rows):
        placed_at = datetime(
            2018, rng.choice([1, 3]), rng.choice([1, 31]), rng.choice([0, 23])
        )
        delay = timedelta(seconds=rng.choice([-60, 60, 48 * 3600, 48 * 3600 + 0.001]))
        timestamps = {
            "received_at": placed_at + delay,
            "placed_at": rng.choice([placed_at] * 9 + [None]),
        }
        deliveries.append(record | timestamps | {"delivery_id": delivery_id})
    return deliveries


def _generate_corrections(rng, rows):
    changes = [
        record
        | {
            "change_id": change_id,
            "changed_at": datetime(2018, rng.choice([1, 2]), rng.choice([1, 2])),
            "change_type": rng.choice(
                ["upsert", "upsert", "delete", "review", "DELETE", None]
            ),
            "row_id": rng.randrange(100),
        }
        for change_id, record in enumerate(rows)
    ]
    return changes + rng.sample(changes, len(changes) // 8)


def generate_edge_case_tables(seed, size=400):
    """Generate rows for all five input tables, keyed by table name."""
    rng = random.Random(seed)

    def generate_rows(count, years):
        return [_random_sales_row(rng, years) for _ in range(count)]

    raw_rows = _add_duplicates(rng, generate_rows(size, [2014, 2016, 2017]))
    header_row = dict(zip(SALES_COLUMNS, EXPORT_HEADERS)) | {"row_id": " ROW ID"}
    text_rows = [
        *[_to_dirty_strings(rng, record) for record in raw_rows],
        header_row,
        {},
    ]
    return {
        "sales_raw": raw_rows,
        "sales_csv": _generate_exports(rng, raw_rows),
        "sales_text": [
            record | {"import_no": import_no}
            for import_no, record in enumerate(text_rows)
        ],
        "sales_feed": _generate_feed(
            rng,
            _add_duplicates(
                rng, generate_rows(size // 2, [2018]) + raw_rows[: size // 10]
            ),
        ),
        "sales_corrections": _generate_corrections(
            rng, generate_rows(size // 3, [2015, 2017])
        ),
    }
