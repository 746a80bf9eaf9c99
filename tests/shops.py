"""Small shop datasets for tests. All rows, including the malformed ones, are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from ordermart.business import GUEST_PERSON_ID, REGION_STATES
from ordermart.schemas import INPUT_COLUMNS

REGIONS = [(code, region) for region, codes in REGION_STATES.items() for code in codes]
NAN = float("nan")

# An export small enough to work out every result by hand.
SMALL_SHOP_CSVS = {
    "customers": """customer_id,customer_city,customer_state
c1,sao paulo,sp
c2,SAO PAULO,SP
c3,olho d'agua,PB
c4,,XX
c3,mogi-guacu,SP
""",
    "products": """product_id,product_category_name,product_weight_g
p1,toys,500
p2,,5000
p3,toys,0
p4,garden,
p5,garden,5003
p1,books,-1
""",
    "orders": """order_id,customer_id,order_status,order_purchase_timestamp,order_delivered_customer_date
o1,c1,delivered,2017-01-01 23:00:00,2017-01-09 22:59:59
o2,c2,DELIVERED,2017-01-01 23:00:00,2017-01-02 01:00:00
o3,c3,delivered,2019-01-01 00:00:00,2019-01-11 00:00:00
o4,c4,delivered,2015-12-31 12:00:00,2015-12-31 11:00:00
o5,c1,,2019-01-01 00:00:01,
o6,c9,delivered,not a date,2017-02-01 00:00:00
o7,c1,canceled,,
""",
    "order_items": """order_id,order_item_id,product_id,price,freight_value
o1,1,p1,50.00,10.00
o1,2,p2,50.01,0.00
o2,1,p1,200.00,5.00
o3,1,p3,500.00,20.00
o4,1,p4,,3.00
o5,1,p5,500.01,-1.00
o6,1,p9,0.00,4.00
o8,1,p1,10.00,1.00
o8,1,p1,10.00,1.00
""",
}

_SPELLINGS = ["são paulo", "SAO PAULO", "sa\u0303o  paulo ", "sao paolo", "sao pulo"]
_CITIES = [*_SPELLINGS, "d'água-sul 2b", "itu", "it", "", None]
_STATES = ["SP", "sp", "SP", "RJ", "AM", "rs", "XX", " SP", None]
_RARE_STATUSES = [
    "DELIVERED",
    "delivered ",
    "shipped",
    "Canceled",
    "unavailable",
    "in_transit",
    "",
    None,
]
_STATUSES = ["delivered"] * 9 + _RARE_STATUSES
_EDGE_CASE_TIMESTAMPS = [
    None,
    "soon",
    "2017-03-04",
    "2017-02-30 10:00:00",
    "2017-03-04T10:00:00",
    "2017-03-04 24:00:00",
    "2017-03-04 10:00:00 ",
    "0000-00-00 00:00:00",
    "1500-02-03 04:05:06",
    "2015-12-31 23:59:59",
    "2016-01-01 00:00:00",
    "2017-10-15 00:30:00",
    "2018-12-31 23:59:59",
    "2019-01-01 00:00:00",
    "2088-01-01 00:00:00",
]
_EDGE_CASE_NUMBERS = ["12,50", "$40", " 3", "1e3", "3000000000", ".5", "+2"]
_EDGE_CASE_AMOUNTS = [
    None,
    NAN,
    0.0,
    -7.5,
    50.0,
    200.0,
    500.0,
    0.005,
    1.125,
    12345.0,
    2.5e9,
]


def write_csv_files(directory: Path, csv_by_name: dict[str, str]) -> str:
    """Write each CSV string to ``<name>.csv`` in ``directory`` and return the directory path."""
    for name, text in csv_by_name.items():
        path = directory / f"{name}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(directory)


class _MessyDataGenerator(random.Random):
    """Generate random rows with one hot key per entity. Any value may be null, duplicated or invalid."""

    def id(self, prefix: str, cardinality: int, hot: float = 0.0) -> str | None:
        random_value = self.random()
        return (
            None
            if random_value < 0.03
            else f"{prefix}{0 if random_value < 0.03 + hot else self.randrange(cardinality)}"
        )

    def moment(self) -> datetime:
        return datetime(2018, 3, 1) + timedelta(hours=self.randrange(0, 240 * 24, 7))

    def time(self, timestamp: datetime) -> str | None:
        return (
            self.choice(_EDGE_CASE_TIMESTAMPS)
            if self.random() < 0.15
            else str(timestamp)
        )

    def amount(self, upper_bound: int) -> float | None:
        return (
            self.choice(_EDGE_CASE_AMOUNTS)
            if self.random() < 0.15
            else self.randrange(1, upper_bound * 100) / 100
        )

    def customer(self, hot: float) -> tuple:
        person_id = (
            GUEST_PERSON_ID if self.random() < 0.05 else self.id("u", 70, hot=0.1)
        )
        return (
            self.id("c", 70, hot),
            person_id,
            self.choice(_CITIES),
            self.choice(_STATES),
        )

    def product(self) -> tuple:
        category = self.choice(
            ["toys", "TOYS", "garden", " books", "Unknown", "", None, None, None]
        )
        weight = self.choice(
            [
                None,
                NAN,
                0.0,
                -1.0,
                500.0,
                5000.0,
                *(self.randrange(9000) / 1 for _ in range(6)),
            ]
        )
        return (
            self.id("p", 50, hot=0.1),
            category,
            weight,
            self.choice([None, "", 'a "quoted", word', "c:\\dir 🙂"]),
        )

    def order(self, hot: float) -> tuple:
        purchased_at = self.moment()
        event_times = [
            purchased_at + timedelta(hours=self.randrange(-5, hours))
            for hours in (30, 90, 400, 400)
        ]
        raw_timestamps = [
            self.time(timestamp) for timestamp in (purchased_at, *event_times)
        ]
        return (
            self.id("o", 160, hot),
            self.id("c", 75, hot=0.33),
            self.choice(_STATUSES),
            *raw_timestamps,
        )

    def item(self) -> tuple:
        order_item_id = self.choice([None, *range(1, 12)])
        return (
            self.id("o", 170, hot=0.33),
            order_item_id,
            self.id("p", 55, hot=0.33),
            self.amount(600),
            self.amount(40),
        )

    def arrivals(self, rows: list[tuple]) -> list[tuple]:
        """Prepend non-contiguous sequence numbers and return the rows in random order."""
        sequenced_rows = [(10**10 + 7 * index, *row) for index, row in enumerate(rows)]
        return self.sample(sequenced_rows, len(sequenced_rows))

    def feed(self, rows: list[tuple]) -> list[tuple]:
        """Build a change feed with frequent timestamp ties and some duplicate updates."""
        timestamps = [self.moment() for _ in range(len(rows) // 2)]
        updates = self.arrivals([(self.choice(timestamps), *row) for row in rows])
        return updates + self.choices(updates, k=len(rows) // 8)

    def csv_lines(self, entity: str, rows: list[tuple]) -> list[str]:
        """Return the lines of a CSV file with random column order, random quoting and a few malformed records."""
        columns = [*INPUT_COLUMNS[entity], "Note.1"]
        column_order = self.sample(range(len(columns)), len(columns))
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator="\n",
        )
        buffer.write(self.choice(["", "\ufeff", "\n"]))
        writer.writerow([columns[index] for index in column_order])
        for row in rows:
            fields = [(*row, "x")[index] for index in column_order]
            fields = [
                self.choice(["", "NA", "#N/A N/A"]) if field is None else field
                for field in fields
            ]
            if self.random() < 0.1 and entity in ("products", "order_items"):
                fields[self.randrange(len(fields))] = self.choice(_EDGE_CASE_NUMBERS)
            writer.writerow(
                self.choice([*[fields] * 20, fields[:-1], [*fields, ""], []])
            )
        return buffer.getvalue().split("\n")

    def csv_file(self, entity: str, rows: list[tuple]) -> str:
        """Return CSV text with multiline fields, unescaped quotes, and duplicate and empty column names."""
        extra_column_generators = {
            "note": lambda: self.choice(
                ["two\nlines", "a\r\n\r\nb,c", "cr\ronly", '"', '5" nail', "plain", ""]
            ),
            "": lambda: self.choice([" 7 ", "+0", "-12"]),
            "Price": lambda: self.choice(["1e3", ".5", "NA", "7"]),
            "note.1": lambda: self.choice(["1e999", "2"]),
        }
        columns = [*INPUT_COLUMNS[entity], "note", *extra_column_generators]
        column_order = self.sample(range(len(columns)), len(columns))
        line_ending = self.choice(["\n", "\r\n", "\r"])

        def format_field(field: object) -> str:
            text = "" if field is None else str(field)
            needs_quotes = (
                text.startswith('"')
                or any(char in text for char in ",\r\n")
                or self.random() < 0.2
            )
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        records = [",".join(format_field(columns[index]) for index in column_order)]
        for row in rows:
            values = [
                *row,
                *(extra_column_generators[name]() for name in columns[len(row) :]),
            ]
            fields = [format_field(values[index]) for index in column_order]
            malformed_records = [
                [*fields, "x"],
                [],
                [*fields[:-1], '"a" b'],
                [self.choice(_EDGE_CASE_NUMBERS[1:])] * len(fields),
            ]
            records.append(",".join(self.choice([*[fields] * 40, *malformed_records])))
        prefix = self.choice(["", "\ufeff", "\n"])
        suffix = self.choice(["", line_ending, f'{line_ending}x,"open\nend'])
        return prefix + line_ending.join(records) + suffix

    def blocks(self, text: str) -> list[str]:
        """Split text into blocks at random offsets."""
        offsets = sorted(
            self.choices(range(len(text) + 1), k=len(text) // self.choice([3, 40, 900]))
        )
        return [
            text[start:end]
            for start, end in zip([0, *offsets], [*offsets, len(text)], strict=True)
        ]

    def exports(self, rows_by_entity: dict[str, list[tuple]]) -> list[tuple]:
        """Return the blocks of three exports, each with a different sample of rows, plus a few edge-case files."""
        files = [
            (
                date(2019, month, 1),
                entity,
                f"{entity}/part_{part}.csv",
                self.csv_file(entity, self.sample(rows, 30)),
            )
            for month in (1, 2, 3)
            for entity, rows in rows_by_entity.items()
            for part in (1, 0)
        ]
        files += [
            (date(2019, 1, 1), "orders", "orders/empty.csv", "order_id"),
            (
                date(2019, 3, 1),
                "customers",
                "customers/late.csv",
                "customer_id,customer_state\nc,much too long",
            ),
            (date(2019, 4, 1), "sellers", "sellers/all.csv", "seller_id\ns1"),
        ]
        return self.arrivals(
            [
                (*metadata, block)
                for *metadata, text in files
                for block in self.blocks(text)
            ]
        )


def generate_messy_tables(seed: int, scale: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every source table, with a wide range of data quality issues."""
    generator = _MessyDataGenerator(seed)
    rows_by_entity = {
        "customers": [generator.customer(hot=0.05) for _ in range(110 * scale)],
        "products": [generator.product() for _ in range(80 * scale)],
        "orders": [generator.order(hot=0.03) for _ in range(240 * scale)],
        "order_items": [generator.item() for _ in range(800 * scale)],
    }
    overlong_rows = [
        ("c1", "u1", "x" * 256, "SP"),
        ("c200", "u1", "itu", "y" * 11),
        ("z" * 256, None, None, None),
    ]
    lines = [
        (entity, f"part_{part}.csv", line)
        for entity, rows in rows_by_entity.items()
        for part in range(3)
        for line in generator.csv_lines(entity, rows[part::3])
    ]
    lines += [("orders", "header_only.csv", "order_id"), ("orders", "blank.csv", "")]
    lines += [
        ("sellers", "part_0.csv", "seller_id,price"),
        ("sellers", "part_0.csv", "s1,free"),
    ]
    return {
        **{
            f"raw_{entity}": generator.arrivals(rows)
            for entity, rows in rows_by_entity.items()
        },
        "order_updates": generator.feed(
            [generator.order(hot=0.33) for _ in range(120 * scale)]
        ),
        "customer_updates": generator.feed(
            [
                *(generator.customer(hot=0.33) for _ in range(150 * scale)),
                *overlong_rows,
            ]
        ),
        "export_lines": generator.arrivals(lines),
        "export_blocks": generator.exports(rows_by_entity),
        "state_regions": REGIONS,
    }
