"""Small source tables with a high proportion of edge-case rows.

All names, numbers and malformed strings are synthetic. IDs are drawn from small ranges, so
duplicate keys occur within and across batches, and ID 1 is a hot key.
"""

from __future__ import annotations

import csv
import io
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from wardbook import model
from wardbook.model import PAYMENT_METHODS, SEVERITIES, PAYMENT_STATUSES
from wardbook.plans.wide_table import WIDE_TABLE_SCHEMA

EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "1,250.00",
        "12 approx",
        "1d",
        "0x10",
        "٣",
        "+-3",
    ),
    *(
        "1e3",
        "-1e15",
        "1e15",
        "99999999.995",
        "3000000000",
        "-5",
        "-0",
        "-0.004",
        "0",
        "2.5",
        "3.5",
    ),
    *("\u00a012.0\t", "+7", "12.", ".5", "1.005", "120", "121"),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "tbd",
        "0000-00-00",
        "2023-02-30",
        "01/02/2023",
        "2023-1-5",
        "2023-01-05 25:00:00",
    ),
    *(
        "2023-01-05 10:00",
        "2023-01-05 10:00:00Z",
        " 2023-01-31T23:59:59.999\n",
        "2024-02-29",
    ),
    "2023-03-12 02:30:00",
]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        "  ",
        "NA",
        "NULL",
        "All",
        "x" * 300,
        " padded\u00a0",
        "Ünï 😀",
        'say "hi", \\ ok',
    ),
    *("two\nlines", "carriage\r\nreturn\r", '""', "# hash", "back\\"),
]
DEVICES = [
    "Pump",
    "Pump",
    "Pump",
    "Pump_1",
    "Pump_2",
    "Pump_1_1",
    "PUMP",
    "Pump ",
    "y" * 99,
]
PHONES = [f"0100000000{i}" for i in range(9)]
EDGE_CASE_PHONES = [
    None,
    "",
    "12345",
    " 01000000001\n",
    "+2 0100-000-0002",
    "٠١٠٠٠٠٠٠٠٠١",
]

TABLE_SCHEMAS = (
    model.SOURCE_SCHEMAS
    | {"dashboard_lines": {"csv_line": "string"}}
    | model.ALL_SOURCE_SCHEMAS
)


class MessyValueGenerator(Random):
    """Generate mostly valid values, with occasional edge cases."""

    def mostly(
        self, valid_value: object, edge_cases: list, edge_case_rate: float = 0.1
    ) -> object:
        return (
            self.choice(edge_cases) if self.random() < edge_case_rate else valid_value
        )

    def id(self, max_id: int) -> int | None:
        return self.mostly(self.randint(1, max_id), [None, 1, 1, -4, 2**40], 0.15)

    def reference(self, max_id: int) -> int | None:
        return self.mostly(self.id(max_id), [1, 1, 1, 9001, 9002], 0.25)

    def whole(self, low: int, high: int) -> str | None:
        return self.mostly(str(self.randint(low, high)), EDGE_CASE_NUMBERS)

    def amount(self, low: int, high: int) -> str | None:
        return self.mostly(f"{self.uniform(low, high):.2f}", EDGE_CASE_NUMBERS, 0.2)

    def time(self) -> str | None:
        date_part = f"2023-{self.choice([1, 2, 4, 5]):02}-{self.randint(1, 9):02}"
        time_part = (
            f" {self.randint(8, 11):02}:{self.choice([0, 15, 30, 45, 50]):02}:00"
        )
        return self.mostly(date_part + time_part, EDGE_CASE_TIMESTAMPS)

    def text(self, *choices: str) -> str | None:
        return self.mostly(self.choice(choices), EDGE_CASE_TEXTS)

    def category(self, allowed_values: tuple[str, ...]) -> str | None:
        value = self.choice(allowed_values)
        return self.mostly(
            value, [None, "other", value.upper(), f"\t{value.title()}\u00a0"], 0.15
        )

    def doctors(self, batch: int) -> list:
        gender = self.choice(
            ["Male", " female\u00a0", *(["M", None] if batch == 2 else [])]
        )
        years = [self.whole(1990, 2020), self.whole(1, 30)]
        return [
            *(
                self.id(50),
                self.text("Ama", "Bo"),
                self.text("Cy", "Dee"),
                self.whole(25, 70),
            ),
            *(
                self.text("a@staff.example"),
                gender,
                self.text("Heart", "Bones", "heart"),
            ),
            *(self.whole(1980, 2020), self.text("A", "B"), self.text("PhD"), *years),
            *(
                self.mostly(self.amount(1, 5), ["5", "5.00", "10"], 0.3),
                self.amount(2000, 9000),
            ),
        ]

    def patients(self, batch: int) -> list:
        gender = self.choice(
            ["Male", "f", "M", *([" Male ", "U"] if batch == 4 else [])]
        )
        return [
            *(self.id(70), self.text("Eli", "Fay"), self.text("Gus", "Hal"), gender),
            *(self.whole(0, 99), self.amount(100, 200), self.amount(40, 120)),
            *(
                self.text("Veldoria", "Ostrane"),
                self.text("North", "South"),
                self.whole(0, 9),
            ),
        ]

    def departments(self, batch: int) -> list:
        hours = self.text(
            "8 AM - 9 AM", "9 AM - 5 PM", "10 PM - 9 AM", "8:30 am - 12 pm"
        )
        emergency = self.mostly(
            self.choice(["yes", "no", " TRUE", "0"]), [None, "on call"]
        )
        return [
            *(
                self.id(12),
                self.text("Ward A", "Ward B", "Ward C"),
                self.text("D1", "d1 ", "Q" * 18),
            ),
            *(
                self.reference(50),
                self.whole(0, 30),
                self.whole(0, 20),
                self.whole(0, 9),
            ),
            *(hours, emergency),
        ]

    def appointments(self, batch: int) -> list:
        notes = self.mostly("Check-up", EDGE_CASE_TEXTS, 0.4)
        return [
            self.id(150),
            self.reference(50),
            self.reference(70),
            self.time(),
            notes,
        ]

    def visits(self, batch: int) -> list:
        return [self.id(200), self.reference(70), self.time()]

    def medical_records(self, batch: int) -> list:
        return [
            *(self.id(150), self.reference(70), self.reference(50), self.reference(12)),
            *(
                self.text("Flu", "Burn"),
                self.category(SEVERITIES),
                self.amount(5, 400),
                self.time(),
            ),
        ]

    def payments(self, batch: int) -> list:
        foreign_keys = [
            self.mostly(self.reference(n), [None], 0.3) for n in (150, 150, 12)
        ]
        transaction_id = self.text(
            f"TX{self.randint(1, 300)}", f" tx{self.randint(1, 300)}"
        )
        return [
            *(
                self.id(300),
                self.reference(70),
                *foreign_keys,
                self.category(PAYMENT_METHODS),
            ),
            *(
                self.amount(0, 900),
                self.time(),
                self.category(PAYMENT_STATUSES),
                transaction_id,
            ),
        ]

    def doctor_departments(self, batch: int) -> list:
        return [
            self.reference(50),
            self.reference(12),
            self.mostly("20", EDGE_CASE_NUMBERS, 0.5),
        ]

    def department_equipment(self, batch: int) -> list:
        return [self.reference(12), self.text(*DEVICES)]

    def chronic_diseases(self, batch: int) -> list:
        name = f"Illness {self.randint(1, 25)}"
        return [
            self.id(150),
            self.text(name, name, name.upper(), name + " "),
            self.reference(70),
        ]

    def contacts(self, batch: int) -> list:
        kind = self.choice(["doctor_phone", "patient_phone", "workplace"])
        phone = self.choice(
            [PHONES[0], self.choice(PHONES), f"{self.randint(1, 60):011}"]
        )
        entry = (
            self.text(*DEVICES)
            if kind == "workplace"
            else self.mostly(phone, EDGE_CASE_PHONES, 0.2)
        )
        return [kind, self.reference(20), self.reference(70), entry]

    def admissions(self, batch: int) -> list:
        timestamps = self.mostly(
            sorted([self.time(), self.time()], key=str), [[self.time()] * 2]
        )
        return [self.id(150), self.reference(25), self.reference(12), *timestamps]

    def bookings(self, batch: int) -> list:
        minutes = self.mostly(
            self.choice(["10", "15", "30", "90"]), ["3000", "2000000"], 0.04
        )
        foreign_keys = [self.reference(12), self.reference(70), self.reference(12)]
        return [
            self.id(300),
            *foreign_keys,
            self.time(),
            self.mostly(minutes, EDGE_CASE_NUMBERS),
        ]

    def dashboard_lines(self, batch: int) -> list:
        choices_by_column = {
            "gender": ("male", "female"),
            "country": ("Veldoria", "Isles, The"),
            "disease_name": [f"Illness {i}" for i in range(14)],
            "severity_level": SEVERITIES,
            "method": ("cash", "insurance"),
            "payment_status": ("completed", "failed"),
        }

        def generate_value(name: str, data_type: str) -> str | None:
            if data_type == "string":
                return self.text(*choices_by_column.get(name, ("One", 'Screen 27"')))
            return self.time() if name.endswith("date") else self.whole(1, 30)

        fields = [
            generate_value(field.name, field.type) for field in WIDE_TABLE_SCHEMA.fields
        ]
        buffer = io.StringIO()
        csv.writer(buffer).writerow(
            self.mostly(fields, [fields[:9], [*fields, ""], fields * 2])
        )
        return [self.mostly(buffer.getvalue()[:-2], [None, ""], 0.03)]


ROW_COUNTS = {
    "doctors": 90,
    "patients": 120,
    "departments": 24,
    "payments": 400,
    "contacts": 450,
}


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table in source order, split into batches 1, 2 and 4."""
    generator = MessyValueGenerator(seed)
    source_tables = {}
    for name, columns in TABLE_SCHEMAS.items():
        row_count, row_seq, source_tables[name] = ROW_COUNTS.get(name, 200), -50, []
        for i in range(row_count):
            row_seq += generator.choice([1, 1, 7, 10**13])
            batch = 1 if i < 0.45 * row_count else 2 if i < 0.75 * row_count else 4
            values = dict(zip(columns, getattr(generator, name)(batch), strict=True))
            source_tables[name].append(
                {"row_seq": row_seq, "batch_no": batch, **values}
            )
    return source_tables


def build_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the source table's schema, filling missing values with null."""
    arrow_types = {"bigint": pa.int64(), "string": pa.string()}
    batch_fields = [] if name == "dashboard_lines" else [("batch_no", pa.int32())]
    fields = [
        ("row_seq", pa.int64()),
        *batch_fields,
        *((c, arrow_types[t]) for c, t in TABLE_SCHEMAS[name].items()),
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def write(source_tables: dict[str, list[dict]], output_dir: Path) -> str:
    """Write every source table to Parquet in random row order; omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        rows = source_tables.get(name, [])
        shuffled = Random(0).sample(rows, len(rows))
        pq.write_table(
            build_arrow_table(name, shuffled), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read(source_dir: str) -> dict[str, list[dict]]:
    """Read every source table in a directory as a list of rows sorted by `row_seq`."""
    paths = {name: f"{source_dir}/{name}.parquet" for name in TABLE_SCHEMAS}
    return {
        name: pq.read_table(path).sort_by("row_seq").to_pylist()
        for name, path in paths.items()
    }
