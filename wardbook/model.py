"""The hospital data model: thirteen tables with their column types and constraints.

Source files arrive as text. Every source row carries two metadata columns: `row_seq`, its unique
position in source order, and `batch_no`, which identifies its source file. "First" and "earlier"
always mean a lower `row_seq`.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal
from enum import Enum

ROW_SEQ = "row_seq"
BATCH_NO = "batch_no"

ID_TYPE = "bigint"
MONEY_TYPE = "decimal(10,2)"
MONEY_TOTAL_TYPE = "decimal(20,2)"
TIMESTAMP_TYPE = "timestamp_ntz"

# Allowed values for each categorical column.
GENDERS = ("male", "female")
SEVERITIES = ("low", "moderate", "high", "critical")
PAYMENT_METHODS = ("cash", "credit_card", "debit_card", "insurance", "online")
PAYMENT_STATUSES = ("pending", "completed", "failed", "refunded")

# Abbreviations that the front desk uses for a patient's gender.
GENDER_SYNONYMS = (("m", "male"), ("f", "female"))


class LoadTimeDefault(Enum):
    """Sentinel for a column default that is resolved at load time."""

    LOAD_TIME = "load time"


@dataclass(frozen=True)
class Field:
    """A column definition with its parsing options and validation constraints.

    Attributes:
        type: Spark SQL type of the stored value.
        required: Whether null values are rejected.
        max_length: Maximum string length in characters.
        minimum, maximum: Inclusive numeric bounds.
        listed: Allowed values of a categorical column. Values are lowercased when parsed.
        phone: Whether the value must be exactly eleven ASCII digits.
        parent: Name of the referenced table, if the column is a foreign key.
        default: Value to use when the column is missing from a file.
        trim: Whether to strip leading and trailing whitespace when parsing.
        blank_is_null: Whether a string that is empty after trimming is parsed as null.
        synonyms: Pairs of an accepted spelling and its canonical value in `listed`.
        rounded: Whether this integer column accepts fractions and rounds them half to even.
        delivered_as: Column name in the source files, if different from `name`.
    """

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    minimum: int | Decimal | None = None
    maximum: int | Decimal | None = None
    listed: tuple[str, ...] = ()
    phone: bool = False
    parent: str | None = None
    default: int | bool | LoadTimeDefault | None = None
    trim: bool = False
    blank_is_null: bool = False
    synonyms: tuple[tuple[str, str], ...] = ()
    rounded: bool = False
    delivered_as: str | None = None

    @property
    def given_name(self) -> str:
        """The column's name in the source tables."""
        return self.delivered_as or self.name

    @property
    def given_type(self) -> str:
        """The column's type in the source tables, where everything except IDs is a string."""
        return ID_TYPE if self.type == ID_TYPE else "string"

    @property
    def is_number(self) -> bool:
        return self.type in ("int", ID_TYPE) or self.type.startswith("decimal")


@dataclass(frozen=True)
class Table:
    """A table definition with its columns, keys and source mapping.

    Attributes:
        key: Primary key columns.
        unique: Other columns whose non-null values must be unique, each checked independently.
        omittable: Columns that are loaded as null when missing from a file.
        kind: For a table sourced from `contacts`, the `kind` value that selects its rows.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    unique: tuple[str, ...] = ()
    omittable: tuple[str, ...] = ()
    kind: str | None = None

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def parents(self) -> list[str]:
        return list(dict.fromkeys(field.parent for field in self.foreign_keys))

    @property
    def schema(self) -> str:
        """The typed schema as a DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def given_schema(self) -> str:
        """The schema as a DDL string, using the raw source types."""
        return ", ".join(f"{field.name} {field.given_type}" for field in self.fields)

    @property
    def source(self) -> str:
        """Name of the source table that holds this table's rows."""
        return "contacts" if self.kind else self.name

    @property
    def renames(self) -> dict[str, str]:
        """Mapping from source to target column names, where they differ."""
        return {
            field.delivered_as: field.name
            for field in self.fields
            if field.delivered_as
        }


def _id(name: str, parent: str | None = None, required: bool = True) -> Field:
    return Field(name, ID_TYPE, required=required, parent=parent)


def _category_field(name: str, allowed_values: tuple[str, ...]) -> Field:
    return Field(name, required=True, listed=allowed_values, trim=True)


_PHONE_FIELD = Field(
    "phone", required=True, phone=True, trim=True, delivered_as="entry"
)

DOCTORS = Table(
    "doctors",
    (
        _id("doctor_id"),
        Field("first_name"),
        Field("last_name"),
        Field("age", "int"),
        Field("email"),
        _category_field("gender", GENDERS),
        Field("specialization"),
        Field("graduation_year", "int"),
        Field("university_grade"),
        Field("educational_degree"),
        Field("hire_year", "int"),
        Field("years_of_experience", "int"),
        Field("rating_avg", "decimal(3,2)"),
        Field("salary", MONEY_TYPE),
    ),
    key=("doctor_id",),
)

PATIENTS = Table(
    "patients",
    (
        _id("patient_id"),
        Field("first_name", required=True, max_length=50),
        Field("last_name", required=True, max_length=50),
        Field("gender", required=True, listed=GENDERS, synonyms=GENDER_SYNONYMS),
        Field("age", "int", required=True, minimum=0, maximum=120),
        Field("height_cm", "decimal(5,2)", minimum=Decimal("0.01")),
        Field("weight_kg", "decimal(5,2)", minimum=Decimal("0.01")),
        Field("country", max_length=50),
        Field("city", max_length=50),
        Field("visits_count", "int", required=True, minimum=0, default=0),
    ),
    key=("patient_id",),
)

CHRONIC_DISEASES = Table(
    "chronic_diseases",
    (_id("disease_id"), Field("disease_name", required=True, max_length=100)),
    key=("disease_id",),
    unique=("disease_name",),
)

DEPARTMENTS = Table(
    "departments",
    (
        _id("department_id"),
        Field("department_name", required=True, max_length=100),
        Field("department_code", required=True, max_length=20),
        Field("head_doctor_id", ID_TYPE, parent="doctors", delivered_as="doctor_id"),
        Field("current_occupancy", "int", minimum=0, default=0),
        Field("max_capacity", "int", required=True, minimum=1),
        Field("num_staff", "int", required=True, minimum=0),
        Field("working_hours", max_length=50),
        Field("emergency_support", "boolean", required=True, default=False),
    ),
    key=("department_id",),
    unique=("department_code",),
)

APPOINTMENTS = Table(
    "appointments",
    (
        _id("appointment_id"),
        _id("doctor_id", "doctors"),
        _id("patient_id", "patients"),
        Field("appointment_date", TIMESTAMP_TYPE, required=True),
        Field("notes", max_length=255),
    ),
    key=("appointment_id",),
)

VISITS = Table(
    "visits",
    (
        _id("visit_id"),
        _id("patient_id", "patients"),
        Field("visit_date", "date", required=True),
    ),
    key=("visit_id",),
)

MEDICAL_RECORDS = Table(
    "medical_records",
    (
        _id("record_id"),
        _id("patient_id", "patients"),
        _id("doctor_id", "doctors"),
        _id("department_id", "departments"),
        Field("diagnosis", required=True, max_length=255, trim=True),
        _category_field("severity_level", SEVERITIES),
        Field("prescription_cost", MONEY_TYPE, required=True, minimum=0),
        Field("record_date", "date", required=True, default=LoadTimeDefault.LOAD_TIME),
    ),
    key=("record_id",),
)

PAYMENTS = Table(
    "payments",
    (
        _id("payment_id"),
        _id("patient_id", "patients"),
        _id("appointment_id", "appointments", required=False),
        _id("record_id", "medical_records", required=False),
        _id("department_id", "departments", required=False),
        _category_field("method", PAYMENT_METHODS),
        Field("amount", MONEY_TYPE, required=True, minimum=0),
        Field(
            "payment_date",
            TIMESTAMP_TYPE,
            required=True,
            default=LoadTimeDefault.LOAD_TIME,
        ),
        _category_field("payment_status", PAYMENT_STATUSES),
        Field("transaction_id", max_length=100, trim=True, blank_is_null=True),
    ),
    key=("payment_id",),
    unique=("transaction_id",),
    omittable=("appointment_id", "record_id", "department_id", "transaction_id"),
)

DOCTOR_DEPARTMENTS = Table(
    "doctor_departments",
    (
        _id("doctor_id", "doctors"),
        _id("department_id", "departments"),
        Field("workload_hours_week", "int", required=True, minimum=0, rounded=True),
    ),
    key=("doctor_id", "department_id"),
)

DOCTOR_PHONES = Table(
    "doctor_phones",
    (_id("doctor_id", "doctors"), _PHONE_FIELD),
    key=("doctor_id", "phone"),
    kind="doctor_phone",
)

PATIENT_PHONES = Table(
    "patient_phones",
    (_id("patient_id", "patients"), _PHONE_FIELD),
    key=("patient_id", "phone"),
    kind="patient_phone",
)

DOCTOR_WORKPLACES = Table(
    "doctor_workplaces",
    (
        _id("doctor_id", "doctors"),
        Field(
            "workplace", required=True, max_length=100, trim=True, delivered_as="entry"
        ),
    ),
    key=("doctor_id", "workplace"),
    kind="workplace",
)

DEPARTMENT_EQUIPMENT = Table(
    "department_equipment",
    (
        _id("department_id", "departments"),
        Field("equipment_name", required=True, max_length=100, trim=True),
    ),
    key=("department_id", "equipment_name"),
)

# Database tables by name, in dependency order (parents before children).
TABLES = {
    table.name: table
    for table in (
        DOCTORS,
        PATIENTS,
        CHRONIC_DISEASES,
        DEPARTMENTS,
        APPOINTMENTS,
        VISITS,
        MEDICAL_RECORDS,
        PAYMENTS,
        DOCTOR_DEPARTMENTS,
        DOCTOR_PHONES,
        PATIENT_PHONES,
        DOCTOR_WORKPLACES,
        DEPARTMENT_EQUIPMENT,
    )
}

# Disease files contain per-patient findings, but only the disease catalogue is stored.
DISEASE_FINDINGS = replace(
    CHRONIC_DISEASES,
    fields=(*CHRONIC_DISEASES.fields, _id("patient_id", "patients", required=False)),
    omittable=("patient_id",),
)

# The thirteen input feeds.
FEEDS = TABLES | {DISEASE_FINDINGS.name: DISEASE_FINDINGS}

# Data column names and types of the eleven source tables that supply the feeds.
SOURCE_SCHEMAS = {
    **{
        feed.name: {field.given_name: field.given_type for field in feed.fields}
        for feed in FEEDS.values()
        if not feed.kind
    },
    "contacts": {
        "kind": "string",
        "doctor_id": ID_TYPE,
        "patient_id": ID_TYPE,
        "entry": "string",
    },
}

# Inpatient stays and upcoming appointments. Reports read these tables, but loads never store them.
ADMISSIONS = Table(
    "admissions",
    (
        _id("admission_id"),
        _id("patient_id"),
        _id("department_id"),
        Field("admitted_at", TIMESTAMP_TYPE, required=True),
        Field("discharged_at", TIMESTAMP_TYPE),
    ),
    key=("admission_id",),
)

BOOKINGS = Table(
    "bookings",
    (
        _id("booking_id"),
        _id("doctor_id"),
        _id("patient_id", required=False),
        _id("department_id", required=False),
        Field("starts_at", TIMESTAMP_TYPE, required=True),
        Field("duration_minutes", "int", required=True, minimum=1),
    ),
    key=("booking_id",),
)

# Column names and types of every supported source table.
ALL_SOURCE_SCHEMAS = SOURCE_SCHEMAS | {
    table.name: {field.name: field.given_type for field in table.fields}
    for table in (ADMISSIONS, BOOKINGS)
}


def normalize_table_name(raw_name: str) -> str:
    """Maps an external table name, such as `DoctorPhone`, to its name in the model.

    Matching ignores case, underscores and a trailing `s`. Unknown names are just lowercased.
    """

    def stem(name: str) -> str:
        return name.lower().replace("_", "").removesuffix("s")

    return next(
        (name for name in TABLES if stem(name) == stem(raw_name)), raw_name.lower()
    )
