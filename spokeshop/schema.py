"""Declared schema of the shop: tables, column types and lengths, keys, foreign keys.

Everything here is plain data, so integrity checks, loading and cascading deletes work from
one description. Tables are listed parents first.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    length: int | None = None
    required: bool = False


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        """Key columns first, in key order, then the other required columns."""
        extra = [c.name for c in self.columns if c.required and c.name not in self.key]
        return list(self.key) + extra

    @property
    def string_columns(self) -> list[Column]:
        return [c for c in self.columns if isinstance(c.dtype, T.StringType)]


@dataclass(frozen=True)
class ForeignKey:
    child: str
    parent: str
    columns: tuple[str, ...]
    cascade: bool = False


S = T.StringType()
I = T.IntegerType()
D = T.DateType()


def _text(name: str, length: int = 255, required: bool = False) -> Column:
    return Column(name, S, length, required)


# Declared string lengths: codes of makers, bikes and parts 10; personal ID 11;
# phone number 16; street 40; zip code and civic number 20; all other text 255.
MANUFACTURER_ID = 10
BIKE_CODE = 10
PART_CODE = 10
CUSTOMER_ID = 11
PHONE_NUMBER = 16
STREET = 40
ZIP_CODE = 20
CIVIC_NUMBER = 20

JOB_KEY = ("customer_id", "bike_code", "start_date", "end_date")
LINE_KEY = JOB_KEY + ("part_code",)

TABLES: dict[str, Table] = {
    t.name: t
    for t in [
        Table(
            "manufacturers",
            (_text("manufacturer_id", MANUFACTURER_ID), _text("name")),
            ("manufacturer_id",),
        ),
        Table(
            "zip_codes",
            (_text("zip_code", ZIP_CODE), _text("country"), _text("city")),
            ("zip_code", "country"),
        ),
        Table(
            "customers",
            (_text("customer_id", CUSTOMER_ID), _text("email")),
            ("customer_id",),
        ),
        Table(
            "bikes",
            (
                _text("bike_code", BIKE_CODE),
                _text("bike_type"),
                Column("speed", I),
                Column("weight", T.FloatType()),
                Column("diameter", I),
                _text("manufacturer_id", MANUFACTURER_ID, required=True),
            ),
            ("bike_code",),
        ),
        Table(
            "parts",
            (
                _text("part_code", PART_CODE),
                Column("unit_price", I),
                _text("description"),
                _text("manufacturer_id", MANUFACTURER_ID, required=True),
            ),
            ("part_code",),
        ),
        Table(
            "customer_names",
            (_text("customer_id", CUSTOMER_ID), _text("first_name"), _text("last_name")),
            ("customer_id",),
        ),
        Table(
            "phone_numbers",
            (_text("customer_id", CUSTOMER_ID), _text("phone_number", PHONE_NUMBER)),
            ("customer_id", "phone_number"),
        ),
        Table(
            "addresses",
            (
                _text("customer_id", CUSTOMER_ID),
                _text("street", STREET),
                _text("civic_number", CIVIC_NUMBER),
                _text("zip_code", ZIP_CODE, required=True),
                _text("country", required=True),
            ),
            ("customer_id",),
        ),
        Table(
            "compatibility",
            (_text("bike_code", BIKE_CODE), _text("part_code", PART_CODE)),
            ("bike_code", "part_code"),
        ),
        Table(
            "repair_jobs",
            (
                _text("customer_id", CUSTOMER_ID),
                _text("bike_code", BIKE_CODE),
                Column("start_date", D),
                Column("end_date", D),
            ),
            JOB_KEY,
        ),
        Table(
            "repair_parts",
            (
                _text("customer_id", CUSTOMER_ID),
                _text("bike_code", BIKE_CODE),
                Column("start_date", D),
                Column("end_date", D),
                _text("part_code", PART_CODE),
                Column("quantity", I, required=True),
            ),
            LINE_KEY,
        ),
    ]
}

SHOP_TABLES: tuple[str, ...] = tuple(TABLES)

FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("bikes", "manufacturers", ("manufacturer_id",)),
    ForeignKey("parts", "manufacturers", ("manufacturer_id",)),
    ForeignKey("compatibility", "bikes", ("bike_code",)),
    ForeignKey("compatibility", "parts", ("part_code",)),
    ForeignKey("repair_jobs", "customers", ("customer_id",), cascade=True),
    ForeignKey("repair_jobs", "bikes", ("bike_code",)),
    ForeignKey("repair_parts", "repair_jobs", JOB_KEY, cascade=True),
    ForeignKey("repair_parts", "parts", ("part_code",)),
    ForeignKey("customer_names", "customers", ("customer_id",), cascade=True),
    ForeignKey("phone_numbers", "customers", ("customer_id",), cascade=True),
    ForeignKey("addresses", "customers", ("customer_id",), cascade=True),
    ForeignKey("addresses", "zip_codes", ("zip_code", "country")),
)

# Requests to add a part to a repair job: the columns of a repair line, a unique
# sequence number giving the order of application, and the arrival time.
PART_REQUESTS = Table(
    "part_requests",
    (
        Column("seq", T.LongType()),
        _text("customer_id", CUSTOMER_ID),
        _text("bike_code", BIKE_CODE),
        Column("start_date", D),
        Column("end_date", D),
        _text("part_code", PART_CODE),
        Column("quantity", I),
        Column("requested_at", T.TimestampNTZType()),
    ),
    ("seq",),
)

# Dated records: earlier prices, loads of the bikes and customers tables, and promised ends.
PART_PRICES = Table(
    "part_prices",
    (_text("part_code", PART_CODE), Column("unit_price", I), Column("valid_from", D), Column("valid_to", D)),
    ("part_code", "valid_from"),
)
BIKES_HISTORY = Table(
    "bikes_history",
    (_text("bike_code", BIKE_CODE), Column("loaded_on", D), *TABLES["bikes"].columns[1:]),
    ("bike_code", "loaded_on"),
)
CUSTOMER_LOADS = Table(
    "customer_loads",
    (_text("customer_id", CUSTOMER_ID), _text("email"), Column("loaded_on", D)),
    ("customer_id", "email", "loaded_on"),
)
JOB_PLANS = Table(
    "job_plans",
    (_text("customer_id", CUSTOMER_ID), _text("bike_code", BIKE_CODE), Column("start_date", D), Column("planned_end", D)),
    ("customer_id", "bike_code", "start_date"),
)

ALL_TABLES: dict[str, Table] = {
    **TABLES, **{t.name: t for t in (PART_REQUESTS, PART_PRICES, BIKES_HISTORY, CUSTOMER_LOADS, JOB_PLANS)}
}


def foreign_keys_of(child: str) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.child == child]


def children_of(parent: str) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.parent == parent]


def load_order(names: Iterable[str]) -> list[list[str]]:
    """The tables in groups such that each group's parents are in earlier groups."""
    wanted = set(names)
    waiting, groups = [n for n in TABLES if n in wanted], []
    while waiting:
        ready = [n for n in waiting if not any(fk.parent in waiting for fk in foreign_keys_of(n))]
        groups.append(ready)
        waiting = [n for n in waiting if n not in ready]
    return groups
