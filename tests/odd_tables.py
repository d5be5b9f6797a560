"""Small input tables covering the edge cases that the jobs must handle.

All rows, including the malformed ones, are synthetic. Values are drawn from small sets so that nulls,
ties, duplicates and overlapping intervals are common, and one hot key holds a third of the rows.
"""

import json
import random
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dimhist.plans.tables import SCHEMAS, SPECS_DIR

NAN = float("nan")
ACCOUNTS = [
    None,
    "",
    " 7",
    "7",
    "10",
    "9",
    "é",
    "\U0001f600",
    "\uffff",
    *(f"a{n}" for n in range(50)),
]
NAMES = [("ab", "c")] * 8 + [
    ("a", "bc"),
    (None, "c"),
    ("null", "c"),
    ("Ab", "c"),
    ("ab ", None),
]
CITIES = ["Oslo"] * 5 + ["oslo", "Orléans", "Orle\u0301ans", "", None]
SCORES = [1.5, 1.5, 1.5000000001, 0.0, NAN, float("inf"), None]
# Midnight on 2013-10-20 falls in a daylight saving time gap in the session time zone.
TIMES = [
    datetime(2012, 12, 26),
    datetime(2013, 3, 1),
    datetime(2013, 10, 20),
    datetime(2014, 1, 1),
    datetime(2014, 1, 1, 0, 0, 0, 1),
    datetime(2014, 5, 26),
    datetime(2014, 6, 10),
    datetime(2014, 6, 26),
    datetime(2014, 11, 30, 23, 59, 59),
    datetime(2014, 12, 26),
    datetime(2015, 3, 26),
]
BAD_DATES = [
    None,
    "",
    "2/30/2015",
    "2015-04-01",
    "4/1/15",
    " 4/1/2015",
    "4/1/2015\n",
    "13/1/2015",
    "1/1/0000",
]
FEED_DATES = "6/10/2014 06/10/2014 11/26/2014 1/26/2015 3/26/2015 6/26/2015 06/26/2015 9/26/2015 10/18/2015".split()
STAFF_DATES = "1/1/2014 7/15/2014 07/15/2014 10/19/2014 11/26/2014 4/1/2015 04/01/2015 1/1/2016".split()
LAST_NAMES = [
    None,
    *"|A|AN|ANN|ANNA|NAN|ann| ANN|ÁNN|A\u0301NN|\U0001f600NN|BERG|BORG|NULL".split("|"),
]
PAY_RATES = [
    None,
    *"| |10.00| 10 |+10|18.75|-2.7|-0.5|7.|.5|0|$5|4.2E4|5,000|10\n|\t10".split("|"),
]
PAY_RATES += [
    "2147483647.9",
    "2147483648",
    "-2147483648",
    "0000000000000000000012",
    "9" * 45,
    "\u0661\u0662",
]
STORED_TIMES = [
    "2013-10-20 00:00:00",
    "2014-07-15 03:00:00",
    "",
    "NULL",
    "2014-02-30 00:00:00",
    "2014-7-15 00:00:00",
]
STORED_TIMES += [
    "2014-07-15",
    "2014-07-15 24:00:00",
    "2014-07-15 00:00:60",
    "2014-07-15 00:00:00 ",
    None,
]

ROW_COUNTS = {
    "employees": 700,
    "employee_dim": 120,
    "account_dim": 240,
    "account_stage": 90,
    "account_import": 90,
    "account_feed": 400,
    "account_profiles": 300,
    "account_postings": 500,
}


def write_edge_case_tables(output_dir, seed, scale=1.0):
    """Write every input table to ``output_dir`` and return its path. A scale of 0 writes empty tables."""
    factory = _RowFactory(random.Random(seed))
    tables = {
        name: [getattr(factory, name)(3 * n + 1) for n in range(int(size * scale))]
        for name, size in ROW_COUNTS.items()
    }
    for name in ("employees", "account_stage", "account_import", "account_feed"):
        tables[name] += tables[name][::7]
    tables["account_dim_backup"] = [
        factory.drifted(row) for row in tables["account_dim"][5:]
    ]
    tables["account_dim"] = tables["account_dim"][:-5]
    tables["load_specs"] = list(_make_specs().items()) if scale else []
    for name, rows in tables.items():
        factory.random.shuffle(rows)
        write_rows(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def write_rows(path, table_name, rows):
    """Write tuples to a single Parquet file using the schema of the input table ``table_name``."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


class _RowFactory:
    def __init__(self, source):
        self.random = source
        self.pick = source.choice

    def account(self):
        return "hot" if self.random.random() < 1 / 3 else self.pick(ACCOUNTS)

    def values(self):
        salary = self.pick(
            [Decimal("500.00")] * 10 + [Decimal("0.50"), Decimal("-99999999.99"), None]
        )
        account_holder = (self.account(), *self.pick(NAMES), self.pick(CITIES))
        return (
            *account_holder,
            self.pick([2] * 10 + [0, None]),
            salary,
            self.pick(SCORES),
        )

    def time(self):
        return self.pick([*TIMES, None])

    def account_dim(self, key):
        end_date = self.pick([None, self.time(), self.time()])
        return (
            2**32 + key,
            *self.values(),
            self.pick(TIMES),
            end_date,
            self.pick([1, 1, 2, 3]),
            self.pick("YNy"),
        )

    def drifted(self, row):
        replacements = (*self.account_dim(0)[:9], None, 1, "Y")
        changed_indices = self.pick(
            [(), (), (), (7,), (9,), (9, 11), (11,), (1,), (4, 7)]
        )
        return tuple(
            replacements[index] if index in changed_indices else value
            for index, value in enumerate(row)
        )

    def account_stage(self, _):
        return (*self.values(), self.pick([None, *TIMES[:2]]))

    def account_import(self, _):
        account, first_name, last_name, city, children, _, score = self.values()
        pay = self.pick(
            [
                "500.0000",
                "500.0049",
                "499.9950",
                "-0.0050",
                "99999999.9949",
                "99999999.9950",
                None,
            ]
        )
        children = self.pick([children] * 6 + [2**31, -(2**31)])
        return (
            account,
            last_name,
            first_name,
            pay and Decimal(pay),
            children,
            city,
            score,
            self.pick(["x", None]),
        )

    def account_feed(self, record_id):
        received_at = self.pick(
            [
                datetime(2015, 1, 26),
                datetime(2015, 6, 26, 23, 59),
                datetime(2015, 10, 18),
            ]
        )
        return (
            record_id,
            *self.values(),
            self.time(),
            self.pick(FEED_DATES * 5 + BAD_DATES),
            received_at,
        )

    def account_profiles(self, row_id):
        def weighted_choice(default, *alternatives):
            return self.pick([default] * 9 * len(alternatives) + list(alternatives))

        on = {"setting": "mail", "choice": "on"}
        off = {"setting": "mail", "choice": None}
        return (
            row_id,
            self.account(),
            self.pick(
                [
                    None,
                    date(2013, 10, 20),
                    date(2014, 1, 1),
                    date(2014, 6, 10),
                    date(2014, 10, 1),
                ]
            ),
            self.pick(["basic", "basic", "basic", "gold", None]),
            weighted_choice(2**53, 2**53 + 1, None),
            weighted_choice(True, False, None),
            weighted_choice(date(2015, 1, 1), None),
            weighted_choice(TIMES[3], TIMES[4]),
            weighted_choice(b"\x00", b"", b"\x00\x00", None),
            weighted_choice(["app", None], [None, "app"], [], None),
            self.pick([None, None, None, {"street": None, "house": None}]),
            self.pick(
                [[on, off, None], [None, off, on]] * 6
                + [[on, off, off, None], [], None]
            ),
            self.pick([0.25, 0.5, NAN, None]),
        )

    def account_postings(self, posting_id):
        account = self.pick([self.account()] * 9 + [f"stranger{posting_id % 4}"])
        return (
            posting_id,
            account,
            self.time(),
            self.pick([Decimal("9999999999.99"), Decimal("-0.01"), None]),
        )

    def staff(self):
        name = (self.pick(LAST_NAMES), self.pick(["JO", "JO", "jo", "KAI", "LU", None]))
        business_key = (*name, self.pick(["01", "01", "1", "02", None]))
        special_keys = [("VACANT", "POST", "09")] * 10 + [("TASKWIND", "ORVELLA", "01")]
        last_name, first_name, organization = self.pick(
            [business_key] * 19 + special_keys
        )
        return (
            last_name,
            first_name,
            self.pick(["ANNUAL"] * 8 + ["HOURLY", None]),
            self.pick(["10"] * 25 + PAY_RATES),
            self.pick(["CLERK"] * 12 + ["line\nbreak " * 300, "  ", None]),
            organization,
            self.pick(["NORTH", "North", None]),
            self.pick(["UPPER"] * 3 + ["LOWER", None]),
            self.pick(["GUILD"] * 9 + [None]),
            self.pick(["F"] * 12 + ["M", "", None]),
        )

    def employees(self, _):
        return (*self.staff(), self.pick(STAFF_DATES * 8 + BAD_DATES))

    def employee_dim(self, key):
        end_date = self.pick([None, self.pick(STORED_TIMES)])
        return (
            2**32 + key,
            *self.staff(),
            self.pick([1, 2]),
            self.pick(STORED_TIMES),
            end_date,
            self.pick("YN"),
        )


def _make_specs():
    base_spec = json.loads((SPECS_DIR / "account_stage.json").read_text())

    def make_spec(**overrides):
        return json.dumps(base_spec | overrides)

    def make_field(source, target, **options):
        return {"sourceField": source, "targetField": target, **options}

    return {
        "good_usual": make_spec(),
        "good_no_fields": make_spec(fields=[]),
        "good_no_databases": make_spec(sourceDatabase=None, outputTable=7, rankBy=7),
        "good_by_score": make_spec(
            keys=[{"double_test": "double_test"}],
            fields=[make_field("city", "city", type="2")],
        ),
        "good_crossed": make_spec(
            keys=[{"first_name": "last_name", "city": "city"}],
            fields=[
                make_field("first_name", "first_name", type="1"),
                make_field("salary", "salary"),
            ],
        ),
        "bad_null": None,
        "bad_cut_off": make_spec()[:60],
        "bad_not_an_object": "[]",
        "bad_table": make_spec(targetTable="account_dim_backup"),
        "bad_no_keys": make_spec(keys=[]),
        "bad_fields": make_spec(fields=None),
        "bad_type_null": make_spec(fields=[make_field("city", "city", type=None)]),
        "bad_type_number": make_spec(fields=[make_field("city", "city", type=2)]),
        "bad_column": make_spec(fields=[make_field("town", "city")]),
        "bad_other_type": make_spec(fields=[make_field("children", "city")]),
        "bad_key_as_field": make_spec(fields=[make_field("city", "account_number")]),
        "bad_control": make_spec(fields=[make_field("timestamp_test", "begin_date")]),
    }
