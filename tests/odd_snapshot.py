"""Generate a small snapshot consisting mostly of edge-case values.

All names, passwords, addresses and malformed strings are synthetic test data.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from billferry.sources.schema import SNAPSHOT_TABLES
from tests.support import make_arrow_table

MAX_BIGINT = 2**63 - 1

TEXTS = (
    "",
    "0",
    "00",
    " ",
    "---",
    "_",
    "Жук",
    "ЖУК",
    "Gold",
    "gold",
    "Gold ",
    "\0",
    "\0x",
    "\0\0",
    "😀",
    "\xa0",
    "NULL",
    "NULL NULL",
    "ANNULLED",
    "ЯNULL",
    "NULL_1",
    "(NULL)",
    "null",
    "0\nNULL",
    "x\n",
    "x\u2028",
    "a\r\n\r\nb",
    "a\t\tb",
    "'q'",
    '"',
    "<b>&amp;",
    "Довгий😀 " * 20,
)
LOGINS = (
    "",
    "0",
    " 0",
    "test",
    "Test",
    " test",
    "te\vst",
    "test\xa0",
    "admin",
    "\0a",
    "ab12-3",
    "a-1",
    "1 -2",
    "NULL",
    "жук",
    "Жук",
    "жок",
    "😀a",
    "ａa",
    "a",
    "aa",
    "aaa",
    "ab",
    "ba",
    "A" * 19 + " BC",
    "A" * 19,
    *(f"{stem}{number}" for stem in ("ann", "Ann", "bob") for number in range(40)),
)
DATES = (
    "2020-05-06",
    "2020-05-06 10:11",
    "2020-05-06\n",
    "5.3.2021 р.",
    "15.3.20219",
    "5.13.2021",
    "31.02.2020",
    "29.02.2024",
    "07-08-2019",
    "07.08-2019",
    "01.02.30",
    "01.02.31",
    "0000-00-00",
    "01.01.0001",
    "02.01.0001",
    " 01. 02.2030 ",
    "01.02.2030\n",
    "till 121.06.20289",
    "10.10.1582",
    "01.01.0000",
    "٠١.٠٢.٢٠٣٠",
    "0",
    "",
    "NULL",
)
IPS = (
    "10.0.0.1",
    "010.000.0.01",
    "10.0.0.0",
    "10.0.1.0",
    "10.1.2.3/24",
    "10.1.2.3/0",
    "10.1.2.3/032",
    "10.1.2.3/33",
    "ip 10.0.0.9 1.1.1.1/8",
    "1234.1.1.1",
    "1.1.1.1234/8",
    "256.1.1.1/8",
    "1.2.3",
    "10.0.0.1\n",
    " 10.0.0.1",
    "",
    "0",
    "172.17.0.5",
    "172.17.x",
    "0.0.0.0",
    "1.1.1.1/99999999999",
    "255.255.255.255",
)
MASKS = (
    "0.0.0.0",
    "255.0.0.0",
    "255.255.255.0",
    "255.255.255.0",
    "255.255.255.255",
    "255.0.255.0",
    "255.255.256.0",
)
MACS = (
    "0011.22aa.bbcc",
    "x00011.22AA.bbccd",
    "1122aabbcc",
    "1122aabbcc\n",
    "mac 001122AABBCC0",
    "00-11-22-aa-bb-cc",
    "00:11:22:AA:BB:CC",
    "00:00:00:00:00:00",
    "00:11\t22",
    "a.b-c",
    "",
    "0",
)
ADDRESSES = (
    "Long Row 12/5",
    "a b/c d/e/0123456789abc",
    "0 0/0",
    " 1/2",
    "a /2",
    "a  /",
    "a\tb\n/c",
    "no slash",
    "",
    "0",
    "Київ вул. Садова",
    "Київ вул.Садова вул.  Нова",
    "вул. Садова",
    "Київ вул.",
    "Київ вул. ",
)
SUMS = (
    "12,50 Грн.",
    "-0,5",
    "7",
    "0",
    "0.00",
    "1.2345678",
    "99999999999999.999999",
    "100000000000000",
    "1e3",
    "+1",
    ".5",
    "0.00004",
    "-0.00004",
    "5 грн.",
    "5 Грн. Грн.",
    "1,000.5",
    "n/a",
    "",
    "5\n",
)
AMOUNTS = tuple(
    map(
        Decimal,
        (
            "0",
            "50",
            "50",
            "50",
            "-50",
            "-0.000001",
            "12.345",
            "100.1",
            "-9999999999999.999999",
        ),
    )
)
TIMESTAMPS = (
    *(datetime(2025, 6, 1) + timedelta(microseconds=offset) for offset in (-1, 0, 1)),
    *(
        datetime(2024, 1, 15, 12) + timedelta(seconds=offset)
        for offset in (-0.5, 0, 59.9, 60, 120.5)
    ),
    *(
        datetime(2025, 1, 1),
        datetime(2024, 3, 10, 2, 30),
        datetime(2022, 1, 31, 23, 59),
        datetime(2025, 9, 1),
    ),
)
EPOCHS = (
    0,
    1,
    -1,
    1_700_000_000,
    1_711_846_800,
    1_729_990_800,
    1_735_682_400,
    2_400_000_000,
)
PACKED_IPS = (
    b"",
    bytes(15),
    bytes(16),
    bytes(12) + b"\xc0\xa8\x00\x01",
    b"\xff" * 16,
    bytes(17),
)
SETTINGS = [
    {"setting": name, "val": value}
    for name in ("IP", "ip", "Community", None)
    for value in ("9", "10", None)
]
TARIFFS = (0, 5, 7, 12, 28, 154, 183, 999)

# Candidate values for each column, looked up by column name with a fallback to data type.
VALUES = {
    "string": TEXTS,
    "int": (0, 0, 0, 1, 1, 3, 4, -1),
    "bigint": (0, 1, 2, 3, 7, 12, -1),
    "decimal(20,6)": AMOUNTS,
    "timestamp_ntz": TIMESTAMPS,
    "binary": (
        b"",
        b"\0\0",
        b"0",
        b"\xe6\xf3\xb3",
        b"\x98",
        b"--",
        b"ab\0",
        bytes(range(16)),
    ),
    "login": LOGINS,
    "passwd": ("pw", "pw", "pw", "p w", '"<NULL>', "", "0", "\0\0", "a\tb", "a\r"),
    **dict.fromkeys(("add_date", "expired", "stop_date", "signed_on"), DATES),
    **dict.fromkeys(("ip_text", "framed_ip", "subnet", "gateway"), IPS),
    **dict.fromkeys(("tariff_code", "next_tariff_code"), TARIFFS),
    **dict.fromkeys(("period_start", "period_end"), EPOCHS),
    **dict.fromkeys(
        ("rest_e10", "debit_e10", "credit_e10", "price_e10"),
        (0, 50_000_000, -123_450_000_000, MAX_BIGINT),
    ),
    "created": (*EPOCHS, 253_402_300_799, 253_402_300_800, -MAX_BIGINT),
    "service_mask": (0, 1, 13, -1, 2**62, MAX_BIGINT),
    "speed_in": (0, -5, 32, 1000, 1024, MAX_BIGINT),
    "status_code": (1, 1, 4, 3),
    "deleted_at": (None, None, None, *TIMESTAMPS[:2]),
    "email": (
        "Ann@x.org",
        " ann@X.org ",
        "none@example.org",
        "a@b@c d@e",
        "@a b",
        "@a@",
        "x\xa0y@z",
        "",
        "nobody",
    ),
    "mobile": (
        "+0 00-1234",
        "0001234",
        "000123",
        "0000000",
        "",
        "  ",
        "0",
        "\t",
        *(f"555000{n}" for n in range(99)),
    ),
    "phone": (*TEXTS, "12,34_050_1", "12_"),
    "passport_series": ("", "A", "A1", "Я"),
    "passport_no": ("000", "123", "23", "", *map(str, range(500, 540))),
    "address": ADDRESSES,
    "balance_text": SUMS,
    "speed_text": ("2,5 Mb", "30-50 Mb / 1", " 5", "-", ""),
    "ip_list": ("10.0.0.1;", "1.1.1.1;2.2.2.2", ";"),
    "type_code": (1, 2, 3, 3, 3, 9, 20, 22, 77),
    "category": (1000, 431, 600),
    "reason": (
        "2025-07-01:5",
        "2025-07-01:ann: 7 ",
        "12",
        ":",
        "x:-5",
        "x:5\n",
        "x:" + "9" * 19,
        "x:007",
        "",
    ),
    "attr_code": (1, 4, 5, 6, 8, 9, 10, 13, 14, 16, 17, 19, 37),
    "field_value": (*TEXTS, "1", "01", "2", "01.02.31"),
    "ip": (0, 2**32, -1_062_731_775, 3_232_235_521, 167_772_161, 167_772_417, -1, None),
    "ip_bytes": PACKED_IPS,
    "mask_bytes": PACKED_IPS,
    "mac": MACS,
    "netmask": MASKS,
    "device_name": ("sw1", "sw2", ""),
    "killed": ("killed", ""),
    "billed_by": ("day", "month"),
    "bundled_in": ([], [5], [5, 5, 28], [5, 999], [5, None]),
}


class _SnapshotBuilder:
    def __init__(self, seed: int, subscribers: int) -> None:
        self.random, self.size = Random(seed), subscribers
        ids = self.ids(subscribers)
        # Skew the foreign keys: a third reference the same row, and some are orphaned.
        self.links = [*ids, *[7] * (len(ids) // 2), *[404_404] * 9]

    @staticmethod
    def ids(count: int) -> list[int]:
        return [-3, 2**40, *range(count)][:count]

    def pick(self, values):
        return None if self.random.random() < 0.1 else self.random.choice(values)

    def table(self, name: str, count: int, **overrides) -> list[dict]:
        """Generate random rows. Each override maps a column to candidate values or a callable that returns one."""
        id_column, *other_columns = StructType.fromDDL(SNAPSHOT_TABLES[name])
        rows = [{id_column.name: row_id} for row_id in self.ids(count)]
        for column in (
            [id_column, *other_columns]
            if id_column.name in overrides
            else other_columns
        ):
            is_foreign_key = column.name.endswith("id")
            defaults = (
                self.links
                if is_foreign_key
                else VALUES.get(column.name)
                or VALUES.get(column.dataType.simpleString())
            )
            choices = overrides.get(column.name, defaults)
            for row in rows:
                row[column.name] = (
                    choices() if callable(choices) else self.pick(choices)
                )
        return self.random.sample(rows, len(rows))

    def packed(self) -> str | None:
        return self.pick(
            [
                "||".join(
                    self.random.choices(
                        [*TEXTS, "|"], k=self.random.choice([1, 5, 23, 40, 40])
                    )
                )
            ]
        )

    def dictionaries(self) -> list[dict]:
        kinds = ("service", "group", "street", "city", "district")
        codes_by_kind = {
            "tariff": TARIFFS[:-1],
            "target_plan": (5, 7, 28),
            "pay_type": (1, 2, 3, 9, 20, 22),
        }
        keys = [
            (kind, code)
            for kind, codes in (
                codes_by_kind | dict.fromkeys(kinds, (0, 1, 2, 3, 12))
            ).items()
            for code in codes
        ]
        rows = self.table(
            "dictionaries",
            len(keys) if self.size else 0,
            title=("Gold", "gold", "Жук", "", "--", TEXTS[-1]),
        )
        return [
            row | {"kind": kind, "code": code}
            for row, (kind, code) in zip(rows, keys, strict=False)
        ]

    def cells(self, separator: str, *columns) -> str:
        cells = [
            self.random.choice(column).replace("\n", "").replace("\r", "")
            for column in columns
        ]
        quoted = [
            self.random.choice(["{}"] * 9 + ['"{}"', "'{}", '""{}"\'']).format(cell)
            for cell in cells
        ]
        return separator.join(
            quoted[
                : self.random.choice(
                    [self.random.randrange(len(cells)), *[len(cells)] * 3]
                )
            ]
        )

    def router_line(self) -> str:
        headers = (
            " 7   ;;; flat 12 ",
            "123456789 ;;; ;;;",
            " 3 X ;;; off",
            " 4   ;;;   ",
            "1234567890 ;;; x",
            "",
        )
        details = (
            *(
                "  ann  pppoe  s3 cr\tet  home  10.0.0.7 ",
                " ann pptp home 999.0.0.7",
                "  ann  pptp     home  1.1.1.1",
            ),
            *(
                "ann pptp x home 1.1.1.1",
                " жук pptp x home 1.1.1.1",
                " ann pptp x home",
                " a b c 1.1.1.1 d 2.2.2.2",
            ),
        )
        return self.random.choice(headers + details)

    def file_lines(self) -> list[dict]:
        names, ports = (*LOGINS, "01.02.2020"), (
            "1.1.1.1#2#3",
            "#2",
            "1.1.1.1#",
            "x",
            "",
        )
        phones = ("1,2_050_1", "12_", "_5", "1,2", "")
        contracts = ("12-10-2019", "1-2", "-", "")
        subscriber_columns = (
            names,
            TEXTS,
            DATES,
            IPS,
            TEXTS,
            SUMS,
            contracts,
            ports,
            phones,
            TEXTS,
            DATES,
            TEXTS,
            ("", "x"),
        )
        feeds = {
            "subscribers": lambda: self.cells("\t", *subscriber_columns),
            "balances": lambda: self.cells("\t", LOGINS, SUMS, TEXTS),
            "cards": lambda: self.cells(
                ",",
                LOGINS,
                TEXTS,
                ("007", "0", ""),
                SUMS[2:],
                TEXTS,
                DATES,
                TEXTS,
                TEXTS,
            ),
            "devices": lambda: self.cells(
                "\t", VALUES["device_name"], IPS[:2] + ("", "0"), MACS
            ),
            "routers": self.router_line,
            "tariff_map": lambda: self.cells(
                "=", ("0", "5", "7", "12", "28", " 154"), ("", "0", "7", "night=2")
            ),
        }
        return [
            {
                "feed": feed,
                "file_name": f"{feed}/{name}",
                "line_no": line_no,
                "raw_line": make_line() + line_ending,
            }
            for feed, make_line in feeds.items()
            for name, line_ending in (("9.txt", ""), ("10.txt", "\r"), ("я.txt", ""))
            for line_no in range(1, self.size // 2)
            if line_no != 20
        ]

    def tables(self) -> dict[str, list[dict]]:
        size, rng = self.size, self.random
        ledger = self.table("ledger", 6 * size)
        logins = rng.sample(LOGINS, min(size, len(LOGINS) // 2))
        return {
            "subscribers": self.table(
                "subscribers",
                size,
                origin=lambda: rng.choice(["active", "blocked", "deleted", "frozen"]),
                parent_id=[*self.ids(size), 404_404],
                otherinfo=self.packed,
                pinfo=self.packed,
            ),
            "bills": self.table("bills", 2 * size),
            "ledger": ledger + ledger[:size] + ledger[: size // 4],
            "attribute_values": self.table("attribute_values", 12 * size),
            "tariff_links": self.table("tariff_links", 4 * size),
            "service_logins": self.table("service_logins", 3 * size),
            "group_links": self.table("group_links", 3 * size, uid=self.links),
            "houses": self.table("houses", size * 3 // 4),
            "devices": self.table(
                "devices",
                size,
                ip=IPS,
                settings=lambda: self.pick([rng.sample(SETTINGS, rng.randrange(6))]),
            ),
            "dictionaries": self.dictionaries(),
            "file_lines": self.file_lines(),
            "target_users": self.table("target_users", len(logins), login=logins.pop),
        }


def write(out_dir: Path, seed: int, subscribers: int = 240) -> str:
    """Write the snapshot tables as Parquet files and return the directory path."""
    for name, rows in _SnapshotBuilder(seed, subscribers).tables().items():
        pq.write_table(
            make_arrow_table(SNAPSHOT_TABLES[name], rows), out_dir / f"{name}.parquet"
        )
    return str(out_dir)
