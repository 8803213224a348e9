"""Compare column functions with hand-computed results for synthetic inputs."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from functools import partial
from ipaddress import IPv4Address, IPv4Network
from random import Random

import pytest
from pyspark.sql import functions as F

from billferry.functions import codecs, dates, network, numbers, people, text
from billferry.operators.cleansing import cleanse
from tests.support import rows_of


def _pieces(split_fn):
    return lambda column: F.array(
        *(part.cast("string") for part in split_fn(column).values())
    )


def _make_date_normalizer(rule):
    return partial(dates.normalize_date, rule=rule)


CASES = {
    "export date": (
        _make_date_normalizer("export"),
        "string",
        {
            "2020-05-06 10:11:12": "2020-05-06",
            "5.3.2021 x": "2021-03-05",
            "31.02.2020": "2020-02-31",
            "soon": "soon",
        },
    ),
    "file date": (
        _make_date_normalizer("file"),
        "string",
        {"07-08-2019": "2019-08-07", "07.08.2019\n": "07.08.2019\n"},
    ),
    "passport date": (
        _make_date_normalizer("passport"),
        "string",
        {"01.02.30": "2030-02-01", "01.02.31": "1931-02-01"},
    ),
    "card date": (
        _make_date_normalizer("card"),
        "string",
        {"till 21.06.2028": "2028-06-21", "never": "0000-00-00"},
    ),
    "expiry date": (
        dates.expiry_date,
        "string",
        {" 29. 02.2024": date(2024, 2, 29), "29.02.2023": None, "01.01.0001": None},
    ),
    "local time": (
        partial(dates.epoch_time, zone="Europe/Helsinki"),
        "bigint",
        {
            1_711_846_799: datetime(2024, 3, 31, 2, 59, 59),
            1_711_846_800: datetime(2024, 3, 31, 4),
            253_402_293_599: datetime(9999, 12, 31, 23, 59, 59),
            253_402_293_600: None,
            2**63 - 1: None,
        },
    ),
    "period bound": (
        dates.period_bound,
        "bigint",
        {1_700_000_000: "2023-11-14", 0: "0000-00-00", None: "0000-00-00"},
    ),
    "localised amount": (
        numbers.localized_amount,
        "string",
        {"12,5 Грн.": Decimal("12.5"), "1e3": None, "": None},
    ),
    "exchange": (
        partial(numbers.exchange, rate=Decimal(2)),
        numbers.MONEY_TYPE,
        {Decimal("12.5"): Decimal(25)},
    ),
    "no exchange": (
        partial(numbers.exchange, rate=Decimal(0)),
        numbers.MONEY_TYPE,
        {Decimal("12.5"): Decimal("12.5")},
    ),
    "fixed point": (
        numbers.fixed_point_amount,
        "bigint",
        {
            123_450_000_000: Decimal("12.35"),
            -123_450_000_000: Decimal("-12.35"),
            49_999_999: Decimal(0),
        },
    ),
    "money text": (
        numbers.money_text,
        numbers.MONEY_TYPE,
        {
            Decimal(0): "0.00",
            Decimal(10**7): "10000000.00",
            Decimal("-1.2305"): "-1.2305",
            Decimal("1e-6"): "0.000001",
        },
    ),
    "megabits": (
        numbers.megabits,
        "bigint",
        {32: Decimal("0.0313"), 2048: Decimal(2), 0: None},
    ),
    "typed speed": (numbers.typed_speed, "string", {"2,5 Mb": "2.5", "30-50": "3050"}),
    "set bits": (
        numbers.set_bits,
        "bigint",
        {13: [4, 3, 1], 2**62: [63], 0: None, -1: None},
    ),
    "dotted": (
        network.dotted,
        "bigint",
        {3_232_235_521: "192.168.0.1", -1_062_731_775: "192.168.0.1", None: None},
    ),
    "packed ip": (
        network.ip_from_bytes,
        "binary",
        {bytes(12) + b"\xc0\xa8\0\1": 3_232_235_521, bytes(4): None},
    ),
    "typed ip": (
        network.ip_from_text,
        "string",
        {"010.0.0.1": 167_772_161, "256.0.0.1": None, "1.1.1.1\n": None},
    ),
    "mac": (
        network.normalize_mac,
        "string",
        {
            "0011.22aa.bbcc": "00:11:22:aa:bb:cc",
            "1122aabbcc": "00:11:22:aa:bb:cc",
            "001122AABBCC": "00:11:22:AA:BB:CC",
            "00-11-22-aa-bb-cc": "00:11:22:aa:bb:cc",
            "0": "00:00:00:00:00:00",
        },
    ),
    "null word": (
        text.drop_null_word,
        "string",
        {
            "NULL, NULL NULL": ",  ",
            "ANNULLED ЯNULL": "ANNULLED ЯNULL",
            "𠀀NULL NULL𠀀 😀NULL": "𠀀NULL NULL𠀀 😀",
        },
    ),
    "junk": (
        partial(text.unless_junk, wiped=True),
        "string",
        {"---": None, "\0x": None, " ї ": " ї "},
    ),
    "quotes": (text.strip_quotes, "string", {"\"a'": "a", "''a": "'a", '"': ""}),
    "mailbox": (
        people.mailbox_name,
        "string",
        {"ann@example.org": "ann", "@x a@b@c": "a@b", "none": "none"},
    ),
    "phone": (
        _pieces(people.split_phone),
        "string",
        {"12,34_050_1": ["1234", "050_1"], "12_": ["12_", None]},
    ),
    "address": (
        _pieces(partial(people.split_address, first=" ", second="/")),
        "string",
        {
            "Main st 12/5": ["Main st", "12", "5", "true"],
            "Main": ["Main", None, None, "false"],
        },
    ),
    "address without flats": (
        _pieces(partial(people.split_address, first=", ?", second="")),
        "string",
        {"Main st, 12": ["Main st", "12", None, "true"]},
    ),
    "city": (
        _pieces(people.split_city),
        "string",
        {"Київ вул. Садова": ["Київ ", "Садова"], "вул. Садова": [None, "вул. Садова"]},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_column_function_returns_expected_values(frame, case):
    column_fn, input_type, expected = CASES[case]
    input_df = frame(f"value {input_type}", *((value,) for value in expected))
    assert (
        dict(rows_of(input_df.select("value", column_fn("value").alias("result"))))
        == expected
    )


def test_ip_addresses_round_trip_through_text(frame):
    addresses = [0, 2**32 - 1, *Random(0).sample(range(2**32), 200)]
    dotted_df = frame("number bigint", *((ip,) for ip in addresses)).select(
        network.dotted("number").alias("text")
    )
    result = rows_of(dotted_df.select("text", network.ip_from_text("text")))
    assert result == [(str(IPv4Address(ip)), ip) for ip in addresses]


def test_netmasks_of_all_prefix_lengths(frame):
    masks_df = frame("bits int", *((bits,) for bits in range(34))).select(
        network.prefix_length_to_netmask("bits").alias("mask")
    )
    expected = [(int(IPv4Network((0, bits)).netmask), bits) for bits in range(33)]
    assert rows_of(
        masks_df.select("mask", network.netmask_to_prefix_length("mask"))
    ) == [*expected, (None, None)]


def test_decodes_every_cp1251_byte(frame):
    all_bytes = bytes(range(256))
    decoded_df = frame("encoded binary", (all_bytes,)).select(
        codecs.from_cp1251("encoded")
    )
    assert rows_of(decoded_df) == [(all_bytes.decode("cp1251", "replace"),)]


def test_cleanse_reports_status_per_value(frame):
    raw_df = frame(
        "starts string, ends string", ("2020-01-02", "2.1.2021"), ("soon", None)
    )
    assert rows_of(
        cleanse(raw_df, ["starts", "ends"], partial(dates.read_date, rule="export"))
    ) == [
        ("2020-01-02", "2021-01-02", "ok", "changed"),
        (None, None, "unparsed", "unparsed"),
    ]
