"""Compare decryption and transcoding jobs with a Python reference. The key phrase and all passwords are synthetic."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from billferry import Options, Source
from billferry.functions.codecs import decrypt_text, derive_mysql_aes_key
from billferry.options import KEY_PHRASE_ENV_VAR
from billferry.plans import cleansing, migrations
from billferry.sources.schema import SNAPSHOT_TABLES
from tests.support import get_final_plan, read_latest_report, rows_of

KEY_PHRASE = "a made-up phrase, longer than a key"
OPTIONS_WITH_KEY = Options(key_phrase=KEY_PHRASE)


@pytest.fixture(scope="module")
def source(spark, odd_data):
    """Return the edge-case snapshot with ``passwd`` encrypted into ``passwd_aes``, left corrupt for null passwords."""
    tables = {name: Source.of(spark, odd_data)[name] for name in SNAPSHOT_TABLES}
    encrypted = F.aes_encrypt(
        "passwd", F.lit(derive_mysql_aes_key(KEY_PHRASE)), F.lit("ECB"), F.lit("PKCS")
    )
    tables["subscribers"] = tables["subscribers"].withColumn(
        "passwd_aes", F.coalesce(encrypted, "passwd_aes")
    )
    return Source.frames(spark, **tables)


class ReferenceSnapshot:
    """The snapshot collected into Python dictionaries for computing expected results."""

    def __init__(self, source):
        sorted_rows = sorted(source["subscribers"].collect(), key=lambda row: row.uid)
        latest_by_login = {
            re.sub(r"\s", "", row.login or "", flags=re.ASCII): row
            for row in sorted_rows
        }
        self.subscribers = {
            login: row
            for login, row in latest_by_login.items()
            if login not in ("", "0")
        }
        self.codes = {
            (row.kind, str(row.code)): row for row in source["dictionaries"].collect()
        }
        self.houses = {row.house_id: row for row in source["houses"].collect()}
        versions = sorted(
            source["attribute_values"].collect(), key=lambda row: row.line_id
        )
        self.attributes = {
            (row.uid, row.attr_code): row.field_value for row in versions
        }
        self.credits = defaultdict(set)
        for row in source["ledger"].filter("category = 1000").collect():
            self.credits[row.uid].add(row)

    def listed(self, kind, code, column="title"):
        return getattr(self.codes.get((kind, str(code))), column, None)

    def house(self, subscriber, column):
        return getattr(self.houses.get(subscriber.house_id), column, None)

    def credit(self, subscriber, predicate):
        rows = [row for row in self.credits[subscriber.uid] if predicate(row)]
        credit = sum(row.amount or 0 for row in rows)
        opening_balance = (
            None if subscriber.balance is None else subscriber.balance - credit
        )
        return (
            credit,
            max((row.paid_at for row in rows if row.paid_at), default=None),
            opening_balance,
        )


@pytest.fixture(scope="module")
def hand(source):
    return ReferenceSnapshot(source)


def cp1251(encoded):
    return None if encoded is None else encoded.decode("cp1251", "replace")


def test_mysql_aes_key_derivation():
    assert derive_mysql_aes_key("ab") == b"ab" + bytes(14)
    assert (
        derive_mysql_aes_key("0123456789abcdef" + "12")
        == b"\x01\x03" + b"23456789abcdef"
    )


def test_decrypt_returns_null_for_truncated_ciphertext_or_invalid_utf8(frame):
    key = F.lit(derive_mysql_aes_key(KEY_PHRASE))
    plaintext_df = frame(
        "clear binary, kept int",
        ("пароль".encode(), 16),
        (b"", 16),
        (b"\xff", 16),
        (b"cut", 15),
        (b"cut", 0),
    )
    ciphertext = F.substring(
        F.aes_encrypt("clear", key, F.lit("ECB"), F.lit("PKCS")), 1, F.col("kept")
    )
    assert rows_of(plaintext_df.select(decrypt_text(ciphertext, key))) == [
        ("пароль",),
        ("",),
        (None,),
        (None,),
        (None,),
    ]


def test_decode_credentials(spark, source):
    def get_expected_status(row):
        return (
            "ok"
            if row.passwd is not None
            else "failed" if row.passwd_aes else "missing"
        )

    expected = {
        (
            row.uid,
            row.passwd,
            get_expected_status(row),
            cp1251(row.passwd_cp1251),
            cp1251(row.fio_cp1251),
        )
        for row in source["subscribers"].collect()
    }
    assert sorted(
        rows_of(cleansing.decode_credentials(spark, source, KEY_PHRASE))
    ) == sorted(expected)


def test_key_is_required_and_not_leaked(spark, small_data, monkeypatch):
    monkeypatch.delenv(KEY_PHRASE_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="key_phrase"):
        cleansing.decode_credentials(spark, small_data)
    plan_and_repr = get_final_plan(
        cleansing.decode_credentials(spark, small_data, KEY_PHRASE)
    ) + repr(OPTIONS_WITH_KEY)
    assert "aesDecrypt" in plan_and_repr
    assert KEY_PHRASE not in plan_and_repr
    assert derive_mysql_aes_key(KEY_PHRASE).hex() not in plan_and_repr.lower()


def test_versioned_attributes(spark, source, hand):
    def build_expected_row(login, row):
        values = [hand.attributes.get((row.uid, code)) for code in (4, 6, 8, 9, 19)]
        values.append(hand.listed("street", hand.attributes.get((row.uid, 5))))
        mask = max(row.service_mask or 0, 0)
        services = (
            ",".join(str(bit + 1) for bit in reversed(range(63)) if mask >> bit & 1)
            or None
        )
        credit = hand.credit(row, lambda entry: entry.type_code == 20)
        tariff = hand.listed("tariff", row.tariff_code)
        return (
            login,
            row.uid,
            row.passwd,
            *credit,
            tariff,
            *(value or "" for value in values),
            services,
        )

    result_df = migrations.migrate_versioned_attributes(
        spark, source, options=OPTIONS_WITH_KEY
    )
    assert sorted(rows_of(result_df)) == sorted(
        build_expected_row(*item) for item in hand.subscribers.items()
    )


def test_attribute_mapping_is_configurable(spark, source, hand):
    options = Options(
        key_phrase=KEY_PHRASE, attribute_fields={1: "3.PHONE", 37: "3._ROUTER"}
    )
    result_df = migrations.migrate_versioned_attributes(spark, source, options=options)
    for row in result_df.collect():
        assert (row.phone, row.attribute_37) == tuple(
            hand.attributes.get((row.uid, code)) or "" for code in (1, 37)
        )


def test_credit_accounts(spark, source, hand):
    links = sorted(source["tariff_links"].collect(), key=lambda link: -link.link_id)
    first_service_by_uid = {
        link.uid: link.service_code for link in links if link.service_code is not None
    }

    def build_expected_row(login, row):
        city, _, street = (row.address or "")[:-1].rpartition("вул.")
        if city:
            street = (street + row.address[-1]).removeprefix(" ")
        else:
            city = hand.listed(
                "city",
                hand.listed("street", hand.house(row, "street_code"), "ref_code"),
            )
            street = row.address
        service = hand.listed("service", first_service_by_uid.get(row.uid))
        return (
            login,
            row.uid,
            row.passwd,
            *hand.credit(row, lambda _: True),
            service,
            city,
            street,
        )

    result_df = migrations.migrate_credit_accounts(
        spark, source, options=OPTIONS_WITH_KEY
    )
    assert sorted(rows_of(result_df)) == sorted(
        build_expected_row(*item) for item in hand.subscribers.items()
    )


def test_legacy_charset(spark, source, hand, tmp_path):
    def null_if_junk(text):
        return (
            text
            if text and any(c.isalpha() or c in "0123456789_" for c in text)
            else None
        )

    def build_expected_row(login, row):
        password = cp1251(row.passwd_cp1251) or ""
        password = password if password != "0" and password.strip("\0") else "xxxx"
        values = [hand.attributes.get((row.uid, code)) for code in (1, 13, 16, 17)]
        values += [
            hand.listed("street", hand.house(row, "street_code")),
            hand.house(row, "building"),
        ]
        name = null_if_junk(cp1251(row.fio_cp1251))
        return (
            login,
            row.uid,
            password,
            name,
            int(not row.enabled),
            row.parent_id,
            *map(null_if_junk, values),
        )

    expected = [
        build_expected_row(login, row)
        for login, row in hand.subscribers.items()
        if not re.search("[0-9]-[0-9]", login)
    ]
    assert sorted(
        rows_of(migrations.migrate_legacy_charset(spark, source, tmp_path))
    ) == sorted(expected)
    assert read_latest_report(tmp_path)["dropped"] == source[
        "subscribers"
    ].count() - len(expected)
    assert read_latest_report(tmp_path)["repeated_attributes"] > 0
