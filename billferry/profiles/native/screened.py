"""Profiles for Firebird billing systems that contain pseudo-accounts and junk values in unused fields."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billferry.functions.codecs import from_cp1251
from billferry.functions.dates import normalize_date
from billferry.functions.numbers import fixed_point_balance
from billferry.functions.people import password_or_default
from billferry.functions.text import unless_junk
from billferry.operators.accounts import get_first_service_logins, select_wave
from billferry.operators.attributes import (
    get_identity_attributes,
    with_single_attributes,
)
from billferry.operators.joins import lookup
from billferry.operators.logins import STRICT_LOGIN_CHECKS, validate_logins
from billferry.operators.picking import first_per_key
from billferry.operators.tariffs import unbundled_subscriptions, with_period_start
from billferry.options import Options
from billferry.profiles.native.common import (
    Fields,
    filter_available_fields,
    with_standard_columns,
)
from billferry.records import Records
from billferry.sources import Source


def _with_home_address(
    df: DataFrame, source: Source, address_fields: Mapping[str, str]
) -> DataFrame:
    return lookup(
        df,
        source["HOMES"],
        "HOME_ID",
        "ID",
        **{name: name for name in address_fields.values()},
    )


def _read_attributes(source: Source, uid_column: str) -> DataFrame:
    attributes = source["ATTRIBUTE_VALUES"]
    return with_standard_columns(
        attributes,
        uid=uid_column,
        attr_code="ATTRIBUTE_ID",
        field_value="ATTRIBUTE_VALUE",
    )


def _build_records(
    df: DataFrame,
    rejected_df: DataFrame,
    fields: Fields,
    options: Options,
    *,
    wiped: bool,
) -> Records:
    findings = {
        "dropped": rejected_df,
        "repeated_attributes": df.select("uid", "conflicts").dropna(),
    }
    df = df.withColumn(
        "password", password_or_default("password", options.default_password)
    )
    passport_fields = {
        "3.PASPORT_DATE": normalize_date("passport_date", "passport"),
        "3.PASPORT_GRANT": "passport_issuer",
    }
    records = Records(df, {**fields, **passport_fields}, findings=findings)
    return records.map_free_text(lambda text: unless_junk(text, wiped=wiped)).narrowed()


def legacy_charset(source: Source, options: Options) -> Records:
    """Build records from ``USERS``, ``HOMES`` and ``ATTRIBUTE_VALUES``, decoding binary columns as CP1251."""
    address_fields = {
        "3.ADDRESS_BUILD": "S_NUMBER",
        "3.ADDRESS_STREET": "STREET",
        "3.CITY": "CITY",
    }
    users = with_standard_columns(
        source["USERS"], uid="ID", login="LOGIN", group_code="PARID"
    )
    df, rejected_df = validate_logins(
        select_wave(users, options.wave), ["missing", "range"]
    )
    attributes = _read_attributes(source, "USER_ID").withColumn(
        "field_value", from_cp1251("field_value")
    )
    attribute_codes = get_identity_attributes(
        "phone", "passport_no", "passport_issuer", "passport_date"
    )
    df = _with_home_address(
        with_single_attributes(df, attributes, attribute_codes), source, address_fields
    )
    fields = {
        "1.ACTIVATE": "ACTIVATE_DATE",
        "1.DISABLE": F.expr("nvl(ENABLED, 0) = 0"),
        "1.GID": "PARID",
        **address_fields,
        "3.ADDRESS_FLAT": "A_HOME_NUMBER",
        "3.EMAIL": "EMAIL",
        "3.FIO": from_cp1251("IDENTIFY"),
        "3.PASPORT_NUM": "passport_no",
        "3.PHONE": "phone",
        "4.CID": "MAC",
        "4.IP": "IP",
        **filter_available_fields(users, {"4.SPEED": "LIMIT", "4.TP_ID": "TARIFF_NO"}),
        "5.SUM": "OSTATOK",
    }
    return _build_records(
        df.withColumn("password", from_cp1251("PSW")),
        rejected_df,
        fields,
        options,
        wiped=False,
    )


def _first_standalone_service(source: Source) -> DataFrame:
    subscriptions = source["USERS_USLUGA"].selectExpr(
        "USLUGA_ID AS link_id",
        "ABONENT_ID AS uid",
        "USLUGA_ID AS service_code",
        "ENABLED",
        "DELETED AS is_deleted",
    )
    services = source["USLUGA"].selectExpr(
        "ID AS code", "NAME AS title", "SUMMA AS price_e10"
    )
    bundles = source["TARIF_USERS_USLUGA"].selectExpr(
        "USLUGA_ID AS code", "TARIF_ID AS tariff_code"
    )
    tariffs = source["TARIF"].selectExpr("ID AS code")
    standalone_subscriptions = unbundled_subscriptions(
        subscriptions, services.join(bundles, "code", "left"), tariffs
    )
    return first_per_key(standalone_subscriptions, "uid", "link_id")


def child_logins(source: Source, options: Options) -> Records:
    """Join contracts in ``ABONENTS`` to their Internet login in ``USERS``, converting fixed-point amounts."""
    address_fields = {
        "3.ADDRESS_BUILD": "S_NUMBER",
        "3.ADDRESS_STREET": "STREET",
        "3.CITY": "CITY",
        "3._COUNTRY": "COUNTRY",
        "3._REGION": "REGION",
    }
    service_logins = get_first_service_logins(
        with_standard_columns(
            source["USERS"], login_id="ID", uid="ABONENT_ID", passwd="GEN_PWD"
        )
    )
    contracts = with_standard_columns(
        source["ABONENTS"].drop(*service_logins.columns), uid="ID"
    ).join(service_logins, "uid", "left")
    df, rejected_df = validate_logins(
        select_wave(contracts, options.wave), STRICT_LOGIN_CHECKS
    )

    attribute_codes = get_identity_attributes(
        "passport_series", "passport_no", "passport_issuer", "passport_date"
    )
    df = with_single_attributes(
        df, _read_attributes(source, "ABONENT_ID"), attribute_codes
    )
    charges = with_standard_columns(
        source["USERS_USLUGA"], uid="ABONENT_ID", next_charge="NEXT_DATE"
    )
    df = with_period_start(df, charges, options.as_of)
    service_struct = F.struct("service_code", "service_name", "price")
    df = lookup(df, _first_standalone_service(source), "uid", service=service_struct)
    balance = fixed_point_balance("ostatok", "debit", "credit")
    df = lookup(df, source["ADMIN_ACCOUNTS"], "ACCOUNT_ID", "ID", balance=balance)
    df = lookup(df, source["TARIF"], "TARIF_ID", "ID", tariff_code="ID")
    df = lookup(df, source["LOYALTYS"], "LOYALTY_ID", "ID", loyalty="NAME")
    fields = {
        "1.ACTIVATE": "activate",
        "1.REDUCTION": "loyalty",
        **address_fields,
        "3.CONTRACT_DATE": "CREATE_DATE",
        "3.CONTRACT_ID": "CONTRACT_NUMBER",
        "3.EMAIL": "EMAIL",
        "3.FIO": "NAME",
        "3.PASPORT_NUM": F.concat("passport_series", "passport_no"),
        "3.PHONE": "SMS",
        "4.IP": "ip",
        "4.LOGIN": "login",
        "4.PASSWORD": "password",
        "4.TP_NUM": "tariff_code",
        "5.SUM": "balance",
        "11.IPTV_LOGIN": "iptv_login",
        "11.IPTV_PASSWORD": "iptv_password",
        "12.TP_ID": "service.service_code",
        "12.TP_NAME": "service.service_name",
        "12.TP_SUM": "service.price",
    }
    return _build_records(
        _with_home_address(df, source, address_fields),
        rejected_df,
        fields,
        options,
        wiped=True,
    )
