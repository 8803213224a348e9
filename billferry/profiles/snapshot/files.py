"""Profiles that read text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billferry.functions.text import default_if_blank, null_if_blank
from billferry.operators.accounts import select_wave
from billferry.operators.joins import lookup, union_by_name
from billferry.operators.layouts import derive_from_cells
from billferry.operators.logins import clean_logins, deduplicate_by_login
from billferry.operators.ordered import assign_first_seen_ids
from billferry.options import Options
from billferry.profiles.snapshot.common import accounts
from billferry.records import Records
from billferry.sinks.import_file import NO_PASSWORD
from billferry.sources import Source
from billferry.sources.delimited import (
    parse_card_lines,
    parse_declared_cells,
    unreadable_amounts,
)
from billferry.sources.text import FILE_ORDER

# Leading fields of the subscriber files sent by branch offices.
BRANCH_FILE_FIELDS = ("LOGIN", "PASSWORD", "3.CONTRACT_DATE", "4.IP", "4.TP", "5.SUM")

_TARIFF_NUMBER_STEP = 10


def delimited_file(source: Source, options: Options) -> Records:
    """Parse subscriber files using the ``file_fields`` schema, keeping the last line for each login.

    Tariff names in ``4.TP`` are numbered 10, 20, ... in order of first appearance, including on dropped lines.
    """
    df, raw_fields = parse_declared_cells(
        source.feed("subscribers"), options.file_fields, options.separator
    )
    if "LOGIN" not in raw_fields:
        raise ValueError("The declared fields must include LOGIN.")
    fields = derive_from_cells(raw_fields, options.exchange_rate)
    df = df.withColumns(
        {"login": fields.pop("LOGIN"), "password": fields.pop("PASSWORD", F.lit(""))}
    )
    deduplicated_df = deduplicate_by_login(select_wave(df, options.wave), *FILE_ORDER)
    if (tariff := fields.get("4.TP")) is not None:
        tariff_ids = assign_first_seen_ids(
            df.withColumn("tariff", tariff), "tariff", FILE_ORDER, _TARIFF_NUMBER_STEP
        )
        deduplicated_df = lookup(
            deduplicated_df, tariff_ids, tariff, "tariff", tariff_number="id"
        )
        fields |= {"4.TP_NAME": tariff, "4.TP_NUM": "tariff_number"}
    findings = {}
    if options.exchange_rate > 0 and "5.SUM" in raw_fields:
        amounts = deduplicated_df.withColumns(
            {"amount": fields["5.SUM"], "amount_text": raw_fields["5.SUM"]}
        )
        findings["unreadable_amounts"] = unreadable_amounts(amounts)
    return Records(deduplicated_df, fields, findings=findings).narrowed()


def cards_as_subscribers(source: Source, options: Options) -> Records:
    """Build records from prepaid cards, using the card number as the login and the PIN as the password."""
    parsed_cards = parse_card_lines(source.feed("cards")).withColumnRenamed(
        "card_number", "login"
    )
    cards = deduplicate_by_login(select_wave(parsed_cards, options.wave), *FILE_ORDER)
    df = cards.withColumn("password", default_if_blank("pin", NO_PASSWORD))
    return Records(
        df.selectExpr(
            "login", "password", "batch AS serial", "tariff", "amount AS balance"
        ),
        {"3._serialnumber": "serial", "4.TP_ID": "tariff", "5.SUM": "balance"},
        findings={"unreadable_amounts": unreadable_amounts(cards)},
    )


def _read_branch_records(source: Source, options: Options) -> DataFrame:
    df, raw_fields = parse_declared_cells(
        source.feed("subscribers"),
        options.file_fields or BRANCH_FILE_FIELDS,
        options.separator,
    )
    return df.select(
        raw_fields["LOGIN"].alias("login"),
        raw_fields["PASSWORD"].alias("password"),
        raw_fields["4.TP"].alias("tariff_name"),
        F.struct(*FILE_ORDER).alias("place"),
    )


def consolidated(source: Source, options: Options) -> Records:
    """Merge database and branch file subscribers by login. Non-blank file values take precedence."""
    branch_df = select_wave(_read_branch_records(source, options), options.wave)
    combined_df = clean_logins(
        union_by_name([accounts(source, options, "tariff_name"), branch_df])
    )
    values_struct = F.struct(
        *(null_if_blank(name).alias(name) for name in ("password", "tariff_name"))
    )
    merged_df = combined_df.groupBy("login").agg(
        F.max("uid").alias("uid"),
        F.max_by(values_struct, "uid").alias("stored"),
        F.max_by(values_struct, "place").alias("filed"),
        F.count("*").alias("records"),
    )
    df = merged_df.selectExpr(
        "login",
        "CASE WHEN filed IS NULL THEN 'database' WHEN stored IS NULL THEN 'file' ELSE 'both' END AS found_in",
        "uid",
        "nvl(filed.password, stored.password) AS password",
        "nvl(filed.tariff_name, stored.tariff_name) AS tariff_name",
        "(filed.password != stored.password OR filed.tariff_name != stored.tariff_name) IS TRUE AS conflict",
        "records",
    )
    return Records(df, {"4.TP_NAME": "tariff_name"})
