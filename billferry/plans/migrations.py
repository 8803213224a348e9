"""Subscriber exports. Each writes an import file sorted by key, lists excluded records and reports its size."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billferry.functions.text import default_if_blank
from billferry.migration import TARIFF_FIELD, build_records, export, migrate
from billferry.operators.accounts import select_wave
from billferry.operators.joins import union_by_name
from billferry.operators.logins import deduplicate_by_login
from billferry.operators.ordered import number_rows
from billferry.options import DEFAULT_OPTIONS, Options
from billferry.profiles import Profile
from billferry.profiles.snapshot.files import BRANCH_FILE_FIELDS
from billferry.records import Records
from billferry.sinks import Output
from billferry.sinks.import_file import NO_PASSWORD, format_import_line, is_exportable
from billferry.sources import Data, Source
from billferry.workspace import run_concurrently

IMPORT_LINE_OPTIONS = Options(extra_items=("5.STATUS=5",), fail_on_empty=True)
BRANCH_FILE_OPTIONS = Options(
    file_fields=BRANCH_FILE_FIELDS, keep_carriage_returns=True
)
SPLIT_ADDRESS_OPTIONS = Options(address_delimiters=(" ", "/"), key_as_uid=True)
SKIP_ERROR_OPTIONS = Options(skip_errors=True)
OVERRIDE_OPTIONS = Options(
    overrides={"1.GID": "1000", "5.DESCRIBE": "Migration", "11.TP_NAME": "Basic"},
    skip_fields=("3.PHONE", "3.COMMENTS", "5.DESCRIBE", "PASSWORD"),
)


def export_import_lines(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = IMPORT_LINE_OPTIONS,
) -> DataFrame:
    """Export subscribers as is, applying all import file formatting rules. Returns (login, line)."""
    return migrate("plain", Source.of(spark, data), out_dir, options).printed


def export_html_table(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Export subscribers as a single HTML table for review before the import. Returns (row_no, html)."""
    return migrate(
        "overview", Source.of(spark, data), out_dir, replace(options, html=True)
    ).printed


def export_split_addresses(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = SPLIT_ADDRESS_OPTIONS,
) -> DataFrame:
    """Export addresses split into street, building and flat, with the source id as ``1.UID``. Returns (login, line)."""
    return migrate(
        "one_line_addresses", Source.of(spark, data), out_dir, options
    ).printed


def migrate_delimited_file(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = BRANCH_FILE_OPTIONS,
    feed_dir: str | None = None,
) -> DataFrame:
    """Migrate headerless subscriber files from the snapshot or ``feed_dir``. Returns (login, line)."""
    source = Source.of(spark, data).with_feed("subscribers", feed_dir)
    return migrate("delimited_file", source, out_dir, options).printed


def migrate_cards_as_subscribers(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
    feed_dir: str | None = None,
) -> DataFrame:
    """Migrate prepaid cards as subscribers, using the card number as the login and the PIN as the password."""
    return migrate(
        "cards_as_subscribers",
        Source.of(spark, data).with_feed("cards", feed_dir),
        out_dir,
        options,
    ).rows


def consolidate_sources(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
    feed_dir: str | None = None,
) -> DataFrame:
    """Merge the database and the branch files into one record per login, flagging conflicts."""
    return migrate(
        "consolidated",
        Source.of(spark, data).with_feed("subscribers", feed_dir),
        out_dir,
        options,
    ).rows


def migrate_ledger_balances(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Migrate all customers with group, tariff and a balance summed over the full ledger. Returns (login, line)."""
    return migrate("ledger_balances", Source.of(spark, data), out_dir, options).printed


def migrate_passwordless(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = SKIP_ERROR_OPTIONS,
) -> DataFrame:
    """Migrate a schema without passwords, with the flags that skip errors and fees. Returns (login, line)."""
    return migrate("passwordless", Source.of(spark, data), out_dir, options).printed


def migrate_versioned_attributes(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Migrate subscribers with their decrypted passwords, latest attributes, ledger credit and add-on list."""
    return migrate(
        "versioned_attributes", Source.of(spark, data), out_dir, options
    ).rows


def migrate_with_scheduled_changes(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Migrate the full versioned-attribute schema, with site-specific fields and scheduled tariff changes.

    Returns (login, line).
    """
    return migrate(
        "versioned_attributes_all_fields", Source.of(spark, data), out_dir, options
    ).printed


def migrate_credit_accounts(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Migrate subscribers with decrypted passwords, credit of any ledger type, first service, city and street."""
    return migrate("credit_accounts", Source.of(spark, data), out_dir, options).rows


def migrate_tariff_history(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Migrate active subscribers with the tariff in effect at cutover and the next scheduled change."""
    return migrate("tariff_history", Source.of(spark, data), out_dir, options).rows


def migrate_linked_accounts(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Migrate users joined to their non-deleted billing accounts, with one tariff, group and address each."""
    return migrate("linked_accounts", Source.of(spark, data), out_dir, options).rows


def migrate_all_accounts(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Migrate users joined to their latest billing account, including deleted accounts."""
    return migrate("all_accounts", Source.of(spark, data), out_dir, options).rows


def migrate_company_billed(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Migrate subscribers with the balance and credit of their paying company, if any."""
    return migrate("company_billed", Source.of(spark, data), out_dir, options).rows


def migrate_status_tables(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Migrate active, blocked, deleted and frozen subscribers, writing one import file per origin."""
    return migrate("status_tables", Source.of(spark, data), out_dir, options).rows


def migrate_address_chain(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Migrate clients with city, street, tariff and balance resolved through chained lookup joins."""
    return migrate("address_chain", Source.of(spark, data), out_dir, options).rows


def migrate_allowed_ips(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Migrate users with the single allowed IP address that the target retains and a count of those dropped."""
    return migrate("allowed_ips", Source.of(spark, data), out_dir, options).rows


def migrate_child_logins(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Migrate contracts keyed by Internet login, with TV login, balance, passport and period start."""
    return migrate("child_logins", Source.of(spark, data), out_dir, options).rows


def migrate_with_standalone_services(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Migrate the full child-login schema, with address, passport and the first standalone service.

    Returns (login, line).
    """
    return migrate(
        "child_logins_all_fields", Source.of(spark, data), out_dir, options
    ).printed


def migrate_legacy_charset(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Migrate subscribers from a CP1251 database, excluding pseudo-accounts and placeholder values."""
    return migrate("legacy_charset", Source.of(spark, data), out_dir, options).rows


def migrate_service_records(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Export one record per active service. Duplicate logins are all kept as numbered records and reported."""
    return migrate("service_records", Source.of(spark, data), out_dir, options).rows


def migrate_packed_columns(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Migrate subscribers whose fields are packed into delimited strings, with localised numbers and dates."""
    return migrate("packed_columns", Source.of(spark, data), out_dir, options).rows


def migrate_with_mailboxes(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Migrate subscribers with one mailbox each in the ``options.mail_domain`` domain."""
    return migrate("mailboxes", Source.of(spark, data), out_dir, options).rows


def migrate_vouchers(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Migrate hotspot vouchers, resolving plan codes by case-sensitive and case-insensitive name matching."""
    return migrate("vouchers", Source.of(spark, data), out_dir, options).rows


def migrate_service_records_all_fields(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Migrate each active service with its account, agreement, groups, both addresses, passport, port and device.

    Returns (login_id, uid, record_key, login, line), so each output line can be traced back to its service.
    """
    records = migrate(
        "service_records_all_fields", Source.of(spark, data), out_dir, options
    ).records
    exported = records.rows.filter(is_exportable(options))
    return exported.select(
        "login_id", "uid", "record_key", "login", format_import_line(records, options)
    )


def migrate_with_tariff_map(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
    feed_dir: str | None = None,
) -> DataFrame:
    """Migrate subscribers, remapping tariff ids with an old=new mapping file; ``remapped`` flags affected rows."""
    source = Source.of(spark, data).with_feed("tariff_map", feed_dir)
    records = migrate(
        "dial_up", source, out_dir, replace(options, remap_tariffs=True)
    ).records
    tariff = records.texts()[TARIFF_FIELD].alias("tariff")
    remapped = F.isnotnull("new_tariff").alias("remapped")
    return records.rows.select(
        "login", "uid", "password", tariff, remapped, "fio", "ip", "credit", "balance"
    )


def migrate_id_keyed(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Migrate records keyed by id, with their lexicographic ``position`` ('10' before '9') and file line number.

    A rejected record has a null ``line_no`` but keeps its position, which also identifies it in ``rejected``.
    """
    df = migrate("id_keyed", Source.of(spark, data), out_dir, options).rows
    numbered = number_rows(
        df.withColumn("rejected", ~is_exportable(options)),
        ["rejected", "position"],
        "line_no",
    )
    column_overrides = {
        "line_no": F.when(~F.col("rejected"), F.col("line_no")),
        "password": default_if_blank("password", NO_PASSWORD),
    }
    leading_columns = ("record_key", "position", "line_no")
    return numbered.withColumns(column_overrides).select(
        *leading_columns, *df.drop(*leading_columns).columns
    )


def migrate_with_overrides(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = OVERRIDE_OPTIONS,
) -> DataFrame:
    """Migrate records with constant overrides applied and selected fields omitted. Returns (login, field, field_value)."""
    records = migrate("named_tariffs", Source.of(spark, data), out_dir, options).records
    return records.with_fields(
        {"PASSWORD": default_if_blank("password", NO_PASSWORD)}
    ).cells()


def phone_book(source: Source, options: Options) -> Records:
    """Example custom profile: build records with two phone fields whose keys differ only in case."""
    subscribers = select_wave(source["subscribers"], options.wave)
    contacts = subscribers.selectExpr(
        "uid", "login", "passwd AS password", "mobile", "phone"
    )
    return Records(
        deduplicate_by_login(contacts),
        {"3._cel_phone": "mobile", "3._CEL_PHONE": "phone"},
    )


SITE_PROFILES: Mapping[str, str | Profile] = {
    "by_login": "by_login",
    "by_id": "by_id",
    "custom": phone_book,
}


def migrate_by_profile(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    options: Options = DEFAULT_OPTIONS,
    profiles: Mapping[str, str | Profile] = SITE_PROFILES,
) -> DataFrame:
    """Export each profile to its own subdirectory. Returns (profile, record_key, field, field_value).

    ``profiles`` maps a label to a built-in profile name or a function. All profiles are validated against
    the source before anything is written.
    """
    source = Source.of(spark, data)
    output = Output(spark, out_dir)
    export_tasks = {
        label: partial(
            export,
            build_records(profile, source, options),
            output.subfolder(label),
            options,
        )
        for label, profile in profiles.items()
    }
    migrations = run_concurrently(spark, export_tasks)
    output.report(
        records={
            label: migration.report["records"]
            for label, migration in migrations.items()
        }
    )
    return union_by_name(
        migration.records.with_fields({"LOGIN": "login", "PASSWORD": "password"})
        .cells()
        .select(F.lit(label), "*")
        .toDF("profile", "record_key", "field", "field_value")
        for label, migration in migrations.items()
    )
