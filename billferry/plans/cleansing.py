"""Data cleansing jobs, each normalizing one kind of value across a table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billferry.functions import codecs, dates, network, numbers, people, text
from billferry.operators.attributes import with_latest_attributes
from billferry.operators.cleansing import cleanse
from billferry.operators.joins import with_title
from billferry.operators.layouts import PACKED_FIELD_SEPARATOR
from billferry.options import require_key_phrase
from billferry.sinks import Output
from billferry.sources import Data, Source

# The source system's time zone, and the exchange rate from source to target currency.
SOURCE_ZONE = "Europe/Helsinki"
EXCHANGE_RATE = Decimal("0.0375")

NOTE_ATTRIBUTE = 10

_SINGLE_SPEED_PATTERN = r"\A\d{1,14}(?:[.,]\d{1,6})?(?: \D*)?\z"


def _explode_variants(
    df: DataFrame, key: str, variants: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Explode each row into one row per variant in a single scan."""
    structs = (
        F.struct(*(value.alias(name) for name, value in variant.items()))
        for variant in variants
    )
    return df.select(key, F.array(*structs).alias("variants")).select(
        key, F.inline_outer("variants")
    )


def normalize_dates(spark: SparkSession, data: Data) -> DataFrame:
    """Parse each subscriber's free-text sign-up date with all five date rules, flagging which ones matched."""
    date_col = "add_date"
    variants = (
        {
            "date_rule": F.lit(rule),
            "read": dates.read_date(date_col, rule),
            "fallback": dates.fallback(date_col, rule),
        }
        for rule in dates.DATE_RULES
    )
    df = _explode_variants(Source.of(spark, data)["subscribers"], "uid", variants)
    return df.selectExpr(
        "uid",
        "date_rule",
        "nvl(read, fallback) AS iso_date",
        "read IS NOT NULL AS recognised",
    )


def convert_epochs(
    spark: SparkSession, data: Data, zone: str = SOURCE_ZONE
) -> DataFrame:
    """Convert billing period epochs to dates and times in ``zone``. Negative values are invalid and become null."""

    def convert_bound(column: str, keep_zero: bool = False) -> Column:
        return F.when(F.col(column) < 0, None).otherwise(
            dates.period_bound(column, zone, keep_zero=keep_zero)
        )

    return Source.of(spark, data)["tariff_links"].select(
        "link_id",
        F.when(F.col("period_start") >= 0, dates.epoch_time("period_start", zone))
        .cast("string")
        .alias("starts_at"),
        convert_bound("period_start").alias("activate"),
        convert_bound("period_end").alias("expire"),
        convert_bound("period_end", keep_zero=True).alias("expire_keep_zero"),
    )


def normalize_money(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    rate: Decimal = EXCHANGE_RATE,
) -> DataFrame:
    """Parse localised and fixed-point balances as exact decimals, and also convert them at ``rate``.

    Reports the number of balances that fail to parse.
    """
    source = Source.of(spark, data)
    text_balances = source["subscribers"].select(
        F.lit("text").alias("source"),
        F.col("uid").alias("source_id"),
        numbers.localized_amount("balance_text").alias("amount"),
        F.expr("IF(balance_text != '', 'unparsed', 'missing') AS failure"),
    )
    fixed_point_balances = source["bills"].select(
        F.lit("fixed"),
        "bill_id",
        numbers.fixed_point_balance("rest_e10", "debit_e10", "credit_e10").cast(
            numbers.MONEY_TYPE
        ),
        F.lit("missing"),
    )
    Output(spark, out_dir).report(
        unparsed=text_balances.filter("amount IS NULL AND failure = 'unparsed'").count()
    )
    return text_balances.union(fixed_point_balances).select(
        "source",
        "source_id",
        "amount",
        numbers.exchange("amount", rate).alias("converted"),
        F.expr("IF(amount IS NULL, failure, 'ok') AS status"),
    )


def convert_ip_forms(spark: SparkSession, data: Data) -> DataFrame:
    """Parse each service's IP address and netmask from every stored format: number, bytes or text."""
    parsed_ip = network.ip_from_text(network.extract_first_ipv4("ip_text"))
    forms = {
        "number": ("ip", network.low_32_bits("ip"), F.lit(None)),
        "bytes": (
            "ip_bytes",
            network.ip_from_bytes("ip_bytes"),
            network.ip_from_bytes("mask_bytes"),
        ),
        "text": ("ip_text", parsed_ip, network.extract_cidr_netmask("ip_text")),
    }
    variants = (
        {
            "form": F.lit(form),
            "is_kept": F.isnotnull(column),
            "ip_number": address,
            "mask": mask,
        }
        for form, (column, address, mask) in forms.items()
    )
    # A mask parsed from text applies to the preceding address, so discard it if that address is invalid.
    mask = F.expr("IF(form = 'text' AND ip_number IS NULL, NULL, mask)")
    return (
        _explode_variants(
            Source.of(spark, data)["service_logins"], "login_id", variants
        )
        .filter("is_kept")
        .withColumns(
            {"ip": network.dotted("ip_number"), "netmask": network.dotted(mask)}
        )
        .select("login_id", "form", "ip", "ip_number", "netmask")
    )


def normalize_macs(spark: SparkSession, data: Data) -> DataFrame:
    """Normalize each service's MAC address to colon-separated format, with a status that flags invalid ones."""
    macs = Source.of(spark, data)["service_logins"].select("login_id", "mac")
    return cleanse(
        macs, ["mac"], network.normalize_mac, network.is_colon_mac
    ).withColumnRenamed("mac_status", "status")


def split_addresses(
    spark: SparkSession, data: Data, first: str = " ", second: str = "/"
) -> DataFrame:
    """Split one-line addresses into street, building and flat on the patterns ``first`` and ``second``."""
    addresses = Source.of(spark, data)["subscribers"].filter(text.is_present("address"))
    sanitized = addresses.select(
        "uid", text.replace_delimiters("address").alias("address")
    )
    return sanitized.withColumns(people.split_address("address", first, second)).drop(
        "address"
    )


def clean_identity(spark: SparkSession, data: Data) -> DataFrame:
    """Normalize logins, names, contract numbers and passports to the target's formats and length limits."""
    return Source.of(spark, data)["subscribers"].select(
        "uid",
        text.remove_whitespace("login").alias("login"),
        people.short_login("login").alias("short_login"),
        people.truncate_name("fio").alias("fio"),
        (F.length(text.or_empty("fio")) > people.NAME_WIDTH).alias("fio_cut"),
        text.remove_substring("contract", "-").alias("contract"),
        people.concat_if_both_present("passport_series", "-", "passport_no").alias(
            "passport_strict"
        ),
        text.concat_keep_empty(" ", "passport_series", "passport_no").alias(
            "passport_loose"
        ),
    )


def clean_contacts(spark: SparkSession, data: Data) -> DataFrame:
    """Extract each subscriber's phone number (commas removed), trailing mobile number and mailbox name."""
    contacts = {**people.split_phone("phone"), "mailbox": people.mailbox_name("email")}
    return (
        Source.of(spark, data)["subscribers"]
        .withColumns(contacts)
        .select("uid", *contacts)
    )


def normalize_speeds(spark: SparkSession, data: Data) -> DataFrame:
    """Convert each subscriber's stored rate to Mbit/s and parse the free-text speed, with a parse status.

    The status is 'missing' for blank text. Anything other than a single number with an optional unit,
    such as the range '30-50 Mb', is 'unparsed' and yields null.
    """
    raw_speed = F.col("speed_text")
    parsed_speed = F.when(
        raw_speed.rlike(_SINGLE_SPEED_PATTERN), numbers.typed_speed(raw_speed)
    )
    status = (
        F.when(text.or_empty(F.trim(raw_speed)) == "", "missing")
        .when(parsed_speed.isNull(), "unparsed")
        .when(parsed_speed == raw_speed, "ok")
        .otherwise("changed")
    )
    return Source.of(spark, data)["subscribers"].select(
        "uid",
        numbers.megabits("speed_in").alias("megabits"),
        parsed_speed.alias("typed"),
        status.alias("typed_status"),
    )


def unpack_fields(
    spark: SparkSession, data: Data, columns: Sequence[str] = ("otherinfo", "pinfo")
) -> DataFrame:
    """Explode packed columns into (uid, packed_column, position, piece) for inspection, dropping empty values."""
    packed = Source.of(spark, data)["subscribers"].unpivot(
        "uid", list(columns), "packed_column", "text"
    )
    exploded = F.posexplode(F.split("text", PACKED_FIELD_SEPARATOR)).alias(
        "position", "piece"
    )
    return packed.select("uid", "packed_column", exploded).filter("piece != ''")


def clean_comments(spark: SparkSession, data: Data) -> DataFrame:
    """Merge each subscriber's note and latest note attribute into one comment, sanitized for the import file."""
    source = Source.of(spark, data)
    notes = with_latest_attributes(
        source["subscribers"], source["attribute_values"], {"remark": NOTE_ATTRIBUTE}
    )
    comments = text.drop_null_word(
        text.single_line_comment(text.concat_non_empty("\n", "note", "remark"))
    )
    note_count = F.expr("IF(note != '', 1, 0) + IF(remark != '', 1, 0) AS pieces")
    return notes.select("uid", comments.alias("comments"), note_count).withColumn(
        "comments", text.null_if_blank("comments")
    )


def expand_service_masks(spark: SparkSession, data: Data) -> DataFrame:
    """Explode each subscriber's service bitmask into one row per enabled add-on, highest code first."""
    source = Source.of(spark, data)
    bits = source["subscribers"].select(
        "uid", F.posexplode(numbers.set_bits("service_mask"))
    )
    services = bits.selectExpr(
        "uid", "CAST(col AS bigint) AS service_code", "pos + 1 AS position"
    )
    return with_title(services, source.codes("service"), "service_code", "service_name")


def decode_credentials(
    spark: SparkSession, data: Data, key_phrase: str | None = None
) -> DataFrame:
    """Decrypt and transcode the subscribers' binary columns, flagging corrupt values instead of failing."""
    key = codecs.build_key_subquery(spark, require_key_phrase(key_phrase))
    decrypted = Source.of(spark, data)["subscribers"].withColumn(
        "password", codecs.decrypt_text("passwd_aes", key)
    )
    status = (
        F.when(F.isnotnull("password"), "ok")
        .when(F.length("passwd_aes") > 0, "failed")
        .otherwise("missing")
    )
    return decrypted.select(
        "uid",
        "password",
        status.alias("status"),
        codecs.from_cp1251("passwd_cp1251").alias("old_password"),
        codecs.from_cp1251("fio_cp1251").alias("fio"),
    )
