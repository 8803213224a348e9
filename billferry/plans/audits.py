"""Pre- and post-migration data quality checks for data loss, duplication and conflicts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billferry.functions.text import (
    contains_delimiters,
    is_blank,
    remove_whitespace,
    null_if_blank,
    unless_empty,
    unless_junk,
)
from billferry.migration import migrate
from billferry.operators.attributes import get_latest_versions
from billferry.operators.joins import lookup, union_by_name, with_title
from billferry.operators.logins import (
    clean_logins,
    colliding_logins,
    find_rejected_logins,
)
from billferry.operators.matching import compare_logins
from billferry.operators.network import find_shared_resources
from billferry.operators.ordered import number_rows
from billferry.operators.skew import salted_join
from billferry.sinks import Output
from billferry.sources import Data, Source
from billferry.sources.delimited import parse_import_cells, tariff_map

CHILD_TABLES = (
    "bills",
    "ledger",
    "attribute_values",
    "tariff_links",
    "service_logins",
    "group_links",
)

# Maps attribute codes to field keys. Unmapped attributes default to 3._FIELD_<code>.
KNOWN_ATTRIBUTES: Mapping[int, str] = {
    4: "4.CID",
    9: "3.PHONE",
    19: "3.EMAIL",
    37: "11.TP_NAME",
}

# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
_SKETCH_SIZE = 14


def _preflight_checks() -> dict[str, Column]:
    return {
        "login_missing": F.isnull("login"),
        "login_shared": F.isnotnull("records"),
        "password_missing": is_blank("passwd"),
        "password_unsafe": contains_delimiters("passwd"),
        "tariff_unknown": F.isnull("listed_tariff"),
        "bill_missing": F.isnull("bill"),
        "bill_foreign": F.expr("bill IS NOT NULL AND bill.uid IS DISTINCT FROM uid"),
    }


def preflight_report(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Count the subscribers that fail each check, per origin, and write their uids to ``failures``."""
    source = Source.of(spark, data)
    checks = _preflight_checks()
    normalized_login = F.lower(null_if_blank(remove_whitespace("login"))).alias("login")
    df = source["subscribers"].select(
        "uid", "origin", normalized_login, "passwd", "tariff_code", "bill_id"
    )
    df = salted_join(df, colliding_logins(df), "login", spread_by="uid")
    df = lookup(df, source.codes("tariff"), "tariff_code", "code", listed_tariff="code")
    df = lookup(df, source["bills"], "bill_id", bill=F.struct("uid"))
    check_results = df.withColumns(checks).unpivot(
        ["uid", "origin"], list(checks), "check_name", "fails"
    )
    failures = Output(spark, out_dir).store(
        "failures", check_results.filter("fails").drop("fails")
    )

    failure_counts = failures.groupBy("origin", "check_name").agg(
        F.count("*").alias("failed")
    )
    subscriber_counts = (
        source["subscribers"].groupBy("origin").agg(F.count("*").alias("checked"))
    )
    origin_checks = subscriber_counts.select(
        "origin", F.explode(F.lit(list(checks))).alias("check_name"), "checked"
    )
    return origin_checks.join(failure_counts, ["origin", "check_name"], "left").fillna(
        {"failed": 0}
    )


def report_rejected_logins(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Return the subscribers a strict export would reject, with the reason, and write them to ``quarantine``."""
    return Output(spark, out_dir).store(
        "quarantine", find_rejected_logins(Source.of(spark, data)["subscribers"])
    )


def check_tariff_map(
    spark: SparkSession, data: Data, feed_dir: str | None = None
) -> DataFrame:
    """Report how the old=new file maps each tariff in use, to catch incorrect mappings before migration.

    ``state`` is 'mapped', 'blank' (the tariff's last line has no new id) or 'unmapped'. ``merges`` is true
    if another tariff in use maps to the same ``exported_as``.
    """
    source = Source.of(spark, data).with_feed("tariff_map", feed_dir)
    tariff_counts = (
        source["subscribers"].filter("tariff_code != 0").groupBy("tariff_code").count()
    )
    old_code = F.col("tariff_code").cast("string")
    df = lookup(
        tariff_counts,
        tariff_map(source.feed("tariff_map")),
        old_code,
        "old",
        listed="old",
        new="new",
    )
    df = with_title(df, source.codes("tariff"), "tariff_code", "tariff_name")
    return df.withColumn("exported_as", F.coalesce("new", old_code)).selectExpr(
        "tariff_code",
        "tariff_name",
        "count AS subscribers",
        "exported_as",
        "CASE WHEN new IS NOT NULL THEN 'mapped' WHEN listed IS NOT NULL THEN 'blank' ELSE 'unmapped' END AS state",
        "count(*) OVER (PARTITION BY exported_as) > 1 AS merges",
    )


def verify_import_file(
    spark: SparkSession, data: Data, out_dir: str | None = None, profile: str = "plain"
) -> DataFrame:
    """Round-trip a login-keyed profile through the import file and count the outcomes per field.

    A value is ``unchanged``, ``rewritten`` by the file format's rules, or ``omitted`` (individually or
    because its whole record was dropped).
    """
    migration = migrate(profile, Source.of(spark, data), out_dir)
    exported_cells = parse_import_cells(migration.printed).withColumnRenamed(
        "field_value", "printed"
    )
    joined = migration.records.cells().join(exported_cells, ["login", "field"], "left")
    return joined.groupBy("field").agg(
        F.expr("count_if(printed = field_value) AS unchanged"),
        F.expr("count_if(printed != field_value) AS rewritten"),
        F.expr("count_if(printed IS NULL) AS omitted"),
    )


def _child_table_metrics_sql(child: str) -> str:
    """Build the SQL expression that aggregates per-uid row counts into metrics for one child table."""
    is_orphan = f"uid IS NOT NULL AND subscribers = 0 AND {child} > 0"
    is_parent = f"subscribers > 0 AND {child} > 0"
    return f"""struct(
        '{child}' AS child_table,
        nvl(sum({child}), 0) AS row_count,
        nvl(sum({child}) FILTER (WHERE uid IS NULL), 0) AS null_refs,
        nvl(sum({child}) FILTER (WHERE {is_orphan}), 0) AS orphan_rows,
        count_if({is_orphan}) AS orphan_ids,
        count_if(subscribers > 0 AND {child} = 0) AS childless,
        nvl(max({child}) FILTER (WHERE {is_parent}), 0) AS max_fanout,
        min_by(uid, struct(-{child}, uid)) FILTER (WHERE {is_parent}) AS busiest_uid)"""


def audit_references(spark: SparkSession, data: Data) -> DataFrame:
    """Audit referential integrity and fan-out between subscribers and each child table.

    Shows where joins would drop or duplicate rows. All seven tables are counted per uid in one shuffle,
    with no join.
    """
    source = Source.of(spark, data)
    tables = ("subscribers", *CHILD_TABLES)
    uids = union_by_name(
        source[name].select("uid", F.lit(i).alias("table"))
        for i, name in enumerate(tables)
    )
    counts = uids.groupBy("uid").agg(
        *(F.expr(f"count_if(table = {i}) AS {name}") for i, name in enumerate(tables))
    )
    metrics = F.array(
        *(F.expr(_child_table_metrics_sql(child)) for child in CHILD_TABLES)
    )
    return counts.agg(metrics.alias("figures")).select(F.inline("figures"))


def diff_source_target(spark: SparkSession, data: Data) -> DataFrame:
    """Reconcile source and target logins after an import: matched, missing, extra, or differing only in case."""
    source = Source.of(spark, data)
    return compare_logins(clean_logins(source["subscribers"]), source["target_users"])


def find_network_conflicts(spark: SparkSession, data: Data) -> DataFrame:
    """Find the IP addresses, MACs and switch ports shared by active services of different subscribers."""
    return find_shared_resources(
        Source.of(spark, data)["service_logins"].filter(
            "archived = 0 AND uid IS NOT NULL"
        )
    )


def used_fields(
    spark: SparkSession,
    data: Data,
    attribute_fields: Mapping[int, str] = KNOWN_ATTRIBUTES,
) -> DataFrame:
    """Return the attribute fields with at least one non-junk value, in export column order."""
    source = Source.of(spark, data)
    latest_values = get_latest_versions(source["attribute_values"]).join(
        source["subscribers"], "uid", "left_semi"
    )
    field_map = F.create_map(
        *(F.lit(part) for pair in attribute_fields.items() for part in pair)
    ).cast("map<bigint,string>")
    key = F.coalesce(
        field_map[F.col("attr_code")], F.concat(F.lit("3._FIELD_"), "attr_code")
    )
    usage = (
        latest_values.select(
            key.alias("field"),
            F.isnull(unless_junk("field_value", wiped=True)).alias("is_junk"),
        )
        .groupBy("field")
        .agg(
            F.count_if(~F.col("is_junk")).alias("records"),
            F.count_if("is_junk").alias("suppressed"),
        )
    )
    numbered = number_rows(usage.filter("records > 0"), ["field"], "position")
    return numbered.selectExpr(
        "field", "int(position) AS position", "records", "suppressed"
    )


def approx_attribute_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Compute profiling statistics per attribute. ``owners`` and ``distinct_values`` are approximate counts."""
    values = Source.of(spark, data)["attribute_values"].filter("attr_code IS NOT NULL")
    non_empty_value = unless_empty("field_value")
    return values.groupBy("attr_code").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull(non_empty_value)).alias("blank_rows"),
        F.max(F.length("field_value")).alias("max_length"),
        F.hll_sketch_estimate(F.hll_sketch_agg("uid", _SKETCH_SIZE)).alias("owners"),
        F.hll_sketch_estimate(F.hll_sketch_agg(non_empty_value, _SKETCH_SIZE)).alias(
            "distinct_values"
        ),
    )
