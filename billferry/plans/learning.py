"""Impute missing source codes with classifiers trained on the labelled rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billferry.functions.dates import timestamp_ntz_literal
from billferry.operators.classify import look, predict_codes, text_shape
from billferry.operators.ledger import deduplicate_entries
from billferry.options import TRIAL_IMPORT_TIME
from billferry.sinks import Output
from billferry.sources import Data, Source
from billferry.workspace import materialize

# Hold out one in N labelled attribute rows for testing, selected by a hash of the row id.
_HOLDOUT_MODULUS = 5

# Short values such as speeds and flags recur, so the exact value is a useful categorical feature.
_MEMORABLE_LENGTH = 4


def _log_bucket(value: Column) -> Column:
    """Bucket a number's magnitude on a log scale, in steps of about 40%."""
    return F.floor(2 * F.log2(F.abs(value) + 1))


def _train_and_predict(
    output: Output, df: DataFrame, label_col: str, predict_roles: Sequence[str]
) -> DataFrame:
    """Train on the rows whose ``role`` is 'train', and write predictions for those in ``predict_roles``."""
    train_df = df.filter("role = 'train'")
    inference_df = df.filter(F.col("role").isin(*predict_roles))
    predictions = predict_codes(train_df, inference_df, label_col).drop("look")
    is_test = F.col("role") == "test"
    is_correct = (F.col("predicted_code") == F.col(label_col)).cast("int")
    table = output.table("predictions")
    write_result = table.replace(
        predictions,
        test_rows=F.count_if(is_test),
        accuracy=F.avg(F.when(is_test, is_correct)),
    )
    output.report(**write_result.figures)
    return table.read()


def learn_attribute_fields(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Predict each value's attribute from its text alone, to classify unlabelled rows and detect mislabelled ones.

    Reports the accuracy on the held-out rows.
    """
    is_held_out = F.pmod(F.xxhash64("line_id"), F.lit(_HOLDOUT_MODULUS)) == 0
    role = (
        F.when(F.isnull("attr_code"), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    values = Source.of(spark, data)["attribute_values"].filter("field_value != ''")

    value = F.col("field_value")
    features = look(
        words=value,
        shape=text_shape(value),
        value=F.when(F.length(value) <= _MEMORABLE_LENGTH, value),
        size=_log_bucket(F.when(value.rlike(r"\A\d{1,18}\z"), value).cast("bigint")),
    )
    df = values.select(
        "line_id", "attr_code", role.alias("role"), features.alias("look")
    )
    return _train_and_predict(
        Output(spark, out_dir), df, "attr_code", ["train", "test", "unlabelled"]
    )


def learn_payment_types(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    train_before: datetime = TRIAL_IMPORT_TIME,
) -> DataFrame:
    """Predict the payment type of ledger rows, so that the payment load doesn't drop unlabelled ones.

    Trains on labelled rows before ``train_before`` and reports the accuracy on the remaining labelled rows.
    """
    amount = F.col("amount").cast("double")
    sign = F.signum(amount).cast("int")
    features = look(
        words=F.regexp_replace("reason", r"\d+", ""),
        kind=F.struct("category", sign),
        size=F.struct(
            sign, _log_bucket(amount), amount == F.rint(amount), amount % 50 == 0
        ),
        time=F.struct(
            F.dayofmonth("paid_at") == 1,
            F.when(F.hour("paid_at") == 0, F.minute("paid_at")),
        ),
    )
    is_before_cutoff = F.col("paid_at") < timestamp_ntz_literal(train_before)
    role = (
        F.when(F.isnull("type_code"), "unlabelled")
        .when(is_before_cutoff, "train")
        .otherwise("test")
    )
    columns = ("type_code", "amount", "category", "paid_at", "reason")
    entries = materialize(
        deduplicate_entries(
            Source.of(spark, data)["ledger"], *columns, filtered_later=True
        )
    )
    df = entries.select(
        "pay_id", "type_code", role.alias("role"), features.alias("look")
    )
    return _train_and_predict(
        Output(spark, out_dir), df, "type_code", ["test", "unlabelled"]
    )
