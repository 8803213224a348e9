"""Shared transformations for the native profiles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from billferry.functions.text import ColumnOrName
from billferry.operators.accounts import select_wave
from billferry.operators.logins import clean_logins, key_by_uid
from billferry.operators.picking import first_per_key, last_per_key
from billferry.options import Options
from billferry.records import Records

Fields = Mapping[str, ColumnOrName]


def with_standard_columns(df: DataFrame, **column_mapping: str) -> DataFrame:
    """Copy source columns to the standard names that operators expect, such as ``login`` and ``uid``."""
    return df.withColumns({name: df[column] for name, column in column_mapping.items()})


def filter_available_fields(df: DataFrame, fields: Mapping[str, str]) -> dict[str, str]:
    """Return the fields whose source column exists in ``df``. Schemas vary between billing system versions."""
    columns = {name.lower() for name in df.columns}
    return {key: name for key, name in fields.items() if name.lower() in columns}


def build_records_by_login(
    df: DataFrame, options: Options, fields: Fields, *, oldest_wins: bool = False
) -> Records:
    """Build one record per login in the migration wave.

    Deduplication keeps the highest ``uid``, or the row that sorts last if there is no ``uid`` column.
    ``oldest_wins`` keeps the row that sorts first instead.
    """
    deduplicate = first_per_key if oldest_wins else last_per_key
    sort_columns = ["uid"] if "uid" in df.columns else []
    return Records(
        deduplicate(
            clean_logins(select_wave(df, options.wave)), "login", *sort_columns
        ),
        fields,
    ).narrowed()


def build_records_by_id(df: DataFrame, options: Options, fields: Fields) -> Records:
    """Build one record per ``uid`` in the migration wave."""
    return Records(
        key_by_uid(select_wave(df, options.wave)), fields, key="record_key"
    ).narrowed()
