"""The canonical subscriber record, which every profile produces and every export consumes.

Field keys are case-sensitive and use the target system's ``<section>.<NAME>`` format. The sections are
1 account, 3 person, 4 Internet service, 5 opening balance, 6 mailbox, 9 add-ons, 11 television,
12 standalone service and 13 scheduled tariff change. A name that starts with ``_`` is site-specific.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    FractionalType,
    StringType,
)

from billferry.functions.numbers import money_text
from billferry.functions.text import ColumnOrName, as_column, is_present


def _cast_to_string(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, BooleanType):
        return value.cast("int").cast("string")
    if isinstance(data_type, FractionalType) and not (
        isinstance(data_type, DecimalType) and data_type.scale == 0
    ):
        return money_text(value)
    return value.cast("string")


def unpivot_fields(
    df: DataFrame, id_columns: Iterable[str], field_exprs: Mapping[str, Column]
) -> DataFrame:
    """Unpivot ``field_exprs`` into one (*id_columns, field, field_value) row per input row and field."""
    stack_args = (
        arg for key, expr in field_exprs.items() for arg in (F.lit(key), expr)
    )
    return df.select(
        *id_columns,
        F.stack(F.lit(len(field_exprs)), *stack_args).alias("field", "field_value"),
    )


@dataclass(frozen=True)
class Records:
    """A DataFrame of records and the mapping from its columns to target fields.

    Attributes:
        rows: One row per record, with at least the ``login`` and ``password`` columns.
        fields: Mapping of field key to a column name or an expression over ``rows``, of any atomic type.
        key: String column used as the record identifier and export sort key.
        split_by: Partition column. One import file is written per distinct value.
        findings: Diagnostic tables to store alongside the export, such as dropped accounts.
        loose_fields: Map of field key to string for dynamic fields, which vary by row. ``fields`` takes precedence.
        traced_by: Additional columns that identify a rejected record in reports.
    """

    rows: DataFrame
    fields: Mapping[str, ColumnOrName]
    key: str = "login"
    split_by: str | None = None
    findings: Mapping[str, DataFrame] = field(default_factory=dict)
    loose_fields: Column | None = None
    traced_by: Sequence[str] = ()

    @classmethod
    def from_map(cls, df: DataFrame, map_column: str, key: str = "login") -> Records:
        """Create records from a map column holding any number of dynamic fields per row."""
        value_type = df.schema[map_column].dataType.valueType
        string_map = F.transform_values(
            map_column, lambda _, value: _cast_to_string(value, value_type)
        )
        return cls(df, {}, key, loose_fields=F.coalesce(string_map, F.create_map()))

    @property
    def order(self) -> list[str]:
        """The columns by which the export is sorted."""
        return [self.split_by, self.key] if self.split_by else [self.key]

    def with_fields(self, fields: Mapping[str, ColumnOrName]) -> Records:
        """Add or replace fields."""
        return replace(self, fields={**self.fields, **fields})

    def without_fields(self, keys: Iterable[str]) -> Records:
        """Drop the given fields. Login and password are not fields, so they are always retained."""
        excluded_keys = set(keys)
        remaining_fields = {
            key: value for key, value in self.fields.items() if key not in excluded_keys
        }
        return replace(
            self,
            fields=remaining_fields,
            loose_fields=self._loose_except(excluded_keys),
        )

    def _loose_except(self, keys: Iterable[str]) -> Column | None:
        return (
            None
            if self.loose_fields is None
            else F.map_filter(self.loose_fields, lambda key, _: ~key.isin(*keys))
        )

    def field_types(self) -> dict[str, DataType]:
        """Return the data type of each static field."""
        schema = self.rows.select(*self.fields.values()).schema
        return {
            key: column.dataType
            for key, column in zip(self.fields, schema, strict=True)
        }

    def checked(self) -> Records:
        """Validate that all columns required by the export exist, and return ``self``."""
        self.rows.select(*self.order, "login", "password", *self.fields.values())
        return self

    def map_free_text(self, rule: Callable[[Column], Column]) -> Records:
        """Apply ``rule`` to each string or binary field."""
        keys = [
            key
            for key, data_type in self.field_types().items()
            if isinstance(data_type, StringType | BinaryType)
        ]
        mapped = self.with_fields(
            {key: rule(as_column(self.fields[key])) for key in keys}
        )
        if self.loose_fields is None:
            return mapped
        return replace(
            mapped,
            loose_fields=F.transform_values(
                self.loose_fields, lambda _, text: rule(text)
            ),
        )

    def texts(self) -> dict[str, Column]:
        """Return ``fields`` as string columns in key byte order. Fractional numbers are formatted as money."""
        types = self.field_types()
        return {
            key: _cast_to_string(as_column(self.fields[key]), types[key])
            for key in sorted(self.fields)
        }

    def text_of(self, key: str) -> Column | None:
        """Return a static or dynamic field as a string column, or None if no record can contain it."""
        if key in self.fields:
            return self.texts()[key]
        return None if self.loose_fields is None else self.loose_fields[key]

    def text_map(self) -> Column:
        """Return all static and dynamic fields as a map of field key to string."""
        static_map = F.create_map(
            *(arg for key, text in self.texts().items() for arg in (F.lit(key), text))
        )
        dynamic_maps = (
            [] if self.loose_fields is None else [self._loose_except(self.fields)]
        )
        return F.map_concat(static_map.cast("map<string,string>"), *dynamic_maps)

    def narrowed(self, *extra_columns: str) -> Records:
        """Project the field expressions and prune columns the export does not need, except ``extra_columns``."""
        aliases = {key: f"field_{index}" for index, key in enumerate(self.fields)}
        base_columns = dict.fromkeys([*extra_columns, *self.order, "login", "password"])
        field_exprs = [
            as_column(self.fields[key]).alias(name) for key, name in aliases.items()
        ]
        if self.loose_fields is None:
            return replace(
                self, rows=self.rows.select(*base_columns, *field_exprs), fields=aliases
            )
        df = self.rows.select(
            *base_columns, *field_exprs, self.loose_fields.alias("loose_fields")
        )
        return replace(
            self, rows=df, fields=aliases, loose_fields=F.col("loose_fields")
        )

    def cells(self) -> DataFrame:
        """Explode the fields into (<key>, field, field_value) rows, excluding null, '' and '0' values."""
        entries = F.explode(self.text_map()).alias("field", "field_value")
        return self.rows.select(self.key, entries).filter(is_present("field_value"))
