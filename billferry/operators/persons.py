"""Entity resolution: identify accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billferry.operators.graph import cluster_by_shared_identifiers

# Placeholder that staff enter when a subscriber has no email address.
PLACEHOLDER_EMAIL = "none@example.org"

# Source columns for each identifier type.
IDENTIFIER_COLUMNS = {
    "email": ("email",),
    "mobile": ("mobile",),
    "passport": ("passport_series", "passport_no"),
}


def personal_identifiers() -> dict[str, Column]:
    """Return email, mobile and passport match keys, null if invalid. Keys of different types never collide."""
    email = F.lower(F.trim("email"))
    digits = F.regexp_replace("mobile", r"\D", "")
    series = F.col("passport_series")
    number = F.col("passport_no")
    # Prefix the series length so that ('A1', '23') and ('A', '123') do not collide.
    passport = F.concat(F.length(series), F.lit(":"), series, number)
    return {
        "email": F.when(
            email.contains("@") & (email != PLACEHOLDER_EMAIL),
            F.concat(F.lit("email:"), email),
        ),
        "mobile": F.when(
            digits.rlike(r"\A(?=\d{7})0*[1-9]"), F.concat(F.lit("mobile:"), digits)
        ),
        "passport": F.when((series != "") & number.rlike("[1-9]"), passport),
    }


def with_person_cluster_id(accounts: DataFrame) -> DataFrame:
    """Add ``cluster_id``: the lowest uid in each connected component of accounts linked by shared identifiers."""
    identifiers = accounts.select(
        "uid", F.explode(F.array(*personal_identifiers().values())).alias("mark")
    ).dropna()
    return cluster_by_shared_identifiers(accounts, identifiers)
