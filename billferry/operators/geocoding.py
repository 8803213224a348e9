"""Match free-text addresses to the street and house reference tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billferry.functions.people import split_city
from billferry.functions.text import ColumnOrName, extract_or_null
from billferry.operators.joins import lookup, with_title
from billferry.workspace import materialize

# Stop words: city, street, building and flat designators in Ukrainian, Russian and English.
_MARKER_WORDS = (
    "м",
    "г",
    "вул",
    "вулиця",
    "ул",
    "улица",
    "st",
    "street",
    "буд",
    "д",
    "к",
    "корп",
    "кв",
    "apt",
)

# 12, 12а or 12 к1
_BUILDING = r"\d+(?: ?(?:корп|к)\.? ?\d+|\p{L}(?!\p{L}))?"
_FLAT = r"(?:\s*(?:/|,? ?(?:кв|apt)\.?) ?(\d+))?"
# 12/5 is ambiguous: building 12, flat 5, or the corner building 12/5. Only the latter applies to 12/5/33.
_BUILDING_FLAT_PATTERNS = (
    rf"\A\D*(?>({_BUILDING}))(?!/\d+/){_FLAT}",
    rf"\A\D*({_BUILDING}/\d+){_FLAT}",
)

# Minimum word lengths at which edit distances of 1 and 2 are allowed, respectively.
_ONE_SLIP_FROM, _TWO_SLIPS_FROM = 5, 8


def _normalize_text(text: ColumnOrName) -> Column:
    return F.replace(F.lower(text), F.lit("ё"), F.lit("е"))


def _words(normalized: ColumnOrName) -> Column:
    stop_word_lookahead = rf"(?!(?:{'|'.join(_MARKER_WORDS)})(?!\p{{L}}))"
    return F.regexp_extract_all(
        normalized, F.lit(rf"(?<![\p{{L}}\d]){stop_word_lookahead}\p{{L}}+"), 0
    )


def _join_and_pad(words: ColumnOrName) -> Column:
    """Join words with spaces and pad both ends, so that substring searches match on word boundaries."""
    return F.concat_ws(" ", F.lit(""), words, F.lit(""))


def _city_phrase(city: ColumnOrName) -> Column:
    return F.nullif(_join_and_pad(_words(_normalize_text(city))), F.lit(" "))


def _building_key(normalized: ColumnOrName) -> Column:
    return F.regexp_replace(normalized, r"[\s.]|(?<=к)орп", "")


def _build_street_index(streets: DataFrame, cities: DataFrame) -> DataFrame:
    """Index each street by the first word of its name, and include its city name variants."""
    title_parts = split_city("title")
    name_words = _words(_normalize_text(title_parts["street"]))
    return with_title(streets, cities, "ref_code", "city").select(
        F.get(name_words, 0).alias("word"),
        _join_and_pad(name_words).alias("name"),
        _city_phrase("city").alias("listed_city"),
        _city_phrase(title_parts["city"]).alias("titled_city"),
        F.col("code").alias("street_code"),
    )


def _build_house_index(houses: DataFrame) -> DataFrame:
    grouped = houses.groupBy(
        "street_code", _building_key(_normalize_text("building")).alias("building")
    )
    return grouped.agg(F.min("house_id").alias("house_id"))


def _parse_address_candidates(normalized: ColumnOrName) -> Column:
    candidates = [
        F.struct(
            _building_key(extract_or_null(normalized, pattern, 1)).alias("building"),
            extract_or_null(normalized, pattern, 2).alias("flat"),
        )
        for pattern in _BUILDING_FLAT_PATTERNS
    ]
    return F.filter(
        F.array(*candidates),
        lambda candidate, index: (index == 0) | candidate["building"].isNotNull(),
    )


def _generate_deletion_variants(words: DataFrame) -> DataFrame:
    """Return (word, stem) for every deletion of up to two letters. Words within edit distance 2 share a ``stem``."""
    deletion_expr = "explode(transform(sequence(0, length(stem)), at -> concat(left(stem, at), substr(stem, at + 2))))"
    variants = words.selectExpr("word", "word AS stem")
    return (
        variants.withColumn("stem", F.expr(deletion_expr))
        .withColumn("stem", F.expr(deletion_expr))
        .distinct()
    )


def repair_street_names(
    addresses: DataFrame, streets: DataFrame, cities: DataFrame
) -> DataFrame:
    """Replace each unknown word in (uid, address) rows with the closest street name word by edit distance.

    Adds ``slips``, the total edit distance of the corrections. Words with tied matches are left unchanged.
    Each distinct word is looked up once with an equi-join, regardless of how many addresses contain it.
    """
    street_words = (
        _build_street_index(streets, cities)
        .select(F.explode(_words("name")).alias("word"))
        .distinct()
    )
    vocabulary = street_words.union(
        cities.select(F.explode(_words(_normalize_text("title"))))
    )
    address_words = addresses.select(
        "uid",
        F.explode(F.array_distinct(_words(_normalize_text("address")))).alias("word"),
    )
    # Any longer word is more than two edits away from every street name word.
    max_length = street_words.agg(F.max(F.length("word")) + 2).scalar()
    unknown_words = (
        address_words.select("word")
        .filter(F.length("word").between(_ONE_SLIP_FROM, max_length))
        .subtract(vocabulary)
    )
    corrections = (
        _generate_deletion_variants(unknown_words)
        .join(
            _generate_deletion_variants(street_words).withColumnRenamed("word", "name"),
            "stem",
        )
        .withColumn("slips", F.levenshtein("word", "name"))
        .filter(
            F.col("slips") <= F.when(F.length("word") < _TWO_SLIPS_FROM, 1).otherwise(2)
        )
        .groupBy("word")
        .agg(
            F.expr("min(struct(slips, name)) AS first"),
            F.expr("max(struct(-slips, name)) AS last"),
        )
        .filter("first.name = last.name")
        .select("word", "first.*")
    )
    correction_map = F.map_from_entries(F.collect_list(F.struct("word", "name"))).alias(
        "spellings"
    )
    corrections_by_uid = (
        address_words.join(materialize(corrections), "word")
        .groupBy("uid")
        .agg(correction_map, F.sum("slips").alias("slips"))
    )
    joined = lookup(
        addresses, corrections_by_uid, "uid", spellings="spellings", slips="slips"
    ).fillna({"slips": 0})
    tokens = F.regexp_extract_all(
        _normalize_text("address"), F.lit(r"\p{L}+|\P{L}+"), 0
    )
    corrected = F.array_join(
        F.transform(tokens, lambda token: F.coalesce(F.col("spellings")[token], token)),
        "",
    )
    return joined.withColumn("address", corrected).drop("spellings")


def link_addresses(
    addresses: DataFrame, houses: DataFrame, streets: DataFrame, cities: DataFrame
) -> DataFrame:
    """Resolve (uid, address) rows to (uid, street_code, house_id, building, flat, candidates).

    A street is a candidate if its full name occurs in the address, ignoring case, stop words and
    punctuation. Candidates are ranked by longest name, then city match, then building match.
    ``candidates`` counts the streets tied for first place; the one with the lowest code is returned.
    Addresses with no candidate are dropped.
    """
    address_words = (
        addresses.select("uid", _normalize_text("address").alias("text"))
        .select(
            "uid",
            _words("text").alias("words"),
            _parse_address_candidates("text").alias("readings"),
        )
        .withColumn("phrase", _join_and_pad("words"))
        .select(
            "uid",
            "readings",
            "phrase",
            F.explode_outer(F.array_distinct("words")).alias("word"),
        )
    )
    candidates = (
        address_words.join(materialize(_build_street_index(streets, cities)), "word")
        .filter("contains(phrase, name)")
        .selectExpr(
            "uid",
            "street_code",
            "length(name) AS name_length",
            "(contains(phrase, listed_city) OR contains(phrase, titled_city)) IS TRUE AS city_named",
            "inline_outer(readings)",
        )
        .join(
            materialize(_build_house_index(houses)), ["street_code", "building"], "left"
        )
    )
    rank_window = Window.partitionBy("uid").orderBy(
        F.desc("name_length"), F.desc("city_named"), F.isnull("house_id")
    )
    tie_breaker = F.struct("street_code", F.isnull("building"), F.length("building"))
    return (
        candidates.withColumn("standing", F.rank().over(rank_window))
        .filter("standing = 1")
        .groupBy("uid")
        .agg(
            F.min_by(
                F.struct("street_code", "house_id", "building", "flat"), tie_breaker
            ).alias("best"),
            F.count_distinct("street_code").alias("candidates"),
        )
        .select("uid", "best.*", "candidates")
    )
