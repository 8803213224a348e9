"""Tests for approximate jobs: sketches, code classification and address linkage. All addresses are synthetic."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from billferry import Source
from billferry.operators import classify
from billferry.operators.geocoding import repair_street_names
from billferry.plans import audits, learning, ledger, linkage
from billferry.profiles.snapshot.common import load_gazetteer
from tests.support import get_final_plan, read_latest_report, run_query, rows_of


@pytest.fixture(params=["medium_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_attribute_profile_is_within_tolerance(spark, data):
    exact_profile = run_query(
        data,
        """SELECT attr_code, count(*), count(*) - count(nullif(field_value, '')), max(length(field_value)),
            count(DISTINCT uid), count(DISTINCT nullif(field_value, ''))
        FROM attribute_values WHERE attr_code IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    for actual, expected in zip(
        sorted(rows_of(audits.approx_attribute_profile(spark, data))),
        exact_profile.fetchall(),
        strict=True,
    ):
        assert actual[:4] == expected[:4]
        assert actual[4:] == pytest.approx(expected[4:], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data):
    groups = run_query(
        data,
        """SELECT type_code, year(paid_at), list(amount ORDER BY amount) FROM (SELECT DISTINCT * FROM ledger)
        WHERE type_code IS NOT NULL AND paid_at IS NOT NULL AND amount != 0 GROUP BY 1, 2 ORDER BY 1, 2""",
    ).fetchall()
    result = sorted(ledger.approx_payment_quantiles(spark, data).collect())
    for row, (type_code, year, amounts) in zip(result, groups, strict=True):
        size = len(amounts)
        assert (*row[:4], row.largest) == (
            type_code,
            year,
            size,
            amounts[0],
            amounts[-1],
        )
        for quantile, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            assert any(
                abs(rank - quantile * size) <= 0.005 * size + 1 for rank in ranks
            )


@pytest.mark.parametrize(
    ("job", "table", "key", "label"),
    [
        (learning.learn_attribute_fields, "attribute_values", "line_id", "attr_code"),
        (learning.learn_payment_types, "ledger", "pay_id", "type_code"),
    ],
)
def test_classifier_beats_majority_baseline_without_label_leakage(
    spark, medium_data, tmp_path, job, table, key, label
):
    predictions_df = job(spark, medium_data, tmp_path)
    rows = predictions_df.collect()
    test_rows = [row for row in rows if row.role == "test"]
    accuracy = sum(row.predicted_code == row[label] for row in test_rows) / len(
        test_rows
    )
    baseline_accuracy = max(Counter(row[label] for row in test_rows).values()) / len(
        test_rows
    )
    assert accuracy > baseline_accuracy + 0.5
    assert read_latest_report(tmp_path)["accuracy"] == pytest.approx(accuracy)
    assert all(
        row.predicted_code is not None and 0 <= row.confidence <= 1 for row in rows
    )
    assert {row[label] for row in rows if row.role == "unlabelled"} == {None}

    split_df = Source.of(spark, medium_data)[table].join(
        predictions_df.select(key, "role"), key, "left"
    )
    corrupted_df = split_df.withColumn(
        label, F.when(F.col("role") == "test", 999).otherwise(F.col(label))
    ).drop("role")
    rerun_df = job(spark, Source.frames(spark, **{table: corrupted_df}))
    compare_cols = (key, "role", "predicted_code")
    assert sorted(rows_of(rerun_df.select(*compare_cols))) == sorted(
        rows_of(predictions_df.select(*compare_cols))
    )


@pytest.mark.parametrize(
    "job", [learning.learn_attribute_fields, learning.learn_payment_types]
)
def test_classifier_handles_edge_cases_and_empty_input(
    spark, odd_data, empty_data, job
):
    assert (
        job(spark, odd_data)
        .filter("predicted_code IS NULL OR confidence NOT BETWEEN 0 AND 1")
        .isEmpty()
    )
    assert job(spark, empty_data).isEmpty()


def test_high_cardinality_labels_are_predicted_without_shuffle(spark, monkeypatch):
    monkeypatch.setattr(classify, "_TOKEN_BUCKETS", 512)
    digits = {
        f"digit_{position}": F.expr(f"id DIV {10**position} % 10")
        for position in range(4)
    }
    features_df = spark.range(2_001).withColumn(
        "look", classify.look(F.lit(""), whole=F.col("id"), **digits)
    )
    predictions_df = classify.predict_codes(features_df, features_df, "id")
    assert predictions_df.filter("predicted_code = id").count() > 1_990
    assert "Exchange" not in get_final_plan(predictions_df)


def test_free_text_addresses_are_linked(spark, frame):
    dictionaries_df = frame(
        "kind string, code bigint, title string, ref_code bigint",
        ("city", 1, "Нове Місто", None),
        ("city", 2, "Київ", None),
        ("street", 10, "Садова", 1),
        ("street", 11, "Київ вул. Садова", None),
        ("street", 12, "Мала Садова", 2),
        ("street", 13, "Зелёна", 2),
        ("street", 14, "", 2),
        ("street", 15, None, 2),
    )
    buildings = [
        (1, 10, "12"),
        (2, 13, "7А"),
        (3, 13, "7а"),
        (4, 13, "16/2"),
        (5, 13, "12 к1"),
        (6, 13, None),
    ]
    expected = {
        "Садова 12/5": ("house", 10, 1, "12", "5"),
        "КИЇВ вул.Садова, 12": ("street", 11, None, "12", None),
        "вул. Садова, Нове Місто": ("street", 10, None, None, None),
        "Садова 99": ("ambiguous", 10, None, "99", None),
        "мала  садова 12/ дзвонити": ("street", 12, None, "12", None),
        "7а, зелена вул.": ("house", 13, 2, "7а", None),
        "Зелёна 16/2": ("house", 13, 4, "16/2", None),
        "Зелёна 16/2/33": ("house", 13, 4, "16/2", "33"),
        "Зелёна 16/3": ("street", 13, None, "16", "3"),
        "Зелёна буд. 12 корп. 1, кв. 8": ("house", 13, 5, "12к1", "8"),
        "Надсадова 12": ("unmatched", None, None, None, None),
        "---": ("missing", None, None, None, None),
        None: ("missing", None, None, None, None),
    }
    source = Source.frames(
        spark,
        dictionaries=dictionaries_df,
        houses=frame(
            "house_id bigint, street_code bigint, building string", *buildings
        ),
        subscribers=frame("uid bigint, address string", *enumerate(expected)),
    )
    links_df = linkage.link_free_text_addresses(spark, source)
    actual = rows_of(
        links_df.select(
            "address", "status", "street_code", "house_id", "building", "flat"
        )
    )
    assert ({row[0]: row[1:] for row in actual}, len(actual)) == (
        expected,
        len(expected),
    )


def test_street_name_typos_are_corrected_unless_ambiguous(spark, frame):
    streets = enumerate(["Садова", "Київ вул. Привокзальна", "Липова", "Лісова"], 10)
    expected = {
        "Садова 12": (0, "house", 1),
        "вул. Сдова, 12/4": (1, "house", 1),
        "ПРИВОЗКАЛЬНА 3, Київ": (2, "street", None),
        "Сдва 12": (0, "unmatched", None),
        "Лисова 12": (0, "unmatched", None),
        None: (0, "missing", None),
    }
    source = Source.frames(
        spark,
        dictionaries=frame(
            "kind string, code bigint, title string, ref_code bigint",
            *(("street", *row, None) for row in streets),
        ),
        houses=frame(
            "house_id bigint, street_code bigint, building string", (1, 10, "12")
        ),
        typed_addresses=frame(
            "address_id bigint, address string", *enumerate(expected)
        ),
    )
    actual = rows_of(
        linkage.link_request_addresses(spark, source).select(
            "address", "slips", "status", "house_id"
        )
    )
    assert ({row[0]: row[1:] for row in actual}, len(actual)) == (
        expected,
        len(expected),
    )


def test_typos_in_long_street_names_are_corrected(frame):
    name = "північнозахіднозалізничнотранспортна"
    lookup_schema = "code bigint, title string, ref_code bigint"
    addresses_df = frame(
        "uid bigint, address string", (1, name.replace("х", "ххх")), (2, name + "ааа")
    )
    repaired_df = repair_street_names(
        addresses_df, frame(lookup_schema, (1, name, None)), frame(lookup_schema)
    )
    assert sorted(rows_of(repaired_df.select("uid", "address", "slips"))) == [
        (1, name, 2),
        (2, name + "ааа", 0),
    ]


@pytest.mark.parametrize(
    "spelling",
    [
        "concat(city, ' вул.', name, ' ', building, '/7')",
        "upper(concat('вул. ', name, ', ', building, ', м. ', city))",
        "lower(concat(building, ',  ', name, ' ', city, ' дзвонити'))",
    ],
)
def test_formatted_addresses_link_back_to_known_houses(spark, medium_data, spelling):
    source = Source.of(spark, medium_data)
    houses_df = load_gazetteer(source).describe(
        source["houses"].select("house_id"), "city", "street", "building"
    )
    complete_df = houses_df.filter(
        r"city RLIKE '\\pL' AND street RLIKE '[а-я]' AND building RLIKE '^[0-9]'"
    )
    formatted_df = complete_df.withColumn(
        "name", F.substring_index("street", " вул. ", -1)
    ).selectExpr("house_id AS uid", f"{spelling} AS address")
    links_df = linkage.link_free_text_addresses(
        spark,
        Source.frames(
            spark,
            subscribers=formatted_df,
            houses=source["houses"],
            dictionaries=source["dictionaries"],
        ),
    )
    # Some houses have duplicate records, so a link is correct if it resolves to the same address.
    addresses = {
        house_id: address
        for house_id, *address in rows_of(
            houses_df.select("house_id", "city", "street", "building")
        )
    }
    matches = [
        addresses.get(house_id) == addresses[uid]
        for uid, house_id in rows_of(links_df.select("uid", "house_id"))
    ]
    assert len(matches) > 100
    assert sum(matches) > 0.95 * len(matches)
