"""Filter documents using two fixed rules and a decision list learned from labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billferry.llm.decision_list import Rule, first_match, learn_rules
from billferry.llm.documents import sample_labelled_docs
from billferry.llm.text_statistics import with_statistics

_BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Rule features as (numerator, denominator) pairs. Ratios are comparable across document lengths.
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "upper_word_share": ("n_upper_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "nonletter_share": ("n_nonletters", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def _build_features() -> dict[str, Column]:
    return {
        name: F.col(num) / F.greatest(denom, F.lit(1))
        for name, (num, denom) in _RATIOS.items()
    }


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, *, sample_rows: int = 20_000
) -> list[Rule]:
    """Learn rejection rules from ``labels`` (doc_id, quality), where 0 means reject and 1 means keep.

    Trains on the statistics of at most ``sample_rows`` labelled documents, excluding those that already fail
    the fixed rules. Returns no rules unless both classes are present. Null labels and ids are ignored,
    duplicate labels and documents count once, and a text with both labels is an example of each class.
    """
    stats_df = with_statistics(
        sample_labelled_docs(docs, labels, "quality", sample_rows)
    ).filter(f"NOT ({_BASE_FAILED})")
    examples = (
        stats_df.withColumns(_build_features()).select(*_RATIOS, "label").toArrow()
    )
    examples = examples.sort_by([(name, "ascending") for name in examples.column_names])
    return learn_rules(
        {name: examples[name].to_numpy() for name in _RATIOS},
        examples["label"].to_numpy() == 0,
    )


def evaluate_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add text statistics and the ``base_failed``, ``rejected_by`` and ``kept`` columns.

    A document fails the fixed rules if it has fewer than 50 words (including null or empty text) or if more
    than half of its words are in repeated trigrams. ``rejected_by`` describes the first matching learned
    rule, or is null. A document is kept if neither check rejects it. Rows, including duplicates, are
    evaluated independently without a shuffle.
    """
    check_columns = {
        "base_failed": F.expr(_BASE_FAILED),
        "rejected_by": first_match(rules, _build_features()),
    }
    evaluated_df = with_statistics(docs).withColumns(check_columns)
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )


def drop_low_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with their original columns unchanged."""
    return (
        evaluate_quality(docs.select("text", F.struct("*").alias("row")), rules)
        .filter("kept")
        .select("row.*")
    )
