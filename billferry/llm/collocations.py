"""Mine collocations: phrases whose parts rarely occur separately."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billferry.llm.phrase_counts import CountingLimits, count_phrases
from billferry.operators.ordered import Sum, with_running_aggregate
from billferry.operators.skew import KeySizes, salted_join
from billferry.workspace import materialize

# Dice coefficient scaled by 1,000,000 and rounded down. Uses decimal arithmetic to avoid overflow.
_SCORE = "2000000 * CAST(a AS decimal(20,0)) DIV (CAST(l AS decimal(20,0)) + r)"


def _select_min_score_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return (lang, phrase, a, score, l, r) for each phrase's lowest-scoring two-way split (leftmost on ties)."""
    splits = candidates.withColumn("k", F.expr("explode(sequence(1, size - 1))"))
    for side, n in {"l": "k", "r": "k - size"}.items():
        parts = counts.selectExpr("lang", "phrase AS part", f"count AS {side}")
        splits = splits.withColumn(
            "part", F.expr(f"substring_index(phrase, ' ', {n})")
        ).join(parts, ["lang", "part"])
    min_splits = splits.groupBy("lang", "phrase", "a").agg(
        F.expr(f"min(struct({_SCORE} AS score, k, l, r)) AS cut")
    )
    return min_splits.select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r")


def rank_collocations(
    counts: DataFrame, top: int | None = 2_000, subsumption_percent: int = 80
) -> DataFrame:
    """Rank collocations from the output of :func:`count_phrases`. See :func:`mine_collocations` for details."""
    phrases = counts.filter("size > 1").withColumnRenamed("count", "a")
    # Checking one-word extensions is enough: any longer containing phrase includes one that is at least as frequent.
    subgram = "explode(array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))) AS phrase"
    extensions = (
        phrases.filter("size > 2")
        .selectExpr("lang", subgram, "a")
        .groupBy("lang", "phrase")
    )
    is_subsumed = f"100 * CAST(longer AS decimal(20,0)) >= {subsumption_percent:d} * CAST(a AS decimal(20,0))"
    joined = phrases.join(
        extensions.agg(F.max("a").alias("longer")), ["lang", "phrase"], "left"
    )
    scored = materialize(
        _select_min_score_splits(
            joined.filter(f"longer IS NULL OR NOT {is_subsumed}"), counts
        )
    )

    lang_sizes = KeySizes(scored, ["lang"])
    with_sort_key = scored.selectExpr(
        "*", "struct(-score, -a, phrase) AS place", "1 AS one"
    )
    ranked = with_running_aggregate(
        with_sort_key, ["lang"], ["place"], "ahead", Sum("one"), sized_by=lang_sizes
    )
    top_phrases = ranked if top is None else ranked.filter(F.col("ahead") < top)
    totals = counts.filter("size = 0").selectExpr("lang", "count AS n")
    return salted_join(
        top_phrases, totals, "lang", spread_by="phrase", sized_by=lang_sizes
    ).selectExpr("lang", "ahead + 1 AS rank", "phrase", "a", "l", "r", "n", "score")


def mine_collocations(
    docs: DataFrame,
    *,
    least_count: int = 30,
    max_words: int = 4,
    top: int | None = 2_000,
    subsumption_percent: int = 80,
    limits: CountingLimits = CountingLimits(),
) -> DataFrame:
    """Return (lang, rank, phrase, a, l, r, n, score) for the ``top`` collocations per language, or all if None.

    Candidates have two to ``max_words`` words and a count ``a`` of at least ``least_count``; ``n`` is the
    language's total word count. Each two-way split scores ``2,000,000 * a / (l + r)``, rounded down, where ``l``
    and ``r`` are the counts of its parts. The lowest-scoring split is used (leftmost on ties). A candidate is
    dropped if a longer phrase containing it accounts for at least ``subsumption_percent`` of its occurrences.

    Ranks are unique, start at 1 and are ordered by score descending, count descending, then the phrase's bytes.
    Languages without candidates produce no rows. See :func:`count_phrases` for tokenization, nulls and duplicates.
    """
    return rank_collocations(
        count_phrases(docs, least_count, max_words, limits), top, subsumption_percent
    )
