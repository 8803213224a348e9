"""Predict a code for each row using a naive Bayes classifier over hashed feature tokens."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billferry.functions.text import ColumnOrName, or_empty

# The model is a matrix of classes by hash buckets, so its size is independent of the row count.
_TOKEN_BUCKETS = 1 << 13

# Most buckets are empty, so the default smoothing of 1 would outweigh the observed counts of rare classes.
_SMOOTHING = 0.05


def text_shape(text: ColumnOrName) -> Column:
    """Return the word shape of a string: digits become 9 and runs of letters A or a, so 'Ab-12' is 'Aa-99'."""
    for pattern, replacement in (
        (r"[\p{L}&&[^\p{Lu}]]+", "a"),
        (r"\p{Lu}+", "A"),
        (r"\d", "9"),
    ):
        text = F.regexp_replace(text, pattern, replacement)
    return text


def look(words: Column, **features: Column) -> Column:
    """Build a row's feature tokens from categorical features and the tokenized text in ``words``."""
    feature_tokens = [
        F.concat_ws("=", F.lit(name), value.cast("string"))
        for name, value in features.items()
    ]
    return F.concat(
        F.array(*feature_tokens),
        F.regexp_extract_all(F.lower(or_empty(words)), F.lit(r"\p{L}+"), 0),
    )


def predict_codes(training_df: DataFrame, rows: DataFrame, label_col: str) -> DataFrame:
    """Train on the ``look`` tokens to predict ``label_col``; add ``predicted_code`` and ``confidence`` to ``rows``.

    Training shuffles one partial sum per task and class, and inference needs no shuffle. Predictions are
    null if the training set is empty.
    """
    indexer = StringIndexer(
        inputCol=label_col, outputCol="label", stringOrderType="alphabetAsc"
    ).fit(training_df)
    if not indexer.labels:
        return rows.selectExpr(
            "*", "bigint(NULL) AS predicted_code", "double(NULL) AS confidence"
        )
    hashing_tf = HashingTF(
        inputCol="look", outputCol="features", numFeatures=_TOKEN_BUCKETS, binary=True
    )
    model = NaiveBayes(smoothing=_SMOOTHING).fit(
        hashing_tf.transform(indexer.transform(training_df))
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_code", labels=indexer.labels
    )
    return label_decoder.transform(model.transform(hashing_tf.transform(rows))).select(
        *rows.columns,
        F.col("predicted_code").cast("bigint"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )
