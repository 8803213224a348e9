"""From raw documents to packed training sequences, by the operators of :mod:`billferry.llm`.

Each stage takes the documents that the one before it kept. Its result is stored in the shared folder until
the next is complete, so a lost executor costs part of one stage at most.
``sf_dir`` holds the tables ``documents`` and ``labels``.

Every stage takes texts whole, however long, and gives no rows for none. All but the last keep any further
columns as they are, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billferry.llm import jobs
from billferry.llm.near_duplicates import drop_near_duplicates
from billferry.llm.quality import drop_low_quality, learn_quality_rules
from billferry.llm.repeats import remove_repeats
from billferry.llm.toxicity import drop_toxic
from billferry.sources import Source
from billferry.workspace import IterationStore

# Low enough to catch any passage of more than fifty words of typical length.
PASSAGE_BYTES = 250


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``.

    Classification depends only on the text, so duplicate rows get the same result. Null and empty texts are kept.
    """
    source = Source.of(spark, sf_dir)
    return drop_toxic(
        docs,
        jobs.train_toxicity_model(source["documents"], source["labels"]),
        jobs.TOXICITY_THRESHOLD,
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or those learned from the labelled documents in ``sf_dir``.

    The rules depend only on the text, so duplicate rows get the same result. Null and empty texts are dropped
    as too short.
    """
    source = Source.of(spark, sf_dir)
    return drop_low_quality(
        docs, learn_quality_rules(source["documents"], source["labels"])
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null, empty and blank texts form one cluster. Null ids sort last, ties on id are broken by a hash of the
    text, and identical rows are deduplicated.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every long passage that still occurs more than once, and drop documents left without text.

    Null, empty and short texts are unchanged. Duplicate rows count as repeats, so all copies are removed.
    If an ``n_chars`` column exists, it is updated to the length of the remaining text.
    """
    deduped_df = remove_repeats(docs, PASSAGE_BYTES)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, with their ids, into sequences of 2,048 tokens.

    A null or empty text yields only the end-of-text token. Every row is packed, including duplicates, and
    extra columns are dropped.
    """
    return jobs.build_packed_chunks(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    docs = Source.of(spark, sf_dir)["documents"]
    stage_results = IterationStore()
    for _, stage in STAGES:
        docs, _ = stage_results.store(stage(spark, docs, sf_dir))
    return docs
