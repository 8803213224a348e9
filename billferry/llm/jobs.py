"""Corpus jobs that run the operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) for a
subset of the documents, and ``pages`` (page_id, url, html). Each job processes its full input table and usually
returns digests instead of large values. The ``sql`` directory has equivalent DuckDB SQL for some of the jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billferry.llm.bpe import BpeTokenizer, round_trip
from billferry.llm.collocations import mine_collocations
from billferry.llm.documents import text_to_bytes
from billferry.llm.filter_audit import audit_filters
from billferry.llm.near_duplicates import near_duplicate_classes
from billferry.llm.packing import pack_documents
from billferry.llm.quality import evaluate_quality, learn_quality_rules
from billferry.llm.repeats import (
    remove_byte_spans,
    remove_text_spans,
    with_repeated_spans,
)
from billferry.llm.segments import WordLength
from billferry.llm.sharding import assign_shards
from billferry.llm.token_counts import count_tokens
from billferry.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from billferry.llm.warc import PAGE_ID_FIELD, read_warc, with_originals, write_warc
from billferry.sources import Source
from billferry.workspace import materialize, new_work_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
PASSAGE_WORDS = 51
SHARDS = 40
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.3

# Reject texts that are short, are repetitive, have too much uppercase, contain symbols, or are duplicates.
STANDARD_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_code_points",
    "D": "n_symbols > 0",
    "E": "is_copy",
}


def _is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def _sum_span_lengths(spans_column: str) -> Column:
    return F.expr(
        f"aggregate({spans_column}, 0L, (total, span) -> total + span.stop - span.start)"
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, excluding the held-out labels."""
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def build_packed_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of 2,048 word-level tokens and return each chunk with a checksum of its ids."""
    chunks = pack_documents(
        docs,
        BpeTokenizer.named(WORD_TOKENIZER, tokenizer_dir),
        end_id=END_OF_DOCUMENT_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def classify_near_duplicates(spark: SparkSession, data: Source | str) -> DataFrame:
    """Assign each document a near-duplicate class, using 5-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_classes(Source.of(spark, data)["documents"])


def measure_repeats(spark: SparkSession, data: Source | str) -> DataFrame:
    """Remove 400-byte substrings that occur at least twice, returning removal metrics and the remaining ``text``.

    ``kept_sha256`` hashes the exact remaining bytes, while ``text`` also drops characters split by a span boundary.
    A repeated passage of more than 50 words stays in ``text`` if it is under 400 bytes. ``passages`` holds the spans
    of all such passages in the input regardless of byte length; ``n_passage_bytes`` and ``n_passages`` summarize them.
    """
    docs = Source.of(spark, data)["documents"]
    return with_repeated_spans(
        docs, also={"passages": WordLength(PASSAGE_WORDS)}
    ).select(
        "doc_id",
        F.length(text_to_bytes()).cast("bigint").alias("n_bytes"),
        _sum_span_lengths("spans").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2(remove_byte_spans(text_to_bytes(), F.col("spans")), 256).alias(
            "kept_sha256"
        ),
        remove_text_spans(text_to_bytes(), F.col("spans")).alias("text"),
        "spans",
        _sum_span_lengths("passages").alias("n_passage_bytes"),
        F.size("passages").cast("bigint").alias("n_passages"),
        "passages",
    )


def plan_sequences(
    spark: SparkSession, data: Source | str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packed_chunks(Source.of(spark, data)["documents"], tokenizer_dir).drop(
        "ids"
    )


def plan_shards(spark: SparkSession, data: Source | str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by byte size.

    ``law`` names the balancing criterion. ``grown_shard``, the assignment after adding one shard, is null
    because byte-balanced sharding must be recomputed when the shard count changes.
    """
    docs = Source.of(spark, data)["documents"].select(
        "doc_id", "text", F.crc32(text_to_bytes()).alias("text_crc32")
    )
    return assign_shards(docs, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def encode_and_decode(
    spark: SparkSession, data: Source | str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, with digests of its token ids and decoded text."""
    tokenizer = BpeTokenizer.named(BYTE_TOKENIZER, tokenizer_dir)
    return round_trip(Source.of(spark, data)["documents"], tokenizer).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def count_document_tokens(
    spark: SparkSession, data: Source | str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and byte-level tokens in each document, flagging those over 512 tokens."""
    counts = count_tokens(
        Source.of(spark, data)["documents"],
        BpeTokenizer.named(BYTE_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def score_document_quality(spark: SparkSession, data: Source | str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and those learned from the labels."""
    source = Source.of(spark, data)
    evaluated = evaluate_quality(
        source["documents"], learn_quality_rules(source["documents"], source["labels"])
    )
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *stat_columns, "base_failed", "kept", "rejected_by"
    )


def score_document_toxicity(spark: SparkSession, data: Source | str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    source = Source.of(spark, data)
    return score_toxicity(
        source["documents"], train_toxicity_model(source["documents"], source["labels"])
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def archive_pages(
    spark: SparkSession, data: Source | str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read back the metadata for each page.

    A revisit record takes its payload size and digest from the original response, whose page id is in ``refers_to``.
    ``out_dir`` defaults to a new directory under the cluster's shared work directory.
    """
    archive_dir = out_dir or new_work_path(spark, "archives")
    write_warc(Source.of(spark, data)["pages"], archive_dir)
    payload_columns = ("payload_bytes", "payload_digest")
    records = read_warc(spark, archive_dir).filter(
        "record_type IN ('response', 'revisit')"
    )
    metadata = records.select(
        F.col("fields")[PAGE_ID_FIELD.lower()].cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        *("payload_digest", "record_type", "record_id", "refers_to"),
    )
    return with_originals(
        materialize(metadata), "page_id", *payload_columns
    ).selectExpr(
        "page_id",
        *(
            f"IF(record_type = 'revisit', original.{name}, {name}) AS {name}"
            for name in payload_columns
        ),
        "record_type",
        "original.page_id AS refers_to",
    )


def audit_standard_filters(spark: SparkSession, data: Source | str) -> DataFrame:
    """Report what each of :data:`STANDARD_FILTERS` removes per source, at each step of all 120 filter orderings."""
    source = Source.of(spark, data)
    return audit_filters(source["documents"], source["labels"], STANDARD_FILTERS)


def list_collocations(spark: SparkSession, data: Source | str) -> DataFrame:
    """Return the top 2,000 collocations per language, among those with 2 to 4 words and at least 30 occurrences."""
    return mine_collocations(Source.of(spark, data)["documents"])
