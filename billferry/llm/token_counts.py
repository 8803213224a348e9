"""Count the tokens in each document without materializing token ids.

The BPE pieces of each distinct pre-token in the corpus are counted once. A document's token count is the sum
of frequency times piece count over its distinct pre-tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billferry.llm.batches import BATCH_BYTES, apply_batched, iter_batch_slices
from billferry.llm.bpe import BpeTokenizer
from billferry.llm.documents import text_of
from billferry.llm.pretokens import PreTokenizer
from billferry.workspace import materialize

# Pre-tokenization alone needs little memory, and larger batches emit fewer duplicate pre-tokens.
_SPLIT_BYTES = 2 * BATCH_BYTES

# Longer pre-tokens are never broadcast, so the row limit also bounds the broadcast size in bytes.
_MAX_COMMON_BYTES = 32

_PARTIAL_COUNTS_SCHEMA = "doc_id bigint, text_hash bigint, pre_token string, frequency bigint, n_bytes bigint"


def _batch_frequencies(
    splitter: PreTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"], _SPLIT_BYTES):
            codes, pre_tokens = splitter.split(batch["text"][batch_slice])
            frequency = np.bincount(codes.values.to_numpy(), minlength=len(pre_tokens))
            yield pa.record_batch({"pre_token": pre_tokens, "frequency": frequency})


def build_pre_token_table(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Return (pre_token, frequency, n_pieces) for each distinct pre-token in the corpus."""
    return (
        docs.select(text_of().alias("text"))
        .mapInArrow(
            partial(_batch_frequencies, tokenizer.pre_tokenizer),
            "pre_token string, frequency bigint",
        )
        .groupBy("pre_token")
        .agg(F.sum("frequency").alias("frequency"))
        .withColumn(
            "n_pieces",
            apply_batched(
                tokenizer.count_pieces, F.col("pre_token"), "int", BATCH_BYTES // 4
            ),
        )
    )


def _most_common(pre_tokens_df: DataFrame, row_budget: int) -> pa.Table:
    """Return up to ``row_budget`` of the most frequent pre-tokens, using a histogram to avoid a sort."""
    short_df = pre_tokens_df.filter(F.octet_length("pre_token") <= _MAX_COMMON_BYTES)
    bucketed_df = short_df.withColumn("grade", F.floor(4 * F.log2("frequency")))
    cutoff_bucket = -1
    for bucket, count in sorted(
        bucketed_df.groupBy("grade").count().collect(), reverse=True
    ):
        row_budget -= count
        if row_budget < 0:
            cutoff_bucket = bucket
            break
    return (
        bucketed_df.filter(F.col("grade") > cutoff_bucket)
        .select("pre_token", "n_pieces")
        .toArrow()
    )


def _compute_partial_counts(
    splitter: PreTokenizer, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a row per document with its size and token count for common pre-tokens, plus a row per other pre-token."""
    for docs in (
        batch[batch_slice]
        for batch in batches
        for batch_slice in iter_batch_slices(batch["text"], _SPLIT_BYTES)
    ):
        codes, pre_tokens = splitter.split(docs["text"])
        pairs = pc.list_parent_indices(codes).to_numpy() << 32 | codes.values.to_numpy()
        pairs, frequency = np.unique(pairs, return_counts=True)
        row_ids = pairs >> 32
        pre_token_ids = pairs & 0xFFFFFFFF

        common_indices = pc.index_in(common.value["pre_token"], pre_tokens)
        n_pieces = np.zeros(len(pre_tokens), np.int32)
        n_pieces[common_indices.drop_null().to_numpy()] = (
            common.value["n_pieces"].filter(common_indices.is_valid()).to_numpy()
        )
        common_counts = np.bincount(
            row_ids, frequency * n_pieces[pre_token_ids], len(docs)
        ).astype(np.int64)
        rare = np.flatnonzero(n_pieces[pre_token_ids] == 0)

        names = ["doc_id", "text_hash", "pre_token", "frequency", "n_bytes"]
        keys = docs.select(names[:2])
        sizes = pc.binary_length(docs["text"]).cast(pa.int64())
        yield pa.record_batch(
            [*keys.columns, pa.nulls(len(docs), pa.string()), common_counts, sizes],
            names,
        )
        rare_columns = [
            pre_tokens.take(pre_token_ids[rare]),
            frequency[rare],
            pa.nulls(len(rare), pa.int64()),
        ]
        yield pa.record_batch([*keys.take(row_ids[rare]).columns, *rare_columns], names)


def count_tokens(
    docs: DataFrame, tokenizer: BpeTokenizer, *, broadcast_rows: int = 1_000_000
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) with each text's UTF-8 size and token count.

    Up to ``broadcast_rows`` of the most frequent pre-tokens are broadcast and joined map-side, which keeps
    hot keys out of the shuffle. The rest use a regular join, so the limit does not affect the counts.

    A null or empty text has no tokens. Rows are deduplicated by id and text; each distinct pair produces one row,
    even if its id is null or reused. Other columns are ignored.
    """
    pre_tokens_df = materialize(build_pre_token_table(docs, tokenizer))
    common = docs.sparkSession.sparkContext.broadcast(
        _most_common(pre_tokens_df, broadcast_rows)
    )
    texts_df = docs.select(F.col("doc_id").cast("bigint"), text_of().alias("text"))
    partial_counts_df = texts_df.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        partial(_compute_partial_counts, tokenizer.pre_tokenizer, common),
        _PARTIAL_COUNTS_SCHEMA,
    )
    # Salt the null keys of counted rows to avoid skew. They never match: no pre-token has a space after a digit.
    salted_key = F.coalesce(
        "pre_token", F.concat(F.hash("doc_id", "text_hash").cast("string"), F.lit(" "))
    )
    return (
        partial_counts_df.withColumn("pre_token", salted_key)
        .join(pre_tokens_df.select("pre_token", "n_pieces"), "pre_token", "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            F.expr("sum(frequency * nvl(n_pieces, 1)) DIV count(n_bytes)").alias(
                "n_tokens"
            ),
        )
        .drop("text_hash")
    )
