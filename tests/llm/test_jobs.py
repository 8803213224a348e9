"""Tests for the corpus jobs and pipeline on sample tables."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from billferry import Source
from billferry.llm import jobs
from billferry.llm.bpe import BpeTokenizer, round_trip
from billferry.llm.quality import evaluate_quality, learn_quality_rules
from billferry.workspace import materialize
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_rows,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_repeats import reference_passage_spans, reference_span_dedup
from tests.support import rows_of


def by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table[column].to_pylist(), strict=True)
    )


@pytest.fixture(scope="module")
def texts(small_data):
    return by_id(small_data, "documents", "text")


def test_measure_repeats_matches_reference(spark, small_data, texts):
    expected = []
    passages = dict(
        zip(texts, reference_passage_spans(texts.values(), 51), strict=True)
    )
    for (doc_id, text), (spans, deduped) in zip(
        texts.items(), reference_span_dedup(texts.values(), 400), strict=True
    ):
        counts = len(text.encode()), len(text.encode()) - len(deduped), len(spans)
        span_structs = [{"start": start, "stop": stop} for start, stop in spans]
        passage_structs = [
            {"start": start, "stop": stop} for start, stop in passages[doc_id]
        ]
        passage_stats = (
            sum(stop - start for start, stop in passages[doc_id]),
            len(passage_structs),
            passage_structs,
        )
        expected.append(
            (
                doc_id,
                *counts,
                sha256(deduped).hexdigest(),
                deduped.decode(errors="ignore"),
                span_structs,
                *passage_stats,
            )
        )
    assert sorted(rows_of(jobs.measure_repeats(spark, small_data))) == expected


def test_repeated_passage_over_fifty_words_is_reported_regardless_of_byte_length(
    spark, frame
):
    # Synthetic data.
    passage = " ".join(f"a{n}" for n in range(51))
    short_passage = " ".join(f"b{n}" for n in range(50))
    texts = [
        f"one {passage} two",
        f"three {passage}",
        f"four {short_passage} five",
        short_passage,
        prose(200, 0),
        None,
    ]
    result_df = jobs.measure_repeats(
        spark, Source(spark, lambda _: frame(DOCS_SCHEMA, *enumerate(texts)))
    ).orderBy("doc_id")
    expected = [(0, 1, len(passage))] * 2 + [(0, 0, 0)] * 4
    assert (
        rows_of(result_df.select("n_removed", "n_passages", "n_passage_bytes"))
        == expected
    )


def test_tokenizer_round_trips_edge_case_rows(awkward_docs, no_docs, tokenizer_dir):
    hf_tokenizer = Tokenizer.from_file(str(tokenizer_dir / jobs.BYTE_TOKENIZER))
    tokenizer = BpeTokenizer.named(jobs.BYTE_TOKENIZER)
    result_df = round_trip(awkward_docs.selectExpr("*", "'old' AS ids"), tokenizer)
    texts = [text or "" for _, text in make_edge_case_rows()]
    assert rows_of(result_df.select("ids", "decoded")) == [
        (hf_tokenizer.encode(text).ids, text) for text in texts
    ]
    assert (
        preserves_conflicting_columns(result_df)
        and round_trip(no_docs, tokenizer).isEmpty()
    )


def test_token_digests_and_counts_match_reference(
    spark, small_data, texts, tokenizer_dir
):
    hf_tokenizer = Tokenizer.from_file(str(tokenizer_dir / jobs.BYTE_TOKENIZER))
    encoded = [
        (doc_id, text.encode(), hf_tokenizer.encode(text).ids)
        for doc_id, text in texts.items()
    ]
    assert sorted(rows_of(jobs.encode_and_decode(spark, small_data))) == [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text_bytes).hexdigest(),
        )
        for doc_id, text_bytes, ids in encoded
    ]
    counts = [
        (doc_id, len(text_bytes), len(ids), len(ids) > 512)
        for doc_id, text_bytes, ids in encoded
    ]
    assert sorted(rows_of(jobs.count_document_tokens(spark, small_data))) == counts


def test_sequences_have_correct_token_ids_and_low_padding(
    spark, small_data, texts, tokenizer_dir
):
    hf_tokenizer = Tokenizer.from_file(str(tokenizer_dir / jobs.WORD_TOKENIZER))
    ids = {
        doc_id: np.array([*hf_tokenizer.encode(text).ids, 1], "<u4")
        for doc_id, text in texts.items()
    }
    sequence_lengths = Counter()
    for chunk in jobs.plan_sequences(spark, small_data).collect():
        assert chunk.ids_crc32 == crc32(
            ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sequence_lengths.total()
        == sum(map(len, ids.values()))
        > 0.98 * 2048 * len(sequence_lengths)
    )


def test_documents_are_balanced_across_all_forty_shards(spark, medium_data):
    assignments_df = jobs.plan_shards(spark, medium_data)
    shard_sizes = dict(rows_of(assignments_df.groupBy("shard").sum("size")))
    assert sorted(shard_sizes) == list(range(40))
    assert max(shard_sizes.values()) < 1.02 * min(shard_sizes.values())
    payloads = {
        doc_id: text.encode()
        for doc_id, text in by_id(medium_data, "documents", "text").items()
    }
    expected = [
        (doc_id, len(payload) + 16, crc32(payload), "bytes", None)
        for doc_id, payload in payloads.items()
    ]
    assert sorted(rows_of(assignments_df.drop("shard", "slot"))) == expected


def test_quality_rules_generalize_to_held_out_labels(spark, medium_data):
    docs_df, labels_df = (
        spark.read.parquet(f"{medium_data}/{name}.parquet")
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.filter("doc_id % 3 > 0"))
    holdout_df = evaluate_quality(
        docs_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id"), rules
    ).filter("NOT base_failed")
    predicted, expected = np.array(rows_of(holdout_df.select("kept", "quality"))).T
    assert np.mean(predicted == expected) > max(0.95, np.mean(expected))


def test_quality_predictions_match_labels(spark, medium_data):
    labels = by_id(medium_data, "labels", "quality")
    scored = [
        row
        for row in jobs.score_document_quality(spark, medium_data).collect()
        if row.doc_id in labels
    ]
    assert (
        np.mean(
            [row.kept == labels[row.doc_id] for row in scored if not row.base_failed]
        )
        > 0.97
    )


def test_toxicity_predictions_match_held_out_labels(spark, medium_data):
    labels = by_id(medium_data, "labels", "toxic")
    scored = jobs.score_document_toxicity(spark, medium_data).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in scored
    )
    confusion = Counter(
        (row.predicted, labels[row.doc_id])
        for row in scored
        if row.held_out and row.doc_id in labels
    )
    assert confusion[1, 1] > 3 * (confusion[0, 1] + confusion[1, 0])


def run_stages(spark, docs_df, data_dir):
    """Yield a doc_id-to-text mapping after each intermediate stage, then the final stage's packed chunks."""
    for _, stage in corpus_pipeline.STAGES[:-1]:
        retained_df = materialize(stage(spark, docs_df, data_dir))
        assert retained_df.dtypes == docs_df.dtypes
        docs_df = retained_df
        yield dict(rows_of(docs_df.select("doc_id", "text").orderBy("doc_id")))
    yield corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()


def test_each_stage_processes_previous_stage_output(
    spark, small_data, texts, tokenizer_dir
):
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    non_toxic, high_quality, distinct, span_deduped, chunks = run_stages(
        spark, docs_df, small_data
    )
    assert texts.items() > non_toxic.items() > high_quality.items() > distinct.items()
    assert list(distinct) == [
        list(high_quality)[i]
        for i in sorted(set(brute_force_clusters(list(high_quality.values()))))
    ]
    reference = reference_span_dedup(distinct.values(), corpus_pipeline.PASSAGE_BYTES)
    expected_texts = (deduped.decode(errors="ignore") for _, deduped in reference)
    assert span_deduped == {
        doc_id: deduped
        for doc_id, deduped in zip(distinct, expected_texts, strict=True)
        if deduped
    }
    assert {chunk.doc_id for chunk in chunks} == set(span_deduped)


@pytest.fixture
def stage_input(frame, medium_data):
    """Build edge-case rows, plus a high-quality text (with a null ID and as a duplicate row) and a toxic text."""
    texts_by_id = by_id(medium_data, "documents", "text")
    toxic, quality = (
        by_id(medium_data, "labels", label) for label in ("toxic", "quality")
    )
    clean_text = next(
        texts_by_id[key]
        for key in quality
        if quality[key] and not toxic[key] and len(texts_by_id[key]) > 2_000
    )
    # Synthetic toxic text.
    toxic_text = (
        f"{clean_text} {'You stupid idiot, worthless scum, pathetic loser. ' * 5}"
    )
    rows = [
        *make_edge_case_rows(),
        (None, clean_text),
        (200, clean_text),
        (200, clean_text),
        (201, toxic_text),
    ]
    return rows, with_conflicting_columns(frame(DOCS_SCHEMA, *rows))


def count_retained_docs(stage, docs_df, data_dir):
    retained_df = materialize(stage(docs_df.sparkSession, docs_df, data_dir))
    assert retained_df.columns == docs_df.columns and preserves_conflicting_columns(
        retained_df
    )
    return Counter(rows_of(retained_df.select("doc_id", "text")))


def test_filter_stages_evaluate_edge_case_rows_independently(stage_input, medium_data):
    rows, docs_df = stage_input
    assert count_retained_docs(
        corpus_pipeline.filter_toxicity, docs_df, medium_data
    ) == Counter(rows[:-1])
    short_or_clean_df = docs_df.filter(
        (docs_df.doc_id < 100) | (docs_df.text == rows[-2][1])
    )
    assert count_retained_docs(
        corpus_pipeline.filter_quality, short_or_clean_df, medium_data
    ) == Counter(rows[-4:-1])


def test_dedup_and_packing_stages_handle_edge_case_rows(
    spark, awkward_docs, small_data, tokenizer_dir
):
    rows = make_edge_case_rows()
    blank_duplicates = {(1, ""), (2, " \n\t ")}
    distinct = count_retained_docs(
        corpus_pipeline.keep_one_of_near_duplicates, awkward_docs, small_data
    )
    assert distinct == Counter(set(rows) - blank_duplicates)

    reference = reference_span_dedup(
        [text or "" for _, text in rows], corpus_pipeline.PASSAGE_BYTES
    )
    expected = [
        (doc_id, deduped.decode() if spans else text)
        for (doc_id, text), (spans, deduped) in zip(rows, reference, strict=True)
        if deduped or not spans
    ]
    assert count_retained_docs(
        corpus_pipeline.cut_repeated_passages, awkward_docs, small_data
    ) == Counter(expected)

    hf_tokenizer = Tokenizer.from_file(str(tokenizer_dir / jobs.WORD_TOKENIZER))
    token_counts = Counter()
    for doc_id, text in rows:
        token_counts[doc_id] += len(hf_tokenizer.encode(text or "").ids) + 1
    chunks_df = corpus_pipeline.pack_sequences(spark, awkward_docs, small_data)
    assert dict(rows_of(chunks_df.groupBy("doc_id").sum("length"))) == token_counts


def test_pipeline_runs_on_empty_tables(spark, small_data, tmp_path, tokenizer_dir):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{small_data}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
