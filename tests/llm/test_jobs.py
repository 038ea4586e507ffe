import zlib
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from spendprint.llm import jobs
from spendprint.llm.sql import get_report_sql
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import read_columns

TABLES = ("documents", "pages", "benchmark", "labels")
REPORT_SCHEMAS = {
    jobs.near_duplicate_groups: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    jobs.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    jobs.document_shards: (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    ),
    jobs.exact_duplicate_groups: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    jobs.piece_encodings: (
        "doc_id bigint, n_pieces bigint, ids array<int>, score double, "
        "alternatives array<struct<score:double,edits:array<struct<start:int,end:int,ids:array<int>>>>>, "
        "round_trip boolean"
    ),
    jobs.quality_selection: "doc_id bigint, log_weight double, draw double, rank bigint, kept boolean",
    jobs.personal_data_spans: (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    ),
    jobs.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    jobs.benchmark_overlap: (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    ),
    jobs.repeated_passage_cuts: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
}


def copy_with_transform(source_dir: str, target_dir: Path, transform) -> str:
    for name in TABLES:
        pq.write_table(
            transform(pq.read_table(Path(source_dir, f"{name}.parquet"))),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory) -> str:
    return copy_with_transform(
        small_dir, tmp_path_factory.mktemp("empty"), lambda table: table.slice(0, 0)
    )


@pytest.fixture(scope="module")
def dirty_dir(small_dir, tmp_path_factory) -> str:
    """Directory of the small tables, extended with duplicate rows and rows with a null in each column in turn."""

    def add_duplicates_and_nulls(table: pa.Table) -> pa.Table:
        fields = enumerate(table.schema)
        null_slices = [
            table.slice(3 * i, 3).set_column(i, field, pa.nulls(3, field.type))
            for i, field in fields
        ]
        return pa.concat_tables([table, table.slice(10, 10), *null_slices])

    return copy_with_transform(
        small_dir, tmp_path_factory.mktemp("dirty"), add_duplicates_and_nulls
    )


@pytest.mark.parametrize("report", REPORT_SCHEMAS)
def test_empty_input_returns_empty_report_with_expected_schema(
    spark, empty_dir, report
):
    result_df = report(spark, empty_dir)
    assert (
        result_df.collect() == []
        and ", ".join(map(" ".join, result_df.dtypes)) == REPORT_SCHEMAS[report]
    )


@pytest.mark.parametrize(
    "report", [jobs.url_verdicts, jobs.exact_duplicate_groups, jobs.benchmark_overlap]
)
def test_report_matches_reference_sql(spark, dirty_dir, report):
    assert_matches_sql(
        report(spark, dirty_dir), get_report_sql(report.__name__), dirty_dir
    )


@pytest.mark.parametrize(
    "report", [jobs.piece_encodings, jobs.quality_selection, jobs.toxicity_scores]
)
def test_report_returns_non_null_results_for_every_dirty_row(spark, dirty_dir, report):
    rows = report(spark, dirty_dir).collect()
    assert_same_rows(
        [row[:1] for row in rows], read_columns(dirty_dir, "documents", "doc_id")
    )
    assert all(None not in row[1:] for row in rows)


def test_near_duplicate_groups_match_brute_force(spark, medium_dir):
    docs = read_columns(medium_dir, "documents", "doc_id", "text")
    assert_same_rows(
        jobs.near_duplicate_groups(spark, medium_dir),
        brute_force.near_duplicates(docs, 2),
    )


def test_repeated_passage_cuts_match_brute_force(spark, dirty_dir):
    reference_rows = brute_force.repeated_passages(
        read_columns(dirty_dir, "documents", "doc_id", "text"), 50
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(ends),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, _, ends, retained_bytes in reference_rows
    ]
    assert_same_rows(jobs.repeated_passage_cuts(spark, dirty_dir), expected)


def test_shard_manifest_lists_every_document_with_checksum(spark, dirty_dir):
    docs = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_columns(dirty_dir, "documents", "doc_id", "text")
    ]
    rows = jobs.document_shards(spark, dirty_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [(doc_id, len(data) + 1, zlib.crc32(data), "bytes") for doc_id, data in docs],
    )
    assert {row.shard for row in rows} == set(range(jobs.NUM_SHARDS))


def test_pii_report_lists_all_rule_based_spans_first(spark, medium_dir):
    texts = dict(read_columns(medium_dir, "documents", "doc_id", "text"))
    rows = jobs.personal_data_spans(spark, medium_dir).collect()
    assert len(rows) == len(texts) and any("secret:" in row.spans for row in rows)
    for row in rows:
        spans = brute_force.validated_pii_spans(texts[row.doc_id])
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == sha256(
            formatted_spans.encode()
        ).hexdigest() and row.spans.startswith(formatted_spans)


def test_toxicity_is_accurate_on_held_out_set_without_label_leakage(
    spark, medium_dir, tmp_path
):
    def flip_held_out_labels(table: pa.Table) -> pa.Table:
        if "toxic" not in table.column_names:
            return table
        held_out_mask = [
            zlib.crc32(str(doc_id).encode()) % 4 == 2
            for doc_id in table["doc_id"].to_pylist()
        ]
        return table.drop("toxic").append_column(
            "toxic", pa.array(table["toxic"].to_numpy() ^ held_out_mask)
        )

    rows = jobs.toxicity_scores(spark, medium_dir).collect()
    assert_same_rows(
        jobs.toxicity_scores(
            spark, copy_with_transform(medium_dir, tmp_path, flip_held_out_labels)
        ),
        rows,
    )
    labels = dict(read_columns(medium_dir, "labels", "doc_id", "toxic"))
    held_out = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([predicted for label, predicted in held_out if label]) >= 0.6
    assert np.mean([predicted for label, predicted in held_out if not label]) <= 0.03


def test_each_pipeline_stage_consumes_previous_stage_output(spark, dirty_dir, tmp_path):
    encoded_rows = (
        corpus_pipeline.run(spark, dirty_dir, str(tmp_path))
        .select("doc_id", "round_trip")
        .collect()
    )
    stage_outputs = [
        pq.read_table(tmp_path / name)
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    ]
    assert all(
        output.column_names == ["doc_id", "text", "lang", "source", "n_chars"]
        for output in stage_outputs
    )
    non_toxic, exact_deduped, near_deduped, decontaminated = (
        [(row["doc_id"], row["text"]) for row in output.to_pylist()]
        for output in stage_outputs
    )

    labels = read_columns(dirty_dir, "labels", "doc_id", "toxic")
    dropped_ids = {
        doc_id
        for doc_id, _ in set(read_columns(dirty_dir, "documents", "doc_id", "text"))
        - set(non_toxic)
    }
    assert len(dropped_ids & {doc_id for doc_id, toxic in labels if toxic == 1}) >= 8
    assert len(dropped_ids & {doc_id for doc_id, toxic in labels if toxic == 0}) <= 2
    texts_before, texts_after = (
        [brute_force.ascii_lower(text) for _, text in docs]
        for docs in (non_toxic, exact_deduped)
    )
    assert sorted(texts_after) == sorted(set(texts_before))
    assert_same_rows(
        near_deduped,
        [
            doc
            for doc, row in zip(
                exact_deduped, brute_force.near_duplicates(exact_deduped, 5)
            )
            if row[-1]
        ],
    )
    contamination_rows = brute_force.contamination(
        near_deduped, read_columns(dirty_dir, "benchmark", "item_id", "text"), 10
    )
    assert_same_rows(
        decontaminated,
        [
            doc
            for doc, (_, _, matches, _) in zip(near_deduped, contamination_rows)
            if not matches
        ],
    )
    assert len(non_toxic) > len(exact_deduped) > len(near_deduped) > len(decontaminated)
    assert_same_rows(encoded_rows, [(doc_id, True) for doc_id, _ in decontaminated])


def test_pipeline_returns_no_rows_for_empty_input(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
