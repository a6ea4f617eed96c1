"""Test each corpus pipeline stage on the output of the previous stage."""

import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quotelake.llm.corpus import DOCUMENT_COLUMNS
from quotelake.llm.pieces import PieceModel, decode
from quotelake.session import materialize
from tests.llm.support import CONFLICTING_COLUMNS
from tests.support import values

TOKEN_PATTERN = '(?i)(?<=token = ")[0-9a-f]{40}'


def write_corpus(output_dir, documents, labels):
    for column_name in CONFLICTING_COLUMNS:
        documents = documents.append_column(
            column_name, pa.nulls(len(documents), pa.string())
        )
    pq.write_table(documents, output_dir / "documents.parquet")
    pq.write_table(labels, output_dir / "labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def sample(sample_dir):
    return [
        pq.read_table(f"{sample_dir}/{table_name}.parquet")
        for table_name in ("documents", "labels")
    ]


@pytest.fixture(scope="module")
def corpus_dir(sample, tmp_path_factory):
    documents, labels = sample
    edge_case_docs = pa.Table.from_pylist(
        [{"doc_id": -1}, {"doc_id": -2, "text": ""}, {"text": "no id"}],
        documents.schema,
    )
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        pa.concat_tables([documents, edge_case_docs, documents[:3]]),
        labels,
    )


@pytest.fixture(scope="module")
def outputs(spark, corpus_dir):
    stage_dfs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir), name))
    return stage_dfs


@pytest.fixture(scope="module")
def rows(outputs):
    return [Counter(df.select(*DOCUMENT_COLUMNS).collect()) for df in outputs[:-1]]


def test_intermediate_stages_return_document_schema(outputs):
    assert [df.dtypes for df in outputs[1:-1]] == [
        outputs[0].dtypes[: len(DOCUMENT_COLUMNS)]
    ] * 4


def test_toxicity_filter_drops_toxic_and_keeps_clean_documents(rows, sample):
    toxicity_labels = dict(values(sample[1], "doc_id", "toxic"))
    dropped_by_label = Counter(
        toxicity_labels.get(row.doc_id) for row in rows[0] - rows[1]
    )
    assert rows[1] <= rows[0]
    assert (
        dropped_by_label[1] > sum(toxicity_labels.values()) / 2
        and dropped_by_label[0] <= 2
    )


def test_deduplication_keeps_one_document_per_class(rows):
    assert rows[2] <= rows[1]
    assert (
        rows[2].total()
        == len({row.text for row in rows[2]})
        < len({row.text for row in rows[1]})
    )
    assert rows[2].total() > 0.8 * rows[1].total()


def test_redaction_replaces_only_secrets(rows):
    expected = {
        row.doc_id: row.text and re.sub(TOKEN_PATTERN, "[SECRET]", row.text)
        for row in rows[2]
    }
    assert {row.doc_id: row.text for row in rows[3]} == expected
    assert rows[3] - rows[2] and all(
        row.n_chars == len(row.text) for row in rows[3] - rows[2]
    )


def test_mixing_increases_word_count_by_50_percent(rows):
    input_word_count, output_word_count = (
        sum(len((row.text or "").split()) for row in stage_rows.elements())
        for stage_rows in rows[3:]
    )
    assert rows[4].keys() <= rows[3].keys() and max(rows[4].values()) == 2
    assert output_word_count == pytest.approx(1.5 * input_word_count, rel=0.02)


def test_run_returns_encoded_mix(spark, corpus_dir, outputs):
    encoded_df = corpus_pipeline.run(spark, corpus_dir)
    assert values(encoded_df) == values(outputs[-1])
    assert values(decode(encoded_df, PieceModel.load()), "doc_id", "text") == values(
        outputs[-2], "doc_id", "text"
    )


def test_handles_empty_corpus(spark, sample, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path, *(table[:0] for table in sample))
    ).isEmpty()
