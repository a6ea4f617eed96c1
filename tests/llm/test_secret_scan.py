"""Test secret scanning and its random forest filter. All keys and passwords here are fake."""

import base64
import hashlib
import re

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array

from quotelake.llm import queries
from quotelake.llm.forest import fit_forest
from quotelake.llm.secret_examples import generate_training_findings
from quotelake.llm.secret_scan import (
    extract_candidates,
    find_secrets,
    redact_secrets,
    train_secret_filter,
)
from tests.llm.support import documents, read_document_texts
from tests.support import get_executed_plan, make_df, values

HEX_SECRET = hashlib.sha1(b"made up").hexdigest()
ALPHANUMERIC_SECRET = "Zq8vK2mXw7Lr4TnB9cYh3FdJ"
FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


@pytest.fixture(scope="module")
def forest(spark):
    return train_secret_filter(generate_training_findings(spark))


def test_forest_sql_expression_matches_mllib_probabilities(spark):
    training_df = spark.range(300, numPartitions=1).selectExpr(
        "array(id % 7 * 1D, id % 11 / 3, sin(id)) AS numbers",
        "double(id % 7 + id % 11 + id % 3 > 9) AS label",
    )
    forest = fit_forest(
        training_df.withColumnRenamed("numbers", "features"), trees=5, depth=4, seed=1
    )
    features_df = training_df.withColumn("features", array_to_vector("numbers"))
    model = RandomForestClassifier(
        numTrees=5, maxDepth=4, featureSubsetStrategy="onethird", seed=1
    ).fit(features_df)
    predictions_df = model.transform(features_df).withColumn(
        "expected", vector_to_array("probability")[1]
    )
    assert predictions_df.filter(
        f"abs({forest.probability('numbers')} - expected) > 1e-12"
    ).isEmpty()


def test_forest_keeps_secrets_and_filters_false_positives(spark, forest):
    secrets = [
        f'token = "{HEX_SECRET}"',
        f"Authorization: Bearer {ALPHANUMERIC_SECRET}",
        f"use ghp_{ALPHANUMERIC_SECRET} now",
        "DB_PASSWORD=x7Kq!93bTz",
    ]
    non_secrets = [
        f"commit {HEX_SECRET}",
        f'sha256: "{HEX_SECRET}"',
        'api_key = "your_api_key_here"',
        'password: "${DB_PASSWORD}"',
    ]
    non_secrets += [
        f'token = "{"x" * 24}"',
        "class UserSessionFactoryHandler2",
        "see report_output_2024_data",
    ]
    findings_df = find_secrets(
        documents(spark, enumerate(secrets + non_secrets)), forest
    )
    counts = values(findings_df.selectExpr("doc_id", "n_candidates", "size(secrets)"))
    assert counts == [
        (n, 1, int(n < len(secrets))) for n in range(len(secrets + non_secrets))
    ]
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(findings_df))


def make_pem_block(label, headers=""):
    body = base64.encodebytes(hashlib.shake_256(label.encode()).digest(1204)).decode()
    return f"-----BEGIN {label}-----\n{headers}{body}-----END {label}-----"


def test_redacts_entire_multipart_keys_and_only_credentials_in_urls(spark, forest):
    encrypted_key = make_pem_block(
        "RSA PRIVATE KEY",
        f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{HEX_SECRET}\n\n",
    )
    cases = [
        ("before\n%s\nafter", make_pem_block("OPENSSH PRIVATE KEY")),
        ("%s", encrypted_key),
        ("%s and so on", make_pem_block("EC PRIVATE KEY")[:300]),
        ('{"private_key": "%s"}', make_pem_block("PRIVATE KEY").replace("\n", "\\n")),
        (
            "the cookie held %s.",
            f"eyJ{ALPHANUMERIC_SECRET}.eyJ{ALPHANUMERIC_SECRET[::-1]}_{ALPHANUMERIC_SECRET.swapcase()}.{ALPHANUMERIC_SECRET}-{ALPHANUMERIC_SECRET[5:]}",
        ),
        ("postgres://shop:%s@db.invalid:5432/main", ALPHANUMERIC_SECRET[:10]),
        ('url = "mongodb+srv://reader:%s@db.invalid/main"', ALPHANUMERIC_SECRET[4:18]),
        ('url = "https://api.invalid/v1?api_key=%s&page=2"', ALPHANUMERIC_SECRET),
        ("password: %s", "x7Kq!93bTz"),
        ("password = %s", "x7Kq!93bTz"),
        ("secret_key   =   '%s'", ALPHANUMERIC_SECRET),
    ]
    non_secrets = [
        make_pem_block("CERTIFICATE"),
        f'key = "{make_pem_block("PUBLIC KEY")}"',
        "postgres://user:password@localhost/db",
    ]
    non_secrets += [
        "redis://:${REDIS_PASSWORD}@cache",
        "The secret: everything matters",
        "token = self.tokens[0]",
    ]
    non_secrets += [
        "token: 2024-03-31T10:00:00Z",
        "from -----BEGIN PRIVATE KEY----- down to -----END PRIVATE KEY-----",
    ]
    texts = [template % secret for template, secret in cases] + non_secrets
    redacted_df = redact_secrets(documents(spark, enumerate(texts)), forest, mark="%s")
    assert values(redacted_df, "doc_id", "text") == list(
        enumerate([template for template, _ in cases] + non_secrets)
    )


def test_long_near_matches_yield_no_candidates(spark, forest):
    parts = ["-----BEGIN A-----\na: b\n", "eyJaaaaaaaa-", "a://b:c", ": aaaaaaaa", "a:"]
    findings_df = find_secrets(
        documents(spark, enumerate(part * 50_000 for part in parts)), forest
    )
    assert values(findings_df.selectExpr("sum(n_candidates)")) == [(0,)]


def test_forest_is_accurate_on_held_out_findings(spark, forest):
    held_out_df = generate_training_findings(spark, 6000).offset(4000)
    docs_df = held_out_df.selectExpr(
        "is_secret AS doc_id", "concat(before, value, '\"', after) AS text", "path"
    )
    predictions_df = find_secrets(docs_df, forest, path="path").filter(
        "n_candidates > 0"
    )
    assert (
        predictions_df.selectExpr("avg(int(doc_id = (size(secrets) > 0)))").first()[0]
        > 0.97
    )


def test_filter_learns_to_classify_by_path_from_custom_labels(spark):
    docs_df = documents(
        spark,
        [
            (n, f'key = "{ALPHANUMERIC_SECRET}{n}"', ("prod/.env", "tests/a.py")[n % 2])
            for n in range(60)
        ],
    )
    labelled_df = extract_candidates(docs_df).selectExpr(
        "*", "path = 'prod/.env' AS is_secret"
    )
    findings_df = find_secrets(docs_df, train_secret_filter(labelled_df)).filter(
        "size(secrets) > 0"
    )
    assert values(findings_df, "doc_id") == [(n,) for n in range(0, 60, 2)]


def test_training_raises_when_all_findings_lack_value_or_label(spark):
    with pytest.raises(ValueError, match="no labelled finding"):
        train_secret_filter(
            make_df(
                spark,
                FINDINGS_SCHEMA,
                [(None, "", "", "", True), (HEX_SECRET, None, None, None, None)],
            )
        )


def test_redaction_preserves_all_rows_and_scans_long_texts_in_full(spark, forest):
    filler = "é word " * 100_000 + "a" * 100_000
    rows = [
        (None, f"😀 secret={ALPHANUMERIC_SECRET}"),
        (1, None),
        (2, ""),
        *[(3, f'{filler} token = "{HEX_SECRET}" commit {HEX_SECRET}')] * 2,
    ]
    redacted_df = redact_secrets(documents(spark, rows), forest, mark="*")
    assert redacted_df.columns == documents(spark, []).columns
    expected = [
        (None, "😀 secret=*"),
        (1, None),
        (2, ""),
        *[(3, f'{filler} token = "*" commit {HEX_SECRET}')] * 2,
    ]
    assert values(redacted_df, "doc_id", "text") == expected
    assert values(find_secrets(documents(spark, []), forest)) == []


def test_secret_report_finds_exactly_the_sample_tokens(spark, large_dir):
    texts = read_document_texts(large_dir)
    report = queries.secret_report(spark, large_dir).collect()
    spans_by_doc = {
        row.doc_id: [(secret.start, secret.end) for secret in row.secrets]
        for row in report
    }
    assert spans_by_doc == {
        n: [m.span(1) for m in re.finditer('(?i)token = "([0-9a-f]{40})"', t)]
        for n, t in texts.items()
    }
