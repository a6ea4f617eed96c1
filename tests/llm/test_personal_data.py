"""Test PII detection against Python reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotelake.llm import queries
from quotelake.llm.personal_data import find_personal_data, redact_personal_data
from tests.llm.support import documents, read_document_texts
from tests.support import get_executed_plan, values


def extract_digits(text):
    return [int(digit) for digit in re.sub("[^0-9]", "", text)]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(extract_digits(text)))
    )
    return 13 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def build_reference_report(doc_id, text):
    spans_by_kind = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    ]
    serialized_spans = ",".join(span for spans in spans_by_kind for span in spans)
    return (
        doc_id,
        *map(len, spans_by_kind),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def detect_pii_spans(spark, text, **options):
    spans = find_personal_data(documents(spark, [(1, text)]), **options).first().spans
    return [(span.kind, text[span.start : span.end], span.score) for span in spans]


def test_report_matches_reference_on_fuzzed_text(spark, tmp_path):
    rng = random.Random(11)
    fragments = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "1",
        "25",
        "0256",
        "007",
        "1.2.3",
        " ",
        "-",
        "+",
        "(",
        ")",
        "é",
        "😀",
        "\n",
    ]
    fragments += ["4111 1111 1111 1111", "+44 20 7946 0958", "9" * 12]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1500)),
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    expected = [build_reference_report(*row) for row in enumerate(texts)]
    assert values(queries.personal_data_report(spark, str(tmp_path))) == expected


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    expected = sorted(
        build_reference_report(*row) for row in read_document_texts(sample_dir).items()
    )
    assert values(queries.personal_data_report(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "to GB82 WEST 1234 5698 7654 32 OR GB83WEST12345698765432",
            [("iban", "GB82 WEST 1234 5698 7654 32", 0.9)],
        ),
        ("Bank: DE89370400440532013000.", [("iban", "DE89370400440532013000", 1.0)]),
        ("her SSN is 219-09-9999, not 000-12-3456", [("ssn", "219-09-9999", 0.65)]),
        ("219-09-9999 or (202) 555-0143", []),
        ("call (202) 555-0143", [("local_phone", "(202) 555-0143", 0.65)]),
        ("call +1 (202) 555-0143", [("phone", "+1 (202) 555-0143", 1.0)]),
        ("call about order 202-555-0143", []),
        ("version 10.2.0.1", [("ip", "10.2.0.1", 0.55)]),
    ],
)
def test_validates_checksums_and_adjusts_score_for_context_words(spark, text, expected):
    assert detect_pii_spans(spark, text) == expected


def test_scans_long_runs_and_many_matches_without_truncation(spark):
    long_runs = " x ".join(
        ["7" * 200_000, "1 " * 100_000, "a" * 200_000, "b@" + "c." * 100_000 + "d"]
    )
    spans = detect_pii_spans(spark, long_runs + " é 192.0.2.1" * 20_000)
    assert [kind for kind, *_ in spans[:2]] == ["email", "ip"]
    assert spans[1:] == [("ip", "192.0.2.1", 0.75)] * 20_000


def test_redaction_keeps_every_row_and_merges_overlapping_spans(spark):
    rows = [
        (None, "😀 a@192.0.2.1.org, b@c.de!"),
        (1, None),
        (2, ""),
        *[(3, "192.0.2.1")] * 2,
    ]
    redacted_df = redact_personal_data(documents(spark, rows), mark="'*'")
    assert redacted_df.columns == documents(spark, []).columns
    assert values(redacted_df, "doc_id", "text") == [
        (None, "😀 '*', '*'!"),
        (1, None),
        (2, ""),
        *[(3, "'*'")] * 2,
    ]
    assert not re.search(
        "Exchange|Python|Arrow",
        get_executed_plan(find_personal_data(documents(spark, rows))),
    )
    assert values(find_personal_data(documents(spark, []))) == []
