"""Detect and redact personal data (PII) in texts, using only built-in functions and no shuffle.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and nearby context words
raise or lower the score. Distinctive formats stay above the default threshold in any context; ambiguous numeric
formats start below it and need a supporting context word.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotelake.llm.spans import (
    let,
    find_matches,
    contains_any_word,
    quoted,
    replace_spans,
)
from quotelake.operators.columns import add_column_without_inlining

MIN_SCORE = 0.5
SUPPORT, DOUBT = 0.3, 0.2

# A number that follows one of these words is more likely to identify an item than a person.
NON_PII_CONTEXT_WORDS = (
    "version",
    "release",
    "build",
    "order",
    "invoice",
    "serial",
    "sku",
    "isbn",
    "part",
    "tracking",
)

DIGITS_EXPR = "regexp_replace(span.value, '[^0-9]', '')"

# Luhn checksum: from the right, double every second digit and sum the resulting digits.
PASSES_LUHN = f"""aggregate(
    transform(split(reverse({DIGITS_EXPR}), ''), (digit, i) -> int(digit) * (1 + i % 2)),
    0, (total, term) -> total + IF(term > 9, term - 9, term)) % 10 = 0"""

# ISO 7064: move the first four characters to the end and map letters to 10-35. The result mod 97 must be 1.
PASSES_MOD_97 = let(
    """length(compact) BETWEEN 15 AND 34 AND aggregate(
        transform(split(concat(substring(compact, 5), left(compact, 4)), ''), symbol -> int(conv(symbol, 36, 10))),
        0, (rest, number) -> (rest * IF(number > 9, 100, 10) + number) % 97) = 1""",
    compact="replace(span.value, ' ', '')",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    ``hint`` is a SQL prefilter over ``text`` and ``has_digit`` that must be true whenever ``pattern`` can match.
    ``validator`` is a SQL predicate over ``span.value``. ``score`` is the base score of a validated span, before
    adjusting for context words.
    """

    kind: str
    pattern: str
    hint: str
    validator: str
    score: float
    context: tuple[str, ...]


# The lookbehinds and possessive quantifiers in the first three patterns do not change what matches. They stop the regex
# engine from retrying at every character of a long run, and from recursing once per repetition.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="contains(text, '@')",
        validator="true",
        score=0.85,
        context=("email", "mail", "contact", "write"),
    ),
    Recognizer(
        kind="ip",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        hint="has_digit",
        validator="forall(split(span.value, '[.]'), part -> nvl(try_cast(part AS int) <= 255, false))",
        score=0.75,
        context=("ip", "address", "host", "client", "login"),
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        hint="has_digit",
        validator=f"IF(length({DIGITS_EXPR}) BETWEEN 13 AND 19, {PASSES_LUHN}, false)",
        score=0.8,
        context=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "amex",
            "expires",
            "cvv",
        ),
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        hint="has_digit AND contains(text, '+')",
        validator=f"length({DIGITS_EXPR}) BETWEEN 9 AND 15",
        score=0.75,
        context=("phone", "tel", "telephone", "mobile", "call", "fax"),
    ),
    Recognizer(
        kind="iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        hint="has_digit",
        validator=PASSES_MOD_97,
        score=0.9,
        context=("iban", "account", "bank", "transfer"),
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        hint="has_digit",
        validator="true",
        score=0.35,
        context=("phone", "tel", "telephone", "mobile", "call", "fax"),
    ),
    Recognizer(
        kind="ssn",
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        hint="has_digit",
        validator="NOT span.value RLIKE '^(000|666|9)|-00-|-0000'",
        score=0.35,
        context=("ssn", "social security", "taxpayer"),
    ),
)


def _build_validated_spans_expr(recognizer: Recognizer) -> str:
    """Build a SQL expression for the recognizer's validated, scored spans."""
    has_pii_context = contains_any_word(
        "concat(span.before, ' ', span.after)", recognizer.context
    )
    has_non_pii_context = contains_any_word("span.before", NON_PII_CONTEXT_WORDS)
    score = f"round(least(1D, {recognizer.score}D + {SUPPORT}D * int({has_pii_context}) - {DOUBT}D * int({has_non_pii_context})), 6)"
    valid_spans = f"filter({find_matches('text', recognizer.pattern, recognizer.hint)}, span -> {recognizer.validator})"
    fields = f"'kind', {quoted(recognizer.kind)}, 'start', span.start, 'end', span.end, 'score', {score}"
    return f"transform({valid_spans}, span -> named_struct({fields}))"


def _build_spans_expr(recognizers: Sequence[Recognizer], min_score: float) -> str:
    span_exprs = ", ".join(map(_build_validated_spans_expr, recognizers))
    return let(
        f"filter(concat({span_exprs}), span -> span.score >= {min_score}D)",
        has_digit="text RLIKE '[0-9]'",
    )


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of (``kind``, ``start``, ``end``, ``score``) structs.

    Spans are ordered by recognizer, then start. Matches of one kind are leftmost and non-overlapping; a match that
    fails validation is dropped, and no part of it is retried. Spans of different kinds may overlap. Every input row
    gives one output row, including duplicates and rows with a null id. Null and empty texts have no spans, and long
    texts are never truncated. Other columns are ignored, and empty input gives no rows.
    """
    return add_column_without_inlining(
        documents.select("doc_id", "text"),
        "spans",
        _build_spans_expr(recognizers, min_score),
    ).drop("text")


def redact_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    mark: str = "[PERSONAL]",
) -> DataFrame:
    """Replace each detected span in ``text`` with ``mark``. Null texts stay null."""
    return documents.withColumn(
        "text",
        expr(replace_spans("text", _build_spans_expr(recognizers, min_score), mark)),
    )
