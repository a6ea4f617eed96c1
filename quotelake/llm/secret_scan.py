"""Finding keys, tokens and passwords in texts, with built-in functions alone and without a shuffle.

A loose pattern proposes every assigned value, armoured block and long run of letters and digits. Most of those are no
secrets: placeholders, names, checksums, certificates. A random forest, trained from labelled findings, tells them apart
by their length, by how their characters change, by how much of them a dictionary covers, by the path and by the words
next to them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quotelake.llm.corpus import bounded_sample
from quotelake.llm.forest import Forest, fit_forest
from quotelake.llm.spans import (
    let,
    find_matches,
    contains_any_word,
    quoted,
    replace_spans,
)
from quotelake.operators.columns import add_column_without_inlining
from quotelake.session import workspace

MIN_SCORE = 0.5

# What is proposed. Of two forms that begin at the same place, the earlier one counts.
CANDIDATE_PATTERNS = {
    "armoured block, whole or cut short": (
        r"-----BEGIN [A-Z0-9 ]{1,40}-----(?:\s++[\w-]++: .{0,100}+)*+(?:\s*+[\w+/\\]{16,}+)++"
        r"(?:[\w\s+/\\=]{0,80}+-----END [A-Z0-9 ]{1,40}-----)?+"
    ),
    "signed web token": r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
    "password in an address": r"(?<=:)(?<=://[^\s:/@]{0,32}:)[^\s/@]{6,}+(?=@)",
    "quoted value": r"""(?<=["'])(?<=[=:] {0,8}["'])[^\s"']{8,}+(?=["'])""",
    "bare value": r"""(?<=\w=)[^\s"'&,;]{8,}+""",
    "spaced value with a digit": r"""(?<=[=:] )(?=[^\s"'&,;0-9]*+[0-9])[^\s"'&,;]{8,}+""",
    "run of letters and digits": (
        r"(?<![\w+/-])(?=[\w+/-]{16})(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[\w+/-]++={0,2}"
    ),
}

# An address is not proposed as a value, since that would hide the password or key within it.
CANDIDATE_REGEX = (
    rf"(?![a-z][a-z0-9+]{{0,20}}+://)(?:{'|'.join(CANDIDATE_PATTERNS.values())})"
)

# Words that name a credential, words that name a harmless random value, and words that mark a made-up one.
CREDENTIAL_WORDS = (
    "token",
    "secret",
    "password",
    "passwd",
    "pwd",
    "key",
    "credential",
    "auth",
    "bearer",
)
NON_SECRET_WORDS = (
    "sha",
    "md5",
    "hash",
    "digest",
    "checksum",
    "commit",
    "revision",
    "etag",
    "uuid",
    "id",
    "integrity",
)
SAMPLE_WORDS = (
    "example",
    "examples",
    "sample",
    "dummy",
    "fake",
    "placeholder",
    "test",
    "tests",
    "fixtures",
    "docs",
)

# Parts of the paths where credentials are usually kept.
CONFIG_WORDS = (
    "env",
    "config",
    "settings",
    "credentials",
    "deploy",
    "prod",
    "production",
)

# How the keys of some well-known services begin.
KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "glpat-", "hf_", "sk-", "sk_live_", "xoxb-")

# What names and placeholders are made of.
DICTIONARY = """
    access account admin api application auth backup bucket build cache change client cluster config connection
    controller data database default demo deploy development document dummy enter environment error example factory
    file handler here host image index input insert internal key local main manager message model module name none
    number object output package password path placeholder private production project public redacted release replace
    report request resource response sample secret server service session settings source static storage string
    system table test token update user value version worker your
""".split()


def _match_ratio(pattern: str) -> str:
    return f"regexp_count(finding.value, {quoted(pattern)}) / length(finding.value)"


def _rlike(text: str, pattern: str) -> str:
    return f"{text} RLIKE {quoted(pattern)}"


_KNOWN_WORDS = quoted("|".join(sorted(DICTIONARY, key=len, reverse=True)))
_UNKNOWN_PART = f"regexp_replace(lower(finding.value), {_KNOWN_WORDS}, '')"

# Host and file names say nothing about the value beside them.
_DOTTED_NAME = quoted(r"\w+(?:\.\w+)+")
_NEARBY_PROSE = (
    f"regexp_replace(concat(finding.before, ' ', finding.after), {_DOTTED_NAME}, '')"
)

_KEY_PREFIX_PATTERN = (
    rf"^(?:{'|'.join(KEY_PREFIXES)}|eyJ[\w-]++\.|-----BEGIN [A-Z0-9 ]*PRIVATE)"
)
_CREDENTIAL_NAME_PATTERN = (
    rf"(?i)(?:(?:{'|'.join(CREDENTIAL_WORDS)})(?: is)?\W*|://[^\s:/@]*:)\z"
)

# SQL over a ``finding`` (value, before, after) and the ``path`` of its text.
FEATURES = {
    "length": "length(finding.value)",
    "class_changes": _match_ratio("[a-z]+|[A-Z][a-z]+|[A-Z]+|[0-9]+"),
    "letter_digit_changes": _match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
    "repeated_characters": _match_ratio(r"(.)(?=\1)"),
    "digits": _match_ratio("[0-9]"),
    "separators": _match_ratio("[_./:-]"),
    "brackets": _rlike("finding.value", r"[<>{}()\[\]]"),
    "dictionary_coverage": f"1 - length({_UNKNOWN_PART}) / length(finding.value)",
    "key_prefix": _rlike("finding.value", _KEY_PREFIX_PATTERN),
    "public_block": _rlike("finding.value", "^-----BEGIN (?![A-Z0-9 ]*PRIVATE)"),
    "sample_path": contains_any_word("path", SAMPLE_WORDS),
    "settings_path": contains_any_word("path", CONFIG_WORDS),
    "assigned": _rlike("finding.before", r"""[=:] *["']?\z"""),
    "named_as_credential": _rlike("finding.before", _CREDENTIAL_NAME_PATTERN),
    "named_as_harmless": _rlike(
        "finding.before",
        rf"(?i)(?<![a-z])(?:{'|'.join(NON_SECRET_WORDS)})\d*(?: is)?\W*\z",
    ),
    "called_a_sample": contains_any_word(_NEARBY_PROSE, SAMPLE_WORDS),
}
FEATURE_ARRAY = f"array({', '.join(f'double({sql})' for sql in FEATURES.values())})"

_CANDIDATES = find_matches("text", CANDIDATE_REGEX, "text RLIKE '[0-9=:]'")


def extract_candidates(documents: DataFrame, path: str = "source") -> DataFrame:
    """One row per candidate, for people to label: ``doc_id``, ``path``, and the fields of ``spans.matches``."""
    return documents.selectExpr("doc_id", f"{path} AS path", f"inline({_CANDIDATES})")


def train_secret_filter(
    findings: DataFrame,
    max_examples: int = 100_000,
    trees: int = 15,
    depth: int = 8,
    seed: int = 0,
) -> Forest:
    """Fit the forest to up to ``max_examples`` labelled findings, chosen by a hash of their content.

    A finding has ``value``, ``before``, ``after``, ``path`` and the boolean ``is_secret``. Those without a value or
    a label are ignored, and any other null is empty. Raises ``ValueError`` if none is left.
    """
    fields = ["value", "before", "after", "path"]
    usable = (
        findings.filter("value <> '' AND is_secret IS NOT NULL")
        .select(*fields, "is_secret")
        .fillna("")
    )
    total = usable.count()
    if not total:
        raise ValueError("there is no labelled finding to learn from")
    chosen = bounded_sample(usable, total, max_examples, *usable.columns)
    chosen = chosen.selectExpr(
        "struct(value, before, after) AS finding", "path", "is_secret"
    )
    with workspace(findings.sparkSession, "findings") as store:
        examples = store(
            chosen.selectExpr(
                f"{FEATURE_ARRAY} AS features", "double(is_secret) AS label"
            )
        )
        return fit_forest(examples, trees, depth, seed)


def _score_candidates(forest: Forest, path: str) -> str:
    score = let(forest.probability("features"), features=FEATURE_ARRAY)
    judged = (
        f"named_struct('start', finding.start, 'end', finding.end, 'score', {score})"
    )
    return let(
        f"transform({_CANDIDATES}, finding -> {judged})", path=f"nvl({path}, '')"
    )


def find_secrets(
    documents: DataFrame,
    forest: Forest,
    path: str = "source",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """``doc_id``, ``n_candidates``, and the ``secrets`` among them as ``start``, ``end`` and ``score``.

    The values themselves are not returned. ``path`` names the column that tells where a text is from. Every row gives
    one row, also a repeated one or one without an id; null texts and paths are empty, and texts are searched whole.
    A score of exactly ``min_score`` counts. Other columns are ignored, and an empty table gives no rows.
    """
    judged = add_column_without_inlining(
        documents.selectExpr("doc_id", "text", f"{path} AS origin"),
        "judged",
        _score_candidates(forest, "origin"),
    )
    secrets = f"filter(judged, finding -> finding.score >= {min_score}D) AS secrets"
    return judged.selectExpr("doc_id", "bigint(size(judged)) AS n_candidates", secrets)


def redact_secrets(
    documents: DataFrame,
    forest: Forest,
    path: str = "source",
    min_score: float = MIN_SCORE,
    mark: str = "[SECRET]",
) -> DataFrame:
    """The same rows with ``mark`` in place of each secret in ``text``. A null text stays null."""
    secrets = f"filter({_score_candidates(forest, path)}, finding -> finding.score >= {min_score}D)"
    return documents.withColumn("text", expr(replace_spans("text", secrets, mark)))
