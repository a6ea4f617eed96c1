"""Synthetic labelled findings to bootstrap the secret filter until a team has labelled data of its own.

Real secrets cannot be shipped, so the examples are random values in common key formats, labelled by their name and
context. For example, the same hexadecimal string is a secret when used as a token, but not as a checksum.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quotelake.llm.secret_scan import DICTIONARY, KEY_PREFIXES
from quotelake.llm.spans import quoted

CREDENTIAL_NAMES = (
    "token",
    "api_key",
    "apiKey",
    "secret",
    "CLIENT_SECRET",
    "password",
    "DB_PASSWD",
    "auth",
    "Bearer",
)
NON_SECRET_NAMES = (
    "sha1",
    "sha256",
    "md5",
    "commit",
    "checksum",
    "digest",
    "etag",
    "request_id",
    "uuid",
    "integrity",
)
NEUTRAL_NAMES = (
    "name",
    "class",
    "file",
    "url",
    "title",
    "see",
    "the",
    "bucket",
    "model",
)
KEY_VALUE_SEPARATORS = (
    ' = "',
    '="',
    "='",
    '": "',
    ": '",
    "=",
    " = ",
    ": ",
    " ",
    " is ",
)
CONNECTION_URL_PREFIXES = (
    "postgres://app",
    "mysql://root",
    "redis://",
    "https://deploy",
    "amqp://worker",
)
PRIVATE_PEM_LABELS = (
    "PRIVATE KEY",
    "RSA PRIVATE KEY",
    "EC PRIVATE KEY",
    "OPENSSH PRIVATE KEY",
    "PGP PRIVATE KEY BLOCK",
)
PUBLIC_PEM_LABELS = (
    "CERTIFICATE",
    "CERTIFICATE REQUEST",
    "PUBLIC KEY",
    "PGP PUBLIC KEY BLOCK",
    "PGP SIGNATURE",
)
PATHS = (
    "",
    "web",
    "forum",
    "src/app/main.py",
    "src/lib/client.js",
    ".env",
    "config/prod.yaml",
    "deploy/settings.json",
)
SAMPLE_PATHS = ("docs/setup.md", "tests/fixtures/login.json", "examples/start.py")
PLACEHOLDERS = (
    "your_%s_here",
    "<%s>",
    "${%s}",
    "{{%s}}",
    "change-me-%s",
    "example_%s_123",
    "os.environ[%s]",
    "[%s]",
)


def _random_int(salt: str, low: int, high: int) -> str:
    return f"int({low} + pmod(xxhash64(id, '{salt}'), {high - low + 1}))"


def _random_choice(salt: str, *options: str) -> str:
    return f"elt({_random_int(salt, 1, len(options))}, {', '.join(options)})"


def _random_literal(salt: str, values: Sequence[str]) -> str:
    return _random_choice(salt, *map(quoted, values))


def _pem_block(labels: Sequence[str]) -> str:
    template = r"'-----BEGIN %1$s-----\n%2$s\n-----END %1$s-----'"
    return f"format_string({template}, {_random_literal('title', labels)}, repeat(base64(unhex(noise)), {_random_int('lines', 1, 12)}))"


def _assignment_prefix(
    names: Sequence[str], separators: Sequence[str] = KEY_VALUE_SEPARATORS
) -> str:
    return f"concat({_random_literal('name', names)}, {_random_literal('joiner', separators)})"


def _value_expressions() -> dict[str, str]:
    """Return a SQL expression for each value format. Each may reference the row ``id`` and earlier entries."""
    name_expr = _random_choice("case", "words[0]", "upper(words[1])")
    word_expr = _random_choice("case", "word", "initcap(word)")
    optional_prefix = _random_literal("prefix", ("", "", *KEY_PREFIXES))
    return {
        "noise": "sha2(string(id), 512)",
        "words": f"array({', '.join(_random_literal(f'word{n}', DICTIONARY) for n in range(3))})",
        "hex": f"left({_random_choice('case', 'noise', 'noise', 'upper(noise)')}, {_random_choice('bytes', '24', '32', '40', '64')})",
        "encoded": f"base64(substring(unhex(noise), 1, {_random_int('bytes', 15, 48)}))",
        "plain": f"left(translate(base64(substring(unhex(noise), 1, 54)), '+/', ''), {_random_int('length', 16, 48)})",
        "random": _random_choice("shape", "hex", "hex", "encoded", "plain"),
        "prefixed": f"concat({_random_literal('prefix', KEY_PREFIXES)}, {_random_choice('case', 'plain', 'upper(plain)')})",
        "typed": f"concat(left(plain, {_random_int('head', 3, 7)}), {_random_literal('sign', '!#$%*@')}, right(plain, 5))",
        "uuid": "regexp_replace(left(noise, 32), '(.{8})(.{4})(.{4})(.{4})(.*)', '$1-$2-$3-$4-$5')",
        "placeholder": f"replace({_random_literal('form', PLACEHOLDERS)}, '%s', {name_expr})",
        "masked": f"concat({optional_prefix}, repeat({_random_literal('mask', 'xX*0')}, length(plain)))",
        "identifier": f"""concat_ws({_random_literal("glue", ("", "_", "-", ".", "/"))},
            transform(words, word -> {word_expr}), string({_random_int("year", 1, 2030)}))""",
        "phrase": f"translate(lower(left(plain, {_random_int('length', 8, 20)})), '0123456789', 'aeiouaeiou')",
        "figure": f"left(translate(noise, 'abcdef', ''), {_random_int('length', 8, 20)})",
        "instant": f"concat(date_from_unix_date({_random_int('day', 0, 22_000)}), 'T12:', {_random_int('time', 10, 59)}, 'Z')",
        "word": name_expr,
        "signed": "translate(concat('eyJ', plain, '.eyJ', encoded, plain, '.', reverse(encoded)), '+/=', '-_')",
        "private_block": _pem_block(PRIVATE_PEM_LABELS),
        "public_block": _pem_block(PUBLIC_PEM_LABELS),
    }


def generate_training_findings(spark: SparkSession, count: int = 4000) -> DataFrame:
    """Deterministically generate ``count`` labelled findings for ``train_secret_filter``."""
    credential_prefix = _assignment_prefix(CREDENTIAL_NAMES)
    neutral_prefix = _assignment_prefix(NEUTRAL_NAMES)
    url_prefix = _assignment_prefix(CONNECTION_URL_PREFIXES, ":")
    mixed_prefix = _assignment_prefix(CREDENTIAL_NAMES + NEUTRAL_NAMES)
    non_credential_prefix = _assignment_prefix(NON_SECRET_NAMES + NEUTRAL_NAMES)
    all_paths = PATHS + SAMPLE_PATHS
    # Each case is (value expression, prefix expression, candidate paths, trailing comment, is_secret label).
    cases = (
        ("random", credential_prefix, all_paths, "", True),
        ("hex", credential_prefix, PATHS, "", True),
        ("prefixed", mixed_prefix, all_paths, "", True),
        ("signed", mixed_prefix, all_paths, "", True),
        ("private_block", mixed_prefix, all_paths, "", True),
        ("typed", credential_prefix, PATHS, "", True),
        ("left(plain, 12)", url_prefix, all_paths, "", True),
        ("uuid", credential_prefix, PATHS, "", True),
        ("random", _assignment_prefix(NON_SECRET_NAMES), all_paths, "", False),
        ("random", credential_prefix, SAMPLE_PATHS, " # dummy value", False),
        ("hex", neutral_prefix, all_paths, "", False),
        ("typed", non_credential_prefix, all_paths, "", False),
        ("uuid", non_credential_prefix, all_paths, "", False),
        ("public_block", mixed_prefix, all_paths, "", False),
        ("placeholder", credential_prefix, all_paths, "", False),
        ("word", url_prefix, all_paths, "", False),
        ("masked", credential_prefix, all_paths, "", False),
        ("identifier", mixed_prefix, all_paths, "", False),
        ("instant", mixed_prefix, all_paths, "", False),
        ("phrase", neutral_prefix, all_paths, "", False),
        ("figure", non_credential_prefix, all_paths, "", False),
    )
    finding_structs = ", ".join(
        f"""named_struct('value', {value_expr}, 'before', {prefix_expr}, 'after', {quoted(suffix)},
            'path', {_random_literal("path", paths)}, 'is_secret', {is_secret})"""
        for value_expr, prefix_expr, paths, suffix, is_secret in cases
    )
    values = spark.range(count, numPartitions=1).selectExpr(
        "id", *(f"{sql} AS {alias}" for alias, sql in _value_expressions().items())
    )
    return values.selectExpr(
        f"inline(slice(array({finding_structs}), int(id % {len(cases)}) + 1, 1))"
    )
