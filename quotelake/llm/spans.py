"""SQL expression builders for finding and replacing spans in a text, with no shuffle or Python UDF.

Offsets are zero-based code point positions, and span ends are exclusive. No step rescans the full text to locate an
offset, so the cost stays nearly linear even for long texts with many matches.
"""

from collections.abc import Iterable

CONTEXT_CHARACTERS = 40


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in sequential let-bindings. Each value is evaluated once, even if referenced inside a lambda."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def contains_any_word(text: str, words: Iterable[str]) -> str:
    """Build a SQL predicate for a case-insensitive, whole-word match of any of ``words`` in ``text``."""
    return (
        f"({text} RLIKE {quoted('(?i)(?<![a-z])(?:' + '|'.join(words) + ')(?![a-z])')})"
    )


def prefix_scan(array_expr: str, combine_template: str) -> str:
    """Build SQL for the cumulative sum or maximum of a non-negative integer array, doubling the stride each pass.

    ``combine_template`` is a format string with one placeholder for each of the two operands.
    """
    step = combine_template.format(
        "_own", "nvl(get(_so_far, _at - shiftleft(1, _pass)), 0)"
    )
    passes = "sequence(0, int(log2(size(_numbers) + 1)))"
    body = f"aggregate({passes}, _numbers, (_so_far, _pass) -> transform(_so_far, (_own, _at) -> {step}))"
    return let(body, _numbers=array_expr)


def find_matches(text: str, pattern: str, prefilter: str) -> str:
    """Build SQL for an array of the leftmost non-overlapping matches of ``pattern``.

    Each match has ``start``, ``end``, ``value`` and the context ``before`` and ``after`` it. ``prefilter`` is a cheap
    predicate that must hold for every text with a match; other texts are skipped. Null texts have no matches.
    """
    left_context = f"right(concat_ws('', get(_gaps, _i - 1), get(_found, _i - 1), _gaps[_i]), {CONTEXT_CHARACTERS})"
    match = f"""named_struct(
        'start', _ends[_i] - length(_value), 'end', _ends[_i], 'value', _value,
        'before', {left_context}, 'after', left(_gaps[_i + 1], {CONTEXT_CHARACTERS}))"""
    return let(
        f"transform(_found, (_value, _i) -> {match})",
        _found=f"IF({prefilter}, regexp_extract_all({text}, {quoted(pattern)}, 0), array())",
        _gaps=f"IF(size(_found) > 0, split({text}, {quoted(pattern)}), NULL)",
        _ends=prefix_scan(
            "transform(_found, (_value, _i) -> length(_gaps[_i]) + length(_value))",
            "{} + {}",
        ),
    )


def replace_spans(text: str, spans: str, replacement: str) -> str:
    """Build SQL that replaces ``spans`` in ``text`` with the literal ``replacement``. Overlapping spans are merged."""
    prev_end = "nvl(get(_reach, _i - 1), 0)"
    gap = (
        f"array_join(slice(_characters, {prev_end} + 1, _span.start - {prev_end}), '')"
    )
    parts = f"transform(_sorted, (_span, _i) -> IF(_span.start < {prev_end}, '', concat({gap}, {quoted(replacement)})))"
    replaced = let(
        f"concat(array_join({parts}, ''), substring({text}, element_at(_reach, -1) + 1))",
        _sorted="array_sort(transform(_spans, _span -> named_struct('start', _span.start, 'end', _span.end)))",
        _reach=prefix_scan("_sorted.end", "greatest({}, {})"),
        _characters=f"split({text}, '')",
    )
    return let(f"IF(size(_spans) = 0, {text}, {replaced})", _spans=spans)
