"""Keyed, format-preserving pseudonymisation of PII in pure Spark SQL.

Rows are rewritten independently, with no lookup table or shuffle. Equal values get the same pseudonym across
all documents, and distinct values get distinct pseudonyms.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tablewright.functions.sql import to_column_map, let, literal, struct_of
from tablewright.llm.columns import unique_column_name
from tablewright.llm.feistel import permute
from tablewright.llm.personal_formats import FORMATS, PiiFormat

_WORD_START = r"(?<![A-Za-z0-9])"
_WORD_END = r"(?![A-Za-z0-9])"


def pseudonymise(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms; add ``n_replaced`` and the ``kinds`` of the replaced values in order.

    Only valid values are replaced: a number with a wrong check digit or a nonexistent date is left unchanged.
    Text length is preserved, so existing offsets remain valid. As with any permutation, a value maps to
    itself with probability 1/N, where N is the domain size of its format.

    Null and empty texts are returned unchanged, with no replacements. Texts of any length are scanned in full
    in linear time. Duplicate rows get identical results, other columns are passed through even if they contain
    PII, and empty input produces empty output. Streaming DataFrames are supported.

    Args:
        secret: anyone with this secret can restore the original values. The derived key appears in the query
            plan, so event logs need the same protection.
    """
    return _rewrite_pii(docs, secret, formats, inverse=False)


def restore(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Reverse ``pseudonymise``, given the same secret and formats."""
    return _rewrite_pii(docs, secret, formats, inverse=True)


def _rewrite_pii(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat], inverse: bool
) -> DataFrame:
    if not secret:
        raise ValueError("the secret must not be empty")
    key = hashlib.sha256(secret.encode()).hexdigest()
    alternatives = "|".join(
        f"{fmt.before}(?:{fmt.shape}){fmt.after}" for fmt in formats
    )
    pattern = literal(f"{_WORD_START}(?:{alternatives}){_WORD_END}")
    matches_col = unique_column_name(docs, "_found")
    replacements = f"transform(regexp_extract_all(text, {pattern}, 0), _value -> {_build_replacement_expr(formats, key, inverse)})"
    # explode() stops the optimizer from inlining the regex search into every expression that uses its result.
    with_matches = docs.selectExpr(
        "*", f"explode(array(coalesce({replacements}, array()))) AS {matches_col}"
    )
    interleaved = f"zip_with(split(text, {pattern}), {matches_col}, (_plain, _one) -> concat(_plain, coalesce(_one.written, '')))"
    kinds = f"array_compact({matches_col}.kind)"
    output_exprs = {
        "text": f"if(size({matches_col}) = 0, text, array_join({interleaved}, ''))",
        "n_replaced": f"size({kinds})",
        "kinds": kinds,
    }
    return with_matches.withColumns(to_column_map(output_exprs)).drop(matches_col)


def _build_replacement_expr(
    formats: Sequence[PiiFormat], key: str, inverse: bool
) -> str:
    """Return SQL for a struct of the ``kind`` of ``_value`` (null if invalid) and its replacement text, ``written``."""

    def dispatch_by_format(get_expr: Callable[[PiiFormat], str]) -> str:
        return f"CASE _format {' '.join(f'WHEN {index} THEN {get_expr(fmt)}' for index, fmt in enumerate(formats))} END"

    when_clauses = (
        f"WHEN _value RLIKE {literal(f'^(?:{fmt.shape})$')} THEN if({fmt.is_valid}, {index}, NULL)"
        for index, fmt in enumerate(formats)
    )
    kind = dispatch_by_format(lambda fmt: literal(fmt.kind))
    permuted = permute(
        dispatch_by_format(lambda fmt: fmt.symbols),
        "_radices",
        f"concat('{key}', {kind})",
        inverse,
    )
    rendered = let(
        "_new",
        let("_radices", dispatch_by_format(lambda fmt: fmt.radices), permuted),
        dispatch_by_format(lambda fmt: fmt.written),
    )
    replacement = struct_of(
        kind=kind, written=f"if(_format IS NULL, _value, {rendered})"
    )
    return let("_format", f"CASE {' '.join(when_clauses)} END", replacement)
