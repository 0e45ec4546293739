"""Column conventions and helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablewright.operators.joins import is_broadcastable

WHITESPACE_PATTERN = r"r'[\x20\x09-\x0D]+'"
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"

TEXT_OR_EMPTY = "coalesce(text, '')"
WORD_COUNT = f"bigint(regexp_count({TEXT_OR_EMPTY}, {WORD_PATTERN}))"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to bigint and ``text`` with nulls replaced by empty strings."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_OR_EMPTY} AS text")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` if it is known to be small, to avoid a shuffle. Intended for nearly unique join keys."""
    return df.hint("broadcast") if is_broadcastable(df) else df
