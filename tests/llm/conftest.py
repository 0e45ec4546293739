"""Small corpora with every kind of awkward row. All texts are made up for the tests."""

import pytest

from tablewright.operators import joins
from tests.llm.helpers import DOCUMENTS_SCHEMA, generate_random_text

# Names that the operators use for their output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "size SIZE_ key plan rank score copies target label pivot digest locator content version first last spans "
    "kinds shard slot segment block part length offset id file _metadata _key _plan _row _found _locator _place _value"
).split()


@pytest.fixture
def odd_rows():
    normal_text = generate_random_text(1, 120)
    return [
        (1, normal_text, "a"),
        (1, normal_text, "a"),
        (2, None, "a"),
        (3, "", None),
        (4, " \t\n", "b"),
        (None, generate_random_text(2, 80), "b"),
        (None, None, None),
        (5, generate_random_text(3, 60_000), "b"),
        (6, "x" * 300_000, "c"),
        (-7, "Ünï 😀 \x00 cödé", "é"),
        (2**62, normal_text, "c"),
    ]


@pytest.fixture
def odd_docs(table, odd_rows):
    return table(DOCUMENTS_SCHEMA, *odd_rows).selectExpr(
        "*", *(f"'own' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


@pytest.fixture
def no_docs(table):
    return table(DOCUMENTS_SCHEMA)


@pytest.fixture
def as_if_large(monkeypatch, without_broadcasts):
    """Force the code paths used for tables that are too large to broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
