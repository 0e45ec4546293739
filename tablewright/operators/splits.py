"""Exact-size random splits that are independent of row order and partitioning.

Rows are ranked by a seeded hash of their key and split at the target ranks. The boundary hashes are
found by counting hash prefixes, so the table is neither sorted nor shuffled. Each row is then
assigned to a split by comparing its hash with those constant boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.hashing import HASH_DIGITS, seeded_content_hash, seeded_hash
from tablewright.functions.sql import is_in, literal, aliased_columns, quote, quote_all
from tablewright.operators.columns import nan_to_null, remove_columns, select_columns
from tablewright.workspace import (
    create_constant_table,
    materialize,
    repartition_for_parallelism,
)

# The test set takes 20% of the rows and the validation set 30% of the rest, both rounded up.
TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.3
SPLIT_SEED = 1234
SPLIT_NAMES = ("train", "validate", "test")

# Each pass resolves this many more hex digits of a boundary, using at most 16**3 counts. Once few
# enough hashes share that prefix, a final pass counts the full hashes.
DIGITS_PER_PASS = 3
MAX_WHOLE_HASHES = 16**4

# Duplicate rows are numbered in batches of this size, so no single task has to explode a huge group.
COPIES_PER_BATCH = 10_000


class _SplitBoundary(NamedTuple):
    """A split boundary located after the first ``rows_before`` hashes that start with ``prefix``."""

    prefix: str
    rows_before: int


def holdout_sizes(num_rows: int, fractions: Sequence[float]) -> list[int]:
    """Return the holdout set sizes, applying each fraction to the remaining rows and rounding up."""
    sizes: list[int] = []
    for fraction in fractions:
        if not 0 <= fraction <= 1:
            raise ValueError(f"a share must lie between 0 and 1, not {fraction}")
        sizes.append(math.ceil(Fraction(str(fraction)) * (num_rows - sum(sizes))))
    return sizes


def train_test_split(
    df: DataFrame,
    key: str | None = None,
    test_fraction: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add a ``split`` column of ``test`` or ``train``. If no unique key is given, rows are hashed by content."""
    return _assign_splits(df, key, {"test": test_fraction}, seed)


def train_validate_test_split(
    df: DataFrame,
    key: str | None = None,
    test_fraction: float = TEST_FRACTION,
    validation_fraction: float = VALIDATION_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add a ``split`` column of ``test``, ``validate`` or ``train`` (by default 20%, 24% and 56% of the rows)."""
    return _assign_splits(
        df, key, {"test": test_fraction, "validate": validation_fraction}, seed
    )


def select_split(split_df: DataFrame, name: str) -> DataFrame:
    """Return the rows of the named split, without the ``split`` column."""
    return split_df.filter(f"split = {literal(name)}").drop("split")


def separate_splits(split_df: DataFrame) -> dict[str, DataFrame]:
    """Return the train, validate and test splits as separate DataFrames."""
    return {name: select_split(split_df, name) for name in SPLIT_NAMES}


def union_splits(dfs_by_split: Mapping[str, DataFrame]) -> DataFrame:
    """Union separate splits into one DataFrame, restoring the ``split`` column."""
    labelled_dfs = (
        df.selectExpr("*", f"{literal(name)} AS split")
        for name, df in dfs_by_split.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def set_sizes(
    split_df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    validation_fraction: float = VALIDATION_FRACTION,
) -> DataFrame:
    """Return ``num_rows`` per set of an unfiltered three-way split. Sizes are exact, so no rehashing is needed."""
    num_rows = split_df.count()
    num_test, num_validation = holdout_sizes(
        num_rows, [test_fraction, validation_fraction]
    )
    sizes = zip(
        SPLIT_NAMES, (num_rows - num_validation - num_test, num_validation, num_test)
    )
    return create_constant_table(
        split_df.sparkSession, sizes, "split string, num_rows bigint"
    )


def split_features_and_target(
    df: DataFrame, key: str, target: str
) -> tuple[DataFrame, DataFrame]:
    """Return separate feature and target DataFrames. Both keep the join key, because rows are unordered."""
    return remove_columns(df, [target]), select_columns(df, [key, target])


def _assign_splits(
    df: DataFrame, key: str | None, fractions: dict[str, float], seed: int
) -> DataFrame:
    if key is None:
        hashed_df = _with_content_hash(df, seed)
    else:
        hashed_df = df.selectExpr("*", f"{seeded_hash(seed, quote(key))} AS _hash")
    boundaries = _find_split_boundaries(hashed_df, list(fractions.values()))
    when_clauses = " ".join(
        f"WHEN _hash < {literal(boundary)} THEN {literal(name)}"
        for name, boundary in zip(fractions, boundaries)
    )
    return hashed_df.selectExpr(
        *quote_all(df.columns), f"CASE {when_clauses} ELSE 'train' END AS split"
    )


def _find_split_boundaries(
    hashed_df: DataFrame, fractions: Sequence[float]
) -> list[str]:
    """Return the hash prefix that is the exclusive upper bound of each holdout set.

    Hashes are uniformly distributed, so each pass reduces the candidate rows for a boundary by a factor
    of 4,096: two passes are enough for a quarter of a billion rows, and three for a trillion.
    """
    counts = _count_hash_prefixes(hashed_df, DIGITS_PER_PASS)
    if None in counts:
        raise ValueError("the key of a split must not be null")
    boundaries = [
        _refine_boundary(_SplitBoundary("", rank), counts)
        for rank in accumulate(holdout_sizes(sum(counts.values()), fractions))
    ]
    while unresolved_prefixes := sorted(
        {boundary.prefix for boundary in boundaries if boundary.rows_before}
    ):
        prefix_length = len(unresolved_prefixes[0])
        if prefix_length == HASH_DIGITS:
            raise ValueError("the key of a split must be unique")
        use_full_hashes = (
            max(counts[prefix] for prefix in unresolved_prefixes) <= MAX_WHOLE_HASHES
        )
        candidates_df = hashed_df.filter(
            is_in(f"left(_hash, {prefix_length})", unresolved_prefixes)
        )
        counts = _count_hash_prefixes(
            candidates_df,
            HASH_DIGITS if use_full_hashes else prefix_length + DIGITS_PER_PASS,
        )
        boundaries = [
            _refine_boundary(boundary, counts) if boundary.rows_before else boundary
            for boundary in boundaries
        ]
    return [boundary.prefix for boundary in boundaries]


def _count_hash_prefixes(hashed_df: DataFrame, prefix_length: int) -> dict[str, int]:
    return dict(
        hashed_df.groupBy(F.expr(f"left(_hash, {prefix_length})")).count().collect()
    )


def _refine_boundary(cut: _SplitBoundary, counts: dict[str, int]) -> _SplitBoundary:
    """Narrow a boundary to the longer prefix that contains the first row after it."""
    remaining = cut.rows_before
    for prefix in sorted(
        candidate for candidate in counts if candidate.startswith(cut.prefix)
    ):
        if remaining < counts[prefix]:
            return _SplitBoundary(prefix, remaining)
        remaining -= counts[prefix]
    # No row follows the boundary, so append "g", which sorts after every hex digit.
    return _SplitBoundary(cut.prefix + "g", 0)


def _with_content_hash(df: DataFrame, seed: int) -> DataFrame:
    """Add a ``_hash`` column computed from each row's content and its index among its duplicates."""
    columns = quote_all(df.columns)
    distinct_df = materialize(
        nan_to_null(df).groupBy(*columns).agg(*aliased_columns(_copies="count(*)"))
    )
    small_groups_df = distinct_df.filter(f"_copies <= {COPIES_PER_BATCH}").selectExpr(
        "*", "1L AS _first"
    )
    large_groups_df = distinct_df.filter(f"_copies > {COPIES_PER_BATCH}")
    batches_df = large_groups_df.selectExpr(
        "*", f"explode(sequence(1L, _copies, {COPIES_PER_BATCH}L)) AS _first"
    )
    exploded_df = small_groups_df.unionByName(
        repartition_for_parallelism(batches_df, [*df.columns, "_first"])
    ).selectExpr(
        *columns,
        f"explode(sequence(_first, least(_first + {COPIES_PER_BATCH - 1}, _copies))) AS _copy",
    )
    return exploded_df.selectExpr(
        *columns, f"{seeded_content_hash(seed, [*columns, '_copy'])} AS _hash"
    )
