"""A keyed permutation of mixed-radix symbol strings, as a Spark SQL expression.

This is an alternating Feistel network with symbol-wise addition, as in the FFX mode of Bellare, Rogaway
and Spies (2010), with SHA-256 as its round function. Every position keeps its own radix, so any product
of ranges is permuted exactly and no cycle walking is needed. It is not a certified FF1 implementation.
"""

from __future__ import annotations

from tablewright.functions.sql import let, literal

ROUNDS = 10


def permute(symbols: str, radices: str, secret: str, inverse: bool = False) -> str:
    """Build a SQL expression that permutes an array of integers, each less than the radix at its position.

    Even and odd positions form the two halves. Each round adds a keyed hash of one half to the other, so
    the inverse runs the rounds in reverse order and subtracts.

    Args:
        radices: SQL expression for the radices. Should be cheap to evaluate, such as a column or a variable.
        secret: SQL expression for the key, including any tweak.
    """
    rounds = list(range(ROUNDS))[:: -1 if inverse else 1]
    other_half = (
        "array_join(filter(_state, (_symbol, _at) -> (_at + _round) % 2 = 1), ',')"
    )
    round_hash = (
        f"sha2(concat_ws('|', {secret}, _round, size(_state), {other_half}), 256)"
    )
    shifted = f"pmod(_symbol {'-' if inverse else '+'} pmod(xxhash64(_pad, _at), {radices}[_at]), {radices}[_at])"
    next_state = f"transform(_state, (_symbol, _at) -> if((_at + _round) % 2 = 0, int({shifted}), _symbol))"
    initial_state = f"CAST({symbols} AS array<int>)"
    return f"aggregate({literal(rounds)}, {initial_state}, (_state, _round) -> {let('_pad', round_hash, next_state)})"
