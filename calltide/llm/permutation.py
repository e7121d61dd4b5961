"""Column expressions for a keyed permutation of [0, n) that needs no lookup table.

Uses the square-domain Feistel cipher from Black and Rogaway, "Ciphers with arbitrary finite
domains" (CT-RSA 2002), restricted to n values by cycle walking.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from calltide.llm.columns import let, quotient

ROUNDS = 6


def _feistel_round_function(
    half: Column, round_number: Column, key: Column, side: Column
) -> Column:
    return F.pmod(F.xxhash64(key, round_number, half), side)


def _encrypt(value: Column, key: Column, side: Column) -> Column:
    def encrypt_round(state: Column, round_number: Column) -> Column:
        left, right = quotient(state, side), state % side
        return (
            right * side
            + (left + _feistel_round_function(right, round_number, key, side)) % side
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), value, encrypt_round)


def _decrypt(value: Column, key: Column, side: Column) -> Column:
    def decrypt_round(state: Column, round_number: Column) -> Column:
        left, right = quotient(state, side), state % side
        return (
            F.pmod(right - _feistel_round_function(left, round_number, key, side), side)
            * side
            + left
        )

    return F.aggregate(F.sequence(F.lit(ROUNDS), F.lit(1)), value, decrypt_round)


def _cycle_walk(
    cipher: Callable[[Column, Column, Column], Column],
    value: Column,
    size: Column,
    key: Column,
) -> Column:
    """Apply ``cipher`` repeatedly until the result is below ``size``.

    The square domain has only about 2 * sqrt(size) out-of-range values, so few inputs need extra
    iterations. That count also bounds the extra iterations, since none is visited twice.
    """
    side = F.floor(F.sqrt(size)) + 1

    def step(position: Column, _: Column) -> Column:
        return F.when(position < size, position).otherwise(cipher(position, key, side))

    def walk_until_in_range(initial: Column) -> Column:
        steps = F.sequence(F.lit(1), side * side - size)
        return F.when(initial < size, initial).otherwise(
            F.aggregate(steps, initial, step)
        )

    return let(cipher(value.cast("long"), key, side), walk_until_in_range)


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` to its position in the permutation of [0, ``size``) determined by ``key``."""
    return _cycle_walk(_encrypt, index, size, key)


def unpermute(position: Column, size: Column, key: Column) -> Column:
    """Invert ``permute``, returning the original index for ``position``."""
    return _cycle_walk(_decrypt, position, size, key)
