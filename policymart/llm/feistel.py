"""A keyed permutation of mixed-radix numbers, as a column expression.

This is the alternating Feistel network with digit-wise addition of Bellare, Rogaway and Spies,
"The FFX Mode of Operation for Format-Preserving Encryption" (2010). It is not a certified cipher.
"""

import hashlib
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from policymart.llm.columns import let

_ROUNDS = 10


class FeistelCipher:
    """A permutation keyed by a secret. Set ``inverse`` to decrypt."""

    def __init__(self, secret: str, inverse: bool = False) -> None:
        if not secret:
            raise ValueError("The secret must not be empty")
        self._key = hashlib.sha256(secret.encode()).hexdigest()
        self._rounds = (_ROUNDS - 1, 0) if inverse else (0, _ROUNDS - 1)
        self._sign = -1 if inverse else 1

    def digits(self, digits: Column, radices: Column, tweak: str) -> Column:
        """Apply the cipher to arrays of digits, each less than its radix.

        The even and odd positions form the two Feistel halves. Each round adds a keyed hash of
        one half to the other, so subtracting in reverse round order inverts it. Each ``tweak``
        gives an independent permutation.
        """

        def apply_round(state: Column, round_index: Column) -> Column:
            def is_active(position: Column) -> Column:
                return (position + round_index) % 2 == 0

            fixed_half = F.transform(
                state, lambda digit, i: F.when(is_active(i), -1).otherwise(digit)
            )
            message = F.concat_ws(
                ",",
                F.lit(f"{self._key},{tweak}"),
                round_index,
                fixed_half.cast("array<string>"),
            )

            def shift_digit(digit: Column, position: Column, digest: Column) -> Column:
                offset = F.when(
                    is_active(position),
                    F.xxhash64(digest, position) % radices[position],
                )
                return F.pmod(
                    digit + self._sign * F.zeroifnull(offset), radices[position]
                ).cast("int")

            return let(
                F.sha2(message, 256),
                lambda digest: F.transform(
                    state, lambda digit, i: shift_digit(digit, i, digest)
                ),
            )

        rounds = F.sequence(*map(F.lit, self._rounds))
        return F.aggregate(rounds, digits.cast("array<int>"), apply_round)

    def symbols(self, symbols: Column, tweak: str) -> Column:
        """Apply the cipher to strings of 0-9 and A-Z, preserving each character's class."""

        def map_char_class(
            codes: Column, digit_value: int, letter_value: int
        ) -> Column:
            return F.transform(
                codes,
                lambda code: F.when(code <= ord("9"), digit_value).otherwise(
                    letter_value
                ),
            )

        def permute(codes: Column) -> Column:
            base_codes = map_char_class(codes, ord("0"), ord("A"))
            values = F.zip_with(
                codes, base_codes, lambda code, base_code: code - base_code
            )
            permuted = let(
                map_char_class(codes, len(string.digits), len(string.ascii_uppercase)),
                lambda radices: self.digits(values, radices, tweak),
            )
            characters = F.zip_with(
                permuted, base_codes, lambda value, base_code: F.char(value + base_code)
            )
            return F.array_join(characters, "")

        return let(
            F.transform(split_characters(symbols), lambda symbol: F.ascii(symbol)),
            permute,
        )


def split_characters(value: Column) -> Column:
    """Split a single-line string into an array of characters."""
    return F.regexp_extract_all(value, F.lit("."), 0)
