"""Deterministic keyed pseudonymisation. Values are computed per row, so no mapping table is stored or joined."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FEISTEL_ROUNDS = 4


def _derive_key(secret: str, column: str) -> str:
    return hashlib.sha256(f"{column}:{secret}".encode()).hexdigest()[:32]


def _pseudonymise_number(number: Column, key: str) -> Column:
    """Permute the low 63 bits with a Feistel network, so distinct inputs never collide.

    The sign bit is also flipped, so a pseudonym never equals its input or any other real id of the same sign.
    """
    halves = [
        F.shiftright(number, 32).bitwiseAND(2**31 - 1),
        number.bitwiseAND(2**32 - 1),
    ]
    bit_widths = (31, 32)
    for round_index in range(_FEISTEL_ROUNDS):
        target_index = round_index % 2
        source_index = 1 - round_index % 2
        digest = F.sha2(
            F.concat(F.lit(f"{key}{round_index}"), halves[source_index].cast("string")),
            256,
        )
        round_output = (
            F.conv(F.substring(digest, 1, 8), 16, 10)
            .cast("bigint")
            .bitwiseAND(2 ** bit_widths[target_index] - 1)
        )
        halves[target_index] = halves[target_index].bitwiseXOR(round_output)
    flipped_sign = F.bitwise_not(number).bitwiseAND(-(2**63))
    return flipped_sign.bitwiseOR(F.shiftleft(halves[0], 32)).bitwiseOR(halves[1])


def _pseudonymise_text(text: Column, key: str) -> Column:
    """Return a 128-bit keyed hash. A MAC-sized 48-bit hash would risk collisions at around ten million devices."""
    return F.substring(F.sha2(F.concat(F.lit(key), text), 256), 1, 32)


_PSEUDONYMISERS_BY_COLUMN = {
    "user_id": _pseudonymise_number,
    "device_id": _pseudonymise_number,
    "mac_address": _pseudonymise_text,
}


def pseudonymise(df: DataFrame, secret: str) -> DataFrame:
    """Replace `user_id`, `device_id` and `mac_address` with deterministic pseudonyms, preserving nulls."""
    if not secret:
        raise ValueError("pseudonyms need a secret")
    id_columns = [name for name in _PSEUDONYMISERS_BY_COLUMN if name in df.columns]
    return df.withColumns(
        {
            name: _PSEUDONYMISERS_BY_COLUMN[name](
                F.col(name), _derive_key(secret, name)
            )
            for name in id_columns
        }
    )
