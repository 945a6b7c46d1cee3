"""Compute the CRC-32 of a text too large for one row by combining the CRCs of its chunks.

A CRC is a polynomial over GF(2). The CRC of a concatenation is the XOR of each chunk's CRC times
``x ** (8 * bytes after the chunk)``, so chunks can be combined in any order and on any executor.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# The CRC-32 generator and the polynomial x ** 8, bit-reflected (lowest power in the highest bit).
_CRC32_POLYNOMIAL = 0xEDB88320
_BYTE_SHIFT_FACTOR = 1 << 23


def crc32_contribution(crc: Column, bytes_after: Column) -> Column:
    """Return a chunk's contribution to the full text's CRC. Aggregate results with ``bit_xor``."""
    return pandas_udf(_shift_crcs, "long")(crc, bytes_after)


def _shift_crcs(crcs: pd.Series, bytes_after: pd.Series) -> pd.Series:
    shifted = crcs.to_numpy(np.int64)
    exponent = bytes_after.to_numpy(np.int64)
    power = np.int64(_BYTE_SHIFT_FACTOR)
    while exponent.any():
        shifted = np.where(exponent & 1, _gf2_multiply(shifted, power), shifted)
        exponent = exponent >> 1
        power = _gf2_multiply(power, power)
    return pd.Series(shifted)


def _gf2_multiply(left: np.ndarray, right: np.int64) -> np.ndarray:
    product = np.zeros_like(left)
    for bit in range(31, -1, -1):
        product = product ^ (left >> bit & 1) * right
        right = (right >> 1) ^ (right & 1) * _CRC32_POLYNOMIAL
    return product
