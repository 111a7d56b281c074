"""FarmHash Fingerprint64 of UTF-8 text, as a vectorised Spark column function.

Ticket derivation samples orders and picks issue, channel and delay buckets from
the signed 64-bit FarmHash ``Fingerprint64`` of a salted key, so that the same
order always lands in the same bucket on any engine that implements the public
FarmHash algorithm. Spark ships no FarmHash, so this module computes it.

The Spark side is an Arrow UDF: each Arrow batch arrives as one string array and
its offsets and byte buffers are read as numpy arrays without copying strings
into Python objects. Rows are grouped by byte length; within a group every row
takes the same code path, so the whole algorithm runs as uint64 numpy
arithmetic on columns (wrap-around multiplication is exactly the modular
arithmetic FarmHash needs). ``fingerprint64_bytes`` is a plain scalar version
used to check the vectorised one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

MASK64 = (1 << 64) - 1

# FarmHash 64-bit mixing constants (k0, k1, k2) and the long-input seed.
K0 = 0xC3A5C85C97CB3127
K1 = 0xB492B66FBE98F273
K2 = 0x9AE16A3B2F90404F
SEED = 81


# --------------------------------------------------------------------------
# Scalar version (pure Python integers), kept small and literal.
# --------------------------------------------------------------------------

def _rot(v: int, s: int) -> int:
    return v if s == 0 else ((v >> s) | (v << (64 - s))) & MASK64


def _smix(v: int) -> int:
    return v ^ (v >> 47)


def _f64(b: bytes, i: int) -> int:
    return int.from_bytes(b[i:i + 8], "little")


def _f32(b: bytes, i: int) -> int:
    return int.from_bytes(b[i:i + 4], "little")


def _h16(u: int, v: int, mul: int) -> int:
    a = ((u ^ v) * mul) & MASK64
    a ^= a >> 47
    b = ((v ^ a) * mul) & MASK64
    b ^= b >> 47
    return (b * mul) & MASK64


def _weak32(w, x, y, z, a, b):
    a = (a + w) & MASK64
    b = _rot((b + a + z) & MASK64, 21)
    c = a
    a = (a + x + y) & MASK64
    b = (b + _rot(a, 44)) & MASK64
    return (a + z) & MASK64, (b + c) & MASK64


def _weak32_at(s: bytes, i: int, a: int, b: int):
    return _weak32(_f64(s, i), _f64(s, i + 8), _f64(s, i + 16), _f64(s, i + 24), a, b)


def fingerprint64_bytes(s: bytes) -> int:
    """Signed 64-bit FarmHash Fingerprint64 of ``s`` (scalar version)."""
    n = len(s)
    if n <= 16:
        if n >= 8:
            mul = (K2 + n * 2) & MASK64
            a = (_f64(s, 0) + K2) & MASK64
            b = _f64(s, n - 8)
            c = (_rot(b, 37) * mul + a) & MASK64
            d = ((_rot(a, 25) + b) * mul) & MASK64
            r = _h16(c, d, mul)
        elif n >= 4:
            mul = (K2 + n * 2) & MASK64
            a = _f32(s, 0)
            r = _h16((n + (a << 3)) & MASK64, _f32(s, n - 4), mul)
        elif n > 0:
            y = s[0] + (s[n >> 1] << 8)
            z = n + (s[n - 1] << 2)
            r = (_smix(((y * K2) ^ (z * K0)) & MASK64) * K2) & MASK64
        else:
            r = K2
    elif n <= 32:
        mul = (K2 + n * 2) & MASK64
        a = (_f64(s, 0) * K1) & MASK64
        b = _f64(s, 8)
        c = (_f64(s, n - 8) * mul) & MASK64
        d = (_f64(s, n - 16) * K2) & MASK64
        r = _h16((_rot((a + b) & MASK64, 43) + _rot(c, 30) + d) & MASK64,
                 (a + _rot((b + K2) & MASK64, 18) + c) & MASK64, mul)
    elif n <= 64:
        mul = (K2 + n * 2) & MASK64
        a = (_f64(s, 0) * K2) & MASK64
        b = _f64(s, 8)
        c = (_f64(s, n - 8) * mul) & MASK64
        d = (_f64(s, n - 16) * K2) & MASK64
        y = (_rot((a + b) & MASK64, 43) + _rot(c, 30) + d) & MASK64
        z = _h16(y, (a + _rot((b + K2) & MASK64, 18) + c) & MASK64, mul)
        e = (_f64(s, 16) * mul) & MASK64
        f = _f64(s, 24)
        g = ((y + _f64(s, n - 32)) * mul) & MASK64
        h = ((z + _f64(s, n - 24)) * mul) & MASK64
        r = _h16((_rot((e + f) & MASK64, 43) + _rot(g, 30) + h) & MASK64,
                 (e + _rot((f + a) & MASK64, 18) + g) & MASK64, mul)
    else:
        r = _long_scalar(s)
    return r - (1 << 64) if r >= (1 << 63) else r


def _long_scalar(s: bytes) -> int:
    n = len(s)
    x = SEED
    y = (SEED * K1 + 113) & MASK64
    z = (_smix((y * K2 + 113) & MASK64) * K2) & MASK64
    v = (0, 0)
    w = (0, 0)
    x = (x * K2 + _f64(s, 0)) & MASK64
    end = ((n - 1) // 64) * 64
    last64 = n - 64
    i = 0
    while True:
        x = (_rot((x + y + v[0] + _f64(s, i + 8)) & MASK64, 37) * K1) & MASK64
        y = (_rot((y + v[1] + _f64(s, i + 48)) & MASK64, 42) * K1) & MASK64
        x ^= w[1]
        y = (y + v[0] + _f64(s, i + 40)) & MASK64
        z = (_rot((z + w[0]) & MASK64, 33) * K1) & MASK64
        v = _weak32_at(s, i, (v[1] * K1) & MASK64, (x + w[0]) & MASK64)
        w = _weak32_at(s, i + 32, (z + w[1]) & MASK64, (y + _f64(s, i + 16)) & MASK64)
        z, x = x, z
        i += 64
        if i == end:
            break
    mul = (K1 + ((z & 0xFF) << 1)) & MASK64
    i = last64
    w0 = (w[0] + ((n - 1) & 63)) & MASK64
    v0 = (v[0] + w0) & MASK64
    w0 = (w0 + v0) & MASK64
    v = (v0, v[1])
    w = (w0, w[1])
    x = (_rot((x + y + v[0] + _f64(s, i + 8)) & MASK64, 37) * mul) & MASK64
    y = (_rot((y + v[1] + _f64(s, i + 48)) & MASK64, 42) * mul) & MASK64
    x ^= (w[1] * 9) & MASK64
    y = (y + v[0] * 9 + _f64(s, i + 40)) & MASK64
    z = (_rot((z + w[0]) & MASK64, 33) * mul) & MASK64
    v = _weak32_at(s, i, (v[1] * mul) & MASK64, (x + w[0]) & MASK64)
    w = _weak32_at(s, i + 32, (z + w[1]) & MASK64, (y + _f64(s, i + 16)) & MASK64)
    z, x = x, z
    return _h16((_h16(v[0], w[0], mul) + _smix(y) * K0 + z) & MASK64,
                (_h16(v[1], w[1], mul) + x) & MASK64, mul)


# --------------------------------------------------------------------------
# Vectorised version: one numpy pass per distinct byte length in a batch.
# --------------------------------------------------------------------------

_U = np.uint64


def _vrot(v, s: int):
    if s == 0:
        return v
    return (v >> _U(s)) | (v << _U(64 - s))


def _vsmix(v):
    return v ^ (v >> _U(47))


def _vh16(u, v, mul):
    a = (u ^ v) * mul
    a = a ^ (a >> _U(47))
    b = (v ^ a) * mul
    b = b ^ (b >> _U(47))
    return b * mul


def _fetch64(block: np.ndarray, i: int):
    return np.ascontiguousarray(block[:, i:i + 8]).view("<u8").reshape(-1)


def _fetch32(block: np.ndarray, i: int):
    return np.ascontiguousarray(block[:, i:i + 4]).view("<u4").reshape(-1).astype(_U)


def _vweak32(block, i, a, b):
    w, x, y, z = (_fetch64(block, i + k) for k in (0, 8, 16, 24))
    a = a + w
    b = _vrot(b + a + z, 21)
    c = a
    a = a + x + y
    b = b + _vrot(a, 44)
    return a + z, b + c


def _hash_block(block: np.ndarray) -> np.ndarray:
    """Hash an (m, n) uint8 matrix whose rows all have byte length n."""
    m, n = block.shape
    k0, k1, k2 = _U(K0), _U(K1), _U(K2)
    if n == 0:
        return np.full(m, k2, dtype=_U)
    mul = _U((K2 + 2 * n) & MASK64)
    if n < 4:
        a = block[:, 0].astype(_U)
        b = block[:, n >> 1].astype(_U)
        c = block[:, n - 1].astype(_U)
        y = a + (b << _U(8))
        z = _U(n) + (c << _U(2))
        return _vsmix((y * k2) ^ (z * k0)) * k2
    if n < 8:
        a = _fetch32(block, 0)
        return _vh16(_U(n) + (a << _U(3)), _fetch32(block, n - 4), mul)
    if n <= 16:
        a = _fetch64(block, 0) + k2
        b = _fetch64(block, n - 8)
        c = _vrot(b, 37) * mul + a
        d = (_vrot(a, 25) + b) * mul
        return _vh16(c, d, mul)
    if n <= 32:
        a = _fetch64(block, 0) * k1
        b = _fetch64(block, 8)
        c = _fetch64(block, n - 8) * mul
        d = _fetch64(block, n - 16) * k2
        return _vh16(_vrot(a + b, 43) + _vrot(c, 30) + d, a + _vrot(b + k2, 18) + c, mul)
    if n <= 64:
        a = _fetch64(block, 0) * k2
        b = _fetch64(block, 8)
        c = _fetch64(block, n - 8) * mul
        d = _fetch64(block, n - 16) * k2
        y = _vrot(a + b, 43) + _vrot(c, 30) + d
        z = _vh16(y, a + _vrot(b + k2, 18) + c, mul)
        e = _fetch64(block, 16) * mul
        f = _fetch64(block, 24)
        g = (y + _fetch64(block, n - 32)) * mul
        h = (z + _fetch64(block, n - 24)) * mul
        return _vh16(_vrot(e + f, 43) + _vrot(g, 30) + h, e + _vrot(f + a, 18) + g, mul)
    return _hash_long_block(block)


def _hash_long_block(block: np.ndarray) -> np.ndarray:
    m, n = block.shape
    k0, k1, k2 = _U(K0), _U(K1), _U(K2)
    zero = np.zeros(m, dtype=_U)
    x = np.full(m, _U(SEED), dtype=_U)
    y = np.full(m, _U((SEED * K1 + 113) & MASK64), dtype=_U)
    z = _vsmix(y * k2 + _U(113)) * k2
    v0, v1, w0, w1 = zero, zero, zero, zero
    x = x * k2 + _fetch64(block, 0)
    end = ((n - 1) // 64) * 64
    for i in range(0, end, 64):
        x = _vrot(x + y + v0 + _fetch64(block, i + 8), 37) * k1
        y = _vrot(y + v1 + _fetch64(block, i + 48), 42) * k1
        x = x ^ w1
        y = y + v0 + _fetch64(block, i + 40)
        z = _vrot(z + w0, 33) * k1
        v0, v1 = _vweak32(block, i, v1 * k1, x + w0)
        w0, w1 = _vweak32(block, i + 32, z + w1, y + _fetch64(block, i + 16))
        z, x = x, z
    mul = k1 + ((z & _U(0xFF)) << _U(1))
    i = n - 64
    w0 = w0 + _U((n - 1) & 63)
    v0 = v0 + w0
    w0 = w0 + v0
    x = _vrot(x + y + v0 + _fetch64(block, i + 8), 37) * mul
    y = _vrot(y + v1 + _fetch64(block, i + 48), 42) * mul
    x = x ^ (w1 * _U(9))
    y = y + v0 * _U(9) + _fetch64(block, i + 40)
    z = _vrot(z + w0, 33) * mul
    v0, v1 = _vweak32(block, i, v1 * mul, x + w0)
    w0, w1 = _vweak32(block, i + 32, z + w1, y + _fetch64(block, i + 16))
    z, x = x, z
    return _vh16(_vh16(v0, w0, mul) + _vsmix(y) * k0 + z, _vh16(v1, w1, mul) + x, mul)


def fingerprint64_arrow(arr: pa.Array) -> pa.Array:
    """Fingerprint64 of every string in an Arrow string array; NULL stays NULL."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if pa.types.is_string(arr.type) or pa.types.is_large_string(arr.type):
        pass
    else:
        arr = arr.cast(pa.large_string())
    size = len(arr)
    out = np.zeros(size, dtype=_U)
    if size == 0:
        return pa.array(out.view(np.int64), type=pa.int64())
    off_type = np.int64 if pa.types.is_large_string(arr.type) else np.int32
    bufs = arr.buffers()
    offsets = np.frombuffer(bufs[1], dtype=off_type)[arr.offset:arr.offset + size + 1].astype(np.int64)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    starts = offsets[:-1]
    lengths = offsets[1:] - starts
    with np.errstate(over="ignore"):
        for n in np.unique(lengths):
            rows = np.nonzero(lengths == n)[0]
            n = int(n)
            if n == 0:
                block = np.zeros((len(rows), 0), dtype=np.uint8)
            else:
                block = data[starts[rows][:, None] + np.arange(n)[None, :]]
            out[rows] = _hash_block(block)
    return pa.array(out.view(np.int64), type=pa.int64(), mask=arr.is_null().to_numpy(zero_copy_only=False))


# --------------------------------------------------------------------------
# Spark column functions.
# --------------------------------------------------------------------------

def _fingerprint_udf():
    from pyspark.sql.functions import arrow_udf

    @arrow_udf("bigint")
    def fingerprint64_udf(values: pa.Array) -> pa.Array:
        return fingerprint64_arrow(values)

    return fingerprint64_udf


_UDF = None


def fingerprint64(text_col):
    """Signed FarmHash Fingerprint64 of a string column's UTF-8 bytes (bigint column)."""
    global _UDF
    from shopflow.deploy import ship_to_workers

    ship_to_workers()
    if _UDF is None:
        _UDF = _fingerprint_udf()
    return _UDF(text_col)


def hash_bucket(key, salt: str, n: int):
    """|Fingerprint64(decimal text of key + salt)| mod n, as bigint.

    Taking the remainder before the absolute value gives the same number as
    |F| mod n and cannot overflow on the smallest 64-bit value.
    """
    from pyspark.sql import functions as F

    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(k.cast("string"), F.lit(salt))
    return F.abs(fingerprint64(text) % F.lit(n)).cast("long")
