import random

import pyarrow as pa
from pyspark.sql import functions as F

from shopflow.functions.fingerprint import fingerprint64, fingerprint64_arrow, fingerprint64_bytes, hash_bucket

# Published Fingerprint64 values (signed) for short strings.
KNOWN = {
    "": -7286425919675154353,
    "1footrue": -1541654101129638711,
    "2applefalse": 2794438866806483259,
    "3true": -4880158226897771312,
}


def test_known_values():
    for text, value in KNOWN.items():
        assert fingerprint64_bytes(text.encode()) == value


def test_vectorised_matches_scalar_for_every_length():
    rng = random.Random(7)
    alphabet = "abcxyz0123456789-_ éß漢😀"
    values = ["".join(rng.choice(alphabet) for _ in range(n)) for n in range(0, 260)] * 3
    values += [None, ""]
    got = fingerprint64_arrow(pa.array(values)).to_pylist()
    expected = [None if v is None else fingerprint64_bytes(v.encode()) for v in values]
    assert got == expected


def test_sliced_and_large_string_arrays():
    values = [f"{i}-ticket-sample" for i in range(500)]
    arr = pa.array(values, type=pa.large_string()).slice(17, 300)
    assert fingerprint64_arrow(arr).to_pylist() == [fingerprint64_bytes(v.encode()) for v in values[17:317]]


def test_spark_column_and_bucket(spark):
    df = spark.createDataFrame([(i,) for i in [0, 1, 7, 42, 10**12, -5, None]], "k long")
    rows = df.select("k", fingerprint64(F.col("k").cast("string")).alias("h"),
                     hash_bucket("k", "-channel", 4).alias("b")).collect()
    for r in rows:
        if r.k is None:
            assert r.h is None and r.b is None
            continue
        h = fingerprint64_bytes(str(r.k).encode())
        assert r.h == h
        assert r.b == abs(fingerprint64_bytes(f"{r.k}-channel".encode())) % 4
