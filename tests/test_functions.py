"""Column expressions: address, key, field and number vectors, including malformed input."""

import pytest
from pyspark.sql import functions as F

from netledger.functions import (KeyField, decode_range_keys, dotted_to_long, encode_range_key, key_span,
                                 leading_number, long_to_dotted, numeric_order, numeric_prefix, parse_client_address,
                                 request_time, response_bytes, shard_of, status_code, strict_long)
from netledger.functions.rangekeys import check_separators


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_address_values(spark):
    vectors = {"0.0.0.0": 0, "2.13.234.1": 34466305, "10.11.12.13": 168496141,
               "234.42.13.0": 3928624384, "255.255.255.255": 4294967295}
    assert one_col(spark, list(vectors), dotted_to_long) == list(vectors.values())
    assert one_col(spark, list(vectors.values()), long_to_dotted, "long") == list(vectors)


def test_bad_dotted_quads(spark):
    bad = ["1.2.3.256", "1.2.3", "1.2.3.4.5", "1.2.3.4\n", "-", "", "1.2.3.1234", "a.b.c.d", "١.2.3.4"]
    assert one_col(spark, bad, dotted_to_long) == [None] * len(bad)
    assert one_col(spark, ["001.002.003.004"], dotted_to_long) == [16909060]


def test_client_address_rules(spark):
    lines = ["1.2.3.4 - - x", "1.2.3.256 x", "a.example x", "1.2.3.4", " 1.2.3.4 x", "",
             "c0a80001 - y", "C0A8001 z", "c0a8zz01 q", "255.255.255.255\tx y", "host-name.example.invalid x"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [(r.ip, r.payload, r.reject_reason) for r in parse_client_address(df).collect()]
    assert got == [
        (16909060, "- - x", None),
        (None, None, "bad address"),
        (None, None, "bad address"),
        (None, None, "no address"),
        (None, None, "no address"),
        (None, None, "no address"),
        (3232235521, "- y", None),
        (202014721, "z", None),
        (None, None, "bad address"),
        (None, None, "no address"),
        (None, None, "no address"),
    ]


def test_range_key_decoding(spark):
    keys = ["00000000:ffffffff", "7f000001:c0a80001", "7f000001;", "c0a80001", "7f000001:",
            "C0A80001:7F000001", "10.0.0.0:10.0.0.255", "10.0.0.0:0a0000ff", " 0a000000:0a0000ff",
            "0a000000:0a0000ff:0a000000:0a0000ff", "10.0.0.0:10.0.0.256", "", "0a00000:0a0000ff"]
    df = spark.createDataFrame([(k,) for k in keys], "range_key string")
    got = [(r.kind, r.range_begin, r.range_end, r.swapped, r.reject_reason)
           for r in decode_range_keys(df).collect()]
    assert got == [
        ("range", 0, 4294967295, False, None),
        ("range", 2130706433, 3232235521, False, None),
        ("point", None, None, None, "point key"),
        ("invalid", None, None, None, "invalid key"),
        ("invalid", None, None, None, "invalid key"),
        ("range", 2130706433, 3232235521, True, None),
        ("range", 167772160, 167772415, False, None),
        ("invalid", None, None, None, "invalid key"),
        ("invalid", None, None, None, "invalid key"),
        ("fragment", None, None, None, "fragment key"),
        ("invalid", None, None, None, "invalid key"),
        ("invalid", None, None, None, "invalid key"),
        ("invalid", None, None, None, "invalid key"),
    ]


def test_encoded_keys_sort_numerically(spark):
    pairs = [(0, 10), (0, 9), (255, 256), (4294967295, 4294967295), (16, 4096)]
    df = spark.createDataFrame(pairs, "b long, e long").select("b", "e", encode_range_key("b", "e").alias("k"))
    rows = df.collect()
    assert sorted(rows, key=lambda r: r.k) == sorted(rows, key=lambda r: (r.b, r.e))
    assert all(len(r.k) == 17 for r in rows)
    back = decode_range_keys(df.withColumnRenamed("k", "range_key")).collect()
    assert all((r.range_begin, r.range_end) == (r.b, r.e) for r in back)
    # A range key sorts before the point key of its first address.
    assert "00000010:00001000" < "00000010;"


@pytest.mark.parametrize("pair", [(";", ":"), ("a", "z"), (" ", "a")])
def test_refused_separators(pair):
    with pytest.raises(ValueError):
        check_separators(*pair)


def test_accepted_separators():
    check_separators("^", "_")
    check_separators(":", ";")


@pytest.mark.parametrize("shards,address,expected", [
    (4, 0, 0), (4, 0x40000000, 0), (4, 0x40000001, 1), (4, 0x80000000, 1), (4, 0x80000001, 2),
    (4, 0xC0000000, 2), (4, 0xC0000001, 3), (4, 0xFFFFFFFF, 3), (3, 0xFFFFFFFF, 2), (10, 0xFFFFFFFF, 9),
    (10, 429496729, 0), (10, 429496730, 1), (1, 0xFFFFFFFF, 0),
])
def test_shard_vectors(spark, shards, address, expected):
    df = spark.createDataFrame([(address,)], "a long")
    assert df.select(shard_of("a", shards)).first()[0] == expected


def test_strict_long(spark):
    texts = ["12", "-3", " 12", "1.5", "9223372036854775808", "+5", "-0", "0012", "", "１２", "0x1f",
             "-9223372036854775808", "1e3"]
    assert one_col(spark, texts, strict_long) == [12, -3, None, None, None, 5, 0, 12, None, None, None,
                                                  -9223372036854775808, None]


def test_key_spans(spark):
    key = "01234 6789 abc defg"
    df = spark.createDataFrame([(key,)], "k string")
    specs = {"2.2,3.4": "789 abc ", "1.2,2.3": "1234 678", "9,9": None, "1,1": "01234", "4": "defg",
             "3.2": "bc defg", "2.9,2.20": " defg"}
    got = df.select(*[key_span(F.col("k"), KeyField.of(s), " ").alias(f"s{i}")
                      for i, s in enumerate(specs)]).first()
    assert list(got) == list(specs.values())


def test_empty_fields_and_numeric_prefix(spark):
    df = spark.createDataFrame([("a  b",)], "k string")
    assert df.select(key_span(F.col("k"), KeyField.of("2,2"), " "), key_span(F.col("k"), KeyField.of("3,3"), " ")
                     ).first() == ("", "b")
    values = ["-0", "007", "abc", "12.5x", "-3.25", "", None]
    got = one_col(spark, values, numeric_prefix)
    assert [None if g is None else float(g) for g in got] == [0.0, 7.0, 0.0, 12.5, -3.25, 0.0, None]


def test_numbers_of_any_length_sort_numerically(spark):
    ordered = ["-" + "9" * 40, "-" + "1" * 30, "-12.51", "-12.5", "-0.25", "0", "0.00000000000001", "0.5", "0.51",
               "7", "12", "1" + "0" * 29, "1" + "0" * 28 + "1", "9" * 40]
    got = one_col(spark, ordered, lambda c: numeric_order(leading_number(c)))
    assert got == sorted(set(got)) and len(got) == len(ordered)
    same = one_col(spark, ["007", "7.0", "7x", "-0", "abc", "", None], lambda c: numeric_order(leading_number(c)))
    assert same[0] == same[1] == same[2] and same[3] == same[4] == same[5] and same[6] is None


def test_payload_fields(spark):
    payloads = ['- - [05/Nov/2026:04:50:21 +0000] "GET / HTTP/1.1" 200 91249 "-" "x"',
                '- - [31/Feb/2026:04:50:21 +0000] "GET / HTTP/1.1" 304 - "-" "x"',
                '- - [05/Nov/2026:04:50:21 +0100] "GET / HTTP/1.1" 404 12 "-" "x"',
                'garbage']
    df = spark.createDataFrame([(p,) for p in payloads], "p string")
    got = df.select(request_time("p").cast("string"), status_code("p"), response_bytes("p")).collect()
    assert [tuple(r) for r in got] == [("2026-11-05 04:50:21", "200", 91249), (None, "304", None),
                                       (None, "404", 12), (None, None, None)]


def test_range_keys_with_other_separators(spark):
    keys = ["00000000^ffffffff", "7f000001^c0a80001", "7f000001_", "c0a80001", "7f000001^"]
    df = spark.createDataFrame([(k,) for k in keys], "range_key string")
    got = [r.kind for r in decode_range_keys(df, range_sep="^", point_suffix="_").collect()]
    assert got == ["range", "range", "point", "invalid", "invalid"]
    with pytest.raises(ValueError):
        decode_range_keys(df, range_sep=";", point_suffix=":")
