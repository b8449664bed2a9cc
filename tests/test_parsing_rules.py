"""The parsing rules agree with a plain-Python statement of them on generated text.

The strings are random mixes of the characters real values use (digits, dots,
commas, letters, spaces, symbols); they are made up for the test.
"""

import random
import re

from pyspark.sql import functions as F

from kitchenledger.functions.cleaning import id_list, parse_measure

ALPHABET = "0123456789.,  kmKMinutesNA/?~-h"


def python_measure(text):
    if text is None or text in ("", "null"):
        return None
    stripped = re.sub(r"^([^a-z]*)[a-z]+", r"\1", text, count=1).strip(" ")
    if re.fullmatch(r"[0-9]+\.?[0-9]*|\.[0-9]+", stripped):
        return float(stripped)
    return None


def python_ids(text):
    if text is None or text in ("", "null"):
        return []
    out = []
    for token in text.split(","):
        token = token.strip(" ")
        if re.fullmatch(r"[+-]?[0-9]+", token):
            value = int(token)
            if -(2**63) <= value < 2**63:
                out.append(value)
    return out


def _samples(rng, alphabet, n):
    values = [None, "", "null", "NULL", " ", "12.5km", "7 km", "25mins", "1h 5m", "twenty", "12,5km", ".5", "5."]
    for _ in range(n):
        values.append("".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))))
    return values


def test_measure_rule_matches_python(spark):
    values = _samples(random.Random(7), ALPHABET, 3000)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = {r.i: r.m for r in df.select("i", parse_measure("s").alias("m")).collect()}
    for i, v in enumerate(values):
        assert got[i] == python_measure(v), (v, got[i])


def test_id_list_rule_matches_python(spark):
    values = _samples(random.Random(11), "0123456789,  ,x-", 3000)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = {r.i: r.ids for r in df.select("i", id_list("s").alias("ids")).collect()}
    for i, v in enumerate(values):
        assert got[i] == python_ids(v), (v, got[i])


def test_measure_rule_keeps_every_row(spark):
    values = _samples(random.Random(3), ALPHABET, 500)
    df = spark.createDataFrame([(v,) for v in values], "s string")
    assert df.select(parse_measure("s")).count() == len(values)
    assert df.where(F.col("s").isNull()).count() == 1
