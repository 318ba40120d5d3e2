"""Harmonising expressions against plain Python on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillwise.functions import harmonize as H
from tillwise.operators.entities import ORDER_DATE_FORMATS

AMOUNT_CHARS = "0123456789.-$,% ab"


def python_amount(text):
    kept = re.sub(r"[^0-9.\-]", "", text)
    try:
        return float(kept)
    except ValueError:
        return None


def python_fraction(text):
    try:
        return float(text.replace("%", "")) / 100.0 if "%" in text else float(text)
    except ValueError:
        return None


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet=AMOUNT_CHARS, max_size=9), min_size=1, max_size=40))
def test_amounts_and_fractions(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", H.to_amount(F.col("s")).alias("a"), H.to_fraction(F.col("s")).alias("f")).collect()
    for r in rows:
        assert r.a == python_amount(r.s)
        if r.s.strip() == r.s and not any(c in r.s for c in "$, ab"):
            assert r.f == python_fraction(r.s)


PY_FORMATS = {
    "MM/dd/yyyy HH:mm": "%m/%d/%Y %H:%M",
    "yyyy-MM-dd HH:mm": "%Y-%m-%d %H:%M",
    "MM/dd/yyyy": "%m/%d/%Y",
    "yyyy-MM-dd": "%Y-%m-%d",
    "yyyy-MM-dd'T'HH:mm:ss": "%Y-%m-%dT%H:%M:%S",
}


def python_parse(text):
    for spark_fmt in ORDER_DATE_FORMATS:
        py = PY_FORMATS[spark_fmt]
        width = re.sub(r"%[mdHMS]", "00", py).replace("%Y", "0000")
        if len(text) != len(width) or not re.fullmatch(re.sub(r"\d", r"\\d", re.escape(width)), text):
            continue
        try:
            return dt.datetime.strptime(text, py)
        except ValueError:
            continue
    return None


date_parts = st.tuples(
    st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61), st.integers(0, 61)
)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(date_parts, st.sampled_from(list(PY_FORMATS)), st.booleans()), min_size=1, max_size=40))
def test_order_dates_match_strptime(spark, cases):
    texts = []
    for (y, mo, d, h, mi, s), fmt, short in cases:
        text = (
            fmt.replace("yyyy", f"{y:04d}").replace("MM", f"{mo:02d}").replace("dd", f"{d:02d}")
            .replace("HH", f"{h:02d}").replace("mm", f"{mi:02d}").replace("ss", f"{s:02d}").replace("'T'", "T")
        )
        texts.append(text.lstrip("0") if short else text)
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", H.to_timestamp_any(F.col("s"), ORDER_DATE_FORMATS).alias("t")).collect()
    for r in rows:
        assert r.t == python_parse(r.s), r.s
