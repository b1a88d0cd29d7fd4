"""Property tests: column rules against plain Python statements of the same rule."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartwheel.functions import clean_text, parse_order_ts

# Characters drawn for random feedback texts: letters in several scripts,
# digits of several systems, combining marks, emoji, punctuation and the
# different kinds of whitespace.
ALPHABET = (list("aZ\u00e9\u00df\u00f8\u00f1\u00e7\u00c5\u597d\u8bc4\u7269\u6d41"
                 "\u30ab\u30bf\u30ca\u3072\u3089\u041f\u0440\u0438\u0645\u0631"
                 "\u0966\u0967\u0663\uff17_ ,.!?'-#\"()%\t\n\r\x0b\x0c")
            + ["\u00a0", "\u2003", "\u3000", "\u0301", "\u0308", "\U0001f44d", "\U0001f525",
               "\u2122", "\u00a9", "\u20ac", "$", "\u00bd", "\u00b2", "\u200b", "\ufeff",
               "\x1c", "\x85"])

PY_CLEAN = re.compile(r"[^\w\s,.]")
TS = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})")


def py_parse(text):
    m = TS.fullmatch(text) if text.isascii() else None
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=50, max_size=50))
def test_clean_text_matches_python_classes(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(clean_text(F.col("t"))).collect()]
    assert got == [PY_CLEAN.sub("", t) for t in texts]
    again = [r[0] for r in spark.createDataFrame([(g,) for g in got], "t string")
             .select(clean_text(F.col("t"))).collect()]
    assert again == got


digits = st.text(alphabet="0123456789", min_size=1, max_size=3)
stamps = st.builds(lambda y, mo, d, h, mi, s, sep: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}",
                   st.text(alphabet="0123456789", min_size=3, max_size=5), digits, digits,
                   digits, digits, digits, st.sampled_from([" ", "T", "  "]))


@settings(max_examples=5, deadline=None)
@given(st.lists(stamps, min_size=60, max_size=60))
def test_order_time_parse_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_order_ts(F.col("t"))).collect()]
    assert got == [py_parse(t) for t in texts]
