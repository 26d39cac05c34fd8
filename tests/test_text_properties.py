"""Text normalisation against a plain-Python statement of the rule, on random Unicode input."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens.functions import text

_URL = re.compile(r"https?://\S+|www\.\S+")
_NON_ALNUM = re.compile(r"[^a-z0-9]+")
_STOP = set(text.STOP_WORDS)


def python_model_text(title: str | None, body: str | None) -> str:
    joined = f"{title or ''} {body or ''}".lower()
    cleaned = _NON_ALNUM.sub(" ", _URL.sub(" ", joined)).strip()
    return " ".join(w for w in cleaned.split(" ") if w and w not in _STOP)


pieces = st.sampled_from(["http://", "https://", "www.", "HTTP://x.y", " ", " ", " ", "\x1c", "\t",
                          "\n", "Not", "never", "the", "Café", "ok!", "--", "İ", "K", "ß", "日本", "😀"])
texts = st.one_of(st.none(), st.lists(st.one_of(pieces, st.text(max_size=6)), max_size=12).map("".join))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(texts, texts), min_size=1, max_size=40))
def test_model_text_matches_rule(spark, pairs):
    df = spark.createDataFrame(pairs, "title string, body string")
    got = [r.m for r in df.select(text.model_text("title", "body").alias("m")).collect()]
    want = [python_model_text(t, b) for t, b in pairs]
    assert got == want
    for value in got:
        assert re.fullmatch(r"([a-z0-9]+( [a-z0-9]+)*)?", value)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=st.characters(max_codepoint=127), max_size=30), min_size=1, max_size=30))
def test_case_does_not_matter(spark, bodies):
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    lower = df.select(text.model_text(F.lit(""), F.lower("b")).alias("m")).collect()
    upper = df.select(text.model_text(F.lit(""), F.upper("b")).alias("m")).collect()
    assert lower == upper
