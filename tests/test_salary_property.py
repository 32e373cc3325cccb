"""Monthly pay: the Spark expression agrees with a plain-Python statement of the rule."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobscope.functions import monthly_salary


def expected(text):
    if text is None:
        return None
    t = text.translate(str.maketrans("０１２３４５６７８９", "0123456789")).replace("至", "~")
    for token in (",", "元", "以上"):
        t = t.replace(token, "")
    if "月薪" in t:
        parts = [p.strip() for p in t.replace("月薪", "").split("~")]
        if not all(re.fullmatch(r"[0-9]+", p) for p in parts):
            return None
        values = [int(p) for p in parts]
        if any(v >= 2 ** 63 for v in values):
            return None
        if len(values) == 1:
            return values[0]
        if len(values) == 2:
            return (values[0] + values[1]) // 2
        return None
    if "待遇面議" in t:
        return 0
    return None


piece = st.sampled_from(["月薪", "時薪", "年薪", "日薪", "待遇面議", "元", "以上", "~", "至", ",", " ", "　",
                         "3", "45", "000", "００１", "9", "x", ",001", "面議"])
pay_text = st.one_of(st.none(), st.lists(piece, max_size=8).map("".join))


@settings(max_examples=1, deadline=None)
@given(st.lists(pay_text, min_size=400, max_size=400))
def test_matches_python_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, salary_text string")
    got = {r.i: r.salary for r in df.select("i", monthly_salary(F.col("salary_text")).alias("salary")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == expected(t), t
