"""Monthly pay parsing: the documented examples plus malformed and full-width text."""

import pytest
from pyspark.sql import functions as F

from jobscope.functions import monthly_salary

CASES = [
    ("月薪40,000元", 40000),
    ("月薪50,000元以上", 50000),
    ("月薪35,000~50,001元", 42500),
    ("月薪 30,000 ~ 40,000 元", 35000),
    ("月薪35,000至50,000元以上", 42500),
    ("待遇面議", 0),
    ("月薪", None),
    ("月薪1~2~3", None),
    ("日薪1,500元", None),
    ("", None),
    (None, None),
    ("時薪180元", None),
    ("年薪900,000元以上", None),
    ("論件計酬", None),
    ("月薪３５,０００元", 35000),
    ("月薪35,000~", None),
    ("月薪abc元", None),
    ("月薪 30,000　~ 40,001 元", 35000),
    ("月薪99999999999999999999999元", None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "salary_text string")
    return {r.salary_text: r.salary for r in
            df.select("salary_text", monthly_salary(F.col("salary_text")).alias("salary")).collect()}


@pytest.mark.parametrize("text,expected", CASES)
def test_monthly_salary(parsed, text, expected):
    assert parsed[text] == expected
