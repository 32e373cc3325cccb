"""Listed pay text -> monthly pay."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobscope.functions.text import unicode_trim

FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"
MONTHLY = "月薪"       # monthly pay
NEGOTIABLE = "待遇面議"  # pay negotiable
RANGE_WORD = "至"       # "to", an alternative range separator
DROPPED_TOKENS = [",", "元", "以上"]  # thousands separator, "dollars", "or more"


def monthly_salary(text: Column) -> Column:
    """Monthly pay as BIGINT.

    Full-width digits become ASCII, ``至`` becomes ``~`` and ``,``, ``元``,
    ``以上`` are removed. Monthly text gives its single figure or the truncated
    midpoint of a two-part range; ``待遇面議`` gives 0. Hourly, annual, daily
    and any other text, malformed figures and NULL give NULL.
    """
    t = F.translate(text, FULLWIDTH_DIGITS, ASCII_DIGITS)
    t = F.replace(t, F.lit(RANGE_WORD), F.lit("~"))
    for token in DROPPED_TOKENS:
        t = F.replace(t, F.lit(token), F.lit(""))
    parts = F.transform(F.split(F.replace(t, F.lit(MONTHLY), F.lit("")), "~"), unicode_trim)
    # One pass over the parts: how many, their sum, and whether all are digit runs.
    start = F.struct(F.lit(0).alias("n"), F.lit(0).cast("bigint").alias("total"), F.lit(True).alias("ok"))

    def step(acc, part):
        value = part.try_cast("bigint")
        return F.struct((acc["n"] + 1).alias("n"),
                        F.try_add(acc["total"], F.coalesce(value, F.lit(0).cast("bigint"))).alias("total"),
                        (acc["ok"] & part.rlike("^[0-9]+$") & value.isNotNull()).alias("ok"))

    def finish(acc):
        return (F.when(~acc["ok"], F.lit(None))
                 .when(acc["n"] == 1, acc["total"])
                 .when(acc["n"] == 2, F.call_function("div", acc["total"], F.lit(2))))

    monthly = F.aggregate(parts, start, step, finish)
    return (F.when(t.contains(MONTHLY), monthly)
            .when(t.contains(NEGOTIABLE), F.lit(0))
            .otherwise(F.lit(None))).cast("bigint")
