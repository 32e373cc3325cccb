"""Detail parsing agrees with the same rules written with Python's json module."""

import json
import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from jobscope.operators import ingest as operators
from tests.conftest import data_root

PATHS = {
    "description": ("data", "jobDetail", "jobDescription"),
    "categories": ("data", "jobDetail", "jobCategory"),
    "majors": ("data", "condition", "major"),
    "skills": ("data", "condition", "specialty"),
    "other_conditions": ("data", "condition", "other"),
}
MISSING = object()


def _get(obj, path):
    for key in path:
        if not isinstance(obj, dict) or key not in obj:
            return MISSING
        obj = obj[key]
    return obj


def _text(field, value):
    if value is None:
        return None
    if field in ("categories", "skills"):
        return ",".join(item["description"] for item in value if item.get("description") is not None)
    if field == "majors":
        return ",".join(value)
    return value


def expected_details(folder):
    table = pq.read_table(os.path.join(data_root(), folder, "detail_fetches.parquet")).to_pylist()
    picked = {}
    for r in table:
        key = (r["keyword"], r["search_time"], r["job_id"])
        if r["ok"] and r["attempt"] <= 5:
            cand = (r["attempt"], r["fetched_at"], r["body"])
            if key not in picked or cand < picked[key]:
                picked[key] = cand
    out = {}
    for key, (_, _, body) in picked.items():
        if body is None:
            continue
        try:
            obj = json.loads(body)
        except ValueError:
            out[key] = (False, "", "", "", "", "", True)
            continue
        withdrawn = isinstance(obj, dict) and bool(obj.get("error"))
        if withdrawn:
            out[key] = (True, "", "", "", "", "", False)
            continue
        values, missing = [], False
        for field, path in PATHS.items():
            value = _get(obj, path)
            if value is MISSING:
                missing = True
                values.append("")
            else:
                values.append(_text(field, value))
        out[key] = (False, *values, missing)
    return out


# Bodies made up here, each repeating a key somewhere; the last value counts.
CONDITION = '"condition":{"major":["m1","m2"],"specialty":[{"description":"s"}],"other":null}'
JOB = '"jobDetail":{"jobDescription":"text","jobCategory":[{"description":"a"},{"description":"b"}]}'
REPEATING = [
    '{"x":1,"x":2,"data":{%s,%s}}' % (JOB, CONDITION),
    '{"data":1,"data":{%s,%s}}' % (JOB, CONDITION),
    '{"error":"0","error":0,"data":{%s,%s}}' % (JOB, CONDITION),
    '{"error":0,"error":"0","data":{%s,%s}}' % (JOB, CONDITION),
    '{"error":{"code":1,"code":2},"data":{%s,%s}}' % (JOB, CONDITION),
    '{"error":{},"error":null,"data":{%s}}' % CONDITION,
    '{"data":{"jobDetail":{"jobDescription":"old","jobDescription":null,"jobCategory":[]},%s}}' % CONDITION,
    '{"data":{"jobDetail":{"jobDescription":"t","jobCategory":[{"description":"a","description":"b"},{"no":1}]},%s}}' % CONDITION,
    '{"data":1,"data":{%s,%s}' % (JOB, CONDITION),
]


@pytest.mark.parametrize("allowed", ["false", "true"])
def test_repeated_keys_are_read_in_any_session(spark, allowed):
    setting = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    rows = [("k", datetime(2024, 1, 1), str(i), body) for i, body in enumerate(REPEATING)]
    picked = spark.createDataFrame(rows, "keyword string, search_time timestamp_ntz, job_id string, body string")
    try:
        spark.conf.set(setting, allowed)
        found = {int(r.job_id): (r.withdrawn, *(r[field] for field in PATHS), r.parse_error is not None)
                 for r in operators.parse_details(picked).collect()}
    finally:
        spark.conf.set(setting, before)
    text = (False, "text", "a,b", "m1,m2", "s", None, False)
    withdrawn = (True, "", "", "", "", "", False)
    assert found == {0: text, 1: text, 2: text, 3: withdrawn, 4: withdrawn,
                     5: (False, "", "", "m1,m2", "s", None, True),
                     6: (False, None, "", "m1,m2", "s", None, False),
                     7: (False, "t", "b", "m1,m2", "s", None, True),
                     8: (False, "", "", "", "", "", True)}
