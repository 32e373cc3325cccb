"""Run-log parsing on the documented example and a round trip through log files."""


from jobscope.operators import logs
from jobscope.schemas import LOG_LINES
from jobscope.sources.logs import read_log_files

LINES = [
    "[2024-01-01 09:00:01 INFO    ] page 1: 1 / 20",
    '[2024-01-01 09:00:02 INFO    ] "POST /update HTTP/1.1" 200',
    "[2024-01-01 09:00:04 WARNING ] lower-case post is kept",
    "Traceback (most recent call last):",
    "[2024-01-01 09:00:05 INFO    ] page 2: 3 / 20",
    "[2024-01-01 09:00:03 ERROR   ] download failed, pausing 120 s",
    "[2024-01-01 09:00:09 INFO    ] finished",
]


def _parsed(spark):
    rows = [("python_1704099600.txt", i + 1, v) for i, v in enumerate(LINES)]
    rows.append(rows[0])
    return logs.parse_log_lines(spark.createDataFrame(rows, LOG_LINES))


def test_parse_lines(spark):
    out = {r.line_no: r for r in _parsed(spark).collect()}
    assert sorted(out) == [1, 3, 4, 5, 6, 7]
    assert out[3].level == "WARNING" and out[3].message == "lower-case post is kept"
    assert str(out[1].ts) == "2024-01-01 09:00:01"
    assert out[4].level is None and out[4].ts is None and out[4].message == LINES[3]


def test_progress_and_failures(spark):
    parsed = _parsed(spark)
    p = logs.crawl_progress(parsed).collect()[0]
    assert (p.page, p.done, p.total, p.finished, str(p.last_ts)) == (2, 3, 20, True, "2024-01-01 09:00:09")
    f = logs.crawl_failures(parsed).collect()[0]
    assert (f.retries, f.warnings, f.errors, f.unparsed, f.finished, f.ended_early) == (1, 1, 1, 1, True, False)


def test_read_log_files_round_trip(spark, tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()
    (folder / "python_1704099600.txt").write_text("\n".join(LINES) + "\n", encoding="utf-8")
    (folder / "a_b - c_1704099700.txt").write_text("[2024-01-01 09:01:40 INFO    ] finished\n", encoding="utf-8")
    got = sorted((r.file_name, r.line_no, r.value) for r in read_log_files(spark, str(folder)).collect())
    expected = sorted([("python_1704099600.txt", i + 1, v) for i, v in enumerate(LINES)]
                      + [("a_b - c_1704099700.txt", 1, "[2024-01-01 09:01:40 INFO    ] finished")])
    assert got == expected


def test_exclude_marker_is_a_parameter(spark):
    rows = [("f.txt", 1, "[2024-01-01 09:00:01 INFO    ] GET /x"), ("f.txt", 2, "[2024-01-01 09:00:02 INFO    ] POST /y")]
    df = spark.createDataFrame(rows, LOG_LINES)
    assert [r.line_no for r in logs.parse_log_lines(df, exclude="GET").collect()] == [2]
    assert sorted(r.line_no for r in logs.parse_log_lines(df, exclude=None).collect()) == [1, 2]
