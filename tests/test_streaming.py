"""Streaming jobs on small landing folders: duplicates, restarts and late responses.

All rows are made up for the tests.
"""

import datetime as dt
import random

from jobscope.operators import logs
from jobscope.operators.cleaning import clean_postings
from jobscope.operators.ingest import assemble_postings
from jobscope.schemas import CLEAN_POSTING_COLUMNS, DETAIL_FETCHES, LOG_LINES, PAGE_FETCHES, POSTING_COLUMNS, SEARCHES
from jobscope.streaming.ingest import (SnapshotIngest, read_streamed_catalog, read_streamed_postings,
                                       stream_ingest_snapshots)
from jobscope.streaming.logs import follow_crawl_progress, follow_run_logs, read_crawl_progress
from jobscope.streaming.stalls import StallWatcher, follow_stalled_crawls, read_stalled_crawls
from tests.test_ingest import CARD, DETAIL_OK

T0 = dt.datetime(2024, 1, 1, 9, 0, 0)


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


LOG_A = [("c_1.txt", 1, "[2024-01-01 09:00:01 INFO    ] page 1: 1 / 2"),
         ("c_1.txt", 2, '[2024-01-01 09:00:02 INFO    ] 10.0.0.1 - - "POST /x HTTP/1.1" 200'),
         ("c_1.txt", 3, "[2024-01-01 09:00:03 INFO    ] page 1: 2 / 2")]
LOG_B = [("c_1.txt", 3, "[2024-01-01 09:00:03 INFO    ] page 1: 2 / 2"),
         ("c_1.txt", 4, "[2024-01-01 09:00:04 INFO    ] finished"),
         ("d_2.txt", 1, "Traceback (most recent call last):")]


def test_follow_run_logs_survives_restart_and_duplicates(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(spark, LOG_A, LOG_LINES, landing)
    follow_run_logs(spark, landing, out, ckpt).awaitTermination()
    _land(spark, LOG_B, LOG_LINES, landing)
    follow_run_logs(spark, landing, out, ckpt).awaitTermination()
    streamed = spark.read.parquet(out)
    batch = logs.parse_log_lines(spark.createDataFrame(LOG_A + LOG_B, LOG_LINES))
    assert streamed.count() == 4
    assert _same(streamed.select(*batch.columns), batch)


def test_follow_crawl_progress_equals_batch(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(spark, LOG_A, LOG_LINES, landing)
    follow_crawl_progress(spark, landing, out, ckpt).awaitTermination()
    _land(spark, LOG_B, LOG_LINES, landing)
    follow_crawl_progress(spark, landing, out, ckpt).awaitTermination()
    batch = logs.crawl_progress(logs.parse_log_lines(spark.createDataFrame(LOG_A + LOG_B, LOG_LINES)))
    assert _same(read_crawl_progress(spark, out).select(*batch.columns), batch)


def _page(body_card_title):
    return ("<html><body><div id=\"js-job-content\">"
            + CARD.replace("<em>資料</em>工程師", body_card_title) + "</div></body></html>")


def test_late_earlier_attempt_changes_the_result(spark, tmp_path):
    pages_dir, details_dir, root = str(tmp_path / "pages"), str(tmp_path / "details"), str(tmp_path / "out")
    searches = spark.createDataFrame([("python_1.txt", "python", T0, 3, T0)], SEARCHES)
    first_pages = [("python", T0, 1, "u1", 2, True, 200, T0 + dt.timedelta(minutes=5), _page("資料分析師")),
                   ("python", T0, 2, "u2", 1, False, None, T0 + dt.timedelta(minutes=6), None)]
    details = [("python", T0, "j1", "d1", 1, True, 200, T0 + dt.timedelta(minutes=7), DETAIL_OK)]
    late_pages = [("python", T0, 1, "u1", 1, True, 200, T0 + dt.timedelta(days=2), _page("資料工程師"))]
    _land(spark, first_pages, PAGE_FETCHES, pages_dir)
    _land(spark, details, DETAIL_FETCHES, details_dir)
    stream_ingest_snapshots(spark, pages_dir, details_dir, lambda _: searches, root).awaitTermination()
    assert [r.title for r in read_streamed_postings(spark, root).collect()] == ["資料分析師"]
    _land(spark, late_pages, PAGE_FETCHES, pages_dir)
    _land(spark, details, DETAIL_FETCHES, details_dir)
    stream_ingest_snapshots(spark, pages_dir, details_dir, lambda _: searches, root).awaitTermination()
    streamed = read_streamed_postings(spark, root)
    all_pages = spark.createDataFrame(first_pages + late_pages, PAGE_FETCHES)
    all_details = spark.createDataFrame(details + details, DETAIL_FETCHES)
    batch = clean_postings(assemble_postings(all_pages, all_details).select(*POSTING_COLUMNS))
    assert [r.title for r in streamed.collect()] == ["資料工程師"]
    assert _same(streamed, batch.select(*CLEAN_POSTING_COLUMNS))
    catalog = read_streamed_catalog(spark, root).collect()
    assert [(r.keyword, r.n_postings) for r in catalog] == [("python", 1)]


def test_snapshot_can_drop_to_zero_rows(spark, tmp_path):
    pages_dir, details_dir, root = str(tmp_path / "pages"), str(tmp_path / "details"), str(tmp_path / "out")
    searches = spark.createDataFrame([("python_1.txt", "python", T0, 3, T0)], SEARCHES)
    details = [("python", T0, "j1", "d1", 1, True, 200, T0 + dt.timedelta(minutes=7), DETAIL_OK)]
    _land(spark, [("python", T0, 1, "u1", 2, True, 200, T0 + dt.timedelta(minutes=5), _page("資料分析師"))],
          PAGE_FETCHES, pages_dir)
    _land(spark, details, DETAIL_FETCHES, details_dir)
    stream_ingest_snapshots(spark, pages_dir, details_dir, lambda _: searches, root).awaitTermination()
    assert read_streamed_postings(spark, root).count() == 1
    # A late first attempt shows the end of results: the crawl now has no postings at all.
    end_page = "<html><body><div class=\"b-tit\">搜尋條件無符合工作機會</div></body></html>"
    _land(spark, [("python", T0, 1, "u1", 1, True, 200, T0 + dt.timedelta(days=1), end_page)], PAGE_FETCHES, pages_dir)
    stream_ingest_snapshots(spark, pages_dir, details_dir, lambda _: searches, root).awaitTermination()
    assert read_streamed_postings(spark, root).count() == 0
    assert [(r.keyword, r.n_postings) for r in read_streamed_catalog(spark, root).collect()] == [("python", 0)]


def test_search_added_while_streaming_and_replayed_batch(spark, tmp_path):
    searches, root = str(tmp_path / "searches"), str(tmp_path / "out")
    sink = SnapshotIngest(lambda session: session.read.parquet(searches), root)

    def responses(keyword):
        rows = [("page", keyword, T0, 1, None, "u1", 1, True, 200, T0, _page("資料工程師")),
                ("detail", keyword, T0, None, "j1", "d1", 1, True, 200, T0, DETAIL_OK)]
        return spark.createDataFrame(rows, "kind string, keyword string, search_time timestamp_ntz, page int, job_id string, "
                                     "url string, attempt int, ok boolean, status int, fetched_at timestamp_ntz, body string")

    _land(spark, [("a_1.txt", "a", T0, 3, T0)], SEARCHES, searches)
    sink(responses("a"), 0)
    before = {path: path.stat().st_mtime_ns for path in (tmp_path / "out").rglob("part-*.parquet")}
    _land(spark, [("b_1.txt", "b", T0, 3, T0)], SEARCHES, searches)
    sink(responses("b"), 1)
    sink(responses("b"), 1)
    assert sorted(r.keyword for r in read_streamed_postings(spark, root).collect()) == ["a", "b"]
    assert sorted((r.keyword, r.n_postings) for r in read_streamed_catalog(spark, root).collect()) == [("a", 1), ("b", 1)]
    assert all(path.stat().st_mtime_ns == written for path, written in before.items())


def test_replayed_log_batch_appends_nothing(spark, tmp_path):
    from jobscope.streaming.logs import LineAppender
    out = str(tmp_path / "out")
    batch = spark.createDataFrame(LOG_A + LOG_B + [("bad name", 1, "x")], LOG_LINES)
    sink = LineAppender(out)
    sink(batch, 0)
    sink(batch, 0)
    stored = spark.read.parquet(out)
    assert stored.count() == 5
    assert stored.select("file_name", "line_no").distinct().count() == 5


def test_stream_from_downloader_output(spark, tmp_path):
    from jobscope.sources.responses import write_responses
    from jobscope.streaming.ingest import downloader_stream
    searches = spark.createDataFrame([("python_1.txt", "python", T0, 3, T0)], SEARCHES)
    pages = spark.createDataFrame([("python", T0, 1, "u1", 1, True, 200, T0, _page("資料工程師"))], PAGE_FETCHES)
    details = spark.createDataFrame([("python", T0, "j1", "d1", 1, True, 200, T0, DETAIL_OK)], DETAIL_FETCHES)
    landing, root = str(tmp_path / "downloads"), str(tmp_path / "out")
    write_responses(pages, details, f"{landing}/batch-1")
    stream = downloader_stream(spark, f"{landing}/*")
    stream_ingest_snapshots(spark, None, None, lambda _: searches, root, responses=stream).awaitTermination()
    batch = clean_postings(assemble_postings(pages, details).select(*POSTING_COLUMNS))
    assert _same(read_streamed_postings(spark, root), batch.select(*CLEAN_POSTING_COLUMNS))


def _line(file, number, minute, message="page 1: 1 / 2"):
    time = (T0 + dt.timedelta(minutes=minute)).strftime("%Y-%m-%d %H:%M:%S")
    return file, number, f"[{time} INFO    ] {message}"


def _at(minute):
    return T0 + dt.timedelta(minutes=minute)


def test_stalled_crawls_alert_once_and_follow_late_lines(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")

    def after(lines):
        _land(spark, lines, LOG_LINES, landing)
        follow_stalled_crawls(spark, landing, out, ckpt).awaitTermination()
        return sorted((r.file_name, r.silent_since, r.resumed_at, r.last_message)
                      for r in read_stalled_crawls(spark, out).collect())

    assert after([_line("a_1704099600.txt", 1, 0), _line("a_1704099600.txt", 2, 0, "same second"),
                  _line("b_1704099600.txt", 1, 9)]) == []
    # Only b writes on: a has been silent for 11 minutes by now.
    alert = ("a_1704099600.txt", _at(0), None, "same second")
    assert after([_line("b_1704099600.txt", 2, 11, "finished")]) == [alert]
    written = spark.read.parquet(f"{out}/changes").count()
    # Repeated lines, and a finished log that stays silent, change nothing and repeat no alert.
    assert after([_line("b_1704099600.txt", 2, 11, "finished"), _line("a_1704099600.txt", 1, 0)]) == [alert]
    assert spark.read.parquet(f"{out}/changes").count() == written == 1
    # The log resumes; then late lines split the silence so that nothing of it is left.
    assert after([_line("a_1704099600.txt", 4, 15)]) == [("a_1704099600.txt", _at(0), _at(15), "same second")]
    assert after([_line("a_1704099600.txt", 3, 8)]) == []


def test_stalled_crawls_repeat_no_alert_when_a_batch_runs_again(spark, tmp_path):
    lines = [_line("a_1704099600.txt", 1, 0), _line("b_1704099600.txt", 1, 30)]
    watch = StallWatcher(str(tmp_path), 600)
    for batch_id in (0, 0, 1, 1):
        watch(spark.createDataFrame(lines, LOG_LINES), batch_id)
    assert spark.read.parquet(f"{tmp_path}/changes").count() == 1


def test_stalled_crawls_equal_silences_of_the_whole_log(spark, tmp_path):
    rnd = random.Random(8)
    lines = []
    for crawl in range(12):
        minute = rnd.randint(0, 30)
        for number in range(1, rnd.randint(2, 9)):
            lines.append(_line(f"k_{1704099600 + crawl}.txt", number, minute, rnd.choice(["page 1: 1 / 9"] * 8 + ["finished"])))
            minute += rnd.choice([-1, 0, 1, 4, 9, 10, 11, 25])
    arriving = lines + lines[::5]
    rnd.shuffle(arriving)
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    for start in range(0, len(arriving), 20):
        _land(spark, arriving[start:start + 20], LOG_LINES, landing)
        follow_stalled_crawls(spark, landing, out, str(tmp_path / "ckpt")).awaitTermination()

    times = {}
    for file, number, value in lines:
        time = dt.datetime.strptime(value[1:20], "%Y-%m-%d %H:%M:%S")
        times.setdefault(file, {}).setdefault(time, []).append((number, value.split("] ")[1]))
    now = max(max(found) for found in times.values())
    expected = []
    for file, found in times.items():
        order = sorted(found)
        finished = min((t for t in order if any(m == "finished" for _, m in found[t])), default=dt.datetime.max)
        for time, following in zip(order, [*order[1:], None]):
            if time < finished and ((following or now) - time).total_seconds() > 600:
                expected.append((file, time, following, max(found[time])[1]))
    key = lambda row: row[:2]
    assert expected and sorted(map(tuple, read_stalled_crawls(spark, out).collect()), key=key) == sorted(expected, key=key)
