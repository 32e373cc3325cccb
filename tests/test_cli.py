"""The command line writes the same rows as the job it names."""

from jobscope.cli import JOBS, main
from jobscope.plans import reports


def test_run_writes_job_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "top_skills")
    assert main(["run", "top_skills", "--tables", sf0001, "--out", out]) == 0
    written = spark.read.parquet(out)
    expected = reports.top_skills(spark, sf0001)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0


def test_ingest_command_is_rerun_safe(spark, sf0001, tmp_path):
    out = str(tmp_path / "store")
    for _ in range(2):
        assert main(["ingest", "--tables", sf0001, "--out", out]) == 0
    catalog = spark.read.parquet(f"{out}/catalog")
    assert catalog.count() == catalog.select("keyword", "search_time").distinct().count()


def test_every_listed_job_is_callable():
    assert all(callable(fn) for fn in JOBS.values())


def test_ingest_from_downloader_output_equals_table_ingest(spark, sf0001, tmp_path):
    from jobscope.sources.responses import write_responses
    from jobscope.sources.tables import read_table
    responses = str(tmp_path / "responses")
    write_responses(read_table(spark, sf0001, "page_fetches"), read_table(spark, sf0001, "detail_fetches"), responses)
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    assert main(["ingest", "--tables", sf0001, "--out", a]) == 0
    assert main(["ingest", "--tables", sf0001, "--out", b, "--responses", responses]) == 0
    left, right = spark.read.parquet(f"{a}/postings"), spark.read.parquet(f"{b}/postings")
    assert left.count() > 0
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0
