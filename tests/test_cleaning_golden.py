"""The hand-worked snapshot: every cleaning rule and the first reports, value by value."""

from pyspark.sql import functions as F

from jobscope.operators import cleaning, reports
from tests.fixtures import golden_df


def test_clean_postings_keeps_expected_cards(spark):
    out = cleaning.clean_postings(golden_df(spark)).select("pos", "salary").orderBy("pos").collect()
    assert [(r.pos, r.salary) for r in out] == [(1, 42500), (9, 0), (11, 30000), (12, 50000),
                                                 (13, 50000), (14, 40004)]


def test_cleaning_funnel(spark):
    row = cleaning.cleaning_funnel(golden_df(spark)).collect()[0]
    assert (row.raw, row.no_ads, row.deduplicated, row.full_time, row.domestic, row.final) == \
        (15, 14, 11, 9, 7, 6)


def test_funnel_counts_copies_once(spark):
    df = golden_df(spark)
    doubled = df.unionByName(df)
    assert cleaning.cleaning_funnel(doubled).collect() == cleaning.cleaning_funnel(df).collect()


def test_salary_disclosure(spark):
    row = reports.salary_disclosure(cleaning.clean_postings(golden_df(spark))).collect()[0]
    assert (row.total, row.negotiable, row.pct_negotiable, row.disclosed, row.pct_disclosed) == \
        (6, 1, 16.67, 5, 83.33)


def test_top_categories_counts_blank(spark):
    out = reports.top_categories(cleaning.clean_postings(golden_df(spark))).orderBy("rank").collect()
    assert [(r.value, r.n, r.pct, r.rank) for r in out] == [
        ("A", 5, 55.56, 1), ("B", 2, 22.22, 2), ("", 1, 11.11, 3), ("C", 1, 11.11, 4)]


def test_top_paying_categories_truncates_mean(spark):
    out = reports.top_paying_categories(cleaning.clean_postings(golden_df(spark))).collect()
    assert [(r.value, r.mean_salary, r.n, r.pct, r.rank) for r in out] == [("A", 42500, 5, 100.0, 1)]


def test_top_locations_by_city_prefix(spark):
    out = reports.top_locations(cleaning.clean_postings(golden_df(spark))).orderBy("rank").collect()
    assert [(r.value, r.n, r.pct) for r in out] == [
        ("台北市", 3, 50.0), ("新北市", 1, 16.67), ("新竹市", 1, 16.67), ("新竹縣", 1, 16.67)]


def test_intern_twin_shadows_full_time_posting(spark):
    kept = cleaning.clean_postings(golden_df(spark)).filter(F.col("other_conditions") == "x1").count()
    assert kept == 0


def test_duplicate_groups(spark):
    out = cleaning.duplicate_groups(golden_df(spark)).orderBy("other_conditions").collect()
    assert [(r.other_conditions, r.n_rows, r.kept_page, r.kept_pos) for r in out] == [
        ("", 2, 1, 9), ("x0", 2, 1, 1), ("x1", 2, 1, 3)]


def test_quarantine_flags_first_failing_check(spark):
    from jobscope.schemas import POSTINGS_RAW
    from tests.fixtures import posting_row, T0
    rows = [posting_row("k", T0, 1, 0, salary_text=None, location=None),
            posting_row("k", T0, 1, 1, location=None),
            posting_row("k", T0, 1, 2),
            posting_row("k", T0, 1, 2)]
    rows.append(rows[2][:-1] + ("https://jobs.example.com/job/?src=list",))
    rows[-1] = rows[-1][:3] + (3,) + rows[-1][4:]
    good, bad = cleaning.quarantine_raw_postings(spark.createDataFrame(rows, POSTINGS_RAW))
    assert sorted((r.pos, r.reason) for r in bad.collect()) == [(0, "salary_text"), (1, "location"), (3, "job_id")]
    assert [r.pos for r in good.collect()] == [2]
