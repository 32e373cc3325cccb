"""Command line: run a named job over a folder of tables and write its result.

    python -m jobscope list
    python -m jobscope run top_paying_categories --tables s3://bucket/tables --out s3://bucket/out/tpc
    spark-submit --py-files jobscope.zip -m jobscope run snapshot_report --tables ... --out ...

Session settings come from spark-submit / spark-defaults; ``--master`` is for
local runs only.
"""

from __future__ import annotations

import argparse
import sys

from jobscope.plans import catalog, cleaning, ingest, logs, reports, store, text
from jobscope.session import build_session
from jobscope.sources.responses import read_responses, split_responses
from jobscope.sources.tables import read_table

JOBS = {
    "clean_postings": cleaning.clean_postings,
    "drop_ads": cleaning.drop_ads,
    "drop_part_time": cleaning.drop_part_time,
    "drop_hourly": cleaning.drop_hourly,
    "keep_domestic": cleaning.keep_domestic,
    "drop_annual": cleaning.drop_annual,
    "dedup_first": cleaning.dedup_first,
    "monthly_salary": cleaning.monthly_salary,
    "cleaning_funnel": cleaning.cleaning_funnel,
    "snapshot_sizes": cleaning.snapshot_sizes,
    "duplicate_groups": cleaning.duplicate_groups,
    "quarantine_raw_postings": cleaning.quarantine_raw_postings,
    "detail_request": cleaning.detail_request,
    "salary_disclosure": reports.salary_disclosure,
    "top_industries": reports.top_industries,
    "top_categories": reports.top_categories,
    "top_paying_categories": reports.top_paying_categories,
    "top_locations": reports.top_locations,
    "experience_distribution": reports.experience_distribution,
    "education_distribution": reports.education_distribution,
    "top_majors": reports.top_majors,
    "top_skills": reports.top_skills,
    "pay_by_city": reports.pay_by_city,
    "pay_by_experience": reports.pay_by_experience,
    "pay_by_education": reports.pay_by_education,
    "pay_by_industry": reports.pay_by_industry,
    "pay_by_skill": reports.pay_by_skill,
    "top_companies": reports.top_companies,
    "disclosure_by_industry": reports.disclosure_by_industry,
    "skills_by_category": reports.skills_by_category,
    "category_pay_change": reports.category_pay_change,
    "job_persistence": reports.job_persistence,
    "keyword_pay_trend": reports.keyword_pay_trend,
    "approx_top_skills": reports.approx_top_skills,
    "approx_distinct_jobs": reports.approx_distinct_jobs,
    "posting_churn": reports.posting_churn,
    "unparsed_pay_texts": reports.unparsed_pay_texts,
    "skill_trend": reports.skill_trend,
    "snapshot_report": reports.snapshot_report,
    "search_requests": ingest.search_requests,
    "pick_responses": ingest.pick_responses,
    "truncate_pages": ingest.truncate_pages,
    "extract_cards": ingest.extract_cards,
    "parse_details": ingest.parse_details,
    "attach_details": ingest.attach_details,
    "assemble_postings": ingest.assemble_postings,
    "fetch_outcomes": ingest.fetch_outcomes,
    "withdrawn_postings": ingest.withdrawn_postings,
    "list_snapshots": catalog.list_snapshots,
    "latest_snapshot": catalog.latest_snapshot,
    "snapshot_time": catalog.snapshot_time,
    "parse_snapshot_label": catalog.parse_snapshot_label,
    "read_lexicon": text.read_lexicon,
    "tokenize_conditions": text.tokenize_conditions,
    "remove_stop_words": text.remove_stop_words,
    "fit_idf": text.fit_idf,
    "top_keywords": text.top_keywords,
    "cloud_weights": text.cloud_weights,
    "read_run_logs": logs.read_run_logs,
    "crawl_progress": logs.crawl_progress,
    "crawl_failures": logs.crawl_failures,
}


def ingest_into(spark, tables: str, out: str, responses: str | None = None, fmt: str = "json") -> None:
    """Ingest downloaded crawls into ``out/postings`` and ``out/catalog`` (rerun-safe).

    Responses come from the folder's fetch tables, or from downloader output
    at ``responses`` (JSON lines or Parquet) when given.
    """
    if responses is None:
        store.ingest_downloads(spark, tables, f"{out}/postings", f"{out}/catalog")
        return
    pages, details = split_responses(read_responses(spark, responses, fmt))
    store.ingest_fetches(read_table(spark, tables, "searches"), pages, details,
                         f"{out}/postings", f"{out}/catalog")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="jobscope", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", required=True, help="output folder")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--master", default=None, help="for local runs, e.g. local[8]")
    ingest_cmd = sub.add_parser("ingest", help="ingest downloads into a postings store and catalog")
    ingest_cmd.add_argument("--tables", required=True)
    ingest_cmd.add_argument("--out", required=True, help="store folder (postings/ and catalog/ inside)")
    ingest_cmd.add_argument("--responses", default=None, help="downloader output instead of fetch tables")
    ingest_cmd.add_argument("--responses-format", default="json", choices=["json", "parquet"])
    ingest_cmd.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = build_session(args.master, f"jobscope-{args.command}")
    if args.command == "ingest":
        ingest_into(spark, args.tables, args.out, args.responses, args.responses_format)
        return 0
    result = JOBS[args.job](spark, args.tables)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
