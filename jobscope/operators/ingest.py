"""From downloaded responses to raw posting rows, as a crawl assembles them.

Stages: pick one download per request -> cut each crawl's pages at the first
failed or end-of-results page -> extract cards from page HTML -> parse job
detail JSON -> attach details to cards by job id. All stages are keyed by the
snapshot, so any number of crawls is processed in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions import job_id_from_url, join_labels, ntz_literal, search_url
from jobscope.schemas import CARD_TEXT_FIELDS, DETAIL_TEXT_FIELDS, POSTING_COLUMNS
from jobscope.sources import html_cards
from jobscope.sources.html_cards import CARD_SCHEMA, cards_from_pages
from jobscope.sources.python_tasks import ship_with_tasks

K = ["keyword", "search_time"]
MAX_ATTEMPTS = 5
END_OF_RESULTS = "搜尋條件無符合工作機會"  # "no jobs match the search": past the last result page


def stamp_snapshot(df: DataFrame, keyword: str, search_time) -> DataFrame:
    """Prefix every row with the snapshot key of one crawl (keyword as typed, time as given)."""
    return df.select(F.lit(keyword).cast("string").alias("keyword"),
                     ntz_literal(search_time).alias("search_time"), "*")


def union_batches(*batches: DataFrame) -> DataFrame:
    """UNION ALL of batches aligned by column name; repeated rows stay, missing columns are NULL."""
    out = batches[0]
    for batch in batches[1:]:
        out = out.unionByName(batch, allowMissingColumns=True)
    return out


def search_requests(searches: DataFrame, **url_parts) -> DataFrame:
    """One result-page request per crawl and page 1..max_page, for an outside downloader.

    Crawls with an empty keyword or without a page limit of at least 1 request nothing; a keyword
    of blanks is kept as typed.
    """
    wanted = searches.filter((F.col("keyword") != "") & (F.col("max_page") >= 1))
    pages = wanted.select("run_id", *K, F.explode(F.sequence(F.lit(1), F.col("max_page"))).alias("page"))
    return pages.select("run_id", *K, F.col("page").cast("int").alias("page"),
                        search_url(F.col("keyword"), F.col("page"), **url_parts).alias("url"))


def _first_success(max_attempts: int) -> Column:
    """The picked download of a request: smallest attempt, then earliest fetch, then smallest body.

    Only completed attempts 1..max_attempts count; HTTP status is not consulted.
    Aggregating with ``min`` combines map-side, so repeated deliveries of a
    row shrink before the shuffle.
    """
    ok = F.col("ok") & (F.col("attempt") <= max_attempts)
    return F.min(F.when(ok, F.struct("attempt", "fetched_at", "body"))).alias("_pick")


def pick_page_responses(page_fetches: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """(K, page, attempt, body) per requested page; attempt and body NULL when none succeeded.

    Rows without a crawl key or page number identify no request and are skipped.
    """
    keyed = page_fetches.filter(F.col("keyword").isNotNull() & F.col("search_time").isNotNull()
                                & F.col("page").isNotNull())
    return (keyed.groupBy(*K, "page").agg(_first_success(max_attempts))
            .select(*K, "page", F.col("_pick.attempt").alias("attempt"), F.col("_pick.body").alias("body")))


def pick_detail_responses(detail_fetches: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """(K, job_id, attempt, body) per requested job detail."""
    return (detail_fetches.groupBy(*K, "job_id").agg(_first_success(max_attempts))
            .select(*K, "job_id", F.col("_pick.attempt").alias("attempt"), F.col("_pick.body").alias("body")))


def pick_responses(page_fetches: DataFrame, detail_fetches: DataFrame,
                   max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Both request kinds in one table: (K, kind, page, job_id, attempt, body)."""
    pages = pick_page_responses(page_fetches, max_attempts).select(
        *K, F.lit("page").alias("kind"), "page", F.lit(None).cast("string").alias("job_id"), "attempt", "body")
    details = pick_detail_responses(detail_fetches, max_attempts).select(
        *K, F.lit("detail").alias("kind"), F.lit(None).cast("int").alias("page"), "job_id", "attempt", "body")
    return union_batches(pages, details)


def truncate_pages(picked_pages: DataFrame, end_marker: str = END_OF_RESULTS) -> DataFrame:
    """Keep each crawl's pages numbered below its first stopping page.

    A page stops the crawl when it has no picked body, shows ``end_marker``, or
    is missing between 1 and the last page present. The stop is found on a
    narrow (crawl, page, stop) projection with windows keyed by crawl, so page
    HTML is never sorted or moved by crawl; the kept page keys are joined back
    onto the picked pages, which are already partitioned by (crawl, page) and
    are read from the same shuffle output instead of being computed twice.
    """
    ordered = Window.partitionBy(*K).orderBy("page")
    flags = picked_pages.select(*K, "page", (F.col("body").isNull() | F.col("body").contains(end_marker))
                                .alias("_stop"))
    position = F.row_number().over(ordered)
    candidate = F.least(F.when(F.col("_stop"), F.col("page")), F.when(F.col("page") != position, position))
    flags = flags.withColumn("_candidate", candidate)
    flags = flags.withColumn("_cut", F.min("_candidate").over(Window.partitionBy(*K)))
    kept = flags.filter(F.col("_cut").isNull() | (F.col("page") < F.col("_cut"))).select(*K, "page")
    return picked_pages.join(kept, [*K, "page"]).select(*K, "page", "body")


def crawl_pages(page_fetches: DataFrame, max_attempts: int = MAX_ATTEMPTS,
                end_marker: str = END_OF_RESULTS) -> DataFrame:
    """The kept result pages of every crawl: picked downloads cut at the first stopping page."""
    return truncate_pages(pick_page_responses(page_fetches, max_attempts), end_marker)


def extract_cards(pages: DataFrame) -> DataFrame:
    """One row per job card with its 0-based position and the ten listed fields, plus job_id.

    HTML is parsed inside ``mapInPandas`` tasks (Arrow batches, one page per
    row); everything after the parse is Spark expressions.
    """
    ship_with_tasks(html_cards)
    cards = pages.select(*K, "page", "body").mapInPandas(cards_from_pages, CARD_SCHEMA)
    return cards.select(*K, "page", "pos", *CARD_TEXT_FIELDS,
                        job_id_from_url(F.col("detail_url")).alias("job_id"), "parse_error")


def _error_is_truthy() -> Column:
    """``error`` counts as set unless it is absent, null, false, 0, '', {} or []."""
    return F.expr("""
      CASE WHEN _err IS NULL OR is_variant_null(_err) THEN false
           WHEN _etype = 'BOOLEAN' THEN variant_get(_err, '$', 'boolean')
           WHEN _etype = 'STRING' THEN length(variant_get(_err, '$', 'string')) > 0
           WHEN _etype LIKE 'OBJECT%' THEN _etype <> 'OBJECT<>'
           WHEN _etype LIKE 'ARRAY%' THEN array_size(try_variant_get(_err, '$', 'array<variant>')) > 0
           ELSE coalesce(try_variant_get(_err, '$', 'double') <> 0, true)
      END""")


_DETAIL_PATHS = {
    "description": "$.data.jobDetail.jobDescription",
    "categories": "$.data.jobDetail.jobCategory",
    "majors": "$.data.condition.major",
    "skills": "$.data.condition.specialty",
    "other_conditions": "$.data.condition.other",
}


def _detail_value(field: str) -> Column:
    """The text of one detail field from its variant node (lists joined with ',')."""
    node = F.col(f"_n_{field}")
    if field in ("categories", "skills"):
        value = join_labels(F.expr(f"try_variant_get(_n_{field}, '$', 'array<struct<description:string>>')"),
                            "description")
    elif field == "majors":
        value = join_labels(F.expr(f"try_variant_get(_n_{field}, '$', 'array<string>')"))
    else:
        value = F.expr(f"variant_get(_n_{field}, '$', 'string')")
    return (F.when(node.isNull(), F.lit(""))
             .when(F.expr(f"is_variant_null(_n_{field})"), F.lit(None).cast("string"))
             .otherwise(value))


_LABELS = "ARRAY<STRUCT<description: VARIANT>>"
_DETAIL_SHAPE = f"""error VARIANT, data STRUCT<jobDetail: STRUCT<jobDescription: VARIANT, jobCategory: {_LABELS}>,
                    condition: STRUCT<major: VARIANT, specialty: {_LABELS}, other: VARIANT>>"""


def _parsed_json(body: str) -> Column:
    """The body as VARIANT, NULL if it is not JSON. The last value of a repeated key counts.

    Sessions may let the VARIANT parser refuse repeated keys. Such a body is read by the paths that details use, which
    leaves one value each, and parsed again from those. An error object that repeats a key is set, whatever it holds.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    by_path, by_key = F.from_json(body, _DETAIL_SHAPE, strict), F.from_json(body, "map<string,string>", strict)
    error = F.coalesce(by_path["error"], F.when(by_key["error"].isNotNull(), F.parse_json(F.lit("true"))))
    once = F.to_json(F.struct(error.alias("error"), by_path["data"].alias("data")))
    return F.coalesce(F.try_parse_json(body), F.when(by_key.isNotNull(), F.try_parse_json(once)))


def _lacks_description(field: str) -> Column:
    """Whether an item of a list of labelled objects has no label."""
    if field not in ("categories", "skills"):
        return F.lit(False)
    return F.expr(f"""coalesce(exists(try_variant_get(_n_{field}, '$', 'array<variant>'),
                                      item -> variant_get(item, '$.description') IS NULL), false)""")


def parse_details(picked_details: DataFrame) -> DataFrame:
    """Job-detail JSON -> withdrawn flag and the five detail fields.

    Bodies are parsed once into Spark's VARIANT type, which keeps JSON types so
    that ``"0"`` (a set error) and ``0`` (no error) stay apart. Withdrawn and
    non-JSON bodies give '' in all five fields; parse_error names non-JSON
    bodies and missing paths of non-withdrawn bodies.
    """
    parsed = (picked_details.filter(F.col("body").isNotNull())
              .select(*K, "job_id", _parsed_json("body").alias("_v")))
    parsed = (parsed.withColumn("_err", F.expr("variant_get(_v, '$.error')"))
                    .withColumn("_etype", F.expr("schema_of_variant(_err)"))
                    .withColumn("_is_object", F.coalesce(F.expr("schema_of_variant(_v)").startswith("OBJECT"),
                                                         F.lit(False))))
    for field, path in _DETAIL_PATHS.items():
        parsed = parsed.withColumn(f"_n_{field}", F.expr(f"variant_get(_v, '{path}')"))
    withdrawn = F.col("_is_object") & _error_is_truthy()
    parsed = parsed.withColumn("withdrawn", withdrawn)
    blank = F.col("_v").isNull() | F.col("withdrawn")
    missing = F.concat_ws(",", *[F.when(F.col(f"_n_{f}").isNull() | _lacks_description(f), F.lit(f))
                                 for f in _DETAIL_PATHS])
    parse_error = (F.when(F.col("_v").isNull(), F.lit("body is not JSON"))
                    .when(F.col("withdrawn"), F.lit(None))
                    .when(missing != "", F.concat(F.lit("missing "), missing)))
    return parsed.select(
        *K, "job_id", "withdrawn",
        *[F.when(blank, F.lit("")).otherwise(_detail_value(f)).alias(f) for f in DETAIL_TEXT_FIELDS],
        parse_error.cast("string").alias("parse_error"))


def attach_details(cards: DataFrame, details: DataFrame) -> DataFrame:
    """Every card with its detail's five fields, matched by snapshot and job id.

    Details are unique per (K, job_id) after picking, so the left join keeps
    exactly one row per card. Cards without a detail (or without a job id) get
    '' fields and a parse_error unless they already carry one.
    """
    found = details.select(*K, "job_id", *DETAIL_TEXT_FIELDS,
                           F.col("parse_error").alias("_detail_error"), F.lit(True).alias("_found"))
    joined = cards.join(found, [*K, "job_id"], "left")
    fields = [F.when(F.col("_found"), F.col(f)).otherwise(F.lit("")).alias(f) for f in DETAIL_TEXT_FIELDS]
    parse_error = F.coalesce(F.col("parse_error"), F.col("_detail_error"),
                             F.when(F.col("_found").isNull(), F.lit("no job detail")))
    by_name = {c: F.col(c) for c in ["keyword", "search_time", "page", "pos", *CARD_TEXT_FIELDS]}
    by_name.update(zip(DETAIL_TEXT_FIELDS, fields))
    return joined.select(*[by_name[c] for c in POSTING_COLUMNS], "job_id",
                         parse_error.alias("parse_error"))


def assemble_postings(page_fetches: DataFrame, detail_fetches: DataFrame,
                      max_attempts: int = MAX_ATTEMPTS, end_marker: str = END_OF_RESULTS) -> DataFrame:
    """Raw posting rows (postings_raw's 19 columns plus parse_error) from downloaded responses."""
    pages = crawl_pages(page_fetches, max_attempts, end_marker)
    details = parse_details(pick_detail_responses(detail_fetches, max_attempts))
    return attach_details(extract_cards(pages), details).select(*POSTING_COLUMNS, "parse_error")


def fetch_outcomes(page_fetches: DataFrame, detail_fetches: DataFrame,
                   max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per crawl: requests made, requests that succeeded, distinct attempts and retried requests.

    Exact repeated rows count once. Detail rows are compared by a SHA-256 of
    the body instead of the body itself, so the distinct step shuffles 32-byte
    digests rather than whole responses.
    """
    ok = F.col("ok") & (F.col("attempt") <= max_attempts)
    page_rows = page_fetches.dropDuplicates([*K, "page", "attempt"])
    per_page = page_rows.groupBy(*K, "page").agg(F.bool_or(ok).alias("_ok"),
                                                 F.bool_or(F.col("attempt") > 1).alias("_retried"),
                                                 F.count(F.lit(1)).alias("_rows"))
    pages = per_page.groupBy(*K).agg(F.count(F.lit(1)).alias("pages"),
                                     F.count_if("_ok").alias("pages_ok"),
                                     F.sum("_rows").alias("_page_rows"),
                                     F.count_if("_retried").alias("_pages_retried"))
    detail_rows = detail_fetches.select(*K, "job_id", "url", "attempt", "ok", "status", "fetched_at",
                                        F.sha2(F.col("body"), 256).alias("_digest")).distinct()
    per_job = detail_rows.groupBy(*K, "job_id").agg(F.bool_or(ok).alias("_ok"),
                                                    F.bool_or(F.col("attempt") > 1).alias("_retried"),
                                                    F.count(F.lit(1)).alias("_rows"))
    jobs = per_job.groupBy(*K).agg(F.count(F.lit(1)).alias("details"),
                                   F.count_if("_ok").alias("details_ok"),
                                   F.sum("_rows").alias("_detail_rows"),
                                   F.count_if("_retried").alias("_jobs_retried"))
    zero = F.lit(0)
    return pages.join(jobs, K, "left").select(
        *K, "pages", "pages_ok",
        F.coalesce("details", zero).cast("bigint").alias("details"),
        F.coalesce("details_ok", zero).cast("bigint").alias("details_ok"),
        (F.col("_page_rows") + F.coalesce("_detail_rows", zero)).cast("bigint").alias("attempts"),
        (F.col("_pages_retried") + F.coalesce("_jobs_retried", zero)).cast("bigint").alias("retried"))


def withdrawn_postings(details: DataFrame) -> DataFrame:
    """Per crawl with parsed details: how many were withdrawn or unreadable."""
    agg = details.groupBy(*K).agg(F.count(F.lit(1)).alias("details"),
                                  F.count_if("withdrawn").alias("withdrawn"),
                                  F.count_if(F.col("parse_error").isNotNull()).alias("unparsable"))
    return agg.withColumn("pct_withdrawn",
                          F.rint(F.col("withdrawn") / F.col("details") * 10000.0) / 100.0)
