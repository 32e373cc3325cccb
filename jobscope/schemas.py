"""Declared schemas of every table the jobs read or write.

Reading with a declared schema avoids inference passes over large folders and
pins column types (timestamps are wall-clock values without zone).
"""

from pyspark.sql import types as T

S, I, L, B, D, TS = (T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType(),
                     T.DoubleType(), T.TimestampNTZType())


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SNAPSHOT_FIELDS = [("keyword", S), ("search_time", TS)]

# The 15 text fields of a posting, in stored order.
POSTING_TEXT_FIELDS = [
    "announce_date", "title", "company_name", "company_url", "industry", "description",
    "categories", "salary_text", "location", "experience", "education", "majors", "skills",
    "other_conditions", "detail_url",
]
CARD_TEXT_FIELDS = [
    "announce_date", "title", "company_name", "company_url", "industry", "salary_text",
    "location", "experience", "education", "detail_url",
]
DETAIL_TEXT_FIELDS = ["description", "categories", "majors", "skills", "other_conditions"]

POSTING_COLUMNS = ["keyword", "search_time", "page", "pos"] + POSTING_TEXT_FIELDS
CLEAN_POSTING_COLUMNS = POSTING_COLUMNS + ["salary"]

SEARCHES = _struct(("run_id", S), ("keyword", S), ("search_time", TS), ("max_page", I),
                   ("submitted_at", TS))

PAGE_FETCHES = _struct(*SNAPSHOT_FIELDS, ("page", I), ("url", S), ("attempt", I), ("ok", B),
                       ("status", I), ("fetched_at", TS), ("body", S))

DETAIL_FETCHES = _struct(*SNAPSHOT_FIELDS, ("job_id", S), ("url", S), ("attempt", I), ("ok", B),
                         ("status", I), ("fetched_at", TS), ("body", S))

POSTINGS_RAW = _struct(*SNAPSHOT_FIELDS, ("page", I), ("pos", I),
                       *[(name, S) for name in POSTING_TEXT_FIELDS])

POSTINGS = T.StructType(POSTINGS_RAW.fields + [T.StructField("salary", L, True)])

LOG_LINES = _struct(("file_name", S), ("line_no", I), ("value", S))

LEXICON_LINES = _struct(("list", S), ("line_no", I), ("line", S))

IDF_TERMS = _struct(("term", S), ("idf", D))

CATALOG = _struct(*SNAPSHOT_FIELDS, ("n_postings", L))

TABLES = {
    "searches": SEARCHES,
    "page_fetches": PAGE_FETCHES,
    "detail_fetches": DETAIL_FETCHES,
    "postings_raw": POSTINGS_RAW,
    "log_lines": LOG_LINES,
    "lexicon_lines": LEXICON_LINES,
    "idf_terms": IDF_TERMS,
}
