"""Addresses: result-page requests, absolute links, job ids and detail requests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default result-page request: postings of the last 30 days, day shifts, newest first.
SEARCH_URL_PREFIX = "https://www.jobboard.example/search?q="
SEARCH_URL_MIDDLE = "&days=30&shift=day&sort=date&page="
DETAIL_API_BASE = "https://www.jobboard.example/api/job-detail/"


def search_url(keyword: Column, page: Column, prefix: str = SEARCH_URL_PREFIX,
               middle: str = SEARCH_URL_MIDDLE) -> Column:
    """Result-page address with the keyword percent-encoded as UTF-8.

    ``url_encode`` writes a space as ``+``; a literal ``+`` is already encoded
    as ``%2B``, so every remaining ``+`` is turned into ``%20``.
    """
    encoded = F.replace(F.url_encode(keyword), F.lit("+"), F.lit("%20"))
    return F.concat(F.lit(prefix), encoded, F.lit(middle), page.cast("string"))


def absolute_url(href: Column) -> Column:
    """Protocol-relative link (``//host/...``) -> ``https:`` link, unconditionally."""
    return F.concat(F.lit("https:"), href)


def job_id_from_url(url: Column) -> Column:
    """Text after the first ``job/`` up to the last ``?`` after it; NULL if none or empty."""
    return F.nullif(F.regexp_extract(url, r"job/(.*)\?", 1), F.lit(""))


def detail_request_url(job_id: Column, base: str = DETAIL_API_BASE) -> Column:
    """Job-detail API address for a job id (NULL stays NULL)."""
    return F.concat(F.lit(base), job_id)


def detail_request(url: Column, base: str = DETAIL_API_BASE) -> Column:
    """struct(job_id, url) of the job-detail request for a listing link (both NULL without a job id)."""
    job_id = job_id_from_url(url)
    return F.struct(job_id.alias("job_id"), detail_request_url(job_id, base).alias("url"))
