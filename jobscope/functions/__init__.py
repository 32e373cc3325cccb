"""Column expressions: every function takes and returns ``pyspark.sql.Column``.

They compile to JVM expressions, so they stay inside whole-stage code
generation and apply to whole tables without Python workers.
"""

from jobscope.functions.labels import (ntz_literal, parse_snapshot_label, snapshot_label, snapshot_time,
                                      wall_clock)
from jobscope.functions.numbers import percent
from jobscope.functions.salary import monthly_salary
from jobscope.functions.text import city_prefix, clean_text, join_labels, unicode_trim
from jobscope.functions.urls import (absolute_url, detail_request, detail_request_url, job_id_from_url,
                                    search_url)

__all__ = [
    "absolute_url", "city_prefix", "ntz_literal", "clean_text", "detail_request", "detail_request_url", "join_labels", "job_id_from_url", "monthly_salary",
    "parse_snapshot_label", "percent", "search_url", "snapshot_label", "snapshot_time",
    "unicode_trim", "wall_clock",
]
