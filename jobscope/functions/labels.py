"""Run ids and snapshot display labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_SEPARATOR = " - "
COUNT_SUFFIX = "筆職缺"  # "postings", the unit after a count


EPOCH_TEXT = "1970-01-01 00:00:00"
_WALL_CLOCK = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def wall_clock(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text -> TIMESTAMP_NTZ; NULL for other or impossible values.

    Built from its parts, so the session time zone (and its daylight-saving
    gaps) never touches the value.
    """
    part = lambda i: F.regexp_extract(text, _WALL_CLOCK, i).try_cast("int")
    built = F.call_function("try_make_timestamp_ntz", part(1), part(2), part(3), part(4), part(5), part(6))
    return F.when(text.rlike(_WALL_CLOCK), built)


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a naive datetime (or its text), free of any time zone."""
    if hasattr(value, "strftime"):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def snapshot_time(run_id: Column) -> Column:
    """Snapshot time from a run id ``<keyword>_<epoch seconds>.txt`` (keywords may hold ``_``).

    The epoch is the text between the last ``_`` and the final ``.txt``; it
    must be all ASCII digits, otherwise NULL. The result is UTC wall-clock time,
    computed without the session time zone.
    """
    epoch = F.regexp_extract(run_id, r"_([^_]*)\.txt$", 1)
    seconds = F.when(epoch.rlike("^[0-9]+$"), epoch.try_cast("bigint"))
    return F.timestamp_add("SECOND", seconds, F.lit(EPOCH_TEXT).cast("timestamp_ntz"))


def snapshot_label(keyword: Column, search_time: Column, n: Column) -> Column:
    """``keyword - yyyy-MM-dd HH:mm:ss - N筆職缺``, keyword used as stored."""
    return F.concat(keyword, F.lit(LABEL_SEPARATOR), F.substring(search_time.cast("string"), 1, 19),
                    F.lit(LABEL_SEPARATOR), n.cast("string"), F.lit(COUNT_SUFFIX))


_LABEL_PATTERN = r"^(.*) - (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) - (\d+)筆職缺$"


def parse_snapshot_label(label: Column) -> Column:
    """Decode a label from the right: struct(keyword, search_time, n).

    The count and time are anchored at the end, so a keyword that itself holds
    `` - ``, ``_`` or blanks is recovered whole by the greedy first group.
    """
    ok = label.rlike(f"(?s){_LABEL_PATTERN}")
    keyword = F.regexp_extract(label, f"(?s){_LABEL_PATTERN}", 1)
    time_text = F.regexp_extract(label, f"(?s){_LABEL_PATTERN}", 2)
    count = F.regexp_extract(label, f"(?s){_LABEL_PATTERN}", 3)
    return F.when(ok, F.struct(
        keyword.alias("keyword"),
        wall_clock(time_text).alias("search_time"),
        count.try_cast("bigint").alias("n")))
