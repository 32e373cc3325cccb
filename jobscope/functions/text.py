"""String clean-up expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: \s in Unicode mode,
# plus the separators (U+3000 ideographic space, NBSP) and the BOM-free controls.
_WS = r"[\s\p{Z}\u0085\u001c-\u001f]"


def unicode_trim(col: Column) -> Column:
    """Remove Unicode white space from both ends (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(col, rf"(?U)^{_WS}+|{_WS}+$", "")


def clean_text(col: Column) -> Column:
    """Delete every newline, then trim Unicode white space at both ends."""
    return unicode_trim(F.replace(col, F.lit("\n"), F.lit("")))


def city_prefix(location: Column, n: int = 3) -> Column:
    """The city of a location: its first ``n`` characters (code points), blanks included."""
    return F.substring(location, 1, n)


def join_labels(items: Column, field: str | None = None, sep: str = ",") -> Column:
    """Join a list (or one field of a list of structs) with ``sep``; an empty list gives ''."""
    values = F.transform(items, lambda x: x[field]) if field else items
    return F.array_join(values, sep)
