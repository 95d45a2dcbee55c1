"""Text rules as Spark column expressions.

A token is a maximal run of characters that are not whitespace, lower-cased with
full Unicode case mapping. "Whitespace" is exactly the set Python's ``str.split()``
splits on, which is wider than the regex ``\\s``:
U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
U+2029, U+202F, U+205F, U+3000.  U+FEFF is not whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace characters above, as the body of a Java regex character class.
WHITESPACE_CLASS = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
TOKEN_PATTERN = f"[^{WHITESPACE_CLASS}]+"
_EDGE_WHITESPACE = f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """array<string>: the lower-cased tokens of ``text`` in reading order ([] for blank text).

    Lower-casing the whole text before splitting equals lower-casing each token:
    whitespace never changes under case mapping, and it ends a word for the
    final-sigma rule.
    """
    # Splitting takes a fraction of the time that extracting every match does.
    return F.array_remove(F.split(F.lower(_col(text)), f"[{WHITESPACE_CLASS}]+", -1), "")


def strip_whitespace(s: Column | str) -> Column:
    """Remove leading and trailing whitespace (the tokenizer's set, not only spaces)."""
    return F.regexp_replace(_col(s), _EDGE_WHITESPACE, "")


def strip_quotes(s: Column | str) -> Column:
    """Remove every leading and trailing single or double quote."""
    return F.regexp_replace(_col(s), "^['\"]+|['\"]+$", "")


def is_document_name(name: Column | str) -> Column:
    """A file is a document when its name ends in '.txt' (case-sensitive) and does
    not start with '_' or '.' -- the files a folder scan for ``*.txt`` picks up."""
    n = _col(name)
    return n.endswith(".txt") & ~n.startswith("_") & ~n.startswith(".")


def is_writable_name(name: Column | str) -> Column:
    """Names that survive a round trip through index text: no ': ' and no ' ; '."""
    n = _col(name)
    return ~n.contains(": ") & ~n.contains(" ; ")


def doc_label(name: Column | str) -> Column:
    """Display label: 'd' + the name with every '.txt' removed ('7.txt' -> 'd7')."""
    return F.concat(F.lit("d"), F.replace(_col(name), F.lit(".txt"), F.lit("")))


def natural_key(name: Column | str) -> Column:
    """Sort key for natural order of file names (1.txt, 2.txt, 10.txt, a2.txt, a.txt, B1.txt).

    The name is cut into alternating runs that always start and end with a run of
    non-digits (possibly empty): '10.txt' -> ['', '10', '.txt'].  Runs at the same
    place are always of the same kind, so each run becomes one struct compared field
    by field: digit runs as (length without leading zeros, digits without leading
    zeros) -- numeric order for any length -- and other runs as (0, lower-cased text).
    Arrays compare element-wise with a shorter prefix first. Break remaining ties
    with the name itself.
    """
    n = _col(name)
    runs = F.regexp_extract_all(n, F.lit("[0-9]+|[^0-9]+"), 0)
    lead = F.when(n.rlike("^[0-9]"), F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    trail = F.when(n.rlike("[0-9]$"), F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    runs = F.concat(lead, runs, trail)

    def run_key(r: Column) -> Column:
        digits = F.regexp_replace(r, "^0+", "")
        is_num = r.rlike("^[0-9]+$")
        return F.struct(
            F.when(is_num, F.length(digits)).otherwise(F.lit(0)).alias("n"),
            F.when(is_num, digits).otherwise(F.lower(r)).alias("s"),
        )

    return F.transform(runs, run_key)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
