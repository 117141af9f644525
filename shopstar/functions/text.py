"""Text standardisation used by cleaning and by the length checks.

``trim_spaces`` removes leading and trailing U+0020 only: tabs, no-break
spaces and inner spaces are data and stay. ``title_case`` upper-cases the first
character of each maximal run of letters and digits (Unicode categories L and
N) and lower-cases the rest of the run, keeping every other character, so
``port-of-vel`` becomes ``Port-Of-Vel``; Spark's own ``initcap`` only starts a
word after a space and would give ``Port-of-vel``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of letters/digits, or a run of anything else. Together they cover the
# whole string, so joining the runs back gives the original length.
_RUNS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
_WORD_START = r"^[\p{L}\p{N}]"


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing U+0020 spaces only."""
    return F.trim(c)


def text_length(c: Column) -> Column:
    """Length in code points after removing trailing U+0020 spaces only."""
    return F.length(F.rtrim(c))


def _one_to_one(c: Column, cased: Callable[[Column], Column]) -> Column:
    """``cased`` applied character by character, leaving those that would become several."""
    each = F.transform(F.split(c, ""), lambda x: F.when(F.length(cased(x)) == 1, cased(x)).otherwise(x))
    return F.when(c.rlike(r"^[\x00-\x7F]*$"), cased(c)).when(c.isNotNull(), F.array_join(each, ""))


def lower_case(c: Column) -> Column:
    """Lower case character by character, so that a second pass changes nothing."""
    return _one_to_one(c, F.lower)


def title_case(c: Column) -> Column:
    """Capitalise each run of letters and digits; NULL stays NULL."""
    runs = F.regexp_extract_all(c, F.lit(_RUNS), 0)
    cased = F.transform(
        runs,
        lambda run: F.when(
            run.rlike(_WORD_START),
            F.concat(_one_to_one(F.substring(run, 1, 1), F.upper), lower_case(F.substring(run, 2, 1 << 30))),
        ).otherwise(run),
    )
    return F.when(c.isNotNull(), F.array_join(cased, ""))
