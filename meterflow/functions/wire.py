"""The sensor message grammar as Spark column expressions.

A message is the UTF-8 text of a Python 3-tuple such as
``('TH1', '2025-02-03 10:30', 21.5)``. Decoding finds the first substring of
that shape anywhere in the text; surrounding text is ignored. Everything runs
JVM-side (regexp_extract, try_to_timestamp, try_cast), inside whole-stage
codegen, with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The tuple shape the producer writes: ('NAME', 'TIME', NUMBER). Group 1 is a
# word name, group 2 the time text, group 3 the number text. Java regex
# semantics: \w and \d are ASCII-only.
MESSAGE_PATTERN = r"\('(\w+)', '([\d \-:]+)', ([\d.\-]+)\)"

# A valid time is a real calendar minute with two-digit fields, read as UTC.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$"
TIME_FORMAT = "yyyy-MM-dd HH:mm"  # used to print times

# A valid number: optional leading minus, digits with at most one point.
NUMBER_TEXT_PATTERN = r"^-?(\d+(\.\d*)?|\.\d+)$"

# Reject reasons, in the order they are checked.
REASONS = ("null_value", "bad_utf8", "no_match", "bad_time", "bad_number")

TOPIC_PREFIX = "sensors."
DEFAULT_SITE = "default"


def with_parsed(df: DataFrame, text: str) -> DataFrame:
    """Add the grammar fields of text column ``text``: ``name``, ``ts``,
    ``value`` and ``problem`` (null when it decodes, else ``no_match``,
    ``bad_time`` or ``bad_number``).

    The work is layered in separate projections so each expensive step runs
    once per row: the long text is scanned once for the first match, and the
    fields are cut from that short match. Select the kept rows with
    :func:`rows_where`, not a filter: a filter would be pushed below the
    projections and repeat the scans inside its condition.
    """
    a = df.select("*", F.regexp_substr(F.col(text), F.lit(MESSAGE_PATTERN)).alias("_match"))
    # The match is ('NAME', 'TIME', NUMBER) and neither NAME nor TIME holds a
    # quote, so the fields are cut at the separators without another regex.
    rest = F.substring_index(F.col("_match"), "', '", -1)
    number = F.substring_index(rest, "', ", -1)
    b = a.select("*", F.substring_index(F.substring(F.col("_match"), 3, 1 << 30), "', '", 1).alias("_g1"),
                 F.substring_index(rest, "', ", 1).alias("_g2"),
                 F.substring(number, 1, F.length(number) - 1).alias("_g3"))

    def part(start: int, length: int) -> Column:
        return F.substring(F.col("_g2"), start, length).try_cast("int")

    ts = F.when(F.col("_g2").rlike(TIME_TEXT_PATTERN), F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), F.lit(0), F.lit("UTC")))
    value = F.when(F.col("_g3").rlike(NUMBER_TEXT_PATTERN), F.col("_g3").try_cast("double"))
    c = b.select("*", ts.alias("_ts"), value.alias("_value"))
    problem = (F.when(F.col("_match").isNull(), F.lit("no_match"))
               .when(F.col("_ts").isNull(), F.lit("bad_time"))
               .when(F.col("_value").isNull(), F.lit("bad_number")))
    return c.select(*df.columns, F.col("_g1").alias("name"), F.col("_ts").alias("ts"),
                    F.col("_value").alias("value"), problem.alias("problem"))


def rows_where(df: DataFrame, condition: Column, columns: list, parsed: tuple[str, ...] = ()) -> DataFrame:
    """Rows meeting ``condition``, projected to ``columns``.

    Each row is exploded over a zero- or one-element array instead of being
    filtered: the optimizer cannot push a generator below earlier
    projections, so expensive columns are computed once and not again inside
    a pushed-down filter; and the row's own columns pass through unchanged,
    which keeps any partitioning on them.

    Columns named in ``parsed`` come out of that array. A later filter on one of
    them then stays above the parsing too, instead of repeating it in the scan.
    """
    kept = F.struct(F.lit(True).alias("_kept"), *parsed)
    keep = F.explode(F.when(condition, F.array(kept))).alias("_keep")
    col = lambda c: F.col(f"_keep.{c}") if c in parsed else F.col(c)
    return df.select("*", keep).select(*[col(c) if isinstance(c, str) else c for c in columns])


def message_reason(value: Column, utf8: Column, problem: Column) -> Column:
    """Why a broker record does not decode, or null when it does."""
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~utf8, F.lit("bad_utf8"))
        .otherwise(problem)
    )


def site_of(key: Column) -> Column:
    """Site id: the record key as UTF-8, or ``default`` for keyless records."""
    return F.coalesce(key.cast("string"), F.lit(DEFAULT_SITE))


def topic_kind(topic: Column) -> Column:
    """Topic without the ``sensors.`` prefix."""
    return F.when(
        topic.startswith(TOPIC_PREFIX), F.substring(topic, len(TOPIC_PREFIX) + 1, 1 << 30)
    ).otherwise(topic)


def number_text(value: Column) -> Column:
    """A value as the producer prints it: rounded to 4 places, plain notation,
    trailing zeros and a trailing point removed (57.0 gives ``57``)."""
    fixed = F.coalesce(value.try_cast("decimal(38,4)").cast("string"), F.format_string("%.4f", value))
    trimmed = F.regexp_replace(F.regexp_replace(fixed, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.when(trimmed == "-0", F.lit("0")).otherwise(trimmed)


def message_text(name: Column, ts: Column, value: Column) -> Column:
    """``('NAME', 'yyyy-MM-dd HH:mm', NUMBER)`` in the session zone (UTC)."""
    return F.concat(
        F.lit("('"), name, F.lit("', '"), F.date_format(ts, TIME_FORMAT), F.lit("', "),
        number_text(value), F.lit(")"),
    )
