"""Pack reports into arrays and explode them as late as possible.

Nearly every hourly series consists of consecutive 24-hour days. Each such day is stored as one row,
a *span*, whose measures are short arrays: one timestamp is parsed instead of 24, and joins and
deduplication shuffle 24 times fewer rows. Any other position, and every position of a daily series,
becomes a span of length one, so irregular documents are slower but give the same results.

:func:`cut` builds spans, :func:`keep_latest_reports` deduplicates them, and :func:`reports` or
:func:`join_reports_at_hours` unpacks them into one row per report.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, coalesce, expr, get, to_date, when

from vanehouse.layers.series import DAILY, DAY_KEYS, HOURLY, Series, documents
from vanehouse.operators.joins import prepare_lookup
from vanehouse.operators.versions import higher_precedence_window, get_latest_per_key
from vanehouse.session import set_default_split_size

HOURS_PER_DAY = 24
_SECONDS_PER_HOUR = 3600
# Sets of hours are stored as bitmasks in which bit h represents h:00.
_ALL_HOURS_MASK = 2**HOURS_PER_DAY - 1

# True if the 24 times starting at index ``block`` are 00:00 to 23:00 of one date. The actual and
# expected times are compared as concatenated strings; the expected string is built by prefixing
# each hour with that date.
_HOUR_SUFFIXES = " |".join(f"T{hour:02}:00" for hour in range(HOURS_PER_DAY))
_IS_WHOLE_DAY_SQL = f"""
    block + {HOURS_PER_DAY} <= array_size(time)
    AND array_join(slice(time, block + 1, {HOURS_PER_DAY}), ' ', '?')
        = concat_ws(left(get(time, block), 10), split('|{_HOUR_SUFFIXES}', '[|]'))
"""


def build_all_spans(bronze_df: DataFrame, series: Series) -> DataFrame:
    """Pack every position of every document into spans, with lineage and ``lead_days``.

    Each span has a first ``position``, a ``length`` and a ``start`` time. Bit i of ``beaten`` is
    set once report i is known to be superseded. An invalid span has a null start, with the reason
    in ``defect`` or the unparseable time in ``time_text``.
    """
    # Split positions into blocks of 24. A full day is one span; otherwise each position is a span.
    blocks_sql = f"explode(sequence(0, size - 1, {HOURS_PER_DAY})) AS block"
    midnight = when(expr(_IS_WHOLE_DAY_SQL), series.parse_time(get("time", "block")))
    length_sql = f"IF(midnight IS NULL, 1, {HOURS_PER_DAY})"
    pos_sql = f"explode(sequence(block, least(block + {HOURS_PER_DAY}, size) - 1, {length_sql}))"
    return (
        documents(bronze_df, series)
        .filter("size > 0")
        .selectExpr("*", blocks_sql)
        .withColumn("midnight", midnight)
        .selectExpr("*", f"{length_sql} AS length", f"{pos_sql} AS position")
        .withColumn(
            "start", coalesce("midnight", series.parse_time(get("time", "position")))
        )
        .selectExpr(
            "source_file",
            "location",
            "ingestion_timestamp",
            "load_timestamp",
            "load_date",
            "position",
            "length",
            "start",
            "to_date(start) AS observation_date",
            "datediff(start, fetch_date) AS lead_days",
            "0 AS beaten",
            *(
                f"slice({col}, position + 1, length) AS {col}"
                for col in series.measures.values()
            ),
            "defect",
            "IF(start IS NULL, get(time, position), NULL) AS time_text",
        )
    )


def filter_usable(spans_df: DataFrame) -> DataFrame:
    """Return the valid spans, excluding those reported by :func:`get_rejected_rows`."""
    return spans_df.filter("start IS NOT NULL").drop("defect", "time_text")


def get_rejected_rows(spans_df: DataFrame, series: Series) -> DataFrame:
    """Return one row per invalid series (position -1) and one per invalid time.

    Positions extend to the end of the longest array, so values without a time are also rejected.
    """
    return spans_df.filter("start IS NULL").selectExpr(
        "source_file",
        f"'{series.name}' AS series",
        "IF(defect IS NULL, position, -1) AS position",
        "coalesce(defect, 'bad_time') AS reason",
        "time_text",
        "load_timestamp",
    )


def cut(bronze_df: DataFrame, series: Series = HOURLY) -> DataFrame:
    """Build the valid spans of all documents."""
    return filter_usable(build_all_spans(bronze_df, series))


def deduplicate_spans(
    spans_df: DataFrame, series: Series, within: Sequence[str] = ()
) -> DataFrame:
    """Keep the highest-precedence span per location, exact time range and ``within`` columns.

    Deduplication runs both before and after the shuffle. Each day keeps at most one full-day span
    plus one length-one span per time, however often its location was fetched. Each task sorts its
    entire input, so a small input split size is set unless the session already configures one.
    """
    set_default_split_size(spans_df.sparkSession)
    return get_latest_per_key(
        spans_df, [*DAY_KEYS, "start", "length", *within], series.precedence
    )


def mark_overlaps(spans_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Set the ``beaten`` bits for hours that a higher-precedence span also covers.

    Expects the output of :func:`deduplicate_spans`. The result is partitioned by location and date,
    so daily summaries need no further shuffle.
    """
    hours_mask = expr(
        f"CASE WHEN length > 1 THEN {_ALL_HOURS_MASK}"
        " WHEN minute(start) = 0 THEN shiftleft(1, hour(start)) ELSE 0 END"
    )
    covered_mask = bit_or(hours_mask).over(
        higher_precedence_window([*DAY_KEYS, *within], HOURLY.precedence)
    )
    return spans_df.withColumn(
        "beaten", covered_mask.bitwiseAND(hours_mask)
    ).withColumn("beaten", expr("shiftright(coalesce(beaten, 0), hour(start))"))


def keep_latest_reports(spans_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep only the latest hourly report per location, time and ``within`` columns."""
    return mark_overlaps(deduplicate_spans(spans_df, HOURLY, within), within)


def reports(spans_df: DataFrame, series: Series = HOURLY) -> DataFrame:
    """Explode spans into one row per report. Measures past the end of their array are null."""
    time = expr(
        f"timestamp_seconds(unix_seconds(start) + offset * {_SECONDS_PER_HOUR})"
    )
    offsets_df = spans_df.selectExpr("*", "explode(sequence(0, length - 1)) AS offset")
    return _unpack_offsets(offsets_df.withColumn(series.time_column, time), series)


def daily_reports(bronze_df: DataFrame) -> DataFrame:
    """Return every daily report of every document, with its lineage and ``lead_days``."""
    return reports(cut(bronze_df, DAILY), DAILY)


def join_reports_at_hours(spans_df: DataFrame, hours_df: DataFrame) -> DataFrame:
    """Join hourly :func:`reports` to ``hours_df`` on location and time, unpacking only matches."""
    lookup_df = prepare_lookup(
        hours_df.withColumn("observation_date", to_date(HOURLY.time_column))
    )
    elapsed_sql = f"(unix_seconds({HOURLY.time_column}) - unix_seconds(start))"
    offsets_df = (
        spans_df.join(lookup_df, DAY_KEYS)
        .withColumn("offset", expr(f"int({elapsed_sql} div {_SECONDS_PER_HOUR})"))
        .filter(
            f"offset * {_SECONDS_PER_HOUR}L = {elapsed_sql} AND offset >= 0 AND offset < length"
        )
    )
    return _unpack_offsets(offsets_df, HOURLY)


def _unpack_offsets(offsets_df: DataFrame, series: Series) -> DataFrame:
    measures = {name: expr(f"get({name}, offset)") for name in series.measures.values()}
    return (
        offsets_df.filter("(shiftright(beaten, offset) & 1) = 0")
        .withColumns({"position": expr("position + offset"), **measures})
        .drop("start", "length", "offset", "beaten")
    )
