"""Business-hours arithmetic as staged column expressions, with no loop and no UDF.

A calendar has an opening minute ``S``, a closing minute ``E`` (so a working
day lasts ``D = E - S``) and a sorted set ``W`` of ``k`` working weekdays
(Monday = 0). Times are first converted to the calendar zone's local wall
time. Counting days ``n`` from Monday 1970-01-05, a local moment at time of
day ``tod`` has had

    B(t) = ((n div 7) * k + #{w in W : w < n mod 7}) * D
           + (clamp(tod - S, 0, D) if n mod 7 in W else 0)

business time before it. Business day number ``q`` is calendar day
``(q div k) * 7 + W[q mod k]``, and ``r`` business time into it is the local
time ``S + r``. So

* the next business moment of ``t`` is business day ``q = B div D`` at
  ``r = B - q * D`` (a moment at closing time moves to the next opening), and
* ``t`` plus ``h`` business hours, with ``T = B + h``, is business day
  ``q = (T - 1us) div D`` at ``r = T - q * D`` (an exact fit lands on the
  closing time, not the next opening).

All of it is exact long arithmetic in microseconds (floor division through
``pmod`` and ``div``), computed in stages so that each intermediate value is
evaluated once inside whole-stage generated code. The calendar's per-weekday
tables are literal arrays. Results go back to UTC with the zone's own rules,
so a deadline across a daylight-saving change keeps local business time.

A clock change inside working hours makes that one working day longer or
shorter than ``D``. Deadlines of such calendars are counted in real time: a
literal table lists these days, and their differences are added to ``B`` and
taken off again when ``T`` is turned back into a day.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import lru_cache
from itertools import accumulate
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.timecols import MICROS_PER_DAY, MICROS_PER_HOUR

ORIGIN = "1970-01-05 00:00:00"  # a Monday
MICROS_PER_MINUTE = 60_000_000
CLOCK_CHANGE_YEARS = (1970, 2100)  # clock changes that deadlines account for
_MONDAY = datetime(1970, 1, 5)


def _floordiv(a: str, b: int | str) -> str:
    return f"(({a}) - pmod(({a}), {b})) div {b}"


@lru_cache(maxsize=64)
def changed_days(zone: str, start_minute: int, end_minute: int, days: tuple[int, ...]) -> tuple[tuple[int, int], ...]:
    """Business day number and extra microseconds of each working day with a clock change in its hours."""
    tz = ZoneInfo(zone)
    offset = lambda local: local.replace(tzinfo=tz).utcoffset()
    first, last = (datetime(year, 1, 6) for year in CLOCK_CHANGE_YEARS)
    found = []
    for n in range((first - _MONDAY).days, (last - _MONDAY).days):
        if n % 7 in days:
            day = _MONDAY + timedelta(days=n)
            extra = offset(day + timedelta(minutes=start_minute)) - offset(day + timedelta(minutes=end_minute))
            if extra:
                number = n // 7 * len(days) + days.index(n % 7)
                found.append((number, extra // timedelta(microseconds=1)))
    return tuple(found)


class BusinessCalendar:
    """Literal tables of one calendar, as SQL expression fragments."""

    def __init__(self, timezone: str, start_minute: int, end_minute: int,
                 working_days: list[int] | tuple[int, ...]):
        days = sorted(set(working_days))
        if not days:
            raise ValueError("a business calendar needs at least one working day")
        if end_minute <= start_minute:
            raise ValueError("a business calendar needs closing time after opening time")
        if "'" in timezone:
            raise ValueError(f"bad zone name {timezone!r}")
        self.tz = timezone
        self.k = len(days)
        self.start = start_minute * MICROS_PER_MINUTE
        self.length = (end_minute - start_minute) * MICROS_PER_MINUTE
        self.days = "array(" + ", ".join(str(d) for d in days) + ")"
        self.before = "array(" + ", ".join(str(sum(1 for d in days if d < w)) for w in range(7)) + ")"
        self.works = "array(" + ", ".join("true" if w in days else "false" for w in range(7)) + ")"
        self.changed = changed_days(timezone, start_minute, end_minute, tuple(days))

    def elapsed(self, ts_col: str, prefix: str, df: DataFrame) -> DataFrame:
        """Add ``<prefix>_b``: business microseconds before the local time of ``ts_col``.

        ``<prefix>_open`` tells whether that time lies within working hours.
        """
        us, day, b = f"{prefix}_us", f"{prefix}_day", f"{prefix}_b"
        df = df.withColumn(us, F.expr(
            f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'{ORIGIN}', "
            f"convert_timezone('UTC', '{self.tz}', `{ts_col}`))"))
        df = df.withColumn(day, F.expr(_floordiv(f"`{us}`", MICROS_PER_DAY)))
        dow = f"CAST(pmod(`{day}`, 7) + 1 AS INT)"
        df = df.withColumn(b, F.expr(
            f"({_floordiv(f'`{day}`', 7)} * {self.k} + element_at({self.before}, {dow})) "
            f"* {self.length} + CASE WHEN element_at({self.works}, {dow}) THEN "
            f"least(greatest(`{us}` - `{day}` * {MICROS_PER_DAY} - {self.start}, 0), "
            f"{self.length}) ELSE 0 END"))
        df = df.withColumn(f"{prefix}_open", F.expr(
            f"element_at({self.works}, {dow}) AND `{us}` - `{day}` * {MICROS_PER_DAY} >= {self.start} "
            f"AND `{us}` - `{day}` * {MICROS_PER_DAY} < {self.start} + {self.length}"))
        return df.drop(us, day)

    def at(self, q: str, r: str) -> str:
        """SQL for business day ``q`` at ``r`` microseconds after opening, in UTC."""
        day = f"({_floordiv(q, self.k)} * 7 + element_at({self.days}, CAST(pmod({q}, {self.k}) + 1 AS INT)))"
        local = (f"timestampadd(MICROSECOND, {day} * {MICROS_PER_DAY} + {self.start} + ({r}), "
                 f"TIMESTAMP_NTZ'{ORIGIN}')")
        return f"convert_timezone('{self.tz}', 'UTC', {local})"


    def changed_before(self, value: str, marks: list[int]) -> str:
        """SQL for how many of the ``marks``, one for each changed day, lie below ``value``."""
        return f"size(filter({_longs(marks)}, mark -> mark < {value}))"

    def extra(self, count: str) -> str:
        """SQL for the extra time of the first ``count`` changed days."""
        return f"element_at({_longs(self._sums())}, {count} + 1)"

    def _sums(self) -> list[int]:
        return [0, *accumulate(extra for _, extra in self.changed)]

    def real_elapsed(self, df: DataFrame, prefix: str, ts_col: str) -> DataFrame:
        """Add ``<prefix>_q``, the business day that ``ts_col`` is in or before, and ``<prefix>_t``, the real working time before it."""
        b, q = f"{prefix}_b", f"{prefix}_q"
        days = [day for day, _ in self.changed]
        df = df.withColumn(q, F.expr(_floordiv(f"`{b}`", self.length)))
        return df.withColumn(f"{prefix}_t", F.expr(
            f"`{q}` * {self.length} + {self.extra(self.changed_before(f'`{q}`', days))} "
            f"+ CASE WHEN `{prefix}_open` THEN timestampdiff(MICROSECOND, {self.at(f'`{q}`', '0')}, `{ts_col}`) "
            f"ELSE 0 END"))

    def real_due(self, df: DataFrame, prefix: str, ts_col: str, hours: str, out: str) -> DataFrame:
        """Add ``out``, the deadline in real time, for a calendar with changed days."""
        q, t, n = (f"{prefix}_{name}" for name in ("q", "t", "n"))
        days = [day for day, _ in self.changed]
        ends = [(day + 1) * self.length + total for day, total in zip(days, self._sums()[1:])]
        df = self.real_elapsed(df, prefix, ts_col).withColumn(
            t, F.expr(f"`{t}` + CAST(`{hours}` AS BIGINT) * {MICROS_PER_HOUR}"))
        df = df.withColumn(n, F.expr(self.changed_before(f"`{t}`", ends)))
        df = df.withColumn(t, F.expr(f"`{t}` - {self.extra(f'`{n}`')}"))
        # A lengthened day ends later than its usual length says.
        df = df.withColumn(q, F.expr(
            f"least({_floordiv(f'`{t}` - 1', self.length)}, get({_longs(days)}, `{n}`))"))
        return df.withColumn(out, F.expr(
            f"CASE WHEN `{ts_col}` IS NOT NULL AND `{hours}` IS NOT NULL AND `{hours}` <> 0 THEN "
            f"timestampadd(MICROSECOND, `{t}` - `{q}` * {self.length}, {self.at(f'`{q}`', '0')}) END")).drop(q, t, n)


def _longs(values: list[int]) -> str:
    return "array(" + ", ".join(f"{value}L" for value in values) + ")"


def _settle(df: DataFrame, outputs: list[str]) -> DataFrame:
    """Emit the finished columns through a one-element generator.

    Filters on a computed column are normally rewritten into the expression
    that produced it and pushed down; for these multi-stage formulas that
    would copy the whole arithmetic into every filter. Reading the values out
    of ``inline(array(struct(...)))`` keeps later filters on the computed
    values, while filters on other columns still reach the scan.
    """
    keep = [c for c in df.columns if c not in outputs]
    packed = F.array(F.struct(*[F.col(c).alias(c) for c in outputs]))
    return df.select(*keep, F.inline(packed))


def with_next_business_moment(df: DataFrame, ts_col: str, out: str, cal: BusinessCalendar
                              ) -> DataFrame:
    """Add ``out``: ``ts_col`` if within local ``[start, end)`` on a working day, else the next opening."""
    p = "_bt_nbm"
    df = cal.elapsed(ts_col, p, df)
    df = df.withColumn(f"{p}_q", F.expr(_floordiv(f"`{p}_b`", cal.length)))
    df = df.withColumn(out, F.expr(
        f"CASE WHEN `{p}_open` THEN `{ts_col}` WHEN `{ts_col}` IS NOT NULL THEN "
        f"{cal.at(f'`{p}_q`', f'`{p}_b` - `{p}_q` * {cal.length}')} END"))
    return _settle(df.drop(f"{p}_b", f"{p}_q", f"{p}_open"), [out])


def with_business_due(df: DataFrame, ts_col: str, outputs: dict[str, str], cal: BusinessCalendar
                      ) -> DataFrame:
    """Add one deadline column per ``{out: hours_col}``: the hours spent in working time.

    Time is counted from the next business moment of ``ts_col``. NULL or zero
    hours give NULL.
    """
    p = "_bt_due"
    df = cal.elapsed(ts_col, p, df)
    for out, hours in outputs.items():
        if cal.changed:
            df = cal.real_due(df, p, ts_col, hours, out)
            continue
        t, q = f"{p}_t", f"{p}_q"
        df = df.withColumn(t, F.expr(f"`{p}_b` + CAST(`{hours}` AS BIGINT) * {MICROS_PER_HOUR}"))
        df = df.withColumn(q, F.expr(_floordiv(f"`{t}` - 1", cal.length)))
        df = df.withColumn(out, F.expr(
            f"CASE WHEN `{ts_col}` IS NOT NULL AND `{hours}` IS NOT NULL AND `{hours}` <> 0 "
            f"THEN {cal.at(f'`{q}`', f'`{t}` - `{q}` * {cal.length}')} END"))
        df = df.drop(t, q)
    return _settle(df.drop(f"{p}_b", f"{p}_open"), list(outputs))


def with_working_time(df: DataFrame, start_col: str, end_col: str, out: str, cal: BusinessCalendar) -> DataFrame:
    """Add ``out``: the microseconds of working time from ``start_col`` to ``end_col``."""
    begin, end = "_bt_begin", "_bt_end"
    for prefix, ts_col in ((begin, start_col), (end, end_col)):
        df = cal.elapsed(ts_col, prefix, df)
        df = cal.real_elapsed(df, prefix, ts_col) if cal.changed else df.withColumn(f"{prefix}_t", F.col(f"{prefix}_b"))
    helpers = [f"{prefix}_{name}" for prefix in (begin, end) for name in ("b", "q", "t", "open")]
    return _settle(df.withColumn(out, F.col(f"{end}_t") - F.col(f"{begin}_t")).drop(*helpers), [out])
