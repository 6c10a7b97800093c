"""Column expressions for the free text the scrapers deliver.

All are native Spark expressions (no Python on executors): team-name keys,
odds text, offer titles, links and the packed LoL statistics.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Noise words deleted from bookmaker team names, case-sensitively and anywhere
# in the name, in this order, before the name is compared with stored names.
NOISE_WORDS = ("Team", "Clan", "Gaming", "Esports", "eSports", "team", "clan", "gaming", "esports")

# A decimal number with a point and an optional exponent; anything else in an
# odds cell (decimal commas, letters, NaN, dashes, empty text) is unreadable.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# '<value> (<percent>%)', the value starting the text or following whitespace.
VALUE_PCT_PATTERN = r"(?:^|\s)([0-9]+(?:\.[0-9]+)?) \(([0-9]+(?:\.[0-9]+)?)%\)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c: Column | str) -> Column:
    """Remove outer whitespace, tabs included (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalize_name(c: Column | str) -> Column:
    """Outer whitespace removed, lower-cased."""
    return F.lower(strip_outer(c))


def strip_noise(c: Column | str) -> Column:
    """Delete every noise word, in order, then normalize."""
    out = _col(c)
    for word in NOISE_WORDS:
        out = F.replace(out, F.lit(word), F.lit(""))
    return normalize_name(out)


def word_key(c: Column | str) -> Column:
    """Letters of any script, digits and underscore only, lower-cased."""
    return F.lower(F.regexp_replace(_col(c), r"[^\p{L}\p{N}_]+", ""))


def parse_decimal(c: Column | str) -> Column:
    """Odds text read as a finite decimal number, else null. '0' reads as 0.0."""
    text = strip_outer(c)
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def title_text(c: Column | str) -> Column:
    """Everything before the last space; the whole title without a space."""
    title = _col(c)
    after = F.substring_index(title, " ", -1)
    return F.when(F.instr(title, " ") > 0,
                  F.substring(title, F.lit(1), F.length(title) - F.length(after) - 1)
                  ).otherwise(title)


def title_id(c: Column | str) -> Column:
    """Everything after the last space; null without a space."""
    title = _col(c)
    return F.when(F.instr(title, " ") > 0, F.substring_index(title, " ", -1))


def _dash_pos(c: Column) -> Column:
    return F.instr(c, " - ")


def team_a(c: Column | str) -> Column:
    """Text before the first ' - ', untrimmed; null without one."""
    text = _col(c)
    pos = _dash_pos(text)
    return F.when(pos > 0, F.substring(text, F.lit(1), pos - 1))


def team_b(c: Column | str) -> Column:
    """Text after the first ' - ', untrimmed; null without one."""
    text = _col(c)
    pos = _dash_pos(text)
    return F.when(pos > 0, F.substring(text, pos + 3, F.length(text)))


def link_id(c: Column | str) -> Column:
    """First run of digits with a '/' directly on both sides, as a long."""
    return F.regexp_extract(_col(c), r"/([0-9]+)/", 1).try_cast("long")


def record_counts(c: Column | str) -> tuple[Column, Column]:
    """(games, win rate) from a win-loss record such as '12W - 4L'.

    The text must hold exactly two runs of digits; the win rate is null for a
    record of no games.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"([0-9]+)"), 1)
    ok = F.size(runs) == 2
    wins = F.when(ok, F.get(runs, 0).try_cast("long"))
    losses = F.when(ok, F.get(runs, 1).try_cast("long"))
    games = wins + losses
    rate = F.try_divide(wins.cast("double"), games.cast("double"))
    return games, rate


def value_pct(c: Column | str) -> tuple[Column, Column]:
    """(value, percent) of the first '<x> (<y>%)' in the text, else nulls."""
    text = _col(c)
    value = F.regexp_extract(text, VALUE_PCT_PATTERN, 1).try_cast("double")
    pct = F.regexp_extract(text, VALUE_PCT_PATTERN, 2).try_cast("double")
    return value, pct


def year_prefix(c: Column | str) -> Column:
    """First four characters of a date text."""
    return F.substring(_col(c), F.lit(1), F.lit(4))
