"""Column expressions for recording file names, header fields and text.

Every function returns a ``Column`` built from Spark built-ins, so it runs
inside whole-stage code generation and never fails on malformed input: a
missing token or tag gives null.

Recording files are named ``<VIN>_<RING>_<FILEINDEX>_<yyyy-MM-dd>_<HH-mm-ss>.mf4``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extension of recording files, matched case-sensitively.
RECORDING_SUFFIX = ".mf4"
# Extension of staged output files.
OUTPUT_SUFFIX = ".parquet"
# Header comment tag that precedes the car name, and its closing bracket.
CAR_TAG = "Car: ["
CAR_TAG_END = "]"
# Pattern of the date and time tokens of a file name.
NAME_TIME_PATTERN = "yyyy-MM-dd HH-mm-ss"
# Text accepted as a number: optional sign, digits with an optional fraction or
# a fraction alone, optional exponent.
NUMERIC_TEXT_REGEX = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# ASCII white space trimmed before reading text as a number.
ASCII_SPACE_REGEX = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path) -> Column:
    """Last segment of a path (text after the last '/')."""
    return F.substring_index(_col(path), "/", -1)


def is_recording_name(name) -> Column:
    """True when a base name ends in '.mf4' (case-sensitive)."""
    return _col(name).endswith(RECORDING_SUFFIX)


def file_stem(name) -> Column:
    """Base name without its final '.mf4'; the name itself if it lacks one."""
    n = _col(name)
    stem = n.substr(F.lit(1), F.length(n) - len(RECORDING_SUFFIX))
    return F.when(n.endswith(RECORDING_SUFFIX), stem).otherwise(n)


def name_tokens(name) -> Column:
    """The stem split on '_' with empty tokens kept."""
    return F.split(file_stem(name), "_", -1)


def name_token(name, index: int) -> Column:
    """Token ``index`` (0-based) of the stem, null when the stem is shorter."""
    return F.get(name_tokens(name), index)


def vehicle_id(name) -> Column:
    """Vehicle identification: the first token of the stem."""
    return name_token(name, 0)


def name_time(name) -> Column:
    """Tokens 4 and 5 read as 'yyyy-MM-dd HH-mm-ss' in UTC.

    Null when either token is missing or the text does not match exactly. An
    explicit '+0000' offset makes the result independent of the session zone.
    """
    tokens = name_tokens(name)
    text = F.concat(F.get(tokens, 3), F.lit(" "), F.get(tokens, 4), F.lit(" +0000"))
    return F.try_to_timestamp(text, F.lit(NAME_TIME_PATTERN + " xx"))


def output_name(name) -> Column:
    """Staged file name: spaces and ':' become '_', '.mf4' becomes '.parquet'."""
    return F.concat(F.translate(file_stem(name), " :", "__"), F.lit(OUTPUT_SUFFIX))


def car_name(comment) -> Column:
    """Text between the first 'Car: [' and the next ']'; null without both."""
    c = _col(comment)
    start = F.instr(c, CAR_TAG)
    rest = c.substr(start + len(CAR_TAG), F.length(c) + 1)
    end = F.instr(rest, CAR_TAG_END)
    return F.when((start > 0) & (end > 0), rest.substr(F.lit(1), end - 1))


def round_to_millis(ts) -> Column:
    """A timestamp rounded to the nearest millisecond, halves up."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_millis(floor_div(micros + 500, 1000))


def floor_div(value: Column, divisor: int) -> Column:
    """Exact integer floor division of a bigint column by a positive constant."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def utc_date(ts) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    days = floor_div(F.unix_micros(_col(ts)), 86_400_000_000)
    return F.date_from_unix_date(days.cast("int"))


def format_utc(ts, pattern: str, session_zone: str) -> Column:
    """A timestamp formatted as its UTC wall-clock time."""
    return F.date_format(F.to_utc_timestamp(_col(ts), session_zone), pattern)


def epoch_seconds(ts) -> Column:
    """A timestamp as fractional seconds since the epoch (double)."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)


def decode_text(raw_bytes) -> Column:
    """Byte string to text: trailing NUL bytes removed, then UTF-8.

    Null when the bytes are not valid UTF-8. Dropping trailing NULs cannot
    change validity, so validity is checked on the whole value.
    """
    text = _col(raw_bytes).cast("string")
    return F.when(F.is_valid_utf8(text), F.rtrim(text, F.lit("\x00")))


def numeric_text(text) -> Column:
    """A text read as a double when it is wholly a decimal number, else null."""
    trimmed = F.regexp_replace(_col(text), ASCII_SPACE_REGEX, "")
    return F.when(trimmed.rlike(NUMERIC_TEXT_REGEX), trimmed.try_cast("double"))


def glob_to_regex(pattern: str) -> str:
    """Translate a file-name glob ('*', '?', '[...]') to an anchored regex."""
    out = ["^"]
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[":
            close = pattern.find("]", i + 1)
            if close == -1:
                out.append(r"\[")
            else:
                body = pattern[i + 1 : close]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = close
        else:
            out.append("\\" + ch if not ch.isalnum() else ch)
        i += 1
    out.append("$")
    return "".join(out)
