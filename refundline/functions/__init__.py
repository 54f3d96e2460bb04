"""Column functions: parsing, cleaning, code mapping and formatting.

Every function here builds a Spark ``Column`` from built-in expressions, so
it runs inside whole-stage code generation on the executors.  ANSI mode is on
in Spark 4, so anything that may meet bad input uses the ``try_`` forms and
returns NULL instead of failing the task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from refundline import codes

_BLANKS = " \t"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Strip surrounding blanks and tabs; a blank value stays ``''``."""
    return F.btrim(col_of(c), F.lit(_BLANKS))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with an empty result turned into NULL."""
    t = clean_text(c)
    return F.when(t != "", t)


def zero_pad(c: Column | str, width: int) -> Column:
    """Restore leading zeros up to ``width``; never shortens a longer value."""
    c = col_of(c)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def digits_to_number(c: Column | str, type_name: str = "int") -> Column:
    """The trimmed text as a number when it is all digits, else NULL."""
    t = clean_text(c)
    return F.when(t.rlike("^[0-9]+$"), t.try_cast(type_name))


def parse_date(c: Column | str, fmt: str = "yyyyMMdd") -> Column:
    """Parse a date strictly; an impossible or badly shaped value gives NULL."""
    c = col_of(c)
    shapes = {
        "yyyyMMdd": "^[0-9]{8}$",
        "M/d/yyyy": "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
        "yyyy-MM-dd": "^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    }
    shape = shapes.get(fmt)
    parsed = F.try_to_date(c, fmt)
    return F.when(c.rlike(shape), parsed) if shape else parsed


def parse_stamp(c: Column | str, fmt: str) -> Column:
    """Parse a stamp such as ``yyyyMMddHHmmss`` into TIMESTAMP_NTZ, NULL if impossible."""
    return F.try_to_timestamp(col_of(c), F.lit(fmt)).cast("timestamp_ntz")


def open_ended_date(c: Column | str) -> Column:
    """A missing effective, end or as-of date becomes the open-end sentinel."""
    return F.coalesce(col_of(c), F.lit(codes.OPEN_END_DATE).cast("date"))


def implied_decimal(c: Column | str, width: int, scale: int, precision: int = 10) -> Column:
    """Fixed-width number with an implied decimal point.

    Blank is zero.  An explicit point truncates the fraction to ``scale``
    digits.  Otherwise the point goes ``width - scale`` characters from the
    left of the trimmed text, so a short value has no fraction at all.
    Anything that is not digits (with at most one point) gives NULL.
    """
    t = clean_text(c)
    whole = width - scale
    target = f"decimal({precision},{scale})"
    explicit = F.concat(
        F.regexp_extract(t, r"^([0-9]*)\.([0-9]*)$", 1),
        F.lit("."),
        F.substring(F.regexp_extract(t, r"^([0-9]*)\.([0-9]*)$", 2), 1, scale),
        F.lit("0"),
    )
    implied = F.when(
        F.length(t) > whole,
        F.concat(F.substring(t, 1, whole), F.lit("."), F.substring(t, whole + 1, 1 << 20)),
    ).otherwise(t)
    return (
        F.when(t == "", F.lit(0).cast(target))
        .when(t.rlike(r"^[0-9]*\.[0-9]*$") & t.rlike("[0-9]"), F.concat(F.lit("0"), explicit).try_cast(target))
        .when(t.rlike("^[0-9]+$"), implied.try_cast(target))
    )


def thousandths(c: Column | str, precision: int = 10) -> Column:
    """Digits holding thousandths as an exact decimal (``0000090000`` is 90.000)."""
    t = clean_text(c)
    return F.when(
        t.rlike("^[0-9]+$"),
        (t.try_cast("decimal(38,0)") / F.lit(1000)).try_cast(f"decimal({precision},3)"),
    )


def format_quantity(c: Column | str, width: int = 11) -> Column:
    """Thousandths shown with three decimals and zero-padded to ``width``."""
    t = clean_text(c)
    shown = (t.try_cast("decimal(38,0)") / F.lit(1000)).cast("decimal(38,3)").cast("string")
    return F.when(t.rlike("^[0-9]+$"), zero_pad(shown, width))


def map_code(c: Column | str, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Exact, case-sensitive lookup in a code table; unknown values give ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked_up = F.try_element_at(F.create_map(*pairs), col_of(c))
    return looked_up if default is None else F.coalesce(looked_up, F.lit(default))


def code_is(c: Column | str, *values: str) -> Column:
    return col_of(c).isin(list(values))


def qualifier_is_npi(q: Column | str) -> Column:
    """Qualifier 01 (or unpadded 1) marks an NPI."""
    return F.coalesce(clean_text(q).isin("01", "1"), F.lit(False))


def qualifier_is_ncpdp(q: Column | str) -> Column:
    """Qualifier 07 (or unpadded 7) marks an NCPDP pharmacy ID."""
    return F.coalesce(clean_text(q).isin("07", "7"), F.lit(False))


def resolve_provider_id(
    qual: Column | str, prov_id: Column | str, alt_qual: Column | str, alt_id: Column | str, kind: str
) -> Column:
    """The main ID when its qualifier is of ``kind``, else the alternate one, else NULL."""
    test = qualifier_is_npi if kind == "npi" else qualifier_is_ncpdp
    return F.when(test(qual), blank_to_null(prov_id)).when(test(alt_qual), blank_to_null(alt_id))


def claim_type(c: Column | str) -> Column:
    """Adjustment code to claim type: blank is O (original); A and D pass; others NULL."""
    t = clean_text(c)
    return F.when(t == "", F.lit("O")).when(t.isin("A", "D"), t)


def indicator_flag(c: Column | str, true_values: Iterable[str] = ("Y",), false_values: Iterable[str] = ("N",)) -> Column:
    """Indicator text to boolean from explicit true and false sets; anything else is NULL."""
    t = clean_text(c)
    return F.when(t.isin(list(true_values)), F.lit(True)).when(t.isin(list(false_values)), F.lit(False))


def julian_date(d: Column | str, long_year: bool = False) -> Column:
    """``yyDDD`` (or ``yyyyDDD``) of a date: year then zero-padded day of year."""
    d = col_of(d)
    year = F.year(d)
    yy = F.lpad(year.cast("string"), 4, "0") if long_year else F.lpad(F.pmod(year, F.lit(100)).cast("string"), 2, "0")
    return F.concat(yy, F.lpad(F.dayofyear(d).cast("string"), 3, "0"))


# The greatest claim id that fits the 8-digit sequence of a claim number.
MAX_CLAIM_ID = 99_999_999


def claim_number(src: Column | str, received_dt: Column | str, received_id: Column | str, style: str = "plain") -> Column:
    """Internal claim number: source digit, '0', date in Julian form and an 8-digit sequence.

    Styles: ``plain`` (15 digits), ``dashed`` (sequence split 2-3-3 with dashes) and
    ``long_year`` (four-digit year).  NULL when the sequence does not fit 8 digits.
    """
    rid = col_of(received_id)
    q = F.lpad(rid.cast("string"), 8, "0")
    src = col_of(src)
    if style == "plain":
        text = F.concat(src, F.lit("0"), julian_date(received_dt), q)
    elif style == "dashed":
        text = F.concat(
            src, F.lit("0-"), julian_date(received_dt), F.lit("-"),
            F.substring(q, 1, 2), F.lit("-"), F.substring(q, 3, 3), F.lit("-"), F.substring(q, 6, 3),
        )
    elif style == "long_year":
        text = F.concat(src, F.lit("0"), julian_date(received_dt, long_year=True), q)
    else:
        raise ValueError(f"unknown claim number style {style!r}")
    return F.when((rid >= 0) & (rid <= MAX_CLAIM_ID), text)


def json_object(*cols: Column | str) -> Column:
    """A JSON object of the given columns, in order, with NULLs written as null."""
    return F.to_json(F.struct(*[col_of(c) for c in cols]), {"ignoreNullFields": "false"})


def json_array_of(c: Column | str) -> Column:
    """A code as a one-element JSON array, e.g. ``["301"]``."""
    return F.to_json(F.array(col_of(c)))


def bad_char_columns(names: Iterable[str], pattern: str = codes.DISALLOWED_CHARS) -> Column:
    """Names of the fields (in the given order) holding a disallowed character; NULL is clean."""
    flags = [F.when(F.col(n).cast("string").rlike(pattern), F.lit(n)) for n in names]
    return F.array_compact(F.array(*flags))


def apply_sign(flag: Column | str, amount: Column | str) -> Column:
    """Negate the amount when the flag is 1."""
    return F.when(col_of(flag) == 1, -col_of(amount)).otherwise(col_of(amount))


def slug(c: Column | str) -> Column:
    """A name as a path segment: spaces and hyphens become underscores, lower case."""
    return F.lower(F.regexp_replace(col_of(c), "[ -]", "_"))


def text_as_number(c: Column | str) -> Column:
    """Text ID read as a whole number ('010' is 10); NULL unless all digits after trimming."""
    return digits_to_number(c, "bigint")


def null_safe_true(c: Column | str) -> Column:
    return F.coalesce(col_of(c), F.lit(False))
