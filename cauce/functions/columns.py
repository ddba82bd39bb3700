"""Column expressions for text, numbers, dates, arrays and maps.

Each ``*_of`` function builds a native Spark ``Column`` (so whole-stage code generation keeps it in
the JVM); each ``with_*`` function appends one such column to a table. NULL in gives NULL out unless
stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The five ASCII vowels; accented letters are not vowels here.
VOWELS = ["a", "e", "i", "o", "u"]


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


# --- dates -----------------------------------------------------------------------------------------

def iso_date_of(col: ColumnOrName) -> Column:
    """The date written exactly as ``YYYY-MM-DD`` (a real calendar day), else NULL.

    Slashes, day-first order, a time part, blanks or an impossible day such as 2023-02-30 give NULL.
    """
    c = _c(col)
    return F.when(c.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))


# --- numbers ---------------------------------------------------------------------------------------

def square_of(col: ColumnOrName) -> Column:
    """x², widened to 64 bits first so that 32-bit input cannot overflow."""
    c = _c(col).cast("long")
    return c * c


def is_even_of(col: ColumnOrName) -> Column:
    """Parity flag; ``pmod`` keeps negative numbers right (-3 % 2 is -1 in Spark)."""
    return F.pmod(_c(col), F.lit(2)) == 0


def sign_of(col: ColumnOrName) -> Column:
    """-1, 0 or 1 as an integer."""
    return F.signum(_c(col)).cast("int")


def is_single_digit_of(col: ColumnOrName) -> Column:
    """Whether an integer lies in -9..9."""
    return _c(col).between(-9, 9)


def is_digit_palindrome_of(col: ColumnOrName) -> Column:
    """Whether the decimal digits of |x| read the same backwards."""
    digits = F.abs(_c(col).cast("long")).cast("string")
    return digits == F.reverse(digits)


def circle_area_of(col: ColumnOrName) -> Column:
    """πr²."""
    return F.pi() * F.pow(_c(col).cast("double"), F.lit(2))


def age_at_of(col: ColumnOrName, as_of_year: int = 2023) -> Column:
    """Age reached in ``as_of_year`` by someone born in the given year."""
    return F.lit(as_of_year) - _c(col)


def is_leap_year_of(col: ColumnOrName) -> Column:
    """Gregorian leap year: divisible by 4 and not by 100, or divisible by 400."""
    y = _c(col)
    return ((F.pmod(y, F.lit(4)) == 0) & (F.pmod(y, F.lit(100)) != 0)) | (F.pmod(y, F.lit(400)) == 0)


def weighted_score_of(cols: list[ColumnOrName], weights: list[float], divisor: float) -> Column:
    """Σ weightᵢ·colᵢ / divisor; NULL if any input is NULL."""
    total = None
    for col, w in zip(cols, weights, strict=True):
        term = F.lit(float(w)) * _c(col)
        total = term if total is None else total + term
    return total / F.lit(float(divisor))


# --- text ------------------------------------------------------------------------------------------

def length_of(col: ColumnOrName) -> Column:
    """Length in code points."""
    return F.length(_c(col))


def reversed_of(col: ColumnOrName) -> Column:
    """Code points in reverse order."""
    return F.reverse(_c(col))


def upper_of(col: ColumnOrName) -> Column:
    """Upper case (full Unicode mapping, so ``ß`` becomes ``SS``)."""
    return F.upper(_c(col))


def trim_upper_of(col: ColumnOrName) -> Column:
    """Upper case after removing leading and trailing white space, tabs and newlines included."""
    return F.upper(F.regexp_replace(_c(col), r"\A\s+|\s+\z", ""))


def word_count_of(col: ColumnOrName) -> Column:
    """Number of maximal runs of non-white-space characters; 0 for empty text."""
    return F.regexp_count(_c(col), F.lit(r"\S+")).cast("int")


def is_digits_of(col: ColumnOrName) -> Column:
    """Non-empty and only ASCII digits (``\\z``, since ``$`` would accept a final newline)."""
    return _c(col).rlike(r"\A[0-9]+\z")


def is_palindrome_of(col: ColumnOrName) -> Column:
    """Whether the text equals its reverse, exactly."""
    c = _c(col)
    return c == F.reverse(c)


def starts_with_vowel_of(col: ColumnOrName) -> Column:
    """Whether the first code point, lower-cased, is an ASCII vowel; false for empty text."""
    return F.lower(F.substring(_c(col), 1, 1)).isin(*VOWELS)


def is_vowel_of(col: ColumnOrName) -> Column:
    """Whether the text is exactly one ASCII vowel, in either case."""
    return F.lower(_c(col)).isin(*VOWELS)


def is_empty_of(col: ColumnOrName) -> Column:
    """Whether the text has no characters."""
    return F.length(_c(col)) == 0


def joined_of(cols: list[ColumnOrName], sep: str) -> Column:
    """Join texts with ``sep``, skipping NULLs (empty text when all are NULL)."""
    return F.concat_ws(sep, *[_c(c) for c in cols])


def spanish_bool_of(col: ColumnOrName, true_text: str = "VERDADERO", false_text: str = "FALSO") -> Column:
    """Boolean from the Spanish spellings; any other text or NULL gives NULL."""
    c = _c(col)
    return F.when(c == true_text, F.lit(True)).when(c == false_text, F.lit(False))


# --- arrays ----------------------------------------------------------------------------------------

def array_sum_of(col: ColumnOrName) -> Column:
    """Sum of the non-null elements; 0 for an empty array."""
    return F.aggregate(F.array_compact(_c(col)), F.lit(0.0), lambda acc, x: acc + x)


def array_mean_of(col: ColumnOrName) -> Column:
    """Mean of the non-null elements; NULL for an empty array."""
    arr = F.array_compact(_c(col))
    return F.try_divide(array_sum_of(arr), F.size(arr))


def array_filter_of(col: ColumnOrName, threshold: float) -> Column:
    """Elements strictly above ``threshold``."""
    return F.filter(_c(col), lambda x: x > F.lit(threshold))


def array_scaled_of(col: ColumnOrName, factor: float = 2) -> Column:
    """Every element multiplied by ``factor``."""
    return F.transform(_c(col), lambda x: x * F.lit(factor))


# --- maps ------------------------------------------------------------------------------------------

def map_of_present(entries: dict[str, ColumnOrName]) -> Column:
    """A map from the given keys to their values, leaving out NULL values."""
    pairs = []
    for key, value in entries.items():
        pairs += [F.lit(key), _c(value)]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def map_put_of(col: ColumnOrName, key: str, value: ColumnOrName) -> Column:
    """The map with ``key`` set to ``value``, replacing an existing entry (a duplicate key raises)."""
    kept = F.map_filter(_c(col), lambda k, v: k != F.lit(key))
    return F.map_concat(kept, F.create_map(F.lit(key), _c(value)))


def map_above_of(col: ColumnOrName, threshold: float) -> Column:
    """Entries whose value is strictly above ``threshold``."""
    return F.map_filter(_c(col), lambda k, v: v > F.lit(threshold))


# --- appenders -------------------------------------------------------------------------------------

def with_columns(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Append or replace several computed columns in one projection."""
    return df.withColumns(exprs)


def with_square(df: DataFrame, col: str, name: str = "cuadrado") -> DataFrame:
    return df.withColumn(name, square_of(col))


def with_length(df: DataFrame, col: str, name: str = "largo") -> DataFrame:
    return df.withColumn(name, length_of(col))


def with_is_even(df: DataFrame, col: str, name: str = "par") -> DataFrame:
    return df.withColumn(name, is_even_of(col))


def with_reversed(df: DataFrame, col: str, name: str = "invertido") -> DataFrame:
    return df.withColumn(name, reversed_of(col))


def with_circle_area(df: DataFrame, col: str, name: str = "area") -> DataFrame:
    return df.withColumn(name, circle_area_of(col))


def with_upper(df: DataFrame, col: str, name: str = "mayus") -> DataFrame:
    return df.withColumn(name, upper_of(col))


def with_age(df: DataFrame, col: str, as_of_year: int = 2023, name: str = "edad") -> DataFrame:
    return df.withColumn(name, age_at_of(col, as_of_year))


def with_is_vowel(df: DataFrame, col: str, name: str = "vocal") -> DataFrame:
    return df.withColumn(name, is_vowel_of(col))


def with_concat(df: DataFrame, cols: list[str], sep: str, name: str = "concatenado") -> DataFrame:
    return df.withColumn(name, joined_of(cols, sep))


def with_weighted_score(df: DataFrame, cols: list[str], weights: list[float], divisor: float,
                        name: str = "riesgo_ponderado") -> DataFrame:
    return df.withColumn(name, weighted_score_of(cols, weights, divisor))


def with_trim_upper(df: DataFrame, col: str, name: str = "limpio") -> DataFrame:
    return df.withColumn(name, trim_upper_of(col))


def with_word_count(df: DataFrame, col: str, name: str = "palabras") -> DataFrame:
    return df.withColumn(name, word_count_of(col))


def with_is_digits(df: DataFrame, col: str, name: str = "solo_digitos") -> DataFrame:
    return df.withColumn(name, is_digits_of(col))


def with_array_sum(df: DataFrame, col: str, name: str = "suma") -> DataFrame:
    return df.withColumn(name, array_sum_of(col))


def with_array_mean(df: DataFrame, col: str, name: str = "media") -> DataFrame:
    return df.withColumn(name, array_mean_of(col))


def with_array_filter(df: DataFrame, col: str, threshold: float, name: str = "filtrado") -> DataFrame:
    return df.withColumn(name, array_filter_of(col, threshold))


def with_array_scaled(df: DataFrame, col: str, factor: float = 2, name: str = "escalado") -> DataFrame:
    return df.withColumn(name, array_scaled_of(col, factor))


def with_map_entry(df: DataFrame, col: str, key: str, value: ColumnOrName) -> DataFrame:
    return df.withColumn(col, map_put_of(col, key, value))


def with_map_filter(df: DataFrame, col: str, threshold: float) -> DataFrame:
    return df.withColumn(col, map_above_of(col, threshold))


def with_leap_year(df: DataFrame, col: str, name: str = "bisiesto") -> DataFrame:
    return df.withColumn(name, is_leap_year_of(col))


def classify_numbers(df: DataFrame, col: str) -> DataFrame:
    """Tag an integer column: sign, single digit and digit palindrome."""
    return df.withColumns({
        "signo": sign_of(col),
        "un_digito": is_single_digit_of(col),
        "capicua": is_digit_palindrome_of(col),
    })


def classify_strings(df: DataFrame, col: str) -> DataFrame:
    """Tag a text column: empty and exact palindrome."""
    return df.withColumns({"vacio": is_empty_of(col), "palindromo": is_palindrome_of(col)})
