"""PII format definitions: how each format is matched, validated, encoded as symbols and rendered back to text.

Validation, encoding and rendering are Spark SQL expressions over the variables ``_value`` (the matched text) and
``_new`` (the permuted symbols). A pseudonym preserves the format of its original and passes the same validation.
"""

from __future__ import annotations

from dataclasses import dataclass

from tablewright.functions.sql import let, literal


@dataclass(frozen=True)
class PiiFormat:
    """A single text format for one kind of PII.

    Attributes:
        kind: the PII type. Formats of one kind share a key, so values with the same symbols share a pseudonym.
        shape: a Java regex with no capturing groups and only bounded quantifiers, so matching takes linear time.
        is_valid: SQL predicate that checks whether the matched text is a valid value.
        symbols: SQL for the array of integers to permute.
        radices: SQL for the number of possible values of each symbol.
        written: SQL that renders the text with the permuted symbols substituted in.
        before: a lookbehind that restricts where a match may start, in addition to the word boundary.
        after: a lookahead that restricts where a match may end, in addition to the word boundary.
    """

    kind: str
    shape: str
    is_valid: str
    symbols: str
    radices: str
    written: str
    before: str = ""
    after: str = ""


_DIGIT, _LETTER_OR_DIGIT = "[0-9]", "[A-Za-z0-9]"

# English month names. The first three letters of each are its abbreviation.
_MONTHS = "January February March April May June July August September October November December".split()


def _extract_characters(text: str, char_class: str) -> str:
    return f"regexp_extract_all({text}, '{char_class}', 0)"


def _base_char_code(character: str) -> str:
    """Return SQL for the ASCII code of ``0``, ``A`` or ``a``, depending on the character's class."""
    return f"CASE WHEN {character} <= '9' THEN 48 WHEN {character} <= 'Z' THEN 65 ELSE 97 END"


def _to_symbols(text: str, char_class: str) -> str:
    return f"transform({_extract_characters(text, char_class)}, _c -> ascii(_c) - {_base_char_code('_c')})"


def _radices(text: str, char_class: str) -> str:
    return f"transform({_extract_characters(text, char_class)}, _c -> if(_c <= '9', 10, 26))"


def _substitute_symbols(text: str, char_class: str, symbols: str) -> str:
    """Return SQL that replaces the characters matching ``char_class`` with ``symbols`` in order, preserving case."""
    original_char = "right(_part, 1)"
    replaced = f"concat(left(_part, length(_part) - 1), chr({_base_char_code(original_char)} + _fill[_n]))"
    parts = f"transform(split({text}, '(?<={char_class})'), (_part, _n) -> if(_n < size(_fill), {replaced}, _part))"
    return let("_fill", symbols, f"array_join({parts}, '')")


def _luhn_sum(digits: str) -> str:
    doubled = f"transform(reverse({digits}), (_d, _n) -> if(_n % 2 = 0, _d, 2 * _d - if(_d > 4, 9, 0)))"
    return f"aggregate({doubled}, 0, (_sum, _d) -> _sum + _d)"


def _card_format() -> PiiFormat:
    """Build the card format: 13 to 19 digits with a Luhn check digit. The leading industry digit is preserved."""
    digits = _to_symbols("_value", _DIGIT)
    middle_digits = "substring(_value, 2, length(_value) - 2)"
    payload = "concat(array(int(left(_value, 1))), _new)"
    check_digit = f"pmod(-{_luhn_sum(f'concat({payload}, array(0))')}, 10)"
    return PiiFormat(
        kind="card",
        shape=r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        before=r"(?<!\d\.)",
        is_valid=f"{_luhn_sum(digits)} % 10 = 0",
        symbols=_to_symbols(middle_digits, _DIGIT),
        radices=_radices(middle_digits, _DIGIT),
        written=_substitute_symbols(
            "_value", _DIGIT, f"concat({payload}, array({check_digit}))"
        ),
    )


def _modulo_97(text: str) -> str:
    step = (
        "if(_c <= '9', _rest * 10 + ascii(_c) - 48, _rest * 100 + ascii(_c) - 55) % 97"
    )
    return f"aggregate({_extract_characters(text, _LETTER_OR_DIGIT)}, 0, (_rest, _c) -> {step})"


def _iban_format() -> PiiFormat:
    """Build the IBAN format, with two mod-97 check digits. The country code is preserved."""
    country = "left(_value, 2)"
    account = "substring(_value, 5)"

    def compute_check_digits(account_expr: str) -> str:
        rearranged = f"concat({account_expr}, {country}, '00')"
        return f"lpad(string(98 - {_modulo_97(rearranged)}), 2, '0')"

    return PiiFormat(
        kind="iban",
        shape=r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
        is_valid=f"substring(_value, 3, 2) = {compute_check_digits(account)}",
        symbols=_to_symbols(account, _LETTER_OR_DIGIT),
        radices=_radices(account, _LETTER_OR_DIGIT),
        written=let(
            "_account",
            _substitute_symbols(account, _LETTER_OR_DIGIT, "_new"),
            f"concat({country}, {compute_check_digits('_account')}, _account)",
        ),
    )


def _ssn_format() -> PiiFormat:
    """Build the SSN format: area 001 to 899 except 666, group 01 to 99, serial 0001 to 9999."""
    area, group, serial = (
        f"int(split_part(_value, '-', {part}))" for part in (1, 2, 3)
    )
    return PiiFormat(
        kind="ssn",
        shape=r"\d{3}-\d{2}-\d{4}",
        before=r"(?<!\d-)",
        after=r"(?!-\d)",
        is_valid=f"{area} BETWEEN 1 AND 899 AND {area} != 666 AND {group} > 0 AND {serial} > 0",
        symbols=f"array({area} - if({area} > 666, 2, 1), {serial} - 1, {group} - 1)",
        radices="array(898, 9999, 99)",
        written="format_string('%03d-%02d-%04d', _new[0] + if(_new[0] >= 665, 2, 1), _new[2] + 1, _new[1] + 1)",
    )


def _phone_format() -> PiiFormat:
    """Build the phone format: international (8 to 15 digits) or North American. The country code is preserved."""
    country_code = r"regexp_extract(_value, r'^\+(\d{1,3}(?=\D)|\d)', 0)"
    national_number = f"substring(_value, length({country_code}) + 1)"
    north_american_pattern = (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+1 \d{3} \d{3} \d{4}"
    )
    return PiiFormat(
        kind="phone",
        shape=north_american_pattern
        + r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12}",
        is_valid=f"regexp_count(_value, '{_DIGIT}') BETWEEN 8 AND 15",
        symbols=_to_symbols(national_number, _DIGIT),
        radices=_radices(national_number, _DIGIT),
        written=f"concat({country_code}, {_substitute_symbols(national_number, _DIGIT, '_new')})",
    )


def _ip_address_format() -> PiiFormat:
    """Build the IPv4 format: four octets without leading zeros. Each octet keeps its number of digits."""
    octets = "split(_value, '[.]')"
    min_value = "array(0, 10, 100)[length(_part) - 1]"
    radix = "array(10, 90, 156)[length(_part) - 1]"
    return PiiFormat(
        kind="ip_address",
        shape=r"\d{1,3}(?:\.\d{1,3}){3}",
        before=r"(?<!\d\.)",
        after=r"(?!\.\d)",
        is_valid=f"forall({octets}, _part -> int(_part) >= {min_value} AND int(_part) <= 255)",
        symbols=f"transform({octets}, _part -> int(_part) - {min_value})",
        radices=f"transform({octets}, _part -> {radix})",
        written=f"array_join(transform({octets}, (_part, _n) -> _new[_n] + {min_value}), '.')",
    )


def _fixed_width_date_format(pattern: str, date_format: str) -> PiiFormat:
    """Build a date format for 1900 to 2099. The range has 17 * 4297 days, which gives the two Feistel halves.

    ``date_format`` must be fixed-width. A trailing hour, if ``pattern`` allows one, is preserved.
    """
    day_offset = f"datediff(try_to_date(left(_value, {len(date_format)}), '{date_format}'), DATE '1900-01-01')"
    new_date = f"date_format(date_add(DATE '1900-01-01', _new[0] + 17 * _new[1]), '{date_format}')"
    return PiiFormat(
        kind="date",
        shape=pattern,
        is_valid=f"{day_offset} >= 0 AND {day_offset} < 17 * 4297",
        symbols=f"array({day_offset} % 17, int({day_offset} DIV 17))",
        radices="array(17, 4297)",
        written=f"concat({new_date}, substring(_value, {len(date_format) + 1}))",
    )


def _flexible_date_format() -> PiiFormat:
    """Build a date format for 1900 to 2099 that allows month names, unpadded numbers and either day/month order.

    Not every date fits a given layout, so a date is permuted only among those that do: the month keeps its
    width, and the day stays within 1 to 9, 10 to 12 or 13 to 31. A leap day maps to a leap day in one of the
    7 * 7 leap years. May has three letters, so it is treated as an abbreviation.
    """
    month_abbrs = [name[:3] for name in _MONTHS]
    month_name_pattern = (
        f"(?=[A-S])(?:{'|'.join(dict.fromkeys(_MONTHS + month_abbrs))})"
    )
    first_field, second_field, year = (
        f"split(_value, '[ ,./-]+')[{index}]" for index in range(3)
    )
    is_day_first = r"_value RLIKE r'^(?:1[3-9]|[23]\d|\d+[ -][A-Z])'"
    day_text = f"if({is_day_first}, {first_field}, {second_field})"
    month_text = f"if({is_day_first}, {second_field}, {first_field})"
    month = f"coalesce(try_cast(_name AS int), int(array_position({literal(month_abbrs)}, left(_name, 3))))"

    def bind_date_fields(body: str) -> str:
        return let(
            "_day", day_text, let("_name", month_text, let("_month", month, body))
        )

    def format_month(month_number: str) -> str:
        name = f"{literal(_MONTHS)}[{month_number} - 1]"
        return f"if(_name < 'A', lpad({month_number}, length(_name), '0'), if(length(_name) = 3, left({name}, 3), {name}))"

    # Candidate dates are encoded as 100 * month + day.
    has_same_width = f"if(_name < 'A', (_m > 9) = (_month > 9), length({format_month('_m')}) = length(_name))"
    min_day = "CASE WHEN int(_day) > 12 THEN 13 WHEN int(_day) > 9 THEN 10 ELSE 1 END"
    max_day = f"CASE {min_day} WHEN 1 THEN 9 WHEN 10 THEN 12 ELSE day(last_day(make_date(1900, _m, 1))) END"
    month_dates = f"sequence(100 * _m + {min_day}, 100 * _m + {max_day})"
    candidate_dates = f"flatten(transform(filter(sequence(1, 12), _m -> {has_same_width}), _m -> {month_dates}))"

    is_leap_day = "_month = 2 AND int(_day) = 29"
    leap_year_index = f"((int({year}) - 1904) DIV 4)"
    non_leap_day_symbols = f"array(int({year}) - 1900, array_position({candidate_dates}, 100 * _month + int(_day)) - 1)"
    new_day = "lpad(_chosen % 100, length(_day), '0')"
    new_month = format_month("int(_chosen DIV 100)")
    new_year = (
        f"string(if({is_leap_day}, 1904 + 4 * (_new[0] + 7 * _new[1]), 1900 + _new[0]))"
    )
    fields = f"if({is_day_first}, array({new_day}, {new_month}), array({new_month}, {new_day}))"
    delimited_fields = f"zip_with({fields}, {_extract_characters('_value', '[ ,./-]+')}, (_field, _gap) -> concat(_field, _gap))"
    new_month_day = f"if({is_leap_day}, 229, {candidate_dates}[_new[1]])"
    numeric_field_pattern = r"/\d{1,2}/|\.\d{1,2}\.|-\d{1,2}-"
    return PiiFormat(
        kind="date",
        shape=rf"(?:\d{{1,2}}(?:{numeric_field_pattern}|[ -]{month_name_pattern}[ -])|{month_name_pattern}\.? \d{{1,2}},? )(?:19|20)\d\d",
        before=r"(?<!\d\.)",
        after=r"(?!\.\d)",
        is_valid=bind_date_fields(
            f"try_to_date(concat_ws('-', {year}, _month, _day)) IS NOT NULL"
        ),
        symbols=bind_date_fields(
            f"if({is_leap_day}, array({leap_year_index} % 7, {leap_year_index} DIV 7), {non_leap_day_symbols})"
        ),
        radices=bind_date_fields(
            f"if({is_leap_day}, array(7, 7), array(200, size({candidate_dates})))"
        ),
        written=bind_date_fields(
            let(
                "_chosen",
                new_month_day,
                f"concat(array_join({delimited_fields}, ''), {new_year})",
            )
        ),
    )


def _email_format() -> PiiFormat:
    """Build the email format. Letters map to letters and digits to digits; punctuation and the TLD are preserved."""
    without_tld = "regexp_replace(_value, '[A-Za-z]+$', '')"
    return PiiFormat(
        kind="email",
        shape=r"[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        is_valid="true",
        symbols=_to_symbols(without_tld, _LETTER_OR_DIGIT),
        radices=_radices(without_tld, _LETTER_OR_DIGIT),
        written=_substitute_symbols("_value", _LETTER_OR_DIGIT, "_new"),
    )


# If two patterns match at the same position, the format listed first takes precedence.
FORMATS = (
    _email_format(),
    _iban_format(),
    _card_format(),
    _ssn_format(),
    _ip_address_format(),
    _fixed_width_date_format(r"\d{4}-\d{2}-\d{2}(?:T\d{2})?", "yyyy-MM-dd"),
    _fixed_width_date_format(r"\d{4}/\d{2}/\d{2}", "yyyy/MM/dd"),
    _fixed_width_date_format(r"(?:0\d|1[0-2])/\d{2}/\d{4}", "MM/dd/yyyy"),
    _fixed_width_date_format(r"\d{2}\.(?:0\d|1[0-2])\.\d{4}", "dd.MM.yyyy"),
    _flexible_date_format(),
    _phone_format(),
)
