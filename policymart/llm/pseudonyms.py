"""Format-preserving pseudonymisation of personal identifiers and dates (PII) in text.

A regex finds candidates, which are then validated according to their PII kind. Each valid value is
mapped through a keyed permutation of all valid values of its format, so the pseudonym looks real
and passes the same validation. The patterns depend only on properties the permutations preserve,
so the same spans match in the output and the originals can be restored with the secret.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policymart.llm.columns import let, pack_columns, unpack_columns
from policymart.llm.feistel import FeistelCipher, split_characters
from policymart.operators.frames import with_columns_once


def pseudonymise(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """Replace PII in ``text`` and record the kind of each replacement, in order, in ``pii_kinds``.

    ========= ================================== ==========================================
    Kind      Valid if                           Preserved, besides length and punctuation
    ========= ================================== ==========================================
    ``card``  13 to 19 digits pass the Luhn test The first digit
    ``iban``  The mod-97 check digits are valid  The country code
    ``ssn``   Area, group and serial are valid
    ``phone`` It has 8 to 15 digits              "+1", or else two digits after a "+"
    ``ipv4``  All four octets are at most 255
    ``date``  The date exists, in 1000 to 2999   The century
    ``email`` It has a mailbox and a domain      The domain and non-ASCII letters
    ========= ================================== ==========================================

    Equal values map to the same pseudonym regardless of document or formatting, and distinct values
    map to distinct pseudonyms. Candidates that fail validation are left unchanged. Rows are
    processed independently, without a shuffle, so duplicates are preserved. Null and empty texts
    are unchanged and have no PII kinds. An existing ``pii_kinds`` column is overwritten.

    A key derived from ``secret`` appears in the query plan, so treat plans and event logs as secret.
    """
    return _replace_pii(docs, text, FeistelCipher(secret))


def depseudonymise(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """Reverse `pseudonymise` using the same secret."""
    return _replace_pii(docs, text, FeistelCipher(secret, inverse=True))


@dataclass(frozen=True)
class _PiiFormat:
    """A PII format. ``replace`` returns the pseudonym for a ``pattern`` match, or null if invalid."""

    kind: str
    pattern: str
    replace: Callable[[Column, FeistelCipher], Column]


def _replace_pii(docs: DataFrame, text: str, cipher: FeistelCipher) -> DataFrame:
    original_text = F.col("row")[text]

    def evaluate_candidate(value: Column) -> Column:
        result = F.struct(
            F.lit("").alias("kind"), F.lit(None).cast("string").alias("pseudonym")
        )
        for pii_format in reversed([_EMAIL_FORMAT, *_NUMBER_FORMATS]):
            replacement = F.struct(
                F.lit(pii_format.kind).alias("kind"),
                pii_format.replace(value, cipher).alias("pseudonym"),
            )
            result = F.when(
                value.rlike(f"^(?:{pii_format.pattern})$"), replacement
            ).otherwise(result)
        return F.struct(value.alias("value"), result.alias("verdict"))

    def append_replacement(prefix: Column, match: Column) -> Column:
        return F.concat_ws(
            "", prefix, F.coalesce(match["verdict"]["pseudonym"], match["value"])
        )

    search_text = F.when(original_text.rlike("[0-9@]"), original_text).otherwise("")
    matches = F.transform(
        F.regexp_extract_all(search_text, F.lit(_PII_CANDIDATE_PATTERN), 0),
        evaluate_candidate,
    )
    docs_with_matches = with_columns_once(pack_columns(docs), {"matches": matches})
    valid_matches = F.filter(
        F.col("matches.verdict"), lambda result: result["pseudonym"].isNotNull()
    )
    replaced_text = F.array_join(
        F.zip_with(
            F.split(original_text, _PII_CANDIDATE_PATTERN),
            "matches",
            append_replacement,
        ),
        "",
    )
    return unpack_columns(
        docs_with_matches,
        **{
            text: F.when(F.size(valid_matches) > 0, replaced_text).otherwise(
                original_text
            )
        },
        pii_kinds=valid_matches["kind"],
    )


def _replace_preserving_format(
    value: Column, replace: Callable[[Column], Column]
) -> Column:
    """Apply ``replace`` to the uppercased alphanumerics, then restore case and punctuation."""

    def substitute_character(
        symbols: Column, character: Column, position: Column
    ) -> Column:
        symbol_index = F.regexp_count(F.left(value, position), F.lit("[0-9A-Za-z]"))
        symbol = F.substring(symbols, symbol_index + 1, 1)
        return (
            F.when(character.rlike("[0-9A-Z]"), symbol)
            .when(
                character.rlike("[a-z]"), F.char(F.ascii(symbol) + ord("a") - ord("A"))
            )
            .otherwise(character)
        )

    def restore_format(symbols: Column) -> Column:
        characters = F.transform(
            split_characters(value),
            lambda char, pos: substitute_character(symbols, char, pos),
        )
        return F.when(symbols.isNotNull(), F.array_join(characters, ""))

    return let(
        let(F.upper(F.regexp_replace(value, "[^0-9A-Za-z]", "")), replace),
        restore_format,
    )


def _drop_prefix(symbols: Column, prefix_length: Column | int) -> Column:
    return F.substr(symbols, F.lit(prefix_length + 1))


def _append_luhn_digit(payload: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (2 - position % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    weighted_digits = F.transform(split_characters(F.reverse(payload)), weight_digit)
    total = F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x)
    return F.concat(payload, F.pmod(-total, 10).cast("string"))


def _pseudonymise_card(value: Column, cipher: FeistelCipher) -> Column:
    def replace(number: Column) -> Column:
        payload = F.left(number, F.length(number) - 1)
        permuted = F.concat(
            payload.substr(1, 1), cipher.symbols(_drop_prefix(payload, 1), "card")
        )
        return F.when(
            _append_luhn_digit(payload) == number, let(permuted, _append_luhn_digit)
        )

    return _replace_preserving_format(value, replace)


def _iban_with_check_digits(country: Column, account: Column) -> Column:
    def update_remainder(acc: Column, symbol: Column) -> Column:
        number = F.conv(symbol, 36, 10).cast("int")
        return (acc * F.when(number > 9, 100).otherwise(10) + number) % 97

    rearranged = split_characters(F.concat(account, country, F.lit("00")))
    remainder = F.aggregate(rearranged, F.lit(0), update_remainder)
    return F.concat(country, F.format_string("%02d", 98 - remainder), account)


def _pseudonymise_iban(value: Column, cipher: FeistelCipher) -> Column:
    def replace(iban: Column) -> Column:
        country = iban.substr(1, 2)
        account = _drop_prefix(iban, 4)
        permuted = let(
            cipher.symbols(account, "iban"),
            lambda new_account: _iban_with_check_digits(country, new_account),
        )
        return F.when(_iban_with_check_digits(country, account) == iban, permuted)

    return _replace_preserving_format(value, replace)


def _pseudonymise_phone(value: Column, cipher: FeistelCipher) -> Column:
    prefix_length = (
        F.when(value.startswith("+1"), 1).when(value.startswith("+"), 2).otherwise(0)
    )

    def replace(number: Column) -> Column:
        permuted = F.concat(
            F.left(number, prefix_length),
            cipher.symbols(_drop_prefix(number, prefix_length), "phone"),
        )
        return F.when(F.length(number).between(8, 15), permuted)

    return _replace_preserving_format(value, replace)


def _pseudonymise_email(value: Column, cipher: FeistelCipher) -> Column:
    mailbox = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)
    permuted = _replace_preserving_format(
        mailbox, lambda symbols: cipher.symbols(symbols, "email")
    )
    return F.concat(permuted, F.lit("@"), domain)


def _pseudonymise_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an SSN within the valid ranges: area 1-899 except 666, group 1-99, serial 1-9999."""
    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))

    def format_ssn(ranks: Column) -> Column:
        new_area = ranks[0] + F.when(ranks[0] >= 665, 2).otherwise(1)
        return F.format_string("%03d-%02d-%04d", new_area, ranks[1] + 1, ranks[2] + 1)

    ranks = F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid, let(cipher.digits(ranks, F.lit([898, 99, 9999]), "ssn"), format_ssn)
    )


def _pseudonymise_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IPv4 address, preserving each octet's digit count: 0-9, 10-99 or 100-255."""
    octets = F.split(value, r"\.")
    lower_bounds = F.transform(
        octets, lambda octet: F.lit([0, 10, 100])[F.length(octet) - 1]
    )
    radices = F.transform(
        octets, lambda octet: F.lit([10, 90, 156])[F.length(octet) - 1]
    )
    ranks = F.zip_with(octets, lower_bounds, lambda octet, low: octet.cast("int") - low)
    in_range = F.zip_with(
        ranks, radices, lambda rank, radix: rank.between(0, radix - 1)
    )
    permuted = let(radices, lambda radices: cipher.digits(ranks, radices, "ipv4"))
    new_octets = F.zip_with(
        permuted, lower_bounds, lambda rank, low: (rank + low).cast("string")
    )
    return F.when(F.array_min(in_range), F.array_join(new_octets, "."))


def _date_format(layout: str) -> _PiiFormat:
    """Build the PII format for dates in ``layout``, permuting each date within its century."""
    iso_positions = {"yyyy": 1, "MM": 6, "dd": 9}

    def replace(value: Column, cipher: FeistelCipher) -> Column:
        def permute_date(date: Column) -> Column:
            century = F.year(date) - F.year(date) % 100
            century_start = F.make_date(century, F.lit(1), F.lit(1))
            # A century has 75 * 487 days if it starts with a leap year, otherwise 92 * 397.
            radices = F.when(century % 400 == 0, F.lit([75, 487])).otherwise(
                F.lit([92, 397])
            )
            day_offset = F.datediff(date, century_start)
            digits = F.array(F.floor(day_offset / radices[1]), day_offset % radices[1])
            return let(
                cipher.digits(digits, radices, "date"),
                lambda permuted: F.date_add(
                    century_start, permuted[0] * radices[1] + permuted[1]
                ).cast("string"),
            )

        def format_date(iso_date: Column) -> Column:
            formatted = F.lit(layout)
            for field, position in iso_positions.items():
                formatted = F.replace(
                    formatted, F.lit(field), iso_date.substr(position, len(field))
                )
            return formatted

        fields = (
            value.substr(layout.index(field) + 1, len(field)) for field in iso_positions
        )
        return let(
            F.concat_ws("-", *fields).try_cast("date"),
            lambda date: F.when(
                F.year(date).between(1000, 2999), let(permute_date(date), format_date)
            ),
        )

    pattern = "".join(r"\d" if symbol.isalpha() else f"[{symbol}]" for symbol in layout)
    return _PiiFormat("date", pattern, replace)


_MAILBOX_CHARACTER = r"[\p{L}\p{N}._+-]"
_EMAIL_FORMAT = _PiiFormat(
    "email",
    _MAILBOX_CHARACTER + r"{1,64}+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++){1,8}",
    _pseudonymise_email,
)
_NUMBER_FORMATS = [
    _PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymise_card,
    ),
    _PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
        _pseudonymise_iban,
    ),
    _PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    _PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}",
        _pseudonymise_phone,
    ),
    _PiiFormat(
        "phone",
        r"\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]?\d{1,4}+){2,5}",
        _pseudonymise_phone,
    ),
    _PiiFormat("ipv4", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymise_ipv4),
    *map(_date_format, ["yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy", "dd.MM.yyyy"]),
]
# A number must not be part of a longer word, decimal or code, but a time may follow after a "T".
_NUMBER_START = r"(?=[\dA-Z+(])(?<![\p{L}\p{N}])(?<!\d[.-])"
_NUMBER_END = r"(?:(?=T\d\d:)|(?![\p{L}\p{N}]|[.-]\d))"
_PII_CANDIDATE_PATTERN = (
    f"(?<!{_MAILBOX_CHARACTER}){_EMAIL_FORMAT.pattern}"
    f"|{_NUMBER_START}(?:{'|'.join(pii_format.pattern for pii_format in _NUMBER_FORMATS)}){_NUMBER_END}"
)
