"""PII kinds and the labeling functions that vote on each candidate span.

Regex, gazetteer and context labelers each vote for a candidate, vote against it, or abstain.
Patterns are possessive or anchored to avoid catastrophic backtracking and recursion on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    conv,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from daybook.llm.expressions import array_sum

# Maps each labeler to the vote it casts when it fires.
LABELERS = {
    "regex for": 1,
    "regex against": -1,
    "gazetteer for": 1,
    "gazetteer against": -1,
    "context for": 1,
    "context against": -1,
}

# Gazetteers, in English, German, French and Spanish.
GIVEN_NAMES = """
    Alice Ana Andreas Anna Antonio Barbara Carlos Carmen Catherine Charles Christine Daniel David
    Elizabeth Emma Francisco Hans Isabel Jacques James Jane Jean Jennifer John José Juan Julia Klaus
    Laura Linda Manuel Maria María Marie Mary Michael Michel Monika Nathalie Patricia Paul Peter
    Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
"""
FAMILY_NAMES = """
    Becker Bernard Brown Davis Dubois Durand Fernández Fischer Garcia García González Johnson Jones
    López Martin Martínez Meyer Miller Moreau Müller Pérez Rodríguez Sánchez Schmidt Schneider Smith
    Taylor Wagner Weber Williams Wilson
"""
INSTITUTION_WORDS = """
    Airport Bank City College Commons Company Corporation Foundation General Hospital Hotel
    Institute International Licence License Museum National Public School States Street University
"""
STREET_WORDS = """
    Allee Avenida Avenue Boulevard Calle Drive Gasse Lane Place Platz Plaza Road Rue Strasse Straße
    Street Weg
"""
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud orange outlook proton yahoo"
IMPERSONAL_MAILBOXES = "admin info noreply postmaster sales support webmaster"
CARD_ISSUER_PREFIXES = "34 35 37 4 51 52 53 54 55 6011 62 65"
CALLING_CODES = "1 31 32 33 34 39 41 43 44 49 52 54 55 61 81 86 91"
TOLL_FREE_CODES = "800 833 844 855 866 877 888"
RESERVED_NETWORKS = "0. 10. 127. 169.254. 192.168. 255."
IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"

# Context keywords that indicate PII, and negative cues that indicate other numbers and names.
NAME_CUES = (
    "Contact Dear Dr Frau Hello Herr Madame Monsieur Mr Mrs Ms Name Señor Señora Signed"
)
MAIL_CUES = "contact correo courriel email mail reach write"
PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
ACCOUNT_CUES = (
    "account card carte compte cuenta iban karte konto mastercard tarjeta visa"
)
NETWORK_CUES = "client host ip login visitor"
IDENTITY_CUES = "security ssn taxpayer"
BIRTH_CUES = "birth birthday born dob geboren nacida nacido née"
ADDRESS_CUES = "address adresse anschrift dirección habite lives vive wohnt"
NEGATIVE_CUES = (
    "build invoice isbn licensed model order release serial sku tracking version"
)

_NEVER_MATCH = r"\A(?!)"
# A single repeated digit or an ascending digit sequence.
_PLACEHOLDER = r"^\D*+(\d)(?:\D*+\1){5,}+\D*+$|1\D?2\D?3\D?4\D?5\D?6\D?7"


def _any_word(words: str) -> str:
    return rf"(?iuU)\b(?:{'|'.join(words.split())})\b"


def _any_prefix(prefixes: str) -> str:
    return r"^[(+]?(?:\Q" + r"\E|\Q".join(prefixes.split()) + r"\E)"


def _cue_pattern(cues: str) -> str:
    """Build a regex matching a context that ends with a cue followed by at most two words."""
    return _any_word(cues) + r"(?:\W++\w++){0,2}\W*+$"


def _digit_count(text: Column) -> Column:
    return length(regexp_replace(text, "[^0-9]", ""))


def _is_ip_address(text: Column) -> Column:
    return forall(
        split(text, r"\."),
        lambda octet: octet.rlike(r"^0*+(?:25[0-5]|2[0-4]\d|1?\d?\d?)$"),
    )


def _is_card_number(text: Column) -> Column:
    """Check whether a number has 14 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(regexp_extract_all(reverse(text), lit("[0-9]"), 0), luhn_term)
    return _digit_count(text).between(14, 19) & (array_sum(terms) % 10 == 0)


def _is_iban(text: Column) -> Column:
    """Check whether an account number has a valid IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = replace(regexp_replace(text, "^(.{4})(.*)", "$2$1"), lit(" "))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _regex_matcher(pattern: str) -> Callable[[Column], Column]:
    return lambda text: text.rlike(pattern)


@dataclass(frozen=True)
class PiiKind:
    """A kind of PII, defined by its candidate pattern and labeling rules.

    Matches of a ``base`` kind are reported if and only if they are well-formed.
    ``needs`` is a cheap prefilter pattern: texts without it cannot match and are skipped.
    """

    name: str
    pattern: str
    cues: str
    well_formed: Callable[[Column], Column] = _regex_matcher(_NEVER_MATCH)
    listed: str = _NEVER_MATCH
    excluded: str = _NEVER_MATCH
    needs: str = "[0-9]"
    base: bool = False

    def votes(self, match: Column) -> Column:
        """Return a boolean array indicating which of the ``LABELERS`` fire on a match."""
        return array(
            self.well_formed(match["text"]),
            match["text"].rlike(_PLACEHOLDER),
            match["text"].rlike(self.listed),
            match["text"].rlike(self.excluded),
            match["before"].rlike(_cue_pattern(self.cues)),
            match["before"].rlike(_cue_pattern(NEGATIVE_CUES)),
        )


_LOCAL_PART = "[A-Za-z0-9._%+-]"
_AT_SIGN = r"[@(\[]"
_NUMBER_START = r"(?=[0-9(])(?<![\w+.-])(?<![0-9)] )"
_NUMBER_END = r"(?![ .-]?[0-9]|\w)"
_CAPITALISED = r"\p{Lu}\p{Ll}++"

KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        MAIL_CUES,
        well_formed=_regex_matcher("@"),
        listed=_any_word(MAIL_PROVIDERS),
        excluded=_any_word(IMPERSONAL_MAILBOXES),
        needs=_AT_SIGN,
        base=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        NETWORK_CUES,
        well_formed=_is_ip_address,
        excluded=_any_prefix(RESERVED_NETWORKS),
        base=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        ACCOUNT_CUES,
        well_formed=_is_card_number,
        listed=_any_prefix(CARD_ISSUER_PREFIXES),
        base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        PHONE_CUES,
        well_formed=lambda text: _digit_count(text).between(10, 15),
        listed=_any_prefix(CALLING_CODES),
        base=True,
    ),
    # An email address obfuscated to evade scrapers.
    PiiKind(
        "mailbox",
        r"(?i)(?<![\w.])[\w.]++ ?[(\[]at[)\]] ?[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]++)++",
        MAIL_CUES,
        well_formed=_regex_matcher(r"\W[A-Za-z]{2,6}$"),
        listed=_any_word(MAIL_PROVIDERS),
        excluded=_any_word(IMPERSONAL_MAILBOXES),
        needs=_AT_SIGN,
    ),
    # A phone number without a country code.
    PiiKind(
        "telephone",
        rf"{_NUMBER_START}(?:\(\d{{2,5}}\) ?|\d{{3,5}}[ ./-])\d{{3,4}}[ .-]?\d{{4}}{_NUMBER_END}",
        PHONE_CUES,
        well_formed=_regex_matcher(
            r"^(?:\([2-9]\d\d\) ?|[2-9]\d\d[.-])[2-9]\d\d[.-]\d{4}$"
        ),
        excluded=_any_prefix(TOLL_FREE_CODES),
    ),
    PiiKind(
        "ssn",
        rf"{_NUMBER_START}\d{{3}}-\d\d-\d{{4}}{_NUMBER_END}",
        IDENTITY_CUES,
        well_formed=_regex_matcher(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"),
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
        ACCOUNT_CUES,
        well_formed=_is_iban,
        listed=_any_prefix(IBAN_COUNTRIES),
    ),
    PiiKind(
        "birthdate",
        rf"{_NUMBER_START}(?:\d{{4}}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{{4}}){_NUMBER_END}",
        BIRTH_CUES,
    ),
    PiiKind(
        "address",
        rf"{_NUMBER_START}\d{{1,5}}+(?: {_CAPITALISED}){{2,3}}"
        rf"|{_CAPITALISED} {_CAPITALISED} \d{{1,4}}+{_NUMBER_END}",
        ADDRESS_CUES,
        listed=_any_word(STREET_WORDS),
    ),
    # Two or three capitalised words that neither begin with a cue nor repeat the first word.
    PiiKind(
        "name",
        rf"(?={_CAPITALISED} \p{{Lu}})(?<!\p{{L}})(?!(?:{'|'.join(NAME_CUES.split())}) )"
        rf"({_CAPITALISED})(?: (?!\1(?!\p{{L}})){_CAPITALISED}){{1,2}}",
        NAME_CUES,
        listed=_any_word(GIVEN_NAMES + FAMILY_NAMES),
        excluded=_any_word(INSTITUTION_WORDS),
        needs=r"\p{Lu}",
    ),
)
BASE_KINDS = tuple(kind.name for kind in KINDS if kind.base)
