"""PII entity types, with their candidate patterns, validators and context keywords.

The patterns use possessive quantifiers and start only where a match can begin, so they run in linear time and avoid
stack growth on long runs of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    conv,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

# Gazetteers: common given names, email providers, street types, and well-known API key prefixes.
GIVEN_NAMES = """
    Ahmed Alice Ana Andrea Andreas Andrew Anna Anne Antonio Barbara Bob Camille Carlos Carmen Charles Christopher Claire
    Daniel David Elena Elizabeth Emily Emma Fatima Francisco François George Hans Helen Isabel Isabelle James Jane
    Javier Jean Jennifer Jessica John Jorge José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Louis Lucía
    Luis Lukas Manuel Margaret Maria María Marie Mary Matthew Michael Michel Miguel Mohammed Monika Nancy Nathalie
    Nicolas Olivia Pablo Patricia Paul Pedro Peter Petra Philippe Pierre Priya Richard Robert Sabine Sarah Sofia
    Sophie Stefan Susan Thomas Ursula Wei William Wolfgang
""".split()
MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo".split()
)
STREET_TYPES = "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Terrace Way".split()
API_KEY_PREFIXES = "AKIA ASIA AIza ghp_ gho_ glpat- sk- sk_live_ xoxb- xoxp-".split()
# Capitalised words, such as titles and salutations, that precede a name but are not part of it.
NAME_PREFIXES = "Contact Dear Dr Frau Hello Herr Hi Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()

_NEVER_MATCH = "(?!)"
_DIGIT = "[0-9]"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_CAPITALIZED_WORD = r"\p{Lu}\p{Ll}++"


def any_of(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _skip_validation(found: Column) -> Column:
    return lit(None).cast("boolean")


def _extract_digits(found: Column) -> Column:
    return regexp_replace(found, "[^0-9]", "")


def _is_ip_address(found: Column) -> Column:
    return found.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def _is_card_number(found: Column) -> Column:
    """Check that the candidate has 13 to 19 digits and passes the Luhn check."""
    weighted_digits = transform(
        split(reverse(_extract_digits(found)), ""),
        lambda digit, i: digit.cast("int") * (1 + i % 2),
    )
    checksum = aggregate(
        weighted_digits, lit(0), lambda acc, x: acc + when(x > 9, x - 9).otherwise(x)
    )
    return when(
        length(_extract_digits(found)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_iban(found: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters to the end, map letters to 10-35, expect 1 mod 97."""
    rotated = regexp_replace(regexp_replace(found, " ", ""), "^(.{4})(.*)", "$2$1")
    values = transform(split(rotated, ""), lambda char: conv(char, 36, 10).cast("int"))
    return (
        aggregate(
            values,
            lit(0),
            lambda acc, x: (acc * when(x > 9, 100).otherwise(10) + x) % 97,
        )
        == 1
    )


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one PII entity type.

    Attributes:
        pattern: regex that finds non-overlapping candidates, leftmost first.
        needs: cheap prefilter regex that matches every text containing a candidate, so other texts can be skipped.
        well_formed: validates a candidate's format or checksum; returns null if the format is inconclusive.
        known: regex matching candidates that contain a gazetteer entry.
        cues: regex for context keywords that precede this entity type, matched case-insensitively.
        certain: whether validation alone is decisive. If so, valid candidates are always accepted and all others are
            rejected.
    """

    name: str
    pattern: str
    needs: str
    cues: str
    well_formed: Callable[[Column], Column] = _skip_validation
    known: str = _NEVER_MATCH
    certain: bool = False


_EMAIL_CONTEXT_PATTERN = "e-?mail|mail|contact|write|reach|courriel|correo|kontakt"
_PHONE_CONTEXT_PATTERN = (
    "phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono|móvil"
)

ENTITY_TYPES = (
    PiiType(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        cues=_EMAIL_CONTEXT_PATTERN,
        well_formed=lambda found: lit(True),
        known=rf"(?i)@{any_of(MAIL_PROVIDERS)}[0-9]*\.",
        certain=True,
    ),
    PiiType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        needs=_DIGIT,
        cues="ip|address|host|server|client",
        well_formed=_is_ip_address,
        certain=True,
    ),
    PiiType(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        needs=_DIGIT,
        cues="card|visa|mastercard|amex|karte|carte|tarjeta",
        well_formed=_is_card_number,
        known="^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
        certain=True,
    ),
    PiiType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs=_DIGIT,
        cues=_PHONE_CONTEXT_PATTERN,
        well_formed=lambda found: length(_extract_digits(found)).between(9, 15),
        known=r"^\+(?:1|7|3[0-49]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
        certain=True,
    ),
    PiiType(
        "local_number",
        r"(?:\([0-9]{2,5}\) ?|(?<![0-9])[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
        needs=_DIGIT,
        cues=_PHONE_CONTEXT_PATTERN,
        well_formed=lambda found: when(
            found.rlike(r"^(?:\([2-9]\d\d\) ?|[2-9]\d\d-)\d{3}-\d{4}$"), True
        ),
    ),
    PiiType(
        "national_id",
        "(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        needs=_DIGIT,
        cues="ssn|social security|taxpayer|national id",
        well_formed=lambda found: ~found.rlike("^(?:000|666|9)|-00-|-0000$"),
    ),
    PiiType(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        needs=_DIGIT,
        cues="iban|account|konto|compte|cuenta",
        well_formed=_is_iban,
        known="^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    ),
    PiiType(
        "birth_date",
        r"(?<![0-9])(?=[0-9])(?:(?:19|20)\d\d-\d\d-\d\d|\d\d?[./]\d\d?[./](?:19|20)\d\d)(?![0-9])",
        needs=_DIGIT,
        cues="born|birth|birthday|dob|geboren|naissance|nacimiento",
    ),
    PiiType(
        "address",
        rf"(?<![0-9])[0-9]{{1,5}}(?: {_CAPITALIZED_WORD}){{2,4}}",
        needs=_DIGIT,
        cues="address|lives? at|resides? at|ship to|adresse|dirección",
        known=rf" {any_of(STREET_TYPES)}\b",
    ),
    PiiType(
        "secret",
        rf"(?<![\w-])(?=[\w-]{{16}})(?={any_of(API_KEY_PREFIXES)}|[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
        needs="",
        cues="token|secret|key|apikey|bearer|password",
        well_formed=lambda found: when(found.rlike("^A[KS]IA[A-Z0-9]{16}$"), True),
        known=f"^{any_of(API_KEY_PREFIXES)}",
    ),
    PiiType(
        "password",
        r"""(?<=[=:"' ])(?<=(?i:password|passwd|passwort) ?[=:] ?["']?)[^\s"']{6,}+""",
        needs="(?i)passw",
        cues="password|passwd|passwort",
        well_formed=lambda found: found.rlike(r"[^\p{L}.,]"),
    ),
    PiiType(
        "spelled_mailbox",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        needs=r"[\[(]at[\])]",
        cues=_EMAIL_CONTEXT_PATTERN,
        well_formed=lambda found: found.rlike("[^A-Za-z][A-Za-z]{2,6}$"),
        known=rf"(?i)at. ?{any_of(MAIL_PROVIDERS)}\b",
    ),
    PiiType(
        "name",
        rf"(?=[A-ZÀ-Þ])(?<!\p{{L}})(?={_CAPITALIZED_WORD} \p{{Lu}})(?!{any_of(NAME_PREFIXES)} )"
        rf"{_CAPITALIZED_WORD}(?: \p{{Lu}}\.)?(?: {_CAPITALIZED_WORD}){{1,2}}",
        needs="",
        cues=rf"name is|name:|signed|{any_of(NAME_PREFIXES)}(?=\.? $)",
        known=f"(?:^| ){any_of(GIVEN_NAMES)} ",
    ),
)

HIGH_CONFIDENCE_TYPES = [
    entity_type.name for entity_type in ENTITY_TYPES if entity_type.certain
]


def match_entity_type(
    type_name: Column, get_value: Callable[[PiiType], Column]
) -> Column:
    """Build a CASE expression that returns the result of ``get_value`` for the entity type named ``type_name``."""
    case_expr = F
    for entity_type in ENTITY_TYPES:
        case_expr = case_expr.when(
            type_name == entity_type.name, get_value(entity_type)
        )
    return case_expr
