"""Personal data (PII) detection using regex matching, validation and context-word scoring."""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tallyworks.llm.batches import map_text_batches

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.35

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "score": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    ``pattern`` matches non-overlapping candidate spans from left to right, and runs only on texts
    that match the RE2 prefilter ``needs``. Spans that fail ``is_valid`` are dropped without a retry.
    Valid spans start at the base ``score``, which a nearby ``supporting`` word raises and an
    ``opposing`` word lowers. If ``always`` is set, they are reported regardless of score.
    """

    kind: str
    pattern: str
    needs: str
    score: float
    is_valid: Callable[[str], bool] = bool
    supporting: str = ""
    opposing: str = ""
    always: bool = False

    def spans(self, text: str) -> Iterator[tuple[str, int, int, float]]:
        """Yield the validated spans in ``text`` as (kind, start, end, score)."""
        for match in regex.finditer(self.pattern, text):
            if self.is_valid(match[0]):
                start, end = match.span()
                context = f"{text[max(start - CONTEXT_CHARACTERS, 0) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
                context_words = set(regex.findall(r"\p{L}+", context.lower()))
                context_score = context_words.isdisjoint(
                    self.opposing.split()
                ) - context_words.isdisjoint(self.supporting.split())
                yield self.kind, start, end, round(
                    min(max(self.score + CONTEXT_WEIGHT * context_score, 0), 1), 6
                )


def passes_luhn(digits: str) -> bool:
    """Return whether a payment card number has a valid Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Return whether an IBAN has a valid mod-97 checksum."""
    compact = account.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _extract_digits(text: str) -> str:
    return regex.sub("[^0-9]+", "", text)


def _make_card_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda text: min_digits <= len(
        _extract_digits(text)
    ) <= max_digits and passes_luhn(_extract_digits(text))


def _is_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}
_IBAN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

# Context words in English, German, French and Spanish.
_CARD_WORDS = "card visa mastercard amex credit debit karte kreditkarte carte tarjeta"
_PHONE_WORDS = (
    "phone tel telephone call mobile fax telefon handy téléphone teléfono móvil"
)
_ADDRESS_WORDS = "ip address host server client adresse dirección"
_OTHER_NUMBER_WORDS = "order invoice isbn serial tracking sku rechnung facture factura"

# The lookbehinds in the first two patterns do not affect the matches. They prevent a failed match
# from being retried at every character of a long run, which would take quadratic time.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        needs="@",
        score=0.85,
        supporting="email mail contact courriel correo",
        always=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        needs=r"\.[0-9]+\.[0-9]",
        score=0.6,
        is_valid=_is_ipv4,
        supporting=_ADDRESS_WORDS,
        opposing="version release section build",
        always=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]++)++",
        needs="(?:[0-9][ -]?){16}",
        score=0.65,
        is_valid=_make_card_validator(16, 19),
        supporting=_CARD_WORDS,
        opposing=_OTHER_NUMBER_WORDS,
        always=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs=r"\+[0-9]",
        score=0.6,
        is_valid=lambda text: 8 <= len(_extract_digits(text)) <= 15,
        supporting=_PHONE_WORDS,
        always=True,
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        rf"\b(?:{_IBAN})\b",
        needs="[A-Z]{2}[0-9]{2}",
        score=0.85,
        is_valid=passes_mod_97,
        supporting="iban account bank konto compte cuenta",
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9]++)++",
        needs="(?:[0-9][ -]?){13}",
        score=0.3,
        is_valid=_make_card_validator(13, 15),
        supporting=_CARD_WORDS,
        opposing=_OTHER_NUMBER_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        needs="-[0-9]{2}-[0-9]{4}",
        score=0.4,
        is_valid=_is_social_security_number,
        supporting="ssn social security",
        opposing=_OTHER_NUMBER_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        needs="[0-9]{3}[ .-][0-9]{4}",
        score=0.3,
        supporting=_PHONE_WORDS,
        opposing=_OTHER_NUMBER_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        needs=":[0-9A-Fa-f]{1,4}:",
        score=0.5,
        is_valid=_is_ipv6,
        supporting=_ADDRESS_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    *,
    min_score: float = 0.5,
    text_col: str = "text",
    output_col: str = "personal_data",
) -> DataFrame:
    """Add an array of (kind, start, end, score) spans to ``docs``, ordered by recognizer and then by start.

    Offsets are in code points and ends are exclusive. Spans of different kinds may overlap. Each row
    is processed independently, in linear time and without a shuffle, so duplicate rows are preserved.
    Null or empty texts have no spans. An existing ``output_col`` column is replaced.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = [[] for _ in range(len(texts))]
        for recognizer in recognizers:
            for row in np.flatnonzero(
                pc.match_substring_regex(texts, recognizer.needs)
            ):
                spans = recognizer.spans(texts[row].as_py())
                spans_by_row[row] += [
                    span for span in spans if recognizer.always or span[-1] >= min_score
                ]
        return pa.array(spans_by_row, _SPANS_ARROW_TYPE)

    return docs.withColumn(
        output_col, map_text_batches(find_spans, _SPANS_SCHEMA, text_col)
    )
