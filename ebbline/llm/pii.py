"""PII detection and masking using only built-in Spark functions.

Regular expressions find candidate spans, checksums or format rules validate them, and context words adjust their
scores. Each row is processed independently, so no shuffle is needed.
"""

from collections.abc import Callable, Sequence
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    flatten,
    forall,
    greatest,
    least,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
)

from ebbline.llm.columns import bind_once, running

MIN_SCORE = 0.4

# Size of the context window on each side of a span. The window is truncated at an adjacent match of the same pattern.
CONTEXT_CHARACTERS = 48
CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.15

# Words that suggest a number is sample data or a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "dummy example invoice isbn order sample serial sku tracking version"
)


def passes_luhn(digits: Column) -> Column:
    """Validate a card number's Luhn checksum (ISO/IEC 7812), doubling every second digit from the right."""

    def weight_digit(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    return _array_sum(transform(split(reverse(digits), ""), weight_digit)) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Validate an IBAN checksum (ISO 13616), moving the first four characters to the end and mapping A-Z to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            remainder * when(character <= "9", 10).otherwise(100)
            + conv(character, 36, 10).cast("int")
        ) % 97

    rotated = regexp_replace(replace(iban, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_ip_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: when(
        F.length(_extract_digits(match)).between(min_digits, max_digits),
        passes_luhn(_extract_digits(match)),
    )


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(8, 15)


def _is_issued_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


def _is_routing_number(match: Column) -> Column:
    weighted = transform(
        split(match, ""), lambda digit, i: digit.cast("int") * lit([3, 7, 1])[i % 3]
    )
    return _array_sum(weighted) % 10 == 0


def _always_valid(match: Column) -> Column:
    return lit(True)


class Recognizer(NamedTuple):
    """A detection rule for one kind of PII.

    `score` is the base score of a validated match. If it is below the threshold, the match needs a nearby context
    word from `cues`. A `fallback` recognizer catches what others miss, so its spans are dropped when contained in
    another span.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    cues: str
    fallback: bool = False
    # Prefilter: skip text without this substring. If None, skip text without a digit.
    needs: str | None = None


# Countries by IBAN length, excluding the two-letter country code and two check digits.
_IBAN_LENGTHS = {
    11: "NO",
    12: "BE",
    14: "DK FI FO GL NL",
    15: "MK SI",
    16: "AT BA EE KZ LT LU",
    17: "CH HR LI LV",
    18: "BG BH CR DE GB GE IE ME RS",
    19: "AE GI IL",
    20: "AD CZ ES MD PK RO SA SE SK TN",
    21: "PT",
    22: "IS TR",
    23: "FR GR IT MC SM",
    24: "AL AZ CY DO GT HU LB PL",
    25: "BR EG QA UA",
    26: "JO KW MU",
    27: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length}}}"
    for length, countries in _IBAN_LENGTHS.items()
)
_CARD_CONTEXT_WORDS = "amex card carte credit debit kreditkarte mastercard tarjeta visa"
_PHONE_CONTEXT_WORDS = "call cell fax mobile phone tel telefon teléfono téléphone"

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long alphanumeric runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_valid,
        0.85,
        "contact correo courriel email mail write",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
        0.6,
        "address client host ip login server",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){15,}+",
        _make_card_validator(16, 19),
        0.8,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone_number,
        0.65,
        _PHONE_CONTEXT_WORDS,
        needs="+",
    ),
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])\b(?:{_IBAN_PATTERN})\b",
        passes_mod_97,
        0.85,
        "account bank iban konto transfer",
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_issued_ssn,
        0.3,
        "security ssn taxpayer",
    ),
    Recognizer(
        "routing",
        r"(?<![0-9])[0-9]{9}(?![0-9])",
        _is_routing_number,
        0.15,
        "aba routing wire",
        fallback=True,
    ),
    # A card number adjacent to other digits, such as its expiry date.
    Recognizer(
        "embedded_card",
        r"(?<![0-9])[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
        _make_card_validator(16, 16),
        0.5,
        _CARD_CONTEXT_WORDS,
        fallback=True,
    ),
    Recognizer(
        "short_card",
        r"(?<![0-9])3[0-9]{3}([ -]?)[0-9]{6}\1[0-9]{4,5}(?![0-9])",
        _make_card_validator(14, 15),
        0.3,
        _CARD_CONTEXT_WORDS,
        fallback=True,
    ),
    Recognizer(
        "local_phone",
        r"(?:\([0-9]{3}\) ?|(?<![0-9.-])[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        _always_valid,
        0.45,
        _PHONE_CONTEXT_WORDS,
        fallback=True,
    ),
)


def find_pii(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Return the `doc_id` and PII `spans` of each row. See `detect_pii_spans`.

    Rows are processed independently, so null or duplicate ids pass through. Null or empty text has no spans.
    """
    return docs.select(
        "doc_id", detect_pii_spans(col("text"), min_score, recognizers).alias("spans")
    )


def mask_pii(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[EMAIL]`, preserving all rows and columns.

    Overlapping spans are merged and use the first span's kind. Null text and text without spans are unchanged.
    """
    text = col("text")
    spans = detect_pii_spans(text, min_score, recognizers)
    masked = bind_once(
        spans,
        lambda detected: when(
            size(detected) > 0, _mask_spans(text, detected)
        ).otherwise(text),
    )
    return docs.withColumn("text", masked)


def detect_pii_spans(
    text: Column,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return an array of validated spans scoring at least `min_score`, with `kind`, `start`, `end` and `score`.

    Offsets are in code points, and `end` is exclusive. Each recognizer finds leftmost, non-overlapping matches, and
    those that fail validation are dropped without retrying. Spans are sorted by start offset, then by descending
    length, then by recognizer order.
    """
    text = coalesce(text, lit(""))

    def run_recognizers(has_digit: Column) -> Column:
        return array(
            *(
                _find_candidates(text, has_digit, recognizer, i)
                for i, recognizer in enumerate(recognizers)
            )
        )

    def has_valid_match(result: Column) -> Column:
        return array_contains(result["matches"]["confirmed"], True)

    results = F.filter(bind_once(text.rlike("[0-9]"), run_recognizers), has_valid_match)
    spans = flatten(transform(results, lambda result: _locate_and_score(text, result)))
    return bind_once(
        sort_array(F.filter(spans, lambda span: span["score"] >= min_score)),
        _drop_covered_fallbacks,
    )


def _find_candidates(
    text: Column, has_digit: Column, recognizer: Recognizer, order: int
) -> Column:
    """Return a struct of the recognizer's matches and scoring metadata, or null if the text fails its prefilter."""

    def validate_match(match: Column) -> Column:
        return struct(
            F.length(match).alias("length"),
            recognizer.confirm(match).alias("confirmed"),
        )

    return when(
        has_digit if recognizer.needs is None else text.contains(recognizer.needs),
        struct(
            transform(
                regexp_extract_all(text, lit(recognizer.pattern), 0), validate_match
            ).alias("matches"),
            lit(order).alias("order"),
            split(lit(recognizer.cues), " ").alias("cues"),
            *(
                lit(getattr(recognizer, name)).alias(name)
                for name in ("kind", "pattern", "score", "fallback")
            ),
        ),
    )


def _locate_and_score(text: Column, result: Column) -> Column:
    """Return a scored span per match (null if invalid), deriving offsets and context from the gaps between matches."""
    matches = result["matches"]

    def build_span(gaps: Column, end: Column, i: Column) -> Column:
        context_size = lit(CONTEXT_CHARACTERS)
        context_text = concat_ws(
            " ", right(gaps[i], context_size), left(gaps[i + 1], context_size)
        )
        context = regexp_extract_all(lower(context_text), lit(r"\p{L}+"), 0)
        bonus = arrays_overlap(context, result["cues"]).cast("int") * CONTEXT_BONUS
        penalty = (
            arrays_overlap(context, split(lit(NEGATIVE_CONTEXT_WORDS), " ")).cast("int")
            * NEGATIVE_CONTEXT_PENALTY
        )
        return struct(
            (end - matches[i]["length"]).alias("start"),
            (-end).alias("longest_first"),
            result["order"].alias("order"),
            end.alias("end"),
            result["kind"].alias("kind"),
            result["fallback"].alias("fallback"),
            F.round(least(result["score"] + bonus - penalty, lit(1.0)), 2).alias(
                "score"
            ),
        )

    def locate_matches(gaps: Column) -> Column:
        def build_spans(ends: Column) -> Column:
            return transform(
                matches,
                lambda match, i: when(
                    match["confirmed"], build_span(gaps, ends[i + 1], i)
                ),
            )

        offset_deltas = transform(
            matches, lambda match, i: F.length(gaps[i]) + match["length"]
        )
        return bind_once(running(offset_deltas, add), build_spans)

    return bind_once(split(text, result["pattern"]), locate_matches)


def _drop_covered_fallbacks(spans: Column) -> Column:
    def drop_covered(max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: ~span["fallback"] | (span["end"] > max_ends[i])
        )

    def select_output_fields(span: Column) -> Column:
        return struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "score"))
        )

    return transform(
        bind_once(running(spans["end"], greatest), drop_covered), select_output_fields
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Slicing fixed-width UTF-32 avoids scanning the text to find each offset."""

    def decode_slice(utf32: Column, start: Column, end: Column) -> Column:
        # Prepend a byte order mark so the decoder does not strip one at the start of the slice.
        return decode(
            concat(
                lit(b"\0\0\xfe\xff"), substr(utf32, start * 4 + 1, (end - start) * 4)
            ),
            "UTF-32",
        )

    def apply_masks(utf32: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            label = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= max_ends[i],
                concat(decode_slice(utf32, max_ends[i], span["start"]), label),
            )

        suffix = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    running_max = running(spans["end"], greatest)
    return bind_once(
        encode(text, "UTF-32"),
        lambda utf32: bind_once(
            running_max, lambda max_ends: apply_masks(utf32, max_ends)
        ),
    )


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0), lambda acc, x: acc + x)
