"""Column expressions that extract candidate PII spans and apply weak labeling functions to them.

The patterns use possessive quantifiers and a lookbehind at the start of each character run, so they match in linear
time and do not overflow the stack on texts of any length.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from timegrid.llm.arrays import let, running
from timegrid.llm.pii_contexts import hash_contexts

# Prior accuracy of each labeler. The key order defines the order of the votes array.
PRIOR_RELIABILITY = {
    "layout": 0.80,
    "checksum": 0.95,
    "boundary": 0.90,
    "gazetteer": 0.78,
    "stop_list": 0.90,
    "cue": 0.85,
    "counter_cue": 0.90,
}
# Labelers that depend only on the span's value, not on its context.
VALUE_LABELERS = ("layout", "checksum", "gazetteer", "stop_list")
CONTEXT_CHARS = 32

# Small gazetteers of common values.
MAIL_DOMAINS = "com|de|edu|es|eu|fr|gov|io|net|org|uk"
CARD_PREFIXES = "2[2-7]|3[04-8]|4|5[1-5]|6011|62|65"
IBAN_COUNTRIES = "AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE"
KEY_PREFIXES = "AIza|AKIA|ASIA|gh[pos]_|glpat-|sk[-_]|xox[abp]-"
GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Claire|Daniel|David|Elizabeth|Emily|Emma|Fatima|"
    "François|Hans|Isabel|James|Jane|Javier|Jean|Jennifer|John|José|Juan|Julia|Klaus|Laura|Linda|Lucía|Luis|Maria|"
    "María|Marie|Mary|Michael|Mohammed|Olivia|Patricia|Paul|Peter|Pierre|Priya|Richard|Robert|Sarah|Sophie|Stefan|"
    "Susan|Thomas|Ursula|Wei|William|Wolfgang"
)
SURNAME_STOP_WORDS = "Airport|Avenue|City|College|Company|Foundation|Hospital|License|Park|Road|School|Street|University"
# Context words indicating that the following number or code is not PII.
NON_PII_CUES = "build|checksum|commit|invoice|isbn|order|release|revision|serial|sha[0-9]*|sku|tracking|version"

_IPV4_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|telephone|teléfono|téléphone"
_DIGIT = "[0-9]"
# A capitalised word, including forms such as O'Brien, McDonald and Smith-Jones.
_NAME_WORD = r"\p{Lu}(?:['’]\p{Lu})?+\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?+"
# Left and right context patterns indicating that a span is part of a longer word, path or number.
_RUNS_INTO = r"(?:[\p{L}/]|[0-9][.,-]?)\z"
_RUNS_ON = r"\A(?:\p{L}|[.,]?[0-9])"


@dataclass(frozen=True)
class Finder:
    """A regex extractor for candidate spans of one PII ``kind``, with the rules used to label them.

    Attributes:
        pattern: Regex that extracts candidates. Only applied to texts that match the ``needs`` prefilter.
        plausible: Regex that candidates must match; the rest are dropped before labeling.
        certain: Predicate for candidates that are always reported, regardless of the votes.
        layout: Regex for values in their standard format; a match is a positive vote.
        checksum: Validity check; a positive vote if it passes, a negative vote otherwise.
        gazetteer: Regex for values that contain a gazetteer entry; a match is a positive vote.
        stop_list: Regex for placeholders and common false positives; a match is a negative vote.
        cues: Regex for context words that precede such a value; a match is a positive vote.
    """

    kind: str
    pattern: str
    needs: str = ""
    plausible: str = ""
    certain: Callable[[Column], Column] | None = None
    layout: str | None = None
    checksum: Callable[[Column], Column] | None = None
    gazetteer: str | None = None
    stop_list: str | None = None
    cues: str | None = None


def _digit_count_pattern(min_digits: int, max_digits: int) -> str:
    return rf"\A(?:[^0-9]*+[0-9]){{{min_digits},{max_digits}}}\z"


def _passes_luhn(value: Column) -> Column:
    digits = F.split(F.reverse(F.translate(value, " -", "")), "").cast("array<int>")
    weighted = F.transform(digits, lambda digit, i: digit * (1 + i % 2))
    total = F.aggregate(
        weighted, F.lit(0), lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x)
    )
    return total % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    chars = F.split(
        F.regexp_replace(F.translate(value, " ", ""), "^(.{4})(.*)", "$2$1"), ""
    )
    numbers = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


def _is_ipv4_address(value: Column) -> Column:
    return value.rlike(rf"\A(?:{_IPV4_OCTET}\.){{3}}{_IPV4_OCTET}\z")


def _has_phone_length(value: Column) -> Column:
    return value.rlike(_digit_count_pattern(8, 15))


def _cue_pattern(words: str) -> str:
    return rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})"


def _build_name_finder(middle_pattern: str) -> Finder:
    """Build a finder for names (first name, ``middle_pattern``, last name) that end a run of capitalised words."""
    return Finder(
        "name",
        rf"{_NAME_WORD} {middle_pattern}{_NAME_WORD}(?! {_NAME_WORD})",
        gazetteer=f"^(?:{GIVEN_NAMES})[ -]",
        stop_list=rf" (?:{SURNAME_STOP_WORDS})\z|\A(\S++) \1\b",
        cues=r"(?:\b(?:Dr|Mme|Mr|Mrs|Ms|Prof|Sr|Sra)\.?|\b(?:Dear|Frau|Herr)|[Nn]ame is|[Nn]ame:) \z",
    )


FINDERS = (
    Finder(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        certain=F.isnotnull,
        layout=r"\.[A-Za-z]{2,}\z",
        gazetteer=rf"(?i)\.(?:{MAIL_DOMAINS})\z",
        stop_list=r"(?i)\A(?:no-?reply|postmaster)@",
        cues=_cue_pattern("contact|correo|courriel|e-?mail|write"),
    ),
    Finder(
        "email",
        r"(?<![\w.-])[\w.-]++ ?[\[(](?:at|AT)[\])] ?[\w-]++(?:(?: ?[\[(](?:dot|DOT)[\])] ?|\.)[\w-]++)++",
        needs=r"[\[(](?:at|AT)[\])]",
        layout=r"[\[(](?:dot|DOT)[\])]",
        gazetteer=rf"(?i)\b(?:{MAIL_DOMAINS})\z",
        cues=_cue_pattern("contact|correo|courriel|e-?mail|write"),
    ),
    Finder(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        needs=_DIGIT,
        certain=_is_ipv4_address,
        checksum=_is_ipv4_address,
        stop_list=r"\A(?:0|127|255)\.",
        cues=_cue_pattern("address|client|host|ip|server"),
    ),
    Finder(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        needs=_DIGIT,
        plausible=_digit_count_pattern(13, 19),
        certain=lambda value: value.rlike(_digit_count_pattern(16, 19))
        & _passes_luhn(value),
        layout=r"\A[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})\z",
        checksum=lambda value: value.rlike("^[2-6]") & _passes_luhn(value),
        gazetteer=f"^(?:{CARD_PREFIXES})",
        stop_list=r"\A([0-9])(?:[ -]?\1)++\z",
        cues=_cue_pattern("amex|card|carte|karte|kreditkarte|mastercard|tarjeta|visa"),
    ),
    Finder(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs=_DIGIT,
        certain=_has_phone_length,
        layout=r"\A\+[0-9]{1,3}[ -]\(?[0-9]{1,4}\)?[ -][0-9]{2}",
        checksum=_has_phone_length,
        cues=_cue_pattern(_PHONE_CUES),
    ),
    Finder(
        "phone",
        r"(?<![0-9])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}|0[0-9]{1,4}(?:[ /.-][0-9]{2,8}){1,4})"
        r"(?![ .-]?[0-9])",
        needs=_DIGIT,
        plausible=_digit_count_pattern(9, 12),
        layout=r"\A(?:\([0-9]{3}\)|[0-9]{3}([.-])[0-9]{3}\1|0[1-9](?:[ .][0-9]{2}){4}\z)",
        stop_list=r"\A\(?8(?:00|66|77|88)",
        cues=_cue_pattern(_PHONE_CUES),
    ),
    Finder(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        needs=_DIGIT,
        checksum=lambda value: value.rlike(
            "^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)"
        ),
        stop_list="123-45-6789",
        cues=_cue_pattern("social security|ssn"),
    ),
    Finder(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        needs=_DIGIT,
        checksum=_passes_mod_97,
        gazetteer=f"^(?:{IBAN_COUNTRIES})",
        cues=_cue_pattern("account|compte|cuenta|iban|konto"),
    ),
    Finder(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+",
        needs=_DIGIT,
        plausible="[A-Za-z]",
        gazetteer=f"^(?:{KEY_PREFIXES})",
        stop_list="(?i)changeme|example|x{6}",
        cues=_cue_pattern("bearer|key|password|secret|token"),
    ),
    _build_name_finder(r"(?:\p{Lu}\. )?+"),
    _build_name_finder(f"{_NAME_WORD} "),
)
KINDS = tuple(dict.fromkeys(finder.kind for finder in FINDERS))

# Extra features for the final classifier: regexes applied to a span's left context, value and right context.
SHAPE_FEATURES = (
    ("before", r"""[:=] ?["']?\z"""),
    ("before", r"(?:\A|\n|[.!?] )\z"),
    ("value", r"[0-9][ ./-][0-9]"),
    ("value", r"\A.{24}"),
    ("value", r"[0-9][A-Z]|[a-z][A-Z]"),
    ("after", r"\A ?[,.;)]"),
)


def find_candidate_spans(text: Column, extra_names: Collection[str] = ()) -> Column:
    """Return an array of all candidate PII spans in ``text``.

    Each span has ``finder``, ``start``, ``end``, ``certain``, ``votes`` (1, -1 or 0), ``shapes``, hashed ``contexts``
    and ``value_hash``. The gazetteer labeler also votes for names whose first or last word is in ``extra_names``.
    """
    text = F.coalesce(text, F.lit(""))
    groups = []
    for prefilter in dict.fromkeys(finder.needs for finder in FINDERS):
        spans = [
            _candidates(text, i, extra_names)
            for i, finder in enumerate(FINDERS)
            if finder.needs == prefilter
        ]
        groups.append(
            F.when(text.rlike(prefilter), F.concat(*spans)).otherwise(F.array())
        )
    return F.concat(*groups)


def find_rule_based_spans(text: Column) -> Column:
    """Return the spans (``kind``, ``start``, ``end``) detected by the ``certain`` rules. No model is required."""
    text = F.coalesce(text, F.lit(""))

    def find_spans(finder: Finder) -> Column:
        certain_matches = F.filter(
            _find_matches(text, finder.pattern),
            lambda match: finder.certain(match["value"]),
        )
        spans = F.transform(
            certain_matches, lambda match: _build_span(match, kind=F.lit(finder.kind))
        )
        return F.when(text.rlike(finder.needs), spans).otherwise(F.array())

    return F.concat(*(find_spans(finder) for finder in FINDERS if finder.certain))


def _build_span(match: Column, **fields: Column) -> Column:
    fields |= {"start": match["start"], "end": match["end"]}
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches with their offsets and left and right context.

    Spark does not expose match positions, so offsets are computed as a cumulative sum of match and gap lengths.
    """

    def build_matches(values: Column, gaps: Column, gap_offsets: Column) -> Column:
        def build_match(value: Column, i: Column) -> Column:
            start = gap_offsets[i] + F.length(gaps[i])
            return F.struct(
                start.alias("start"),
                (start + F.length(value)).alias("end"),
                F.substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                value.alias("value"),
                F.substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            )

        return F.transform(values, build_match)

    def with_offsets(values: Column, gaps: Column) -> Column:
        strides = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            running(strides),
            lambda gap_offsets: build_matches(values, gaps, gap_offsets),
        )

    def locate_matches(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: with_offsets(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _candidates(
    text: Column, finder_index: int, extra_names: Collection[str]
) -> Column:
    finder = FINDERS[finder_index]

    def build_candidate(match: Column) -> Column:
        return _build_span(
            match,
            finder=F.lit(finder_index),
            certain=finder.certain(match["value"]) if finder.certain else F.lit(False),
            votes=F.array(*_labeler_votes(finder, match, extra_names)).cast(
                "array<tinyint>"
            ),
            shapes=F.array(
                *(match[field].rlike(pattern) for field, pattern in SHAPE_FEATURES)
            ).cast("array<tinyint>"),
            contexts=hash_contexts(match, finder_index),
            value_hash=F.hash(match["value"]),
        )

    plausible = F.filter(
        _find_matches(text, finder.pattern),
        lambda match: match["value"].rlike(finder.plausible),
    )
    return F.transform(plausible, build_candidate)


def _labeler_votes(
    finder: Finder, match: Column, extra_names: Collection[str]
) -> Sequence[Column]:
    def regex_vote(field: str, pattern: str | None) -> Column:
        return match[field].rlike(pattern).cast("int") if pattern else F.lit(0)

    votes = {
        "layout": regex_vote("value", finder.layout),
        "checksum": (
            2 * finder.checksum(match["value"]).cast("int") - 1
            if finder.checksum
            else F.lit(0)
        ),
        "boundary": -F.greatest(
            regex_vote("before", _RUNS_INTO), regex_vote("after", _RUNS_ON)
        ),
        "gazetteer": regex_vote("value", finder.gazetteer),
        "stop_list": -regex_vote("value", finder.stop_list),
        "cue": regex_vote("before", finder.cues),
        "counter_cue": -regex_vote(
            "before", _cue_pattern(NON_PII_CUES) + r"\W*+(?:(?:id|no|number)\W*+)?\z"
        ),
    }
    if extra_names and finder.kind == "name":
        first_and_last = F.array(
            *(F.substring_index(match["value"], " ", side) for side in (1, -1))
        )
        is_known_name = F.exists(first_and_last, lambda word: word.isin(*extra_names))
        votes["gazetteer"] = F.greatest(votes["gazetteer"], is_known_name.cast("int"))
    return [votes[name] for name in PRIOR_RELIABILITY]
