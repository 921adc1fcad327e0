"""Synthetic training data for the PII span model, for users without their own annotated text.

All names, numbers and credentials are randomly generated. Entities are mixed with hard negatives such as version
numbers, prices, checksums, ordinary dates and cue words that are not followed by an entity.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from hireforge.llm.pii_features import CUE_WORDS, ENTITY_PART_WORDS
from hireforge.llm.pii_patterns import KINDS, Span, luhn_sums

# Template syntax: `<d4>` is four random digits, `<x8-40>` is 8 to 40 hex digits, `<title>` is a word from that group.
# A capitalized placeholder name capitalizes the value. Braces mark the entity span.
_ALPHABETS = {
    "d": digits,
    "x": digits + "abcdef",
    "l": ascii_lowercase,
    "u": ascii_uppercase,
    "k": ascii_uppercase + "234567",
    "m": ascii_letters + digits,
}
_ENTITY_TEMPLATES = {
    "email": (
        "{<word>@<word>.<domain>}",
        "{<word>.<word>@<word>.<l2>}",
        "{<word>.<d1-4>@<word><d1>.<word>.<domain>}",
        "{<word>_<word><d2>@<word>-<word>.<domain>}",
        "{<word> at <word> dot <domain>}",
        "{<word> dot <word> at <word> dot <domain>}",
        "{<word> [at] <word> [dot] <domain>}",
        "{<word>[at]<word>[dot]<domain>}",
        "{<word>.<word>(at)<word>.<domain>}",
        "{<word> @ <word>.<domain>}",
    ),
    "ip": (
        "{<octet>.<octet>.<octet>.<octet>}",
        "{<octet>.<octet>.<octet>.<octet>}:<d4>",
        "{<x4>:<x1-4>:<x1-4>:<x1-4>:<x1-4>:<x1-4>:<x1-4>:<x1-4>}",
        "{<x4>:<x3-4>::<x1-4>:<x1-4>}",
    ),
    "card": (
        "{<luhn>}",
        "{<spacedluhn>}",
        "<card><link>{<luhn>}",
        "<card><link>{<d15-16>}",
        "<card><link>{<d4> <d4> <d4> <d4>}",
        "<Card> <word><link>{<d4>-<d4>-<d4>-<d4>}",
    ),
    "phone": (
        "{+<d1> (<d3>) <d3>-<d4>}",
        "{+<d1-2> <d2-3> <d3-4> <d4>}",
        "{+<d1>-<d3>-<d3>-<d4>}",
        "{+<d10-13>}",
        "{(<d3>) <d3>-<d4>}",
        "{<d3>-<d3>-<d4>}",
        "<phone><link>{(<d3>) <d3>-<d4>}",
        "<phone><link>{<d3>-<d3>-<d4>}",
        "<phone><link>{<d3>.<d3>.<d4>}",
        "<Phone><link>{<d3-5> <d6-8>}",
        "<phone><link>{<d9-11>}",
        "<Phone><link>{<d2> <d2> <d2> <d2> <d2>}",
    ),
    "iban": (
        "{<u2><d18-22>}",
        "{<u2><d2><u4><d14>}",
        "IBAN<link>{<u2><d2> <d4> <d4> <d4> <d4> <d2>}",
    ),
    "ssn": (
        "{<d3>-<d2>-<d4>}",
        "SSN<link>{<d3>-<d2>-<d4>}",
        "SSN<link>{<d9>}",
        "ssn<link>{<d3> <d2> <d4>}",
    ),
    "secret": (
        '<secret> = "{<x16-64>}"',
        "<secret> = '{<m16-48>}'",
        "<secret>={<x10-40>}",
        "<word>_<secret>={<m12-40>}",
        "<Secret><link>{<m6-30><d1>}",
        "<secret><link>{<Word><d2-4>}",
        "{AKIA<k12><d1><k3>}",
        "{ghp_<m36>}",
    ),
    "person": (
        "<Title>. {<Word>}",
        "<Title>. {<Word> <Word>}",
        "<Title> {<Word> <Word>}",
        "<Title> {<Word>}",
        "<Name><link>{<Word> <Word>}",
        "<name><link>{<Word> <Word>}",
        "<name><link>{<Word> <u1>. <Word>}",
    ),
    "address": (
        "{<d1-4> <Word> <Street>}",
        "{<d1-4> <Word> <Word> <Street>}",
        "{<d1-3> rue <Word> <Word>}",
        "{<Word> Straße <d1-3>}",
        "{Calle <Word> <d1-3>}",
    ),
    "birth_date": (
        "<birth><link>{<d4>-<d2>-<d2>}",
        "<Birth><link>{<d1-2>/<d1-2>/<d4>}",
        "<birth><link>{<d2>.<d2>.<d4>}",
        "<birth><link>{<d1-2> <Month> <d4>}",
        "<Birth><link>{<Month> <d1-2>, <d4>}",
    ),
}
_HARD_NEGATIVES = """
    <d1-4> | <d1-4> | <d5-12> | <d1>. | <d1>.<d1>. | <Word> <d1>.<d1> | <u2> <u2>-<u2> <d1>.<d1> | v<d1>.<d1-2>.<d1-3>
    | <d1>.<d1-2>.<d4>.<d3> | <d1-3>.<d1-3>.9<d2>.<d1-3> | 7<d2>.<d1-3>.<d1-3>.<d1-3> | <d1-3>.<d1-3>.<d1-3>
    | $<d1-3>.<d2> | <d1-3>,<d3>,<d3> | <d1-2>% | <d2>:<d2> | <d2>:<d2>:<d2> | <d4>-<d4> | (<d4>) | [<d1-2>] | +<d1-4>
    | <d4>-<d2>-<d2> | <d1-2>/<d1-2>/<d4> | <d2>.<d2>.<d4> | <d1-2> <Month> <d4> | <Month> <d1-2>, <d4> | #<d4-9>
    | <nonluhn> | <nonluhn> | <spacednonluhn> | <d20-30> | <x7-12> | <x32-64> | <word> = "<x16-40>" | <word>=<d1-5>
    | <word><d1-6> | <word><d1-5><word> | <m8-24> | <u2-4><d2-6> | <u2-3>-<d3-5> | <u8-24> | <x8>-<x4>-<x4>-<x4>-<x12>
    | <d1-3> <d1-3> <d1-4> <d1-4> | <d1-3> <Word> <Word> | <Word> <Word> | <Word> <Word> <d1-3> | <Word> <Street>
    | <word>.<domain> | www.<word>.<domain>/<word> | @<word> | <word> at <word> | <word> dot <word> | <word> @ <d1-2>
    | <secret> <word> | <secret>. <Word> | <card> <word> <d1-3> | <phone> <word> | <phone> <d1-3> | <name> <word>
    | <name>. <Word> <word> | <d1-3> ms <word> | <title> <word> | <birth> <word> <d4> | <d1-3> <word> <street>
"""
_CONNECTORS = (" ", " ", ": ", ": ", " is ", " = ", " on ")
_SEPARATORS = (" ",) * 14 + (
    ", ",
    ". ",
    ".\n",
    "\n",
    "; ",
    "! ",
    " - ",
    ": ",
    " | ",
    "** ",
    "%% ",
)
_PLACEHOLDER = re.compile(r"<([A-Za-z]+)(?:(\d+)(?:-(\d+))?)?>")


def generate_synthetic_examples(
    num_examples: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield random sentences with their entity spans."""
    rng = random.Random(seed)
    hard_negatives = [template.strip() for template in _HARD_NEGATIVES.split("|")]
    for _ in range(num_examples):
        text, spans = "", []
        for _ in range(rng.randint(1, 9)):
            kind = rng.randrange(len(KINDS))
            filler = rng.choices(["<word>", "<Word>", "<u2-9>", "at"], [12, 4, 1, 1])[0]
            templates = [
                filler,
                rng.choice(hard_negatives),
                rng.choice(_ENTITY_TEMPLATES[KINDS[kind]]),
            ]
            template = rng.choices(templates, [9, 4, 3])[0]
            prefix, *rest = re.split(
                "[{}]",
                _PLACEHOLDER.sub(
                    lambda m: _fill_placeholder(rng, *m.groups()), template
                ),
            )
            if rest:
                spans.append(
                    Span(len(text + prefix), kind, len(text + prefix + rest[0]))
                )
            text += prefix + "".join(rest) + rng.choice(_SEPARATORS)
        yield text, spans


def _fill_placeholder(
    rng: random.Random, name: str, min_len: str | None, max_len: str | None
) -> str:
    if min_len:
        return "".join(
            rng.choices(
                _ALPHABETS[name], k=rng.randint(int(min_len), int(max_len or min_len))
            )
        )
    if name.istitle():
        return _fill_placeholder(rng, name.lower(), None, None).capitalize()
    if name.endswith("luhn"):
        number = _fill_placeholder(rng, "d", "15", None)
        number += str((rng.randint(1, 9) * ("non" in name) - luhn_sums(number)[1]) % 10)
        return (
            rng.choice(" -").join(re.findall("....", number))
            if name.startswith("spaced")
            else number
        )
    if name == "word":
        return _fill_placeholder(rng, "l", "3", "9")
    if name == "octet":
        return str(rng.randrange(256))
    return rng.choice(
        _CONNECTORS if name == "link" else (CUE_WORDS | ENTITY_PART_WORDS)[name]
    )
