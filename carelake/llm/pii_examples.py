"""Synthetic labelled sentences for training the PII model when no annotated data is available.

Values are generated from templates: ``#`` is any digit, ``N`` a digit from 2 to 9, ``O`` an octet
(0 to 255), ``H`` up to four hex digits, ``W`` a word, and ``C`` a Luhn check digit.
"""

import random
import re
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from carelake.llm.pii_candidates import IMPERSONAL_CUES, PERSONAL_CUES, UNITS
from carelake.sources.tables import create_literal_df

# Formats labelled as PII unless the context indicates otherwise.
_UNAMBIGUOUS_TEMPLATES = {
    "email": ("W [at] W [dot] com", "W.W(at)W.org", "W{at}W dot net", "W## @ W.W.com"),
    "ip": (
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "O.O.O[.]O",
        "2001:H:H:H:H:H:H:H",
        "fe80::H:H:H",
    ),
    "card": (
        "N##############C",
        "################",
        "N### #### #### ###C",
        "####-####-####-####",
        "N###.####.####.###C",
        "3### ###### ####C",
        "3#############C",
    ),
    "phone": (
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "+1 (###) N##-####",
        "+N# ## #### ####",
        "0N# #### ####",
        "0N ## ## ## ##",
        "00N# N## #######",
        "(0N#) #######",
    ),
    "ssn": ("###-##-####", "### ## ####"),
}

# Formats labelled as PII only when preceded by a PII context keyword.
_AMBIGUOUS_TEMPLATES = {
    "card": ("N############", "N#############"),
    "phone": ("N#########", "N##-####", "N## ####"),
    "ssn": ("#########",),
}

# Negative examples: dates, times, amounts, ISBNs, versions, lists, hashes, etc.
_NON_PII_TEMPLATES = (
    "20##-0N-1#",
    "1#.0N.19##",
    "0N-1#-20##",
    "19##-20##",
    "(19##-19##)",
    "19## 19## 20## 20##",
    "20##-0N-2# 1#:3#:0#",
    "1#:2#:4#",
    "N ### ###",
    "N#.###.###",
    "N.N##.N##.N##",
    "N## ### ###",
    "N.#######",
    "0.###############",
    "N###.####",
    "$N######",
    "978-#-###-#####-#",
    "978##########",
    "1#########",
    "1############",
    "N#######",
    "# # # # # # # #",
    "N# N# N# N# N#",
    "O.O.O.O.O.O",
    "HHa#########fHH",
    "Hb##############cH",
    "He#######",
    "##########dH",
    "W_##########",
    "W/##########/W",
    "W-####-####-####",
    "N# @ N.##",
    "W @ N#.##",
    "###-####-##",
    "N:N#:N#",
)


def _generate_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))


def _luhn_check_digit(number: str) -> str:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", number))]
    return str(
        -sum(sum(divmod(d * (2 - i % 2), 10)) for i, d in enumerate(digits)) % 10
    )


def _fill_template(rng: random.Random, template: str) -> str:
    generators = {
        "#": lambda: rng.randint(0, 9),
        "N": lambda: rng.randint(2, 9),
        "O": lambda: rng.randint(0, 255),
        "H": lambda: f"{rng.getrandbits(16):x}",
        "W": lambda: _generate_word(rng),
    }
    value = re.sub("[#NOHW]", lambda match: str(generators[match[0]]()), template)
    return value.replace("C", _luhn_check_digit(value))


def _generate_sentence(rng: random.Random) -> dict:
    templates = rng.choices(
        [_UNAMBIGUOUS_TEMPLATES, _AMBIGUOUS_TEMPLATES, {None: _NON_PII_TEMPLATES}],
        [5, 2, 4],
    )[0]
    kind = rng.choice(list(templates))
    value = _fill_template(rng, rng.choice(templates[kind]))
    negative_cues = IMPERSONAL_CUES if kind != "email" else None
    cues = rng.choice([None, None, PERSONAL_CUES if kind else None, negative_cues])
    prefix = "".join(
        f"{_generate_word(rng)}{rng.choice(['', '', ',', '.'])} " for _ in range(3)
    )
    if cues:
        prefix += rng.choice(cues) + rng.choice(
            [" ", ": ", " number ", " is ", " no. "]
        )
    is_pii = (
        cues is PERSONAL_CUES or templates is _UNAMBIGUOUS_TEMPLATES and cues is None
    )
    suffix = (
        rng.choice(["", ".", ",", "!", "\n"])
        + f" {_generate_word(rng)} {_generate_word(rng)}"
    )
    if not is_pii and rng.random() < 0.2:
        suffix = f" {rng.choice(UNITS)}{suffix}"
    spans = [{"start": len(prefix), "end": len(prefix) + len(value)}] if is_pii else []
    return {"text": prefix + value + suffix, "spans": spans}


def generate_synthetic_sentences(count: int, seed: int) -> Iterator[dict]:
    rng = random.Random(seed)
    return (_generate_sentence(rng) for _ in range(count))


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 42
) -> DataFrame:
    """Return a DataFrame of synthetic sentences (``text``) and their PII ``spans``."""
    schema = "text string, spans array<struct<start: int, end: int>>"
    return create_literal_df(spark, generate_synthetic_sentences(count, seed), schema)
