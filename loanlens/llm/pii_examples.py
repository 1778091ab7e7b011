"""Synthetic annotated sentences for training the PII model when no annotated corpus is available.

All values are generated from templates, where # is a digit, N a digit from 2 to 8, % a hexadecimal
digit, ? a letter and ! the Luhn check digit.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    length,
    lit,
    replace,
    shiftrightunsigned,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from loanlens.functions.columns import alias_columns, translate_code
from loanlens.llm.columns import let
from loanlens.llm.pii_candidates import CUES, NON_PII_CUES, luhn_remainder

# Labelled as PII unless the context indicates otherwise.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        *("?????.??????@?????.com", "????.##@????#.??????.org", "??é?.????ü@?????.de"),
        *(
            "?????? [at] ????? [dot] com",
            "????(at)??????.net",
            "????? at ?????? dot com",
        ),
    ),
    "ip": (
        *("1##.##.#.1##", "N#.2#.1##.##", "2001:db8:%%%%:%%%::%%%%", "fe80::%%%%:%%%%"),
        "2%%%:%%%%:%%%%:%%:%%%%:%%%%:%%%:%%%%",
    ),
    "card": (
        *(
            "4##############!",
            "4###########!",
            "5### #### #### ###!",
            "37## ###### ####!",
        ),
        *("4###-####-####-###!", "5###.####.####.###!"),
    ),
    "phone": (
        *(
            "+1 (N##) N##-####",
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "1-N##-N##-####",
        ),
        *(
            "+44 20 #### ####",
            "+49 N## #######",
            "+33N########",
            "0N ## ## ## ##",
            "0N# #### ####",
        ),
    ),
    "national_id": ("N##-##-####", "1##-##-####"),
}
# Labelled as PII only when preceded by a PII cue.
_AMBIGUOUS_TEMPLATES = {
    "phone": ("N##N######", "N## N## ####", "0N#########"),
    "national_id": ("N########", "N## ## ####", "N## ### ###"),
}
# Never labelled as PII.
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "20##-0N-1#",
        "0N.0N.20##",
        "0N-1#-20## 1#:N#",
        "1#:3#:4#",
        "%%:%%:%%:%%:%%:%%",
        "???::%%%",
    ),
    *(
        "$N########.##",
        "#.##########",
        "N## ### ### ###",
        "N######### bytes",
        "17###########",
    ),
    *(
        "1#.#.#.#.##",
        "N##.N##.N##.9##",
        "v#.#.#.##",
        "978-#-###-#####-#",
        "N#####-N######-##",
    ),
    *(
        "N###############",
        "N### #### #### ####",
        "????@?????",
        "????@N.#.#",
        "??N#########??",
    ),
    *(
        "%%%%##########%%%%%%",
        "a%##############e%%%",
        "?????=0#########dee#####",
        "%%N########a%",
    ),
)
_ALPHABETS = {"#": digits, "N": "2345678", "%": digits + "abcdef", "?": ascii_lowercase}
_PREFIXES = (
    "",
    "???? ?? ",
    "??????, ??? ",
    "?????.\n",
    "?? ?????. ",
    "???? ### ?? ",
    "?? #### ",
)
_SEPARATORS = (" ", ": ", " is ", " number ", " no. ")
_SUFFIXES = (
    "",
    ".",
    ", ???",
    " ????? ??",
    "\n????",
    ". ????",
    ") ???",
    "; ???? ##",
    " ##### ??",
)


def _random_int(salt: str, *extra_cols: Column) -> Column:
    return shiftrightunsigned(xxhash64("id", lit(salt), *extra_cols), 33).cast("int")


def _random_choice(options: Sequence[str], salt: str) -> Column:
    return lit(list(options))[_random_int(salt) % len(options)]


def _fill_template(template: Column, salt: str) -> Column:
    def fill_placeholder(char: Column, position: Column) -> Column:
        replacements = {
            placeholder: substring(
                lit(alphabet), _random_int(salt, position) % len(alphabet) + 1, 1
            )
            for placeholder, alphabet in _ALPHABETS.items()
        }
        return translate_code(char, replacements, char)

    def with_check_digit(value: Column) -> Column:
        check_digit = (10 - luhn_remainder(replace(value, lit("!"), lit("0")))) % 10
        return replace(value, lit("!"), check_digit.cast("string"))

    return let(
        array_join(transform(split(template, ""), fill_placeholder), ""),
        with_check_digit,
    )


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate rows of `text` with one synthetic value each and PII `spans` (kind, start, end)."""
    templates = [
        *(
            (template, kind, "telling")
            for kind, kind_templates in _UNAMBIGUOUS_TEMPLATES.items()
            for template in kind_templates
        ),
        *(
            (template, kind, "ambiguous")
            for kind, kind_templates in _AMBIGUOUS_TEMPLATES.items()
            for template in kind_templates
        ),
        *((template, "", "never") for template in _HARD_NEGATIVE_TEMPLATES),
    ]
    template, kind, category = (
        _random_choice(column, "format") for column in zip(*templates)
    )
    context = _random_choice(
        ("neutral", "neutral", "announced", "impersonal"), "context"
    )
    cues = {
        "announced": translate_code(
            kind, {k: _random_choice(CUES[k], "cue") for k in CUES}, None
        ),
        "impersonal": _random_choice(NON_PII_CUES, "cue"),
    }
    cue = concat(
        translate_code(context, cues, None), _random_choice(_SEPARATORS, "joiner")
    )
    is_pii_by_category = {
        "telling": (context != "impersonal")
        | (kind == "email")
        | template.startswith("+"),
        "ambiguous": context == "announced",
    }
    parts = {
        "kind": kind,
        "personal": translate_code(category, is_pii_by_category, False),
        "lead": concat_ws(
            "", _fill_template(_random_choice(_PREFIXES, "opening"), "lead"), cue
        ),
        "value": _fill_template(template, "value"),
        "tail": _fill_template(_random_choice(_SUFFIXES, "closing"), "tail"),
    }
    start = length("lead")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return (
        spark.range(num_rows)
        .select(xxhash64("id", lit(seed)).alias("id"))
        .select(*alias_columns(parts))
        .select(
            concat("lead", "value", "tail").alias("text"),
            when(col("personal"), array(span)).otherwise(array()).alias("spans"),
        )
    )
