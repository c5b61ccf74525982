"""Synthetic annotated sentences for bootstrapping a PII model when no annotations exist.

Each sentence has a prefix followed by a random value in a given format. The same formats appear both as PII and as
hard negatives, so the model has to use the context wherever the format alone is ambiguous.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewise.functions.randomness import random_key
from slicewise.llm.pii_candidates import is_card_number

# Each placeholder in a format is replaced with a random character, and a trailing "!" with the Luhn check digit.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
}


class SentenceTemplate(NamedTuple):
    """A template for one PII kind, or for negative examples if ``kind`` is None. Alternatives are pipe-delimited."""

    kind: str | None
    leads: str
    formats: str
    tails: str = "|.|, thanks| today| and more|.\nNext"


_NEUTRAL_PREFIXES = "|see |and |it is |note: |("
_NON_PII_PREFIXES = "Order |invoice no. |serial |ISBN |SKU |part #|ref: |ticket |tracking |build |my order |id=|total $|price "
_PHONES = "(###) ###-####|###-###-####|###.###.####|0## #### ####|0### ### ####|0# ## ## ## ##|0###/#######"
_CARDS = "4### #### #### ###!|5###-####-####-###!|4###.####.####.###!|37## ###### ####!|4##############!"
_LONG_NUMBERS = "################|#### #### #### ####|####-####-####-####"
_IBANS = "DE## #### #### #### #### ##|GB## ^^^^ #### #### #### ##|FR## #### #### #### #### #### ###"
_IP_ADDRESSES = "192.0.2.1##|2001:db8:%%%%::%%%|2001:db8:%:%%%:%%%%:%%:%%%%:%%%%"
_STREETS = "1## ^????? Street|2# ^??? ^????? Road|3### ^???? Ave"
_DATES = "1#/0#/19##|2#.0#.19##|19##-0#-1#|200#-1#-2#"

SENTENCE_TEMPLATES = (
    SentenceTemplate(
        "email",
        f"Email |contact: |write to |reach me: |{_NEUTRAL_PREFIXES}",
        "????.???@example.org|????? [at] example [dot] com|????(at)example.net|?????? at example dot org",
    ),
    SentenceTemplate(
        "email",
        "Email |mail: |contact |write to ",
        "????? at example.com|???? @ example.org",
    ),
    SentenceTemplate(
        None,
        f"it is sold |read the |{_NEUTRAL_PREFIXES}",
        "?????? at example.com|???? at ?????.??",
    ),
    SentenceTemplate(
        "ip", f"IP |client |login from |{_NEUTRAL_PREFIXES}", _IP_ADDRESSES
    ),
    SentenceTemplate(
        None, f"at |ratio |{_NEUTRAL_PREFIXES}", "1#:##:##|#:#:#|0#:##:##:###|%%:%%:%%"
    ),
    SentenceTemplate(
        "card",
        f"Card |Visa |payment with |{_NEUTRAL_PREFIXES}",
        _CARDS,
        "|.| 12/29| 123| expires soon",
    ),
    SentenceTemplate("card", "Card |my card is |Visa |charged to ", _LONG_NUMBERS),
    SentenceTemplate(None, f"{_NON_PII_PREFIXES}|{_NEUTRAL_PREFIXES}", _LONG_NUMBERS),
    SentenceTemplate(
        "phone",
        f"Phone: |call me on |Tel. |mobile |{_NEUTRAL_PREFIXES}",
        f"{_PHONES}|+1 (###) 555-01##|+44 ## #### ####",
    ),
    SentenceTemplate(
        "phone",
        "Phone: |call |Tel. |my mobile is |fax ",
        "##########|0##########|### ### ###|#########",
    ),
    SentenceTemplate(
        None, _NON_PII_PREFIXES, f"{_PHONES}|###-##-####|^^####################"
    ),
    SentenceTemplate(
        None,
        f"{_NON_PII_PREFIXES}|{_NEUTRAL_PREFIXES}",
        "########|#########|##########|############|### ### ###|##.###.###",
    ),
    SentenceTemplate(
        None,
        "about |over |we counted ",
        "#########|### ### ###|###.###.###",
        " units| km| bytes| EUR| people",
    ),
    SentenceTemplate(
        "national_id",
        f"SSN |social security no. |tax id: |{_NEUTRAL_PREFIXES}",
        "###-##-####",
    ),
    SentenceTemplate(
        "national_id",
        "SSN |my SSN is |social security no. |tax id: ",
        "#########|### ## ####",
    ),
    SentenceTemplate(
        "iban", f"IBAN |account |transfer to |{_NEUTRAL_PREFIXES}", _IBANS
    ),
    SentenceTemplate(
        "iban", "IBAN: |my bank account |transfer to ", _IBANS.replace(" ", "")
    ),
    SentenceTemplate(None, _NEUTRAL_PREFIXES, "^^##^^#^##^^^#^#|^^####^^^^##^^##^^^^"),
    SentenceTemplate(
        "birth_date", "Born |born on |DOB: |date of birth |her birthday is ", _DATES
    ),
    SentenceTemplate(
        None, f"Published |updated |on |since |{_NEUTRAL_PREFIXES}", _DATES
    ),
    SentenceTemplate(
        "address", f"lives at |ship to |address: |{_NEUTRAL_PREFIXES}", _STREETS
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, n_rows: int = 4000, seed: int = 0
) -> DataFrame:
    """Return ``n_rows`` sentences as ``text``, with ground-truth ``spans`` of ``kind``, ``start`` and ``end``."""

    def sample_index(salt: str | Column, n_choices: Column) -> Column:
        return F.pmod(random_key(F.lit(salt), "id", seed=seed), n_choices).cast("int")

    def get_template_field(field: str) -> Column:
        return F.lit([getattr(template, field) for template in SENTENCE_TEMPLATES])[
            (F.col("id") % len(SENTENCE_TEMPLATES)).cast("int")
        ]

    def fill_placeholder(char: Column, position: Column) -> Column:
        alphabet = F.coalesce(
            *(
                F.when(char == placeholder, F.lit(chars))
                for placeholder, chars in _PLACEHOLDER_ALPHABETS.items()
            ),
            char,
        )
        return F.substring(alphabet, sample_index(position, F.length(alphabet)) + 1, 1)

    choices = {
        field: F.split(get_template_field(field), r"\|")
        for field in ("leads", "formats", "tails")
    }
    sampled_parts = [
        options[sample_index(field, F.size(options))]
        for field, options in choices.items()
    ]
    df = (
        spark.range(n_rows)
        .select("id", get_template_field("kind"), *sampled_parts)
        .toDF("id", "kind", "lead", "value", "tail")
    )
    df = df.withColumn(
        "value", F.array_join(F.transform(F.split("value", ""), fill_placeholder), "")
    )
    check_digit_variants = F.transform(
        F.lit(list(string.digits)), lambda digit: F.replace("value", F.lit("!"), digit)
    )
    df = df.withColumn(
        "value",
        F.coalesce(F.get(F.filter(check_digit_variants, is_card_number), 0), "value"),
    )
    span = F.struct(
        "kind",
        F.length("lead").alias("start"),
        F.length(F.concat("lead", "value")).alias("end"),
    )
    spans = F.filter(F.array(span), lambda s: F.isnotnull(s["kind"]))
    return df.select(
        F.concat("lead", "value", "tail").alias("text"), spans.alias("spans")
    )
