"""Synthetic sentences with labeled PII spans, for training when no annotated data is available.

In a value format, ``#`` is any digit, ``%`` a digit from 1 to 9, ``*`` a hex digit, ``?`` a lowercase letter,
``^`` an uppercase letter, and ``!`` the Luhn check digit.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    length,
    lit,
    pmod,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from jobtrail.llm.personal_data import luhn_remainder

_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": string.digits[1:],
    "*": string.hexdigits[:16],
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
}
_GENERIC_PREFIXES = "and |the |of it. |und |avec |para |see: |line\n|"
_NON_PII_PREFIXES = "order |Invoice no. |serial number |ref: |tracking id |ticket #|ISBN |total $|Bestellung |facture |item-|x"
_PHONE_PREFIXES = (
    "call |Phone: |tel. |mobile number is |fax |Telefon |téléphone : |teléfono "
)
_CARD_PREFIXES = "card |Visa |credit card number: |Kreditkarte |carte |tarjeta "
_NATIONAL_ID_PREFIXES = "SSN |ssn: |social security number |tax id "
_SUFFIXES = " and so on|. Then|, which|\nNext|) too|!!|"

# Each template holds a kind (empty for a hard negative), its possible prefixes and its value formats.
_EXAMPLE_TEMPLATES = (
    (
        "email",
        f"{_GENERIC_PREFIXES}|mail |contact ",
        "???? [at] ????? [dot] com|???.???(at)????.org|????{at}???{dot}de",
    ),
    (
        "email",
        f"{_GENERIC_PREFIXES}|write to ",
        "????? at ???? dot com|??? AT ????? DOT org|?? dot ??? at ??? dot fr",
    ),
    (
        "email",
        f"{_GENERIC_PREFIXES}|e-mail: ",
        "???é?@?????.fr|?ü???.???@???.de|????## @ ?????.net|???@?ñ?.es|??.##@???#.com",
    ),
    (
        "",
        _GENERIC_PREFIXES,
        "???? at ?????.com|???? at www.????.org|????? at %.##|??? @ %#.##|???? at ????.##|?? at ???.?????",
    ),
    ("", _GENERIC_PREFIXES, "????? at %.#.###.9##|???? at %##.###.9##.%#"),
    (
        "ip",
        f"{_GENERIC_PREFIXES}|host |IP ",
        "2001:db8::****:***|fe80::*:****:***:****|2001:db8:****:***:*:****:***:****",
    ),
    (
        "ip",
        f"{_GENERIC_PREFIXES}|server |seen at ",
        "1##[.]%#[.]#[.]%#|%#.1##.%#[.]%|1## dot %# dot # dot 1##|1##.%#.#.%#",
    ),
    (
        "",
        f"{_GENERIC_PREFIXES}|version ",
        "1#:2#:3#|%:0#:4#|0#:1#:2#:##|a::b|%#:%:%|%#.#.9##.%|%.#.7##.%#|%.8##.###.###",
    ),
    ("card", "555-0143 |room 12 |192.0.2.1 ", "%##############!"),
    (
        "card",
        f"{_GENERIC_PREFIXES}|{_CARD_PREFIXES}",
        "4##############!|5### #### #### ###!|4###.####.####.###!",
    ),
    (
        "card",
        f"{_GENERIC_PREFIXES}|{_CARD_PREFIXES}",
        "37############!|34## ###### ####!",
    ),
    (
        "card",
        f"{_GENERIC_PREFIXES}|{_CARD_PREFIXES}",
        "%###############|%### #### #### ####|%###-####-####-####",
    ),
    (
        "card",
        _CARD_PREFIXES,
        "4###########!|36###########!|%##############|6#################!",
    ),
    (
        "",
        _NON_PII_PREFIXES,
        "%###############|%###-####-####-####|###-###-####|%##-##-####|%#########|%########|%##-####",
    ),
    (
        "",
        f"{_GENERIC_PREFIXES}|{_NON_PII_PREFIXES}",
        "1############|%#############|%#################|1##################|978-#-###-#####-#",
    ),
    (
        "phone",
        f"{_GENERIC_PREFIXES}|{_PHONE_PREFIXES}",
        "(%##) ###-####|%##-###-####|%##.###.####|%## ### ####",
    ),
    (
        "phone",
        f"{_GENERIC_PREFIXES}|{_PHONE_PREFIXES}",
        "1-%##-###-####|1 (%##) ###-####|00%# ## #######|+%# ##/#######",
    ),
    (
        "phone",
        f"{_GENERIC_PREFIXES}|{_PHONE_PREFIXES}",
        "0% ## ## ## ##|0%# #### ####|0%#/#######|(0%#) #### ####",
    ),
    (
        "phone",
        _PHONE_PREFIXES,
        "%#########|%##-####|%## ### ###|0%#########|%## ## ## ##|%########",
    ),
    (
        "",
        _GENERIC_PREFIXES,
        "20##-0%-1#|1#.0%.20##|0%/2#/19##|19##-20##|(19##-19##)|20##-1#-0% 1#:3#|19## 19## 20##|20##0%1#",
    ),
    (
        "",
        _GENERIC_PREFIXES,
        "%######|%########|1#########|%.########|%#.######|% ### ###|%##.###.###|%####-####|%# %# %# %# %#",
    ),
    (
        "iban",
        f"{_GENERIC_PREFIXES}|IBAN |account ",
        "DE## #### #### #### #### ##|GB##^^^^##############|ES######################",
    ),
    (
        "iban",
        f"{_GENERIC_PREFIXES}|IBAN: |Konto ",
        "FR## #### #### #### #### #### ###|NL## ^^^^ #### #### ##|BE##############",
    ),
    (
        "",
        f"{_GENERIC_PREFIXES}|{_NON_PII_PREFIXES}",
        "^^##^^##^#^#|^^## ^^^^ ^^^^|^^##^^#^^^#^^#^^^^#^|^^##########",
    ),
    (
        "national_id",
        f"{_GENERIC_PREFIXES}|{_NATIONAL_ID_PREFIXES}",
        "%##-##-####|0##-##-####",
    ),
    ("national_id", _NATIONAL_ID_PREFIXES, "%########|%## ## ####"),
)


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 6000
) -> DataFrame:
    """Generate deterministic training rows with a ``text`` and its labeled ``spans``."""

    def sample_index(count: Column, *salts: Column) -> Column:
        return pmod(xxhash64("id", *salts), count).cast("int")

    def sample_option(choices: Column, salt: str) -> Column:
        options = split(choices, r"\|")
        return options[sample_index(size(options), lit(salt))]

    alphabets = create_map(
        *[lit(part) for entry in _PLACEHOLDER_ALPHABETS.items() for part in entry]
    )

    def fill_placeholder(symbol: Column, index: Column) -> Column:
        alphabet = coalesce(try_element_at(alphabets, symbol), symbol)
        return substring(alphabet, sample_index(length(alphabet), index) + 1, 1)

    template_index = (col("id") % len(_EXAMPLE_TEMPLATES)).cast("int")
    kind, prefixes, formats = (
        lit(list(column))[template_index] for column in zip(*_EXAMPLE_TEMPLATES)
    )
    check_digit = pmod(
        -luhn_remainder(concat(regexp_replace("value", "[^0-9]", ""), lit("0"))),
        lit(10),
    )
    span = struct(
        "kind",
        length("lead").alias("start"),
        (length("lead") + length("value")).alias("end"),
    )
    return (
        spark.range(n_examples)
        .select(
            kind.alias("kind"),
            sample_option(prefixes, "lead").alias("lead"),
            array_join(
                transform(split(sample_option(formats, "shape"), ""), fill_placeholder),
                "",
            ).alias("value"),
            sample_option(lit(_SUFFIXES), "ending").alias("ending"),
        )
        .select(
            concat(
                "lead", replace("value", lit("!"), check_digit.cast("string")), "ending"
            ).alias("text"),
            array_compact(array(when(col("kind") != "", span))).alias("spans"),
        )
    )
