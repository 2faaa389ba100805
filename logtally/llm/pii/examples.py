"""Generate training data by inserting synthetic PII and hard negatives into unlabelled text."""

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from logtally.llm.frames import sanitize_text
from logtally.llm.pii.candidates import (
    CONTEXT_KEYWORDS,
    KINDS,
    iban_remainder,
    luhn_remainder,
)

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_SCHEMA = pa.schema({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})
# Match only plain words, so the surrounding context contains no PII of its own.
_PROSE_PATTERN = r"(?:\p{L}{1,30}[,.]? ){1,16}"

# In a template, each of these placeholders expands to a random character, and ~ to a random word.
_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "%": "23456789",
    "^": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
    "!": string.ascii_uppercase + string.digits,
}
# Formats that are PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        *("~.~@~.com", "~é@~.fr", "~ [at] ~ [dot] org", "~(at)~.de", "~ at ~ dot com"),
        *("~##[at]~[dot]net", "~ @ ~.com", "~.~ (at) ~ (dot) edu"),
    ),
    "ip": (
        "2001:^^^:^^^^:^^:^^^^:^^^^:^^^:^^^^",
        "2a0#:^^^^::^^^:^",
        "fe80::^^^^:^^^^:^^^^:^^^^",
    ),
    "card": (
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "37## ###### #####",
    ),
    "phone": (
        *("(%##) %##-####", "%##-%##-####", "%##.%##.####", "1-8##-%##-####"),
        *("0% ## ## ## ##", "+%# ### #######", "+1 (###) ###-####"),
    ),
    "ssn": ("1##-%#-%###", "3##-1#-###%", "5##-#%-1###", "07#-%#-##%#"),
    "iban": (
        "DE####################",
        "FR## #### #### #### #### #### ###",
        "ES## " + "#### " * 5,
    ),
    "secret": ("sk_" + "*" * 31 + "#", "key-#" + "*" * 36, "api_#" + "!" * 20),
}
# Formats that are PII only when preceded by a matching context keyword.
_AMBIGUOUS_TEMPLATES = {
    "card": ("4############",),
    "phone": ("%#########", "%##-####", "0%## #######", "%## ### ###", "0%# #### ####"),
    "ssn": ("1##%#%###", "4## %# %###"),
    "secret": (
        "^" * 32,
        "^" * 40,
        "^" * 64,
        "!" * 39 + "#",
        "*" * 23 + "#",
        "*" * 42 + "#=",
    ),
}
# Hard negatives: dates, times, amounts, versions, codes and phrases.
_NON_PII_TEMPLATES = (
    *(
        "20##-0%-1#",
        "1#.0%.19##",
        "19##-20##",
        "20##-0%-2# 1#:3#:4#",
        "1#:2#:5#",
        "% ### ###",
    ),
    *(
        "%.###.###.###",
        "%.#######",
        "#.##.####.###",
        "978-#-###-#####-#",
        "## ## ### # ####",
    ),
    *(
        "^^^^^^^^-^^^^-4^^^-^^^^-^^^^^^^^^^^^",
        "~-~-~-20##",
        "~/~/v#/~_~",
        "~ at ~.~",
        "#" * 16,
    ),
    *(
        "#### #### #### ####",
        "%#%.3##.%##.###",
        "#####-####",
        "#" * 12,
        "a::b",
        "+% ###",
    ),
)
_PREFIX_TEMPLATES = (
    "{} ",
    "{}: ",
    "{} is ",
    "{} no. ",
    '{} = "',
    "{}=",
    "my {} number is ",
    "{} us on ",
)


def plant_examples(
    docs: DataFrame, num_examples: int = 6000, max_docs: int = 1000
) -> DataFrame:
    """Generate deterministic labelled snippets (``text``, ``spans``) for ``train_detector``.

    Args:
        docs: Supplies the context around the synthetic values. If empty, no corpus text is added.
        num_examples: Number of snippets to generate.
        max_docs: Maximum number of documents to sample context from.
    """
    prose_df = docs.select(
        F.regexp_extract(sanitize_text(), _PROSE_PATTERN, 0).alias("prose")
    )
    sample_df = prose_df.orderBy(F.xxhash64("prose")).limit(max_docs)
    contexts_df = sample_df.agg(F.sort_array(F.collect_list("prose")).alias("carriers"))

    def generate_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rng = random.Random(0)
        for batch in batches:
            for contexts in batch["carriers"].to_pylist():
                rows = [
                    _generate_example(rng, rng.choice(contexts or [""]))
                    for _ in range(num_examples)
                ]
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    return contexts_df.mapInArrow(generate_examples, from_arrow_schema(_SCHEMA))


def _generate_example(rng: random.Random, context: str) -> dict:
    kind = rng.choice(KINDS)
    has_keyword = rng.random() < 0.5
    if rng.random() < 0.5:
        templates = (
            _UNAMBIGUOUS_TEMPLATES[kind]
            + _AMBIGUOUS_TEMPLATES.get(kind, ()) * has_keyword
        )
    else:
        kind, templates = "harmless", rng.choice(
            [_NON_PII_TEMPLATES, _AMBIGUOUS_TEMPLATES.get(kind, _NON_PII_TEMPLATES)]
        )
    value = _with_check_digits(kind, _fill_template(rng, rng.choice(templates).strip()))
    prefix = (
        rng.choice(_PREFIX_TEMPLATES).format(rng.choice(CONTEXT_KEYWORDS[kind]))
        * has_keyword
    )
    if rng.random() < 0.1:
        value = value.upper()

    words = context.split()
    insert_index = rng.randint(0, len(words))
    left_context = " ".join([*words[:insert_index], prefix])
    suffix = '"' if prefix.endswith('"') else rng.choice(["", "", ",", "."])
    spans = (
        [(kind, len(left_context), len(left_context) + len(value))]
        if kind in KINDS
        else []
    )
    return {
        "text": " ".join([left_context + value + suffix, *words[insert_index:]]),
        "spans": spans,
    }


def _fill_template(rng: random.Random, template: str) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return rng.choice(_PLACEHOLDER_CHARSETS.get(char, char))

    return "".join(map(expand_placeholder, template))


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        digits = "".join(filter(str.isdigit, value[:-1]))
        return f"{value[:-1]}{-luhn_remainder(digits + '0') % 10}"
    if kind == "iban":
        zeroed_iban = f"{value[:2]}00{value[4:]}".replace(" ", "")
        return f"{value[:2]}{98 - iban_remainder(zeroed_iban):02}{value[4:]}"
    return value
