"""Weakly labelled examples for training the tagger on an unannotated corpus.

Corpus snippets are labelled by the regex patterns. Those labels alone would teach the tagger
nothing new, so each snippet is augmented with a synthetic PII value, often in a format that the
patterns miss, and with a hard negative: a number or name that only resembles PII.
"""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit, regexp_instr, substr, xxhash64

from scorelake.llm.frames import sample_texts
from scorelake.llm.pii.patterns import KINDS, Span, luhn_sum, pattern_spans
from scorelake.llm.pii.training import Example

NUM_EXAMPLES = 6_000

# Placeholders: # is a digit, H a hex digit, N a number up to 255, W a word, T a top-level domain.
PII_FORMATS = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W.##@W#.W.T",
        "W_W#@W-W.T",
        "W+W@W.W.T",
        "W at W dot T",
        "W.W at W dot T",
        "W [at] W [dot] T",
        "W(at)W.T",
        "W[at]W[dot]T",
    ),
    "ip": ("N.N.N.N", "N.N.N.N", "N[.]N[.]N[.]N", "N.N.N[.]N"),
    "card": (
        "################",
        "###############",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
        "####.####.####.####",
        "####/####/####/####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+#-###-###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
    ),
}
HARD_NEGATIVE_FORMATS = (
    "N",
    "N,",
    "####",
    "#.#",
    "#.#.",
    "v#.##.#",
    "##.##.####",
    "####-##-##",
    "##/##/####",
    "##:##",
    "####-##-## ##:##:##",
    "$#,###.##",
    "N%",
    "(####)",
    "N-N",
    "N N N",
    "######",
    "W#",
    "W=HHHHHHHHHHHHHHHHHH",
    '"HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH"',
    "W.T",
    "www.W.T/W",
    "@W",
    "W_W",
    "at W",
    "W at W",
    "at N W",
    "W - W",
    "[N]",
    "W!!",
    "W | W",
    "W*** W$$$",
    "W&&& W%%%",
    "W; W?",
)
_DOMAINS = ("com", "org", "net", "edu", "de", "fr", "es", "io", "co.uk")
_SNIPPET, _LEAD = 96, 32


def build_labelled_examples(
    docs: DataFrame, count: int = NUM_EXAMPLES, seed: int = 0
) -> list[Example]:
    """Build ``count`` training examples from a sample of at most ``count`` documents.

    Each snippet is taken around its document's first digit or @, if there is one. If the corpus has
    no text, the examples contain only synthetic values.
    """
    start = greatest(regexp_instr("text", lit("[0-9@]")) - _LEAD, lit(1))
    snippets = sample_texts(docs, count).select(
        substr("text", start, lit(_SNIPPET)).alias("s")
    )
    snippets = [row.s for row in snippets.orderBy(xxhash64("s")).limit(count).collect()]
    return augment_snippets(snippets or [""], count, seed)


def augment_snippets(snippets: list[str], count: int, seed: int = 0) -> list[Example]:
    """Label snippets round-robin, inserting a synthetic PII value and a hard negative into each."""
    rng = random.Random(seed)
    examples = []
    for index in range(count):
        snippet = snippets[index % len(snippets)]
        kind = rng.choice(KINDS)
        example = _insert_value(
            rng, (snippet, pattern_spans(snippet)), generate_value(rng, kind), kind
        )
        examples.append(
            _insert_value(
                rng, example, _fill_format(rng, rng.choice(HARD_NEGATIVE_FORMATS)), None
            )
        )
    return examples


def generate_value(rng: random.Random, kind: str) -> str:
    """Generate a synthetic PII value of the given kind in a randomly chosen format."""
    value = _fill_format(rng, rng.choice(PII_FORMATS[kind]))
    if kind == "card":
        return value[:-1] + str(-luhn_sum(re.sub("[^0-9]", "", value[:-1]) + "0") % 10)
    return value


def _fill_format(rng: random.Random, template: str) -> str:
    def generate_word() -> str:
        letters = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return rng.choices([letters, letters.title(), letters.upper()], [8, 1, 1])[0]

    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(rng.choice([10, 256, 256]))),
        "W": generate_word,
        "T": lambda: rng.choice(_DOMAINS),
        "H": lambda: f"{rng.randrange(16):x}",
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _insert_value(
    rng: random.Random, example: Example, value: str, kind: str | None
) -> Example:
    """Insert a value at a random word boundary outside all spans, labelled if ``kind`` is set."""
    text, spans = example
    boundaries = [match.end() for match in re.finditer(r"^|\s", text)]
    offset = rng.choice(
        [pos for pos in boundaries if not any(s.start < pos < s.end for s in spans)]
    )
    prefix, suffix = rng.choices(
        [("", " "), ("", ". "), ("", ", "), ("<", "> ")], [8, 1, 1, 1]
    )[0]
    shift = len(prefix + value + suffix)
    spans = [
        s if s.start < offset else Span(s.kind, s.start + shift, s.end + shift)
        for s in spans
    ]
    if kind:
        spans.append(Span(kind, offset + len(prefix), offset + len(prefix + value)))
    return text[:offset] + prefix + value + suffix + text[offset:], spans
