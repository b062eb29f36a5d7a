"""Generate training examples for the PII tagger when no manually labelled corpus is available.

Corpus snippets provide ordinary text, weakly labelled with regex matches. To cover formats that the
regexes miss, synthetic values are inserted between words from the snippets, along with hard
negatives that only resemble PII.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from copydesk.llm.pii_patterns import pattern_spans
from copydesk.llm.tagger import Example, Span

# Template placeholders: # is a digit, N a number up to 255, H four hex digits, W a word,
# C a capitalized word and T a top-level domain.
PII_TEMPLATES = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W.##@W#.W.T",
        "W_W#@W.W.T",
        "C.C@W.T",
        "W [at] W [dot] T",
        "W.W(at)W.T",
        "W[at]W.T",
        "W (at) W (dot) T",
        "W @ W.T",
    ),
    "ip": ("N.N.N.N", "N[.]N[.]N[.]N", "N.N.N[.]N"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+## ### #######",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
    "ssn": ("###-##-####",),
}
HARD_NEGATIVE_TEMPLATES = (
    "#",
    "##",
    "###",
    "####",
    "#####",
    "#.#",
    "v#.##.#",
    "#.#.#",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##",
    "##:##:##",
    "$#,###.##",
    "#,###,###",
    "##%",
    "####-####",
    "(####)",
    "HHHH",
    "HHHHHHHHHH",
    "W=HHHH##",
    'W = "HHHHHHHH"',
    "@W",
    "W.T",
    "https://W.T/W/###",
    "W.W",
    "(W)",
    "[#]",
    "W-W",
    "W_W",
    "at",
    "dot",
    "+#",
    "W##",
)
KINDS = tuple(PII_TEMPLATES)


def _fill_template(template: str, vocabulary: Sequence[str], rng: random.Random) -> str:
    def sample_word() -> str:
        if vocabulary and rng.random() < 0.5:
            return rng.choice(vocabulary)
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))

    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(rng.choice((10, 256, 256)))),
        "H": lambda: f"{rng.getrandbits(16):04x}",
        "W": sample_word,
        "C": lambda: sample_word().capitalize(),
        "T": lambda: rng.choice(("com", "org", "net", "de", "fr", "es", "io", "co.uk")),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def bootstrap_examples(
    snippets: Sequence[str], n_made_up: int = 12_000, seed: int = 0
) -> list[Example]:
    """Return the regex-labelled snippets, shuffled with ``n_made_up`` synthetic examples."""
    rng = random.Random(seed)
    examples = [Example(snippet, pattern_spans(snippet)) for snippet in snippets]
    context_words = [
        word for text, spans in examples if not spans for word in text.split()
    ]
    vocabulary = [word for word in context_words if re.fullmatch("[a-z]{2,10}", word)]
    context_words += [
        _fill_template(rng.choice(("W", "W", "W", "C", "W,", "W.")), (), rng)
        for _ in range(2_000)
    ]

    def sample_context() -> list[str]:
        start = rng.randrange(len(context_words))
        return context_words[start : start + rng.randint(0, 3)]

    for _ in range(n_made_up):
        kind = rng.choice((*KINDS, "email", "phone", None, None, None, None))
        value = _fill_template(
            rng.choice(PII_TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES)),
            vocabulary,
            rng,
        )
        prefix = "".join(word + " " for word in sample_context())
        suffix = " ".join([rng.choice(("", "", "", ".", ",")), *sample_context()])
        spans = [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
        examples.append(
            Example(prefix + value + suffix + "\n" * rng.choice((*[0] * 30, 24)), spans)
        )
    rng.shuffle(examples)
    return examples
