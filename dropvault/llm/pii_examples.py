"""Generate labelled training sentences for the PII model from an unannotated corpus.

Synthetic values in a variety of formats are inserted into corpus snippets, along with hard negatives: numbers and
phrases that only resemble PII. None of the values are real personal data.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from dropvault.llm.pii_patterns import Span

# Template syntax: # is a digit, % a number up to 255, ~ a word, ^ a capitalised word, * a hexadecimal key and
# & an alphanumeric key. {a|b} picks one alternative at random, and <...> marks the PII span.
PII_TEMPLATES = {
    "email": (
        "<~{|.~|.##|_~|##}@~{|#}.{|~.}{com|org|net|de}>",
        "<~{|.~|##}{ [at] |[at]| (at) |(at)| [AT] | @ }~{.| [dot] |[dot]| (dot) | dot }{com|org|net|de}>",
        "<~{|.~|##} {at|AT} ~ {dot|DOT} {com|org|net|de}>",
    ),
    "ip": ("<%.%.%.%>{||:####}", "<%[.]%[.]%[.]%>"),
    "card": (
        "<################>",
        "<#### #### #### ####>",
        "<####-####-####-####>",
        "<3### ###### #####>",
    ),
    "phone": (
        "<+{#|##} (###) ###-####>",
        "<+{#|##} {##|###} {###|####} ####>",
        "{|call |phone: |Tel. }<{(###) |###-}###-####>",
        "{|call |phone: |Tel. }<{###.###.####|0# ## ## ## ##|0## #### ####|0### #######}>",
    ),
    "secret": (
        '{token|TOKEN|secret|api_key|API_KEY|password|key}{ = |=|: }"<{*|&}>"',
        "{token|secret|api_key|password|key}{ = |=|: }<{*|&}>",
        "Bearer <&>",
    ),
    "name": (
        "{Mr|Mrs|Ms|Dr|Prof}{.|} <^{| ^| ^}>",
        "{Dear|Herr|Frau|Monsieur|Madame|Señor|Señora} <^{| ^| ^}>",
        "{my name is|My name is|Name:} <^ ^{||-^}>",
    ),
    "address": (
        "<{#|##|###|####} ^{| ^} {Street|Road|Avenue|Lane|Drive|Boulevard}>",
        "<{#|##|###} {rue|avenue|boulevard} ^{| ^}>",
        "<{Calle|Avenida} ^ {#|##|###}>",
        "<^ {Straße|Weg|Platz} {#|##|###}>",
    ),
}
NON_PII_TEMPLATES = (
    "{#|##|###|####|#####|######|########}",
    "{version|Version|^} #{|.#|.#.#|.##}{|.}",
    "{19|20}##-0#-1#{| 1#:3#| 1#:3#:0#}",
    "1#{/0#/|.0#.}20##",
    "{19|20}##-{19|20}##",
    "{$|EUR |}{#|##|#,###|#,###,###}{|.##}",
    "{page|chapter|item|order|No.} {#|###|#######|##-##}",
    "{#|##} {#|##} {#|##} {#|##}",
    "{##|###} ^{| ^}",
    "ISBN 978-#-###-#####-#",
    "{commit|sha256|checksum} *",
    "{CC BY-NC|CC BY-SA|ISO|RFC} {#.#|####}",
    "{@~|~ @ ~|~#|a dot|at the dot|the name|name of|the name is ~|Dear ~}",
)

PII_KINDS = tuple(PII_TEMPLATES)

_CHOICE_GROUP = re.compile(r"\{([^{}]*)\}")
_FALLBACK_SNIPPET = "The report was sent to the office, and nobody had any further questions. It is on file."


def generate_synthetic_examples(
    snippets: Sequence[str], n_examples: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``n_examples`` (text, spans) pairs. ``snippets`` provide the surrounding prose and must be PII-free."""
    rng = random.Random(seed)
    tokenized_snippets = [
        words for snippet in snippets if (words := snippet.split())
    ] + [_FALLBACK_SNIPPET.split()]
    vocabulary = sorted(
        {
            word.lower()
            for words in tokenized_snippets
            for word in words
            if word.isalpha() and 1 < len(word) < 20
        }
    )
    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: str(rng.randrange(256)),
        "~": lambda: rng.choice(vocabulary),
        "^": lambda: rng.choice(vocabulary).capitalize(),
        "*": lambda: rng.randbytes(rng.choice((16, 20, 32))).hex(),
        "&": lambda: "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(19, 47))
        )
        + "7",
    }

    def render_template(template: str) -> str:
        resolved = _CHOICE_GROUP.sub(
            lambda match: rng.choice(match[1].split("|")), template
        )
        return "".join(
            generators[char]() if char in generators else char for char in resolved
        )

    examples = []
    for _ in range(n_examples):
        words = rng.choice(tokenized_snippets)
        insert_pos = rng.randint(0, len(words))
        text = " ".join(words[max(insert_pos - 4, 0) : insert_pos])
        spans = []
        for _ in range(rng.choice((1, 1, 1, 2))):
            kind = rng.choice(PII_KINDS) if rng.random() < 0.7 else None
            prefix, *rest = re.split(
                "[<>]",
                render_template(
                    rng.choice(PII_TEMPLATES[kind] if kind else NON_PII_TEMPLATES)
                ),
            )
            text = f"{text} {prefix}".lstrip()
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(rest[0])))
            needs_separator = (
                kind in ("name", "address")
                and insert_pos < len(words)
                and words[insert_pos][0].isupper()
            )
            punctuation = (
                "." if needs_separator else rng.choice(("", "", "", ",", ".", "!"))
            )
            text = " ".join(
                [
                    text + "".join(rest) + punctuation,
                    *words[insert_pos : insert_pos + 3],
                ]
            )
            insert_pos += 3
        examples.append((text, spans))
    return examples
