"""Generate synthetic PII in varied formats, plus hard negatives, to augment training passages.

Real PII is too rare in a corpus to train on, and the regex patterns only label standard formats.
"""

import re
import string
from collections.abc import Sequence
from random import Random

from starsift.llm.pii_patterns import Span

# Placeholders: # = digit, N = digit 2-9, H = hex digit, W = word, O = IPv4 octet, T = top-level domain.
_PII_TEMPLATES = {
    "email": (
        *("W@W.T", "W.W@W.T", "W.##@W#.W.T", "W##@W.W.T", "W_W@W-W.T"),
        *("W [at] W [dot] T", "W.W(at)W(dot)T", "W[at]W.T", "W (at) W.T"),
    ),
    "ip": (
        "O.O.O.O",
        "O.O.O.O",
        "O.O.O.O",
        ":".join(["HHHH"] * 8),
        "2001:HHH:HHHH::HHHH:HHH:HHHH",
    ),
    "card": (
        "N" + "#" * 15,
        "N" + "#" * 15,
        "N### #### #### ####",
        "N###-####-####-####",
        "3### ###### #####",
    ),
    "phone": (
        *(
            "+# (N##) ###-####",
            "+## ## #### ####",
            "+#-N##-###-####",
            "+## ### #######",
            "+###########",
        ),
        *(
            "(N##) ###-####",
            "N##-###-####",
            "N##.###.####",
            "0## #### ####",
            "0# ## ## ## ##",
        ),
    ),
}
_NON_PII_TEMPLATES = (
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "######",
        "#.#",
        "#.#.",
        "#.##.#",
        "##.##",
        "#,###",
        "#,###,###",
        "$##.##",
    ),
    *(
        "20##-0#-1#",
        "##/##/####",
        "##.##.20##",
        "##:##",
        "##:##:##",
        "19##-20##",
        "(19##)",
        "##%",
        "+#",
        "# + # = ##",
    ),
    *(
        "## ### # ## ###",
        "#, ##, ###",
        "#.######",
        "W#",
        "W_W",
        "W-W",
        "@W",
        "W.T",
        "W.W(W)",
        "www.W.T/W/##",
        "[W]",
    ),
    *(
        'W = "W"',
        "W | W | W",
        "W!! W!!",
        "W*** W&&&",
        "W$$$ W%%%",
        "WWWW",
        "W at W",
        "978-#-##-######-#",
    ),
)
_PLACEHOLDER_VALUES = {
    "#": string.digits,
    "N": "23456789",
    "H": "0123456789abcdef",
    "T": ("com", "org", "net", "de", "io"),
}
_SECRET_ALPHABETS = ("abcdef", "ABCDEF", string.ascii_uppercase, string.ascii_letters)
_SECRET_CONTEXTS = (
    ('token = "', '"'),
    ("api_key=", ""),
    ("SECRET: '", "'"),
    ("Bearer ", ""),
    ("", ""),
)
_CONTEXTS = (
    *[("", "")] * 6,
    ("", "."),
    ("", ","),
    ("", "!!"),
    ("", "***"),
    ("<", ">"),
    ('"', '"'),
    (":", ""),
)


def inject_synthetic_value(
    passage: str, spans: Sequence[Span], rng: Random
) -> tuple[str, list[Span]]:
    """Insert one synthetic value at a random word boundary and return the updated passage and spans."""
    words = re.findall(r"[^\W\d_]{2,14}", passage) or ["name"]
    kind = rng.choice(
        [*_PII_TEMPLATES, "email", "secret", "secret", None, None, None, None]
    )
    if kind == "secret":
        alphabet = string.digits + rng.choice(_SECRET_ALPHABETS)
        value = "".join(rng.choices(alphabet, k=rng.choice([20, 24, 32, 40, 48])))
    else:
        template = rng.choice(_PII_TEMPLATES.get(kind, _NON_PII_TEMPLATES))
        value = re.sub(
            "[#NHWOT]", lambda match: _fill_placeholder(match[0], words, rng), template
        )
        value = value.upper() if rng.random() < 0.1 else value
    prefix, suffix = rng.choice(_SECRET_CONTEXTS if kind == "secret" else _CONTEXTS)

    boundaries = [match.end() for match in re.finditer(r"\s", passage)]
    insert_at = rng.choice(
        [
            0,
            *(
                pos
                for pos in boundaries
                if not any(span.start < pos < span.end for span in spans)
            ),
        ]
    )
    snippet = prefix + value + suffix + rng.choice("   \n")
    shifted_spans = [
        (
            s
            if s.start < insert_at
            else Span(s.kind, s.start + len(snippet), s.end + len(snippet))
        )
        for s in spans
    ]
    new_spans = (
        [Span(kind, insert_at + len(prefix), insert_at + len(prefix) + len(value))]
        if kind
        else []
    )
    return (
        passage[:insert_at] + snippet + passage[insert_at:],
        shifted_spans + new_spans,
    )


def _fill_placeholder(placeholder: str, words: Sequence[str], rng: Random) -> str:
    if placeholder == "W":
        random_word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        return rng.choice([random_word, rng.choice(words)])
    if placeholder == "O":
        return str(rng.randrange(rng.choice([10, 256, 256])))
    return rng.choice(_PLACEHOLDER_VALUES[placeholder])
