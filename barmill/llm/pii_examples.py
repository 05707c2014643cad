"""Synthetic annotated sentences for training the span model when no labeled corpus is available.

All names, numbers, keys and surrounding text are randomly generated.
"""

import random
import re
import string

from barmill.llm.pii_patterns import Span
from barmill.llm.pii_segments import KEY_PREFIXES

# Context words that may precede a person's name.
_NAME_CUES = (
    *("Mr.", "Mrs.", "Ms.", "Dr.", "Prof.", "Herr", "Frau", "Mme", "Sr.", "Sra."),
    *("Dear", "Name:", "name is", "Signed by", "Regards,"),
)

# Template placeholders: # is a digit, {x40} forty hex digits, {b20} twenty letters or digits,
# {U4} four uppercase letters or digits, {w} a word, {W} a capitalized word, {d} a day, {m} a month,
# {M} a month name, {y} a year, {o} a number up to 255, {I} an initial, {C} an uppercase word and
# {T} a word that is common in titles.
# Maps each entity kind to its (value templates, prefixes). An empty prefix means no leading text.
_ENTITY_TEMPLATES = {
    "mailbox": (
        "{w}@{w}.com|{w}.{w}@{w}.org|{W}.##@{w}#.{w}.net|{w}_#@{w}.de|{w} [at] {w} [dot] com"
        "|{w}.{w} (at) {w}.org|{w}[at]{w}.com",
        "|||mail |write to |Email: ",
    ),
    "telephone": (
        "+# (###) ###-####|+## ## #### ####|+## ### #######|+#-###-###-####|+###########"
        "|(###) ###-####|###-###-####|###.###.####|0## #### ####|0# ## ## ## ##|0###/#######",
        "|||call |Tel. |phone: ",
    ),
    "account": (
        "################|################|#### #### #### ####|####-####-####-####"
        "|#### ###### #####|DE## #### #### #### #### ##|DE####################",
        "|||card |IBAN |account: ",
    ),
    "national_id": ("###-##-####", "||SSN |social security number "),
    "secret": (
        "{x18}|{x32}|{x40}|{x64}|{b24}|{b40}|{U20}|{U40}|{w}_{b32}",
        'token = "|TOKEN = "|api_key = "|secret: |password=|Bearer |key |access token ',
    ),
    "person": (
        "{W} {W}|{W} {W}|{W}|{W}-{W} {W}|{C} {C}",
        "|".join(f"{cue} " for cue in _NAME_CUES),
    ),
    "address": (
        "### {W} Street|## {W} Road|#### {W} Avenue|# {W} {W} Lane|## {W} Drive|## rue {W}",
        "||lives at |Address: ",
    ),
    "birth_date": (
        "{y}-{m}-{d}|{d}.{m}.{y}|{m}/{d}/{y}|{d} {M} {y}|{M} {d}, {y}",
        "born |born on |DOB: |date of birth ",
    ),
}

# API keys are recognizable from their format, so they need no context words.
_API_KEY_TEMPLATES = "|".join(
    prefix + ("{U16}" if prefix.isupper() else "{b32}") for prefix in KEY_PREFIXES
)

# Full names need no context words, but lone surnames do. Passwords may look like ordinary words.
_PLAIN_ENTITIES = (
    ("person", ("{W} {W}|{W} {W}|{W} {W}|{W}-{W} {W}|{W} {W} {W}|{W} {I}. {W}", "")),
    ("person", ("{W}", _ENTITY_TEMPLATES["person"][1])),
    (
        "secret",
        (
            "{w}{w}|{w}{w}|{w}-{w}-{w}|{W}{W}|{C}|{w}##|{W}#!{w}|{w}${W}",
            'password=|password: |password = "|passwd=|passwd: |pwd=|passphrase: ',
        ),
    ),
    (
        "secret",
        (
            "{w}{w}|{w}{w}|{w}_{w}|{W}{W}|{w}{W}|{C}",
            'secret=|secret: |api_key=|api_key: |api_key = "|token=|token = "|key=',
        ),
    ),
)

# Hard negatives in the same syntax: values that only resemble PII or are covered by the regexes.
_HARD_NEGATIVE_TEMPLATES = (
    (
        "#|##|###|####|#####|#.#|#.#.#|#.##|##%|$###.##|#,###,###|##:##|#-#|{y}|{y}-{y}",
        "",
    ),
    (
        "#|#.#|#.#.#|##",
        "version |Version |License, version |CC BY-NC |page |Chapter |Table ",
    ),
    (
        "# {W}|## {W} {W}|### {w}|{y} {W}|## ## ##|# # # # #|### ####|#### ####|{w}#|{U4}",
        "",
    ),
    (
        "{y}-{m}-{d}|{d}.{m}.{y}|{m}/{d}/{y}|{d} {M} {y}|{M} {d}, {y}",
        "||on |since |Updated ",
    ),
    ("{o}.{o}.{o}.{o}|###.###.###.###|#.#.#.#.#", "||host "),
    (
        "######|########|##########|978-#-###-#####-#|{U4}-######",
        "|order |ISBN |invoice |No. ",
    ),
    ("{x40}|{x32}|{x8}", "commit |sha1 |checksum |md5: |revision "),
    ("Sir|Madam|Customer|Reader|Colleagues|Team", "Dear "),
    ("{w}/{w}#.#/{w}.txt|{w}_##k.json|www.{w}.org/{w}-#.#|{w}_{w}_v#|{w}-{w}-####", ""),
    ("@{w}|{w}@{w}|@", ""),
    ("{T} {T}|{T} {T}|{T} {T} {T}|{T} {T} {T} {T}", "||the |The "),
    (
        "{T} {T}|{T} {T}|The {W}|{W} License|{W} University|{W} Foundation|{W} Company",
        "",
    ),
    (
        "{w}",
        'password |secret |key |token |dear |name |mode=|type: |note: |lang = "|{w}=|{w}: ',
    ),
    (
        "{W} {w}|{W}. {W} {w}|{W}, {w}|{W}.\n{W}|{W}\n{W} {w}|{C} {C} {C}",
        "{w}. |{w}.\n",
    ),
    ("{W} {w}|{W}", "by. |by.\n|by.\n|is. |is.\n|name. |password. |secret. |key. "),
)

_ALPHABETS = {
    "x": string.digits + "abcdef",
    "b": string.digits + string.ascii_letters,
    "U": string.digits + string.ascii_uppercase,
}
_NUMBER_RANGES = {"d": (1, 28), "m": (1, 12), "y": (1930, 2029), "o": (0, 255)}
_MONTHS = "January February March April May June July August September October November December"
_TITLE_WORDS = """All Apache Attribution City Commons Creative Free General International License
    National New Open Policy Privacy Public Reserved Rights Service Software Source States Terms
    United Version World"""
_STOP_WORDS = (
    "a and at by de der die el en et for in is la le of on que the to und was with"
)
_SEPARATORS = (*" " * 12, ", ", ", ", ". ", ". ", ".\n", "!! ", " | ", "*** ", "; ")


def generate_synthetic_examples(count: int, seed: int) -> list[tuple[str, list[Span]]]:
    """Generate annotated sentences, each with one or two entities or hard negatives."""
    rng = random.Random(seed)
    choices = [
        *_ENTITY_TEMPLATES.items(),
        ("secret", (_API_KEY_TEMPLATES, "")),
        *_PLAIN_ENTITIES,
    ]
    choices += [(None, negative) for negative in _HARD_NEGATIVE_TEMPLATES]
    examples = []
    for _ in range(count):
        text, spans = "", []
        for _ in range(rng.choice((1, 1, 2))):
            kind, (templates, prefixes) = rng.choice(choices)
            prefix = _augment_prefix(
                _fill_template(rng.choice(prefixes.split("|")), rng), rng
            )
            text = _append_filler_words(text, rng) + prefix
            value = _fill_template(rng.choice(templates.split("|")), rng)
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + '"' * prefix.endswith('"') + rng.choice(_SEPARATORS)
        examples.append((_append_filler_words(text, rng), spans))
    return examples


def _augment_prefix(prefix: str, rng: random.Random) -> str:
    """Randomly vary the prefix's case and occasionally swap its trailing space for a newline."""
    prefix = rng.choice((str, str, str, str.lower, str.upper, str.capitalize))(prefix)
    return prefix[:-1] + rng.choice("    \n") if prefix.endswith(" ") else prefix


def _append_filler_words(text: str, rng: random.Random) -> str:
    """Append non-entity words, avoiding two different capitalized words in a row (a full name)."""
    if rng.random() < 0.02:
        return (
            text
            + f"{_random_word(rng).capitalize()} " * rng.randint(2, 5)
            + f"{_random_word(rng)} "
        )
    for _ in range(rng.randrange(4)):
        word = rng.choice(
            (_random_word(rng), _random_word(rng), rng.choice(_STOP_WORDS.split()))
        )
        cased = rng.choice((*[str.lower] * 8, str.capitalize, str.upper))(word)
        prev_word = re.search(r"\w+ \Z", text)
        is_name = cased.istitle() and prev_word and prev_word[0].istitle()
        text += (word if is_name else cased) + rng.choice(_SEPARATORS)
    return text


def _random_word(rng: random.Random) -> str:
    letters = ("bcdfghklmnprstvñ", "aaeeiioué") * rng.randint(2, 4)
    return "".join(map(rng.choice, letters))


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        code = match[1]
        if code is None:
            return rng.choice(string.digits)
        if code in _ALPHABETS:
            return "".join(rng.choices(_ALPHABETS[code], k=int(match[2])))
        if code in _NUMBER_RANGES:
            return str(rng.randint(*_NUMBER_RANGES[code])).zfill(
                1 if code == "o" else 2
            )
        if code in "MT":
            return rng.choice((_MONTHS if code == "M" else _TITLE_WORDS).split())
        if code in "IC":
            return _random_word(rng).upper()[: 1 if code == "I" else None]
        return _random_word(rng).capitalize() if code == "W" else _random_word(rng)

    return re.sub(r"#|\{(\w)(\d*)\}", fill_placeholder, template)
