"""A weighted lexicon of abusive terms, and a matcher that handles obfuscated text."""

import re
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from operator import itemgetter

import ahocorasick

INSULT_WEIGHT = 2.0
MILD_INSULT_WEIGHT = 1.0
STEM_WILDCARD = "*"

# Words that are abusive in nearly any context, in English, German, French and Spanish.
INSULTS = """
    idiot idiots idiotic moron morons imbecile cretin dimwit halfwit dumbass jackass asshole
    bastard bitch scum scumbag fuck fucker fucking motherfucker shithead
    arschloch dummkopf vollidiot abschaum schwachkopf
    connard connasse salaud abruti crétin imbécile
    idiota imbécil estúpido estúpida gilipollas pendejo cabrón
""".split()

# Words and phrases that are abusive when frequent, but also have harmless uses.
MILD_INSULTS = [
    *"stupid dumb loser losers pathetic worthless disgusting trash garbage clown jerk".split(),
    *"freak filth vermin shit crap".split(),
    *(
        "shut up",
        "go to hell",
        "drop dead",
        "hate you",
        "kill yourself",
        "waste of space",
    ),
]

# Allowlist of phrases in which a listed term is harmless.
ALLOWED_PHRASES = (
    "idiot proof",
    "idiot savant",
    "pond scum",
    "soap scum",
    "trash can",
    "trash bin",
    "trash bag",
    "out the trash",
    "empty the trash",
    "garbage collection",
    "garbage collector",
    "garbage truck",
    "clown fish",
    "circus clown",
    "winners and losers",
    "dumb terminal",
    "freak accident",
)

# Cyrillic, Greek and other letters that look like each Latin one, in upper or in lower case.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "с",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһη",
    "i": "іιıӏ",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "ν",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "w": "ԝω",
    "x": "хχ",
    "y": "у",
    "z": "ζ",
}

# Leetspeak digits and symbols. A 1 can mean i or l, so l is normalized to i as well.
SUBSTITUTIONS = dict(zip("0134578@$", "oieastbas"))

# A text is toxic at one or more units of weight per 200 words, with its length padded by 200 words.
THRESHOLD = 0.005
PADDING_WORDS = 200

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_SUBSTITUTION_TABLE = str.maketrans(SUBSTITUTIONS)

# A symbol is punctuation if it starts an @mention, ends a word, or is one of several before a word.
_PUNCTUATION_SYMBOL_PATTERN = re.compile(
    r"[@$](?:(?<!\w@)(?<=@)|(?![@$]?\w)|(?<!\w.)[@$]+)"
)


class _NormalizationTable(dict):
    """A ``str.translate`` table that lazily computes and caches each character's replacement."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        category = unicodedata.category(character)
        if category == "Cf":
            normalized = ""
        elif category[0] in "LMN" or character in SUBSTITUTIONS:
            normalized = (
                "i"
                if character == "l"
                else _HOMOGLYPH_TO_LATIN.get(character, character)
            )
        else:
            normalized = " "
        self[code_point] = normalized
        return normalized


_NORMALIZATION_TABLE = _NormalizationTable()


def fold(text: str) -> list[str]:
    """Split ``text`` into words, normalizing case, invisible characters, homoglyphs and leetspeak.

    Accents are preserved because they distinguish words. Plain numbers are also left unchanged.
    """
    text = (
        unicodedata.normalize("NFKC", text).casefold().translate(_NORMALIZATION_TABLE)
    )
    words = _PUNCTUATION_SYMBOL_PATTERN.sub(" ", text).split()
    return [
        w if w.isalpha() or w.isdigit() else w.translate(_SUBSTITUTION_TABLE)
        for w in words
    ]


def fold_term(term: str) -> str:
    """Return the canonical form of ``term``, or an empty string if it contains no words."""
    phrase = " ".join(fold(term))
    return phrase + STEM_WILDCARD if phrase and term.endswith(STEM_WILDCARD) else phrase


def _default_weights() -> dict[str, float]:
    return dict.fromkeys(MILD_INSULTS, MILD_INSULT_WEIGHT) | dict.fromkeys(
        INSULTS, INSULT_WEIGHT
    )


@dataclass(frozen=True)
class Lexicon:
    """Weighted words or phrases, allowlisted exceptions, and the density threshold for toxicity.

    An entry that ends in ``*`` is a stem: its last word is prefix-matched to cover inflected forms.
    """

    weights: Mapping[str, float] = field(default_factory=_default_weights)
    exceptions: Sequence[str] = ALLOWED_PHRASES
    threshold: float = THRESHOLD

    def __post_init__(self):
        if min([self.threshold, *self.weights.values()]) <= 0:
            raise ValueError("the threshold and all weights must be positive")


class Matcher:
    """Matches all terms and exceptions of a lexicon with a single Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon):
        self._automaton = ahocorasick.Automaton()
        terms_by_weight = sorted(lexicon.weights.items(), key=itemgetter(1))
        for phrase, weight in [
            *terms_by_weight,
            *((phrase, None) for phrase in lexicon.exceptions),
        ]:
            if term := fold_term(phrase):
                pattern = f" {term} ".removesuffix(f"{STEM_WILDCARD} ")
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def density(self, text: str) -> float:
        """Return the total weight of matches outside exceptions, divided by the padded word count.

        If several terms start at the same word, only the highest weight counts.
        """
        return self.folded_density(fold(text))

    def folded_density(self, words: Sequence[str]) -> float:
        """Return the :meth:`density` of words already normalized by :func:`fold`."""
        if not len(self._automaton):
            return 0.0
        matches, allowed_offsets = [], set()
        for end, (length, weight) in self._automaton.iter(f" {' '.join(words)} "):
            span = range(end - length, end)
            if weight is None:
                allowed_offsets.update(span)
            else:
                matches.append((span, weight))
        matches.sort(key=itemgetter(1))
        max_weights = {
            span.start: weight
            for span, weight in matches
            if not allowed_offsets.issuperset(span)
        }
        return sum(max_weights.values()) / (len(words) + PADDING_WORDS)
