"""Convert texts to templates: canonicalised words, with typed placeholders for variable parts.

"Anna buys 3 kg of flour" and "Omar buys 12 pounds of flour" both become "NAME buys NUMBER UNIT of
flour". Words are classified independently of context, so a passage always has the same template.
"""

from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardmetrics.llm.common.hashing import mix64, window_hashes
from wardmetrics.llm.common.memo import WordCache
from wardmetrics.llm.common.ragged import Ragged
from wardmetrics.llm.common.words import Words

# Numbers that are written out in English.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, money and rate. Each may also end in "s".
UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches foot feet ft yard mile mg g kg milligram gram kilogram kilo ton tonne oz ounce lb
    pound ml l milliliter millilitre liter litre cup pint quart gallon sec second min minute h hr
    hour day week month year cent dollar euro yen rupee percent degree mph km/h m/s
""".split()

# Common sentence-initial English words, which are not classified as names when capitalised.
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can did do does each every find for from
    he her his how if in is it its let of on she so that the their then there these they this to
    was we what when where which while who why with you
""".split()

_AMOUNT_PATTERN = r"\pN+(?:[.,:/]\pN+)*"


class WordKind(IntEnum):
    LITERAL = 0
    NUMBER = 1
    UNIT = 2
    QUANTITY = 3
    NAME = 4
    PUNCTUATION = 5


@dataclass(frozen=True)
class Template:
    """A sequence of words, stored as their ``kinds`` and hashed ``values``.

    A value is the lowercased word with surrounding punctuation stripped.
    """

    values: np.ndarray
    kinds: np.ndarray

    def window_keys(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the value hash and template hash of each sliding window of ``size`` words."""
        template_values = self.values.copy()
        placeholder_idx = np.flatnonzero(self.kinds)
        template_values[placeholder_idx] = mix64(self.kinds[placeholder_idx])
        return window_hashes(self.values, size), window_hashes(template_values, size)


@dataclass(frozen=True)
class TemplateBatch(Template):
    """Templates for a batch of texts, limited to words that contain a letter or digit.

    ``places`` holds the indices of those words in ``words``. The texts are concatenated, so some
    windows cross text boundaries; see ``is_window``.
    """

    words: Words
    places: Ragged

    def text_of(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.places.offsets, starts, side="right") - 1

    def is_window(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Check whether the window of ``size`` words at each of ``starts`` is within one text."""
        return starts + size <= self.places.offsets[self.text_of(starts) + 1]


class Canonicaliser:
    """Converts texts to a ``TemplateBatch``, classifying each distinct word only once."""

    def __call__(self, texts: pa.Array) -> TemplateBatch:
        words = Words.split(texts)
        values, kinds = self._memo.lookup(words)
        word_idx = np.flatnonzero(kinds != WordKind.PUNCTUATION)
        positions = Ragged(word_idx, np.searchsorted(word_idx, words.offsets))
        return TemplateBatch(
            values.take(word_idx), kinds.take(word_idx), words, positions
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(_describe)


def _describe(words: pa.Array) -> list[np.ndarray]:
    """Return the hashed canonical value and ``WordKind`` of each word."""
    is_alnum = pc.utf8_is_alnum(words)
    trim_pattern = r"^[^\pL\pN]+|(?:['’]s)?[^\pL\pN]*$"
    trimmed = pc.replace_substring_regex(
        words.filter(pc.invert(is_alnum)), trim_pattern, ""
    )
    cleaned = pc.replace_with_mask(words, pc.invert(is_alnum), trimmed)
    values = pc.utf8_lower(cleaned)

    def matches(texts: pa.Array, pattern: str) -> np.ndarray:
        return pc.match_substring_regex(texts, f"^(?:{pattern})").to_numpy(
            zero_copy_only=False
        )

    number_pattern = f"(?:{'|'.join(NUMBER_WORDS)})"
    unit_pattern = f"(?:{'|'.join(UNITS)})s?"
    is_sentence_opener = matches(values, f"(?:{'|'.join(SENTENCE_OPENERS)})$")
    kind_masks = {
        WordKind.PUNCTUATION: matches(values, "$"),
        WordKind.NUMBER: matches(
            values,
            f"{_AMOUNT_PATTERN}(?:st|nd|rd|th)?$|{number_pattern}(?:-{number_pattern})?$",
        ),
        WordKind.UNIT: matches(values, f"{unit_pattern}$"),
        WordKind.QUANTITY: matches(values, f"{_AMOUNT_PATTERN}-?{unit_pattern}$"),
        WordKind.NAME: matches(cleaned, r"\p{Lu}\p{Ll}") & ~is_sentence_opener,
    }
    kinds = np.select(list(kind_masks.values()), list(kind_masks), WordKind.LITERAL)
    return [Words.whole(values).hashes, kinds.astype(np.int8)]
