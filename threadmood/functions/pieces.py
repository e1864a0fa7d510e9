"""Python versions of the lexicon patterns, used by the vectorized UDFs to clean text.

Python and the JVM support different Unicode versions. The word character class is therefore read
from the JVM, so that this module produces the same terms as the SQL expressions in ``text``.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark import SparkContext, cloudpickle

from threadmood.functions.lexicon import (
    CLAUSE_MARKS,
    CONTRACTIONS,
    TOKEN,
    WEB_ADDRESS,
    WORD_CHARACTER,
)
from threadmood.functions.text import REVERSED_LINK_PATTERN

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN_TO_WORD = CONTRACTIONS | dict.fromkeys(CLAUSE_MARKS)

# Unicode planes that contain letters and numbers, excluding surrogates.
_CODE_POINTS = range(0xD800), range(0xE000, 0x40000)


def _build_word_char_class() -> str:
    """Expand ``WORD_CHARACTER`` into a character class of explicit code point ranges."""
    all_chars = "".join("".join(map(chr, code_points)) for code_points in _CODE_POINTS)
    non_word = SparkContext._jvm.java.util.regex.Pattern.compile(
        f"[^{WORD_CHARACTER}]+"
    )
    code_points = np.frombuffer(
        non_word.matcher(all_chars).replaceAll("").encode("utf-32-le"), "<u4"
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"


@dataclass(frozen=True)
class TextCleaner:
    token: re.Pattern
    web_address: re.Pattern
    mirrored_link: re.Pattern

    def words(self, text: str) -> list[str | None]:
        """Tokenize normalized text or a chunk of it, with None for each clause punctuation mark."""
        return [
            _TOKEN_TO_WORD.get(token, token)
            for token in self.token.findall(text)
            if not (
                ("://" in token or "www" in token) and self.web_address.match(token)
            )
        ]

    def plain_text(self, body: str) -> str:
        """Normalize a raw body and replace Markdown links with their anchor text."""
        reversed_text = body.lower().replace("\t", " ").replace("\n", " ")[::-1]
        while link := self.mirrored_link.match(reversed_text):
            reversed_text = "".join(link.groups("")) + reversed_text[link.end() :]
        return reversed_text[::-1]


@cache
def cleaner() -> TextCleaner:
    """Return a cached ``TextCleaner`` whose patterns match those of the running Spark JVM."""
    word_class = _build_word_char_class()
    patterns = TOKEN, WEB_ADDRESS, REVERSED_LINK_PATTERN.replace(r"\G", "")
    return TextCleaner(
        *(re.compile(pattern.replace(r"\w", word_class)) for pattern in patterns)
    )
