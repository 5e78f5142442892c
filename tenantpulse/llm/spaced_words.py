"""Words with the space before them, as subword tokenizers see them.

Tokenizers that keep white space join a space to the word after it. A space that
follows anything but white space therefore always begins a new token, and the
words between such places can be encoded one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

STRETCH = 1 << 20
_WORD = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*")
_START = re.compile(r"(?<=\S) ")


def spaced_words(text: str, stretch: int = STRETCH) -> Iterator[list[str]]:
    """The words of a space and ``text``, in lists for about ``stretch``
    characters each. Joined, they give the space and the text again."""
    text = " " + text
    low = 0
    while low < len(text):
        start = _START.search(text, low + stretch)
        high = start.start() if start else len(text)
        yield _WORD.findall(text, low, high)
        low = high
