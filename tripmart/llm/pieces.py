"""Encoding texts through a bounded store of already encoded words.

Byte-level tokenizers split every text before a single space that stands between
two other characters, whatever surrounds it.  So a text can be encoded word by word
there, and words that come back need no second encoding.
"""

from __future__ import annotations

from collections.abc import Callable

#: Words kept per task; the store starts anew when it is full.
MAX_WORDS = 1000000


class WordStore:
    """Joins the encoded bytes of a text's words.

    ``encode_spaced`` encodes new words, each as it is after a space; ``encode`` encodes
    whole texts.  A text is encoded whole if it has other white space next to a space,
    or holds one of the ``special`` strings.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], list[bytes]],
        encode_spaced: Callable[[list[str]], list[bytes]],
        special: tuple[str, ...] = (),
    ) -> None:
        self.encode, self.encode_spaced, self.special = encode, encode_spaced, special
        self.known: dict[str, bytes | None] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        cut = [x.split(" ") for x in texts]
        if len(self.known) > MAX_WORDS:
            self.known = {}
        new = set().union(*cut).difference(self.known)
        loose = [x for x in new if not x or x.strip() != x]
        whole = list(new.difference(loose))
        self.known.update(zip(whole, self.encode_spaced(whole), strict=True))
        self.known.update(dict.fromkeys(loose))
        get = self.known.__getitem__
        out: list[bytes | None] = []
        for text, (first, *rest) in zip(texts, cut, strict=True):
            usual = first[-1:].strip() and not any(x in text for x in self.special)
            try:
                out.append(b"".join(map(get, rest)) if usual else None)
            except TypeError:  # a loose word has no bytes of its own
                out.append(None)
        parts = iter(self.encode([text if x is None else words[0] for text, words, x in zip(texts, cut, out, strict=True)]))
        return [next(parts) + (x or b"") for x in out]
