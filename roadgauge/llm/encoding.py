"""Token ids of texts under a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import re

import numpy as np

#: Texts of these characters only (Latin letters, digits, common punctuation and
#: white space) are split alike by every implementation of the split pattern.
_PLAIN = re.compile(r"[\t\n\r\x20-\x7e\xa1-ɏ–—‘-„•…€]*")
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one visible character: itself, or the next free one from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenEncoder:
    """Encodes texts exactly as the `tokenizers` library does when it adds no special tokens.

    A special token that is written out in a text gets its own id, as there.

    Where the file is a plain byte-level BPE whose merges stand in id order,
    texts of common characters go through `tiktoken`, which gives the same ids
    from the same vocabulary several times faster; all others, and every other
    kind of tokenizer, go through `tokenizers`.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.fast = None
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.size = max(self.library.get_vocab(with_added_tokens=True).values()) + 1
        model, before = spec["model"], spec.get("pre_tokenizer") or {}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", [])]
        plain = (
            model["type"] == "BPE" and not spec.get("normalizer") and not model.get("continuing_subword_prefix")
            and before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and before.get("use_regex", True)
        )
        if plain:
            vocab, letters = model["vocab"], _byte_letters()
            made = [vocab["".join(m)] for m in merges]
            if made == sorted(set(made)):
                import tiktoken

                special = self.special = {t["content"] for t in spec.get("added_tokens", [])}
                ranks = {bytes(letters[c] for c in t): i for t, i in vocab.items() if t not in special}
                self.fast = tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str | None, end: int) -> np.ndarray:
        """The text's ids and the end id; a null text is empty."""
        text = text or ""
        if self.fast and _PLAIN.fullmatch(text) and not any(t in text for t in self.special):
            got = self.fast.encode_ordinary(text)
        else:
            got = self.library.encode(text, add_special_tokens=False).ids
        got.append(end)
        return np.array(got, dtype="<u4")
