"""Word ids taken by the short way, against the tokenizer itself."""

from __future__ import annotations

import os
import sys
import unicodedata

import numpy as np

from rentwise.llm.packing import WordIds


def test_every_character_has_the_ids_of_the_tokenizer():
    known = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    letters = [chr(c) for c in range(33, sys.maxunicode + 1) if unicodedata.category(chr(c)) not in ("Cn", "Co", "Cs", "Cc", "Zs", "Zl", "Zp")]
    for form in ("{}", "a{}b", "a{}."):
        for start in range(0, len(letters), 2000):
            words = [form.format(c) for c in letters[start : start + 2000]]
            found = b"".join(known[w.encode()] for w in words)
            assert np.frombuffer(found, dtype="<u4").tolist() == known.tokenizer.encode(" ".join(words), add_special_tokens=False).ids


def test_words_of_several_scripts():
    known = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for word in ["सड़क", "YENİ,", "BELEDİYESİ.", "ΟΔΟΣ.", "ÉTÉ.", "ﬁn", "ǅ.", "<|endoftext|>.", "it's."]:
        assert np.frombuffer(known[word.encode()], dtype="<u4").tolist() == known.tokenizer.encode(word, add_special_tokens=False).ids
