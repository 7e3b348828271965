import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from productmaster.llm.encoding import encoder


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_by_word_equals_whole_texts(tokenizer_dir, name):
    path = f"{tokenizer_dir}/{name}"
    whole, own = Tokenizer.from_file(path), encoder(path)
    whole.encode_special_tokens = True
    parts = list("ab cS'stre \n\n  \t\r\x1c\x1f\x85\xa0 　.,!12éÉÀßªµº½́Σσςİ😀漢字<|>") + ["<|endoftext|>", "'re", " the", " Paris.", "Ünder,", "<|startoftext|>"]
    rng = random.Random(1)
    for _ in range(20000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(25)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)
    assert own.encode(None) == own.encode("") == b""
