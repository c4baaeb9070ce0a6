"""Word-by-word ids against the tokenizer's own, on odd texts."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm.tokens import WordTokenizer

ODD = ["", " \n\t", "It's the end, isn't it?  we'll see...", "Don't 'RE", "İstanbul ΣΑΣ ας ΟΔΟΣ", "á é, café ́x", "x\x1cy \x1f z\xa0w　v", "a).b,c., ,. .", "<|endoftext|> a<|startoftext|>b", "한국어 각 日本語 ﬁ ǅ", "12,5 3rd +1 %%% the&&&", "K Å ß ẞ", "‍😀👍🏽 ok", "\x00 null"]


@pytest.fixture(scope="module")
def tokenizer():
    return WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def same(tokenizer, text):
    assert tokenizer.encode(text.encode()).tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(tokenizer, text):
    same(tokenizer, text)
    same(tokenizer, text + " " + text.upper() + "," + text)


@settings(max_examples=400, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]) | st.sampled_from(" \n.,'sStTreLLd"), max_size=30))
def test_any_text(tokenizer, text):
    same(tokenizer, text)
