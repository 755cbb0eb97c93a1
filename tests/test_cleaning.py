import re
import time

import pytest
from hypothesis import settings
from tests.support import evaluate_expression
from tonemill.functions import normalization, tagging

# Synthetic posts. The odd-looking outputs are intentional: the rules preserve quirks that pretrained vectors expect.
CLEANING_CASES = {
    "@bob I can't wait": "<user> i can not wait",
    "see http://t.example/abc now": "see <url> now",
    "http://a.example/x-y?z=1": "<url> y z <number>",
    "awww. ok": "a <url> ok",
    "[[User:Al|x|y]] hi": "<user> y <allcaps> hi",
    "me@x.example ok": "me <user> ok",
    "at 10:30pm": "at <number> pm",
    "i <3 u": "i < <number> u",
    "8)": "<number>",
    "good :-)": "good <smile>",
    "(: yes": "<smile> yes",
    "he said: no": "he sai <smile> no",
    "ha :p": "ha <lolface>",
    "ha :P": "ha p",
    "bad :'(": "bad <sadface>",
    "bad ):": "bad <sadface>",
    "meh :/": "meh <neutralface>",
    "and/or": "and or",
    "wow!!! nice": "wow nice",
    "#ThisIsMyDay": "<hashtag> this is my day",
    "#FAIL": "<hashtag> fail <allcaps>",
    "#ILoveYou": "<hashtag> ilove you",
    "#1": "<number>",
    "x###": "x <hashtag> <allcaps> <allcaps>",
    "so TIRED today": "so tired <allcaps> today",
    "end.\nNext": "end n <allcaps> ext",
    "hellooooo": "hello <elong>",
    "cooool": "co <elong> l",
    "NOOO": "no <elong> <allcaps>",
    "@bob :)": "<user> <elong> <smile>",
    "a , b": "a <elong> b",
    "John's dog won't, they'd": "john is dog will not they would",
    "I'm sure we'll see you're ok": "i am sure we will see you are ok",
    "I've not, ain't, don't": "i have not is not do not",
    "café": "caf",
    "a &amp; b": "a amp b",
    "a\tb": "a b",
    "!!!": "",
    "": "",
    None: None,
}

TEXT_FRAGMENTS = [
    *"aAbdDlpnst38 \t\n\r\x1c\xa0:;=-'`()/|*.,!@#<>[]+_éÉß٣\U0001f600\U00020bb7\U0001d430",
    *["www.", "http://", "[[User", "n't", "'s", "'ll", "won't", "ooo", "   ", "..."],
]


def test_cleaning_examples(spark):
    assert (
        dict(
            zip(
                CLEANING_CASES,
                evaluate_expression(spark, normalization.clean_text, CLEANING_CASES),
            )
        )
        == CLEANING_CASES
    )


def test_contractions_expand_after_word_characters_but_not_after_symbols_or_other_contractions(
    spark,
):
    contractions = {
        "'ll": "will",
        "n't": "not",
        "'ve": "have",
        "'s": "is",
        "'re": "are",
        "'d": "would",
    }
    word_chars = "\U00020bb7\U0001d430\U0001d7d8é_"
    cases = {
        f"{char}{suffix}": f"{char} {expansion}"
        for char in word_chars
        for suffix, expansion in contractions.items()
    }
    cases |= {"Jo's's": "jo is's", "\U0001f600's": "\U0001f600's"}
    assert evaluate_expression(spark, normalization.expand_contractions, cases) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("rule", "text", "expected"),
    [
        (tagging.tag_urls, "HTTP://x http://a.example/[x]+y_z", "HTTP://x  <url> _z"),
        (tagging.tag_wiki_users, "[[User:a|b\nc|d", " <user> b\nc|d"),
        (tagging.tag_mentions, "@ @a\x1cb @c\xa0d", "@  <user> \x1cb  <user> \xa0d"),
        (tagging.tag_numbers, "so...5, -.5 ½", "so <number>   <number>  ½"),
        (tagging.tag_hearts, "<33", " <heart> 3"),
        (tagging.tag_faces, "8-D ;p", " <smile>   <lolface> "),
        (
            lambda text: tagging.tag_faces(text, ["<sadface>"]),
            ":) :(",
            ":)  <sadface> ",
        ),
        (tagging.strip_punctuation, "wow?!! (a/b)", "wow   a / b "),
        (tagging.expand_hashtags, "#ßA #12", " <hashtag> ß a  <hashtag> 12 <allcaps> "),
        (tagging.tag_allcaps, "A \U0001f600 ΟΣ", "A \U0001f600 ος <allcaps> "),
        (
            tagging.tag_elongations,
            "oOo\n\n\n\U0001f600\U0001f600\U0001f600",
            "oOo\n\n\n\U0001f600 <elong> ",
        ),
        (normalization.fold_text, "A\bB\rİ", "a b i\u0307"),
        (
            normalization.expand_contractions,
            "Jo's's's DON'T 's",
            "jo is's is do not 's",
        ),
        (
            normalization.normalize_text,
            "I'm 2 TIRED &amp; <sad>!",
            "i am tired amp <sad>",
        ),
    ],
)
def test_individual_rules(spark, rule, text, expected):
    assert evaluate_expression(spark, rule, [text, None, ""]) == [expected, None, ""]


def test_rules_can_run_in_custom_order(spark):
    def tag_emoticons_first(text):
        return tagging.tag_text(text, [tagging.tag_emoticons, tagging.tag_numbers])

    assert evaluate_expression(spark, tag_emoticons_first, ["<3 8) 8"]) == [
        " <heart>   <smile>   <number> "
    ]


def test_token_count(spark):
    assert evaluate_expression(
        spark, normalization.token_count, ["a b c", "", None]
    ) == [3, 1, None]


def test_long_repetitive_inputs_are_cleaned_quickly_without_truncation(spark):
    texts = [
        "." * 300_000 + " end",
        "a" * 300_000 + " end",
        "[[User" * 50_000 + " end",
        "#Ab CD :) " * 30_000 + "end",
    ]
    start_time = time.monotonic()
    assert all(
        text.endswith("end")
        for text in evaluate_expression(spark, normalization.clean_text, texts)
    )
    assert time.monotonic() - start_time < 30
