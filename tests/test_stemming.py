import random
from itertools import product

from tests import plain
from tests.support import evaluate_expression
from tonemill.cluster import create_local_df
from tonemill.functions.stemming import stem_token, stem_tokens, stem_words
from tonemill.functions.tagging import TAGS
from tonemill.operators.text import estimate_frequent_tokens

# Examples from Porter's paper, stemmed through all steps, followed by cases for the extensions to the algorithm.
EXPECTED_STEMS = dict(pair.split(":") for pair in """
    caresses:caress ponies:poni cats:cat feed:feed agreed:agre plastered:plaster bled:bled motoring:motor sing:sing
    conflated:conflat troubled:troubl sized:size hopping:hop falling:fall hissing:hiss fizzed:fizz failing:fail
    filing:file happy:happi relational:relat conditional:condit rational:ration digitizer:digit operator:oper
    feudalism:feudal hopefulness:hope triplicate:triplic electrical:electr allowance:allow replacement:replac
    adoption:adopt probate:probat rate:rate cease:ceas controlling:control roll:roll generalizations:gener
    oscillators:oscil
    day:day ties:tie died:die dying:die skies:sky news:news is:is innings:inning cry:cri by:by biology:biolog
    hopefully:hope nationally:nation aging:age <user>:<user> <allcaps>:<allcaps> :
    """.split())


def _generate_words() -> list[str]:
    rng = random.Random(1)
    suffixes = [
        *plain.STEP_2_SUFFIXES,
        *plain.STEP_3_SUFFIXES,
        *plain.STEP_4_SUFFIXES,
        *plain.FIXED_STEMS,
    ]
    suffixes += (
        "s es ies sses ed ied eed ing y ly ally logy ity e ll sion tion".split() * 4
    )
    short_words = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product("aeyisdl", repeat=length)
    ]
    bases = (
        "".join(rng.choices("aeiouybtlszwxn<", k=rng.randrange(6)))
        for _ in range(40_000)
    )
    return short_words + [
        base + "".join(rng.choices(suffixes, k=rng.randrange(1, 4))) for base in bases
    ]


def test_known_stems(spark):
    assert (
        dict(
            zip(EXPECTED_STEMS, evaluate_expression(spark, stem_words, EXPECTED_STEMS))
        )
        == EXPECTED_STEMS
    )
    assert [plain.stem(word) for word in EXPECTED_STEMS] == list(
        EXPECTED_STEMS.values()
    )


def test_stem_words_matches_reference_stemmer(spark):
    words = _generate_words()
    texts = [" ".join(words[start : start + 7]) for start in range(0, len(words), 7)]
    stems = " ".join(evaluate_expression(spark, stem_words, texts)).split(" ")
    assert [
        (word, stem)
        for word, stem in zip(words, stems, strict=True)
        if stem != plain.stem(word)
    ] == []


def test_stem_tokens_matches_reference_stemmer():
    words = ["", *_generate_words(), ""]
    assert stem_tokens(words) == [plain.stem(word) for word in words]
    assert stem_tokens([]) == []


def test_stem_token_matches_reference_stemmer_with_and_without_lookup(spark):
    words = ["", *EXPECTED_STEMS, *_generate_words()]
    for frequent_tokens in ([], words[::20]):
        stems = evaluate_expression(
            spark, lambda _: stem_token("value", frequent_tokens), [*words, None]
        )
        assert stems == [*map(plain.stem, words), None]


def test_frequent_tokens_use_same_tokenization_as_cleaning(spark):
    # Synthetic posts.
    posts_df = create_local_df(
        spark, [("Didn't #TravelDay",), (None,), ("didn't",)], "tweet string"
    )
    assert estimate_frequent_tokens(posts_df) == [*TAGS, "did", "travel", "day"]


def test_stem_words_preserves_null(spark):
    assert evaluate_expression(spark, stem_words, [None]) == [None]
