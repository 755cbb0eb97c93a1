"""Text normalization rules that replace URLs, mentions, numbers, emoticons and emphasis with tags such as ``<url>``.

Word vectors trained on social media have entries for these tags, so text must be preprocessed the same way as their
training data, quirks included. In particular, every tag is padded with one space on each side and spaces are never
collapsed, because the last rule treats three consecutive spaces as an elongation.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonemill.functions.rewriting import (
    Rewrite,
    rewrite_if_contains,
    rewrite_if_matches,
    replace_all,
    rewrite_matches,
    expand_char_ranges,
)

# Tags emitted by the rules, in rule order.
TAGS = (
    "<url>",
    "<user>",
    "<number>",
    "<heart>",
    "<smile>",
    "<lolface>",
    "<sadface>",
    "<neutralface>",
    "<hashtag>",
    "<allcaps>",
    "<elong>",
)

# Rule patterns, in Java regex syntax. Whitespace is listed explicitly because \s misses most Unicode whitespace.
WHITE_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
URL = r"(?:https?://|www\.)[A-Za-z0-9./+\[\]]*"
WIKI_USER = r"\[\[User[^\n]*\|"
MENTION = rf"@[^{WHITE_SPACE}]+"
NUMBER = r"[-+]?(?:(?<!\.)\.++)?\p{Nd}[:,.\p{Nd}]*"
HEART = "<3"
EYES = "[8:=;]"
NOSE = r"['`\-]?"
FACES = (
    (f"{EYES}{NOSE}[Dd)]", " <smile> "),
    (f"[(d]{NOSE}{EYES}", " <smile> "),
    (f"{EYES}{NOSE}p", " <lolface> "),
    (rf"{EYES}{NOSE}\(", " <sadface> "),
    (rf"\){NOSE}{EYES}", " <sadface> "),
    (f"{EYES}{NOSE}[/|l*]", " <neutralface> "),
)
PUNCTUATION = "[.?!:;,()*]+"
HASHTAG = rf"#[^{WHITE_SPACE}]+"
ALLCAPS_RUN = r"[^a-z0-9()<>' `\-]{2,}"
ELONGATED_RUN = r"([^\n])\1{2,}"


def tag_urls(text: Column | str) -> Column:
    """Replace URLs with ``<url>``. A URL ends at the first character other than letters, digits and ``./+[]``."""
    return rewrite_if_contains(
        text, ["://", "www."], lambda value: F.regexp_replace(value, URL, " <url> ")
    )


def tag_wiki_users(text: Column | str) -> Column:
    """Replace everything from ``[[User`` through the last ``|`` on the same line with ``<user>``."""
    # Only the first "[[User" on a line can match. Trying later ones would take quadratic time on adversarial input.
    first_on_line = rf"(?<![^\n])((?>[^\n]*?(?=\[\[User))){WIKI_USER}"
    return rewrite_if_contains(
        text,
        ["[[User"],
        lambda value: F.regexp_replace(value, first_on_line, "$1 <user> "),
    )


def tag_mentions(text: Column | str) -> Column:
    """Replace ``@`` and everything up to the next whitespace with ``<user>``."""
    return rewrite_if_contains(
        text, ["@"], lambda value: F.regexp_replace(value, MENTION, " <user> ")
    )


def tag_users(text: Column | str) -> Column:
    """Replace wiki user links, then mentions, with ``<user>``."""
    return tag_mentions(tag_wiki_users(text))


def tag_numbers(text: Column | str) -> Column:
    """Replace signed numbers, decimals and times in any script with ``<number>``, even inside words."""
    return rewrite_if_matches(
        text, r"\p{Nd}", lambda value: F.regexp_replace(value, NUMBER, " <number> ")
    )


def tag_hearts(text: Column | str) -> Column:
    """Replace ``<3`` with ``<heart>``."""
    return F.replace(text, F.lit(HEART), F.lit(" <heart> "))


def tag_faces(text: Column | str, tags: Sequence[str] = TAGS) -> Column:
    """Replace smiling, laughing, sad and neutral emoticons with their tags, limited to those listed in ``tags``.

    Matching ignores word boundaries, so the ``d:`` in ``said:`` is tagged as a smile.
    """
    replacements = [(pattern, tag) for pattern, tag in FACES if tag.strip() in tags]
    return rewrite_if_matches(
        text, EYES, lambda value: replace_all(value, replacements)
    )


def tag_emoticons(text: Column | str) -> Column:
    """Replace heart emoticons, then face emoticons, with their tags."""
    return tag_faces(tag_hearts(text))


def space_slashes(text: Column | str) -> Column:
    """Pad every slash with a space on each side."""
    return F.replace(text, F.lit("/"), F.lit(" / "))


def strip_punctuation(text: Column | str) -> Column:
    """Pad slashes with spaces and replace each run of sentence punctuation with a single space."""
    return F.regexp_replace(space_slashes(text), PUNCTUATION, " ")


def expand_hashtags(text: Column | str) -> Column:
    """Turn ``#MyDay`` into ``<hashtag> my day`` and ``#FAIL`` into ``<hashtag> fail <allcaps>``."""
    return rewrite_if_contains(
        text, ["#"], lambda value: rewrite_matches(value, HASHTAG, _expand_hashtag)
    )


def _expand_hashtag(hashtag: Column) -> Column:
    body = F.substr(hashtag, F.lit(2))
    allcaps_body = F.concat(body, F.lit(" <allcaps> "))
    words = F.regexp_replace(body, "([^A-Z])([A-Z])", "$1 $2")
    return F.concat(
        F.lit(" <hashtag> "),
        F.lower(F.when(F.upper(body) == body, allcaps_body).otherwise(words)),
    )


def tag_allcaps(text: Column | str) -> Column:
    """Lowercase and tag runs of two or more capitals. Most symbols and non-ASCII characters count as capitals."""
    pattern = expand_char_ranges(ALLCAPS_RUN)
    return rewrite_if_matches(
        text, pattern, lambda value: rewrite_matches(value, pattern, _tag_allcaps_run)
    )


def _tag_allcaps_run(run: Column) -> Column:
    return F.concat(F.lower(run), F.lit(" <allcaps> "))


def tag_elongations(text: Column | str) -> Column:
    """Collapse a run of three or more identical characters to one, followed by ``<elong>``."""
    return F.regexp_replace(text, ELONGATED_RUN, "$1 <elong> ")


STANDARD_RULES = (
    tag_urls,
    tag_users,
    tag_numbers,
    tag_emoticons,
    strip_punctuation,
    expand_hashtags,
    tag_allcaps,
    tag_elongations,
)


def tag_text(text: Column | str, rules: Sequence[Rewrite] = STANDARD_RULES) -> Column:
    """Apply ``rules`` in order. By default numbers are tagged before emoticons, so ``<3`` and ``8)`` become numbers."""
    for rule in rules:
        text = rule(text)
    return text
