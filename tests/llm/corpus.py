"""Small test corpora. All words, documents and credentials are synthetic."""

import random

from tests.support import create_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly wh sh".split(),
    "de": "sch ung ein ich ber ge keit ü ä tz pf lich zu ver".split(),
    "fr": "eau é è ou ai oi que ment eux tre ç ier elle".split(),
}
FUNCTION_WORDS = {"en": "the of and", "de": "der und mit", "fr": "le et dans"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    " a",
    "a  b ",
    "one two three",
    "one two three",
    "x x x x",
    "It's they'll   we'VE 'd\n'm ''s",
    "line\n\n\nline\r\nline\n \n\tline\n",
    "no\u00a0break \u2003wide\u3000 gap\u0085next \u2028 \x1c\x1f end\u2029",
    "\u212aelvin İstanbul ÉCOLE école ſ",
    "emoji 😀😀 👩\u200d👩\u200d👧 and 𝒜𝒷 12345 ٣٤٥ \u0558\U00011de0",
    "日本語のテキストです。中文，没有空格。",
    "<|endoftext|> a  <|endoftext|>b <s> </s> <unk> <0x0A>",
    "▁marked▁ ▁ spaces▁",
    "nul\x00byte \ufeffmark \ufffd",
    "#*$%&|<> ... !!!",
    " " * 70 + "indented" + "\n" * 40,
    "ab" * 3000,
]


def generate_prose(seed, n_words, language="en"):
    """Generate sentences of synthetic words mixed with real function words."""
    rng = random.Random(f"{seed} {language}")
    words = []
    for _ in range(n_words):
        fake_word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 3)))
        word = (
            rng.choice(FUNCTION_WORDS[language].split())
            if rng.random() < 0.25
            else fake_word
        )
        words.append(word + rng.choices(["", ",", "."], [20, 1, 2])[0])
    return " ".join(words)


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"typo{rng.randrange(10**9)}"
    return " ".join(words)


MIXED_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        generate_prose(seed, 120, language)
        for seed in range(2)
        for language in SYLLABLES
    ),
    generate_prose("long", 30_000),
]


def documents(spark, texts):
    """Create a DataFrame of doc_id and text with two partitions."""
    return create_df(spark, enumerate(texts), "doc_id long, text string").repartition(2)


def collect_sorted(df):
    """Collect the rows, sorted by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])
