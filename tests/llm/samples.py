"""Synthetic text data for tests."""

import random

# Null, empty and whitespace-only texts, plus Unicode whitespace, non-Latin scripts and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n ",
    "one",
    "it's 42!  we'll   see,\n\nor.not \n",
    "no\u00a0break \u2003wide \u3000 end\u0085 \x1cx\x0bv \x00",
    "Ünï 中文字符 ελληνικά 🙂👩‍👩‍👧 é\u0301",
    "<|endoftext|> a,b.c ,. 'd",
]


def generate_words(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(3, 12))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join(generate_words(seed, num_words, alphabet))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in the text with newly generated words."""
    words = text.split(" ")
    for index, word in zip(
        random.Random(seed).sample(range(len(words)), num_edits),
        generate_words(seed, num_edits, "qrstuvwxyz"),
    ):
        words[index] = word
    return " ".join(words)
