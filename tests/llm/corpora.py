"""Small synthetic text corpora for tests."""

import random

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "Don't STOP  believing, ÉTÉ été\n\n\tcafé  ",
    "nul\x00byte and \x1c\x1d\x1e\x1f\x85 separators",
    "日本語のテキスト、句読点。 ١٢٣ 🙂🙂 \U0001fae0",
    "<s> </s> <unk> <|endoftext|> <0x41> ▁marked ▁▁ twice",
    "ab" * 400,
    " " * 300 + "x",
    "12345678901234567890 3.14 -7",
]


def generate_prose(seed: int, n_words: int, vocabulary: int = 3000) -> str:
    """Generate text of synthetic words with a Zipf-like frequency distribution over the vocabulary."""
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sa",
        "vé",
        "ni",
        "po",
        "dra",
        "ü",
        "the",
    ]
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit, 12)] for digit in _to_base_12(word_id))
        for word_id in word_ids
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def _to_base_12(number: int) -> str:
    return (_to_base_12(number // 12) if number >= 12 else "") + "0123456789ab"[
        number % 12
    ]
