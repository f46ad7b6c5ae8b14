"""Small synthetic corpora for the tests."""

import os
import random
import re

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS ",
    "a\x00b \x1c c d e\u0085f",
    "É é ß İ Σ ΑΣ 漢字 😀 é ́x ﬁ",
    "▁marked ▁▁twice▁",
    "<s> </s> <unk> <0x41> <|endoftext|> x<|startoftext|>y it's 3.14",
    "line\r\nline\n\nline\nline",
    " " * 37 + "far" + " " * 21,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return [word.encode().lower().decode() for word in split_words(text)]


def generate_text(seed, num_words, vocabulary=5_000):
    """Generate a text of `num_words` random synthetic words."""
    rng = random.Random(seed)
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(num_words))
    return " ".join(word_ids).translate(str.maketrans("0123456789", "aeiontslré"))


def replace_random_words(text, seed, num_edits):
    """Return the text after `num_edits` random word replacements."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
    return " ".join(words)


def documents(spark, texts, num_partitions=3):
    """Create a documents DataFrame, using each text's index as its doc_id."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA).repartition(
        num_partitions
    )


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
