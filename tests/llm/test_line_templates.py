import math
import random
import re
from collections import Counter, defaultdict

import pytest

from shelfwise.llm.line_templates import TemplateSettings, drop_recurring_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    replace_random_words,
    split_words,
)
from tests.support import force_multi_partition_shuffles


def cleaned(spark, texts, *settings, **options):
    rows = drop_recurring_lines(documents(spark, texts), *settings, **options).collect()
    return [row.text for row in sorted(rows)]


def reference_clean_texts(texts, settings):
    def tokenize(line):
        return tuple(
            "<*>" if re.search("[0-9]", word) else word for word in split_words(line)
        )

    def position_keys(tokens):
        return [
            (len(tokens), tokens[: settings.leading_tokens], *pair)
            for pair in enumerate(tokens)
        ]

    lines = {
        (text, tokenize(line))
        for text in texts
        for line in text.split("\n")
        if split_words(line)
    }
    support = Counter(key for _, tokens in lines for key in position_keys(tokens))

    def to_template(tokens):
        counts = [support[key] for key in position_keys(tokens)]
        cutoff = sorted(counts)[-math.ceil(round(len(tokens) * settings.similarity, 9))]
        return tuple(
            token if 2 * n > cutoff else "<*>" for token, n in zip(tokens, counts)
        )

    texts_by_template = defaultdict(set)
    for text, tokens in lines:
        texts_by_template[to_template(tokens)].add(text)

    exact_counts = Counter(tokens for _, tokens in lines)

    def is_distinctive(tokens):
        return len(tokens) - tokens.count("<*>") >= max(
            settings.distinctive_words, len(tokens) / 2
        )

    def trigrams(text):
        words = split_words(text.lower())
        return {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))}

    def are_near_duplicates(group):
        first, *others = map(trigrams, sorted(group, key=texts.index))
        return all(
            len(first & o) / len(first | o) >= settings.copy_similarity for o in others
        )

    def should_keep(line):
        if not (tokens := tokenize(line)):
            return True
        group = texts_by_template[to_template(tokens)]
        shared_patterns = [to_template(tokens), *[tokens] * (exact_counts[tokens] > 1)]
        if len(group) >= settings.min_texts:
            return False
        return not any(map(is_distinctive, shared_patterns)) or are_near_duplicates(
            group
        )

    return ["\n".join(filter(should_keep, text.split("\n"))) for text in texts]


def test_removes_templated_lines_and_keeps_prose(spark):
    bodies = [
        f"The story {generate_text(n, 6)}\n\n{generate_text(n + 100, 30)}"
        for n in range(30)
    ]
    # The boilerplate is synthetic test data.
    texts = [
        f"Posted by {generate_text(n, 1)} in the general forum\n{body}\n"
        f"{n} comments,  updated 2020-01-{n}\r\nAll rights reserved."
        for n, body in enumerate(bodies)
    ]

    assert cleaned(spark, [*texts, *EDGE_CASE_TEXTS]) == [*bodies, *EDGE_CASE_TEXTS]


def test_matches_reference_on_random_lines(spark):
    rng = random.Random(1)
    settings = TemplateSettings(min_texts=4, leading_tokens=1)

    def random_line():
        words = ["a", "b", "c", "d", "x1", "\t"]
        weights = [9, 4, 1, 1, 1, 1]
        return " ".join(rng.choices(words, weights, k=rng.randrange(8)))

    texts = ["\n".join(random_line() for _ in range(5)) for _ in range(200)]

    with force_multi_partition_shuffles(spark):
        assert cleaned(spark, texts, settings) == reference_clean_texts(texts, settings)


@pytest.mark.parametrize("keep_first", [False, True])
def test_removes_distinctive_lines_in_two_or_more_texts_and_keeps_generic_lines(
    spark, keep_first
):
    # The boilerplate is synthetic test data.
    groups = [
        [generate_text(1_000, 60)] * 2,
        [f"This page was written by {name} for the club" for name in ("Ada", "Bo")],
        [f"Licensed under the club licence, version {n}" for n in range(3)],
        ["All rights reserved."] * 9,
    ]
    texts, expected = [], []
    for group in groups:
        for i, line in enumerate(group):
            generic_lines = f"\nThank you\nRow {i} of 9 at 1 2 3" * (len(group) == 9)
            body = generate_text(len(texts), 30) + generic_lines
            texts.append(f"{line}\n{body}")
            expected.append(texts[-1] if keep_first and i == 0 else body)

    assert cleaned(spark, texts, keep_first=keep_first) == expected


def test_near_duplicates_lose_only_lines_shared_with_unrelated_texts(spark):
    body = "\n".join(generate_text(n, 100) for n in range(6))
    notice = generate_text(10, 12)
    bodies = [
        body,
        replace_random_words(body, 1, 2),
        f"new {body}",
        generate_text(11, 50),
    ]

    assert cleaned(spark, [f"{text}\n{notice}" for text in bodies]) == bodies


def test_matches_reference_on_small_leaf_groups(spark):
    rng = random.Random(2)
    settings = TemplateSettings()

    def random_line():
        words = rng.choices(["a", "b", "c", "x1"], [5, 2, 1, 2], k=rng.randrange(9))
        return " ".join([generate_text(rng.randrange(25), 2), *words])

    texts = ["\n".join(random_line() for _ in range(4)) for _ in range(200)]

    assert (
        cleaned(spark, texts, settings)
        == reference_clean_texts(texts, settings)
        != texts
    )


def test_duplicate_texts_and_repeats_within_a_text_count_once(spark):
    texts = ["same\ntext"] * 30 + ["again\n" * 50_000]

    assert cleaned(spark, texts) == texts


def test_can_keep_first_occurrence_and_drop_emptied_documents(spark):
    texts = [f"banner\n{generate_text(n, 5)}" for n in range(12)]

    actual = cleaned(
        spark, [*texts, "banner\n", None], keep_first=True, keep_emptied=False
    )

    assert actual == [
        texts[0],
        *(text.removeprefix("banner\n") for text in texts[1:]),
        None,
    ]


def test_dropped_lines_are_counted(spark):
    docs = documents(spark, ["menu\nmenu\nown", "menu", "other"])

    result = drop_recurring_lines(
        docs, TemplateSettings(min_texts=2), count_as="dropped"
    )

    assert sorted(result.collect()) == [(0, "own", 2), (1, "", 1), (2, "other", 0)]
