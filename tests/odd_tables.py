"""Generate small, fully synthetic input tables with hot keys and edge-case rows."""

import random
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq

WORDS_BY_RATING = {
    1: "dull weak boring",
    2: "dull slow flat",
    3: "okay fair uneven",
    4: "good vivid warm",
    5: "great vivid moving",
}
FILLER_WORDS = "the a was plots plot stories pages x &amp; <br/> café www.example.org/a gr&#97;nd".split()
# Values randomly substituted into a small fraction of rows, keyed by column.
EDGE_CASE_VALUES = {
    "title": [None, "", "  ", " b1 ", "B1", 'a "b",\nc', "😀", "u1"],
    "user_id": [None, "", " u1", "U1", "é", "\t"],
    "review_score": [None, "", "NaN", "Infinity", "five", "4,0", "2.5", " 4 ", "3e0"],
    "review_text": [
        None,
        "",
        "tiny",
        "     ",
        "12345",
        "the a was",
        'one, "two"\r\nthree\\',
    ],
    "review_summary": [None, ""],
    "review_time": [None, "-1"],
}


def _generate_reviews(rng):
    book_quality = [rng.uniform(1.5, 5) for _ in range(70)]
    user_bias = [rng.uniform(-1, 1) for _ in range(130)]
    rows = []
    for i in range(1_500):
        book = 0 if rng.random() < 1 / 3 else int(70 * rng.random() ** 2)
        user = 0 if rng.random() < 1 / 3 else int(130 * rng.random() ** 1.5)
        rating = min(
            5, max(1, round(rng.gauss(book_quality[book] + user_bias[user], 0.6)))
        )
        words = rng.choices(
            FILLER_WORDS + 3 * WORDS_BY_RATING[rating].split(), k=rng.randrange(2, 25)
        )
        row = {
            "title": f"b{book}",
            "user_id": f"u{user}",
            "review_score": f"{rating}.0",
            "review_text": " ".join(words),
            "review_summary": "Headline",
            "review_time": str(i),
        }
        row |= {
            name: rng.choice(values)
            for name, values in EDGE_CASE_VALUES.items()
            if rng.random() < 0.05
        }
        if rows and rng.random() < 0.04:
            row = rng.choice(rows)
        rows.append(row | {"row_no": 7 * i - 20})
    rng.shuffle(rows)
    return rows


def write_edge_case_tables(data_dir):
    """Write reviews, stop words, lemmas, and two sentiment requests per review, keyed by its row_no."""
    reviews = _generate_reviews(random.Random(13))
    lemmas = [
        ("plots", "plot"),
        ("stories", "story"),
        ("stories", "storey"),
        ("pages", "page"),
    ]
    requested_at = datetime(2025, 1, 1, tzinfo=UTC)
    tables = {
        "book_reviews": reviews,
        "stop_words": [
            {"stop_word": word} for word in ("the", "the", "a", "was", "isn't")
        ],
        "lemma_forms": [
            {"word_form": form, "lemma": lemma} for form, lemma in lemmas * 2
        ],
        "sentiment_requests": [
            {
                "request_id": row["row_no"],
                "requested_at": requested_at,
                "review_text": row["review_text"],
            }
            for row in reviews * 2
        ],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{name}.parquet")
