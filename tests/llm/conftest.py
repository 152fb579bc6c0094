import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def docs(spark):
    """Makes a table of documents from (doc_id, text) pairs."""
    def make(rows):
        return spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up documents: null, empty and blank texts, a null id, a repeated row, equal texts, odd white
    space, control characters, long texts without blanks, and a group of copies that holds a third of all rows."""
    rng = random.Random(5)
    words = ["the", "Of", "and", "été", "ß", "naïve", "don't", "A1", "x", "straße", "日本", "#tag", "end."]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", "  ", "\t"]) for _ in range(n))
    shared = "A line that many documents share, to the letter.\n" * 2
    rows = [(1, None), (2, ""), (3, " \n\t "), (None, text(60)), (4, "one"), (5, "ab" * 3000), (6, "\x01<turn ▁ a|b"),
            (7, text(400)), (7, text(80)), (8, text(2000))]
    rows += [(20 + i, text(70) + shared + text(i)) for i in range(12)]
    rows += [(60 + i, rows[7][1]) for i in range(14)]
    return [*rows, rows[8], rows[9]]
