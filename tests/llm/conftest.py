"""Small documents, made up for the tests, with the odd rows every job must stand."""

import pytest

PROSE = "the quick brown fox jumps over the lazy dog while seven wise owls look on from an old oak tree by the river bank at night"


@pytest.fixture(scope="session")
def docs(spark):
    near = PROSE.replace("seven", "eight") + " and more follows after that until the very end of this long line of plain words"
    rows = [
        (1, PROSE, "en", "a.example", 0),
        (2, PROSE, "en", "a.example", 0),
        (3, PROSE.upper().replace(" ", "\t"), None, None, 0),
        (4, near, "en", "b.example", 0),
        (5, near + " now", "en", "b.example", None),
        (6, None, None, None, None),
        (7, "", "en", "a.example", 0),
        (8, " \n ... 123 \n", "en", "a.example", 0),
        (9, "one two", "en", "b.example", 0),
        (10, "word " * 30_000, "en", "b.example", 0),
        (11, "é" * 200 + "\x00 <|endoftext|>", None, "a.example", 0),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").cache()
